"""Tests that allocations respect user and item limits, are maximal, and score close to greedy."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfmate.operators.allocation import allocate, allocate_recommendations
from shelfmate.queries import common, lists
from tests.helpers import (
    top_k_per_group,
    get_latest_ratings,
    rows,
    compute_expected_scores,
    table,
)

OFFERS = "user_id bigint, item_id bigint, score double"
ITEMS = "item_id bigint, capacity int"


def allocate_greedily(offers, capacities, k):
    allocated = {}
    items_per_user = Counter()
    users_per_item = Counter()
    for user, item in sorted(offers, key=lambda pair: (-offers[pair], pair)):
        if items_per_user[user] < k and users_per_item[item] < capacities[item]:
            allocated[user, item] = offers[user, item]
            items_per_user[user] += 1
            users_per_item[item] += 1
    return allocated


def test_small_campaign_matches_expected_allocation(session):
    # User 1 wins the tie for item 7, so user 2 gets item 8 ahead of user 3, who gets item 9.
    offers = [
        (1, 7, 5.0),
        (2, 7, 5.0),
        (1, 8, 4.0),
        (2, 8, 3.0),
        (3, 8, 2.0),
        (3, 9, 1.0),
    ]
    offers += [(3, 10, 9.0), (3, 11, 9.0), *((user, 7, 0.5) for user in range(4, 30))]
    items_df = table(session, [(7, 1), (8, 1), (9, 5), (10, 0)], ITEMS)
    result_df = allocate(table(session, offers, OFFERS), items_df, k=1)
    assert rows(result_df) == Counter([(1, 1, 7, 5.0), (2, 1, 8, 3.0), (3, 1, 9, 1.0)])


def test_empty_offers_produce_empty_allocation(spark):
    assert not rows(allocate(table(spark, [], OFFERS), table(spark, [], ITEMS), k=3))


@pytest.fixture(scope="module")
def campaign(data_root):
    rating_log = pq.read_table(f"{data_root}/sf0.01/rating_log.parquet")
    ratings = get_latest_ratings(list(zip(*rating_log.to_pydict().values())))
    offers = {
        p: score
        for p, score in compute_expected_scores(ratings).items()
        if score > 0 and p not in ratings
    }
    return offers, Counter(item for _, item in ratings)


def assert_feasible_maximal_and_near_greedy(actual, offers, capacities):
    allocated = {(user, item): score for user, _, item, score in actual}
    assert allocated.items() <= offers.items() and actual == top_k_per_group(allocated)
    items_per_user, users_per_item = (Counter(ids) for ids in zip(*allocated))
    assert max(items_per_user.values()) == 10 and users_per_item <= capacities
    unallocated = offers.keys() - allocated.keys()
    assert all(
        items_per_user[user] == 10 or users_per_item[item] == capacities[item]
        for user, item in unallocated
    )
    assert sum(allocated.values()) >= 0.97 * sum(
        allocate_greedily(offers, capacities, 10).values()
    )


def test_allocation_query_is_feasible_maximal_and_near_greedy(
    spark, data_root, campaign
):
    result_df = lists.allocate_recommendations(spark, f"{data_root}/sf0.01")
    assert_feasible_maximal_and_near_greedy(rows(result_df), *campaign)


def test_allocation_with_small_blocks_stays_near_greedy(spark, campaign):
    offers, capacities = campaign
    offers_df = table(spark, [(*pair, score) for pair, score in offers.items()], OFFERS)
    result_df = allocate(
        offers_df, table(spark, capacities.items(), ITEMS), 10, block_offers=10_000
    )
    assert_feasible_maximal_and_near_greedy(rows(result_df), *campaign)


def test_large_campaign_avoids_materializing_most_offers(
    spark, data_root, campaign, written
):
    ratings_df = common.current_ratings(spark, f"{data_root}/sf0.01")
    result_df = allocate_recommendations(ratings_df, trial_terms=300_000)
    assert_feasible_maximal_and_near_greedy(rows(result_df), *campaign)
    assert max(written) < len(campaign[0]) / 2
