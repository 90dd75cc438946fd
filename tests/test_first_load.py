"""Tests that an initial load or a rebuild after erasure aggregates and writes each table once."""

from collections import Counter

from shelfmate.operators import pairs
from shelfmate.operators.cooccurrence import cooccurrence_counts
from shelfmate.plans.incremental import StoredRecommendations
from shelfmate.plans.store import Change, TableStore
from shelfmate.sources.scratch import materialize
from tests.helpers import (
    top_k_per_group,
    count_cooccurrences,
    get_latest_ratings,
    make_events_df,
    generate_events,
    get_plan_operators,
    make_ratings_df,
    rows,
    compute_expected_scores,
    table,
)


def test_list_based_pair_counts_match_brute_force(session, monkeypatch):
    monkeypatch.setattr(pairs, "MIN_LISTED_MEMBERS", 0, raising=False)
    ratings = get_latest_ratings(generate_events())
    ratings |= {(user, item): 1.0 for user in range(200, 230) for item in range(5)}
    null_key_ratings = {(None, 1): 1.0, (None, 2): 1.0, (10, None): 1.0}
    result_df = cooccurrence_counts(
        make_ratings_df(session, ratings | null_key_ratings)
    )
    assert "ObjectHashAggregate" in get_plan_operators(result_df)
    assert rows(result_df) == Counter(
        (*pair, n) for pair, n in count_cooccurrences(ratings).items()
    )


def test_table_of_known_size_is_written_without_rebucketing(
    cramped, tmp_path, monkeypatch
):
    bucket_counts = []
    original_replace_buckets = TableStore._replace_buckets

    def spy(store, layout, *args):
        bucket_counts.append(len(layout.folders))
        return original_replace_buckets(store, layout, *args)

    monkeypatch.setattr(TableStore, "_replace_buckets", spy)
    values_df = materialize(
        cramped.range(2000).selectExpr("id AS key", "id % 7 AS value")
    )
    store = TableStore(cramped, str(tmp_path))
    store.commit({"values": Change(["key"], values_df)})
    assert (
        len(bucket_counts) == 1
        and bucket_counts[0] > 2
        and rows(store.read("values")) == rows(values_df)
    )


def test_initial_load_and_user_erasure_merge_each_table_once(
    giant_prone, tmp_path, monkeypatch
):
    merged_changes = []
    original_applied_to = Change.applied_to

    def spy(change, *args):
        merged_changes.append(change)
        return original_applied_to(change, *args)

    monkeypatch.setattr(Change, "applied_to", spy)
    events = generate_events()
    store = StoredRecommendations(giant_prone, str(tmp_path / "old"))
    store.apply(make_events_df(giant_prone, events))
    rebuilt_store = store.without_users(
        table(giant_prone, [(10,)], "user_id bigint"), f"{tmp_path}/new"
    )
    remaining_ratings = {
        pair: rating
        for pair, rating in get_latest_ratings(events).items()
        if pair[0] != 10
    }
    assert rows(rebuilt_store.lists()) == top_k_per_group(
        compute_expected_scores(remaining_ratings)
    )
    assert len(merged_changes) == 2 * 5 and not any(
        change.increments for change in merged_changes
    )
