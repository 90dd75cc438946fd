"""Tests that physical plans are scalable and that task retries do not change results."""

from collections import defaultdict

import pytest

from shelfmate.operators.cooccurrence import cooccurrence_counts
from shelfmate.operators.joins import lookup_join
from shelfmate.operators.scoring import ranked_lists, recommend
from shelfmate.queries import rating_files, sales
from shelfmate.session import HOT_KEY_ROWS
from shelfmate.sources.scratch import materialize, scratch_scope
from shelfmate.sources.sizes import get_size
from tests.helpers import (
    top_k_per_group,
    get_latest_ratings,
    fail_first_task_attempt,
    generate_events,
    make_ratings_df,
    rows,
    compute_expected_scores,
)

RATINGS = get_latest_ratings(generate_events())


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_task_retries_do_not_change_measured_sizes_or_results(cramped):
    ratings_df = fail_first_task_attempt(make_ratings_df(cramped, RATINGS))
    assert get_size(materialize(ratings_df)).rows == len(RATINGS)
    assert rows(recommend(ratings_df)) == top_k_per_group(
        compute_expected_scores(RATINGS)
    )


def test_salted_join_does_not_drop_or_duplicate_rows_on_retry(cramped):
    facts_df = cramped.range(500).selectExpr("id % 3 AS key", "id / 7 AS value")
    joined_df = lookup_join(
        fail_first_task_attempt(facts_df), cramped.range(3).toDF("key"), "key"
    )
    assert rows(joined_df) == rows(facts_df)


def test_small_catalogue_is_broadcast_without_shuffling_orders(
    spark, data_root, plan_of
):
    plan = plan_of(sales.join_orders_products(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_catalogue_is_joined_on_salted_keys(cramped, data_root, plan_of):
    plan = plan_of(sales.join_orders_products(cramped, f"{data_root}/sf0.001"))
    assert "SortMergeJoin" in plan and "_tile_row" in plan and "NestedLoop" not in plan


def test_revenue_query_prunes_unused_columns(spark, data_root, plan_of):
    plan = plan_of(sales.product_revenue(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<product_key:bigint,quantity:string>" in plan


def test_item_pairs_are_aggregated_before_shuffle(session, plan_of):
    plan_tree = plan_of(cooccurrence_counts(make_ratings_df(session, RATINGS))).split(
        "\n\n"
    )[0]
    above_join = plan_tree.split("Join")[0].split("Exchange")[-1]
    assert "HashAggregate" in above_join


def test_ranked_lists_are_ordered_by_rank(session):
    expected = defaultdict(lambda: ([], []))
    for user, _, item, score in sorted(
        top_k_per_group(compute_expected_scores(RATINGS), 3)
    ):
        expected[user][0].append(item)
        expected[user][1].append(score)
    actual = ranked_lists(recommend(make_ratings_df(session, RATINGS), 3)).collect()
    assert sorted(actual) == [(user, *lists) for user, lists in expected.items()]


def test_ranking_and_list_aggregation_share_one_shuffle(spark, plan_of):
    plan_tree = plan_of(ranked_lists(recommend(make_ratings_df(spark, RATINGS)))).split(
        "\n\n"
    )[0]
    above_tiles, _ = plan_tree.split("FlatMapGroupsInArrow")
    assert above_tiles.count("Exchange") == 1 and "WindowGroupLimit" in above_tiles


def test_transpose_ratings_stores_hot_user_vector_in_chunks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS.key, 100)
    line_exprs = "id AS seq", "'a.txt' AS file_name", "concat('7,', id, ',2') AS line"
    session.range(3000).selectExpr(*line_exprs).write.parquet(
        f"{tmp_path}/rating_lines.parquet"
    )
    with scratch_scope(session, str(tmp_path)):
        actual = rows(rating_files.transpose_ratings(session, str(tmp_path)))
        (vectors_path,) = tmp_path.glob("work-*/user_vectors-*")
        assert (
            session.read.parquet(str(vectors_path))
            .filter("size(item_ids) > 150")
            .isEmpty()
        )
    assert actual == {(item, 7, 2.0): 1 for item in range(3000)}
