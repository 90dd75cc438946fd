"""Reports on small synthetic datasets match hand-computed results."""

import math
from decimal import Decimal

import pytest

from shelfmate.operators import (
    baskets,
    catalogue,
    cooccurrence,
    evaluation,
    revenue,
    scoring,
)
from shelfmate.operators.graph import recommend_random_walk
from shelfmate.operators.orders import enrich_orders_as_of, find_duplicate_orders
from shelfmate.operators.ratings import item_rating_stats
from shelfmate.queries import shop_files
from shelfmate.sources.scratch import materialize
from shelfmate.sources.tables import PRODUCT_RECORDS_SCHEMA, SCHEMAS
from tests.helpers import make_ratings_df, table

A, B, C, D = 10, 20, 30, 40
# The co-occurrence counts are AA 3, BB 2, CC 1, DD 1, AB 2 and AC 1.
RATINGS = {(1, A): 3, (1, B): 4, (2, A): 4, (2, B): 3, (3, A): 12, (3, C): 2, (4, D): 5}
ORDERS = [
    ("x", "20240105", 1, "2"),
    ("x", "20240105", 2, "1"),
    ("x", "20240105", 2, "two"),
    ("y", "2024-02-01", 1, "1"),
    ("y", "2024-02-01", 2, "4"),
    ("y", "2024-02-01", 3, "1"),
    ("z", "unknown", 3, "1"),
]


@pytest.fixture(scope="module")
def ratings(spark):
    return materialize(make_ratings_df(spark, RATINGS).coalesce(1))


@pytest.fixture(scope="module")
def shop(spark):
    products_df = table(
        spark, [(1, 1, "pen", "2.50"), (2, 2, "ink", "1")], PRODUCT_RECORDS_SCHEMA
    )
    return table(spark, ORDERS, SCHEMAS["order_log"]), products_df


def assert_rows_approx_equal(df, *expected):
    assert sorted(map(tuple, df.collect())) == [pytest.approx(row) for row in expected]


def test_explanations_list_largest_score_contributions(ratings):
    actual = (
        scoring.explain_recommendations(ratings, k=2)
        .filter("user_id = 1")
        .drop("user_id")
    )
    assert_rows_approx_equal(
        actual,
        (1, 1, A, 17, A, 9),
        (1, 2, A, 17, B, 8),
        (2, 1, B, 14, B, 8),
        (2, 2, B, 14, A, 6),
    )


def test_random_walk_sums_visit_probabilities(ratings):
    actual = recommend_random_walk(ratings, ratings.filter("user_id = 3"), n_steps=2)
    assert_rows_approx_equal(actual, (3, 1, B, 1 / 2 * 2 / 3 + 1 / 2 * 1 * 2 / 3))


def test_cosine_similarity_uses_full_vector_norms(ratings):
    actual = cooccurrence.similar_items_cosine(ratings).filter(f"item_id = {A}")
    assert_rows_approx_equal(
        actual, (A, 1, C, 1, 24 / (13 * 2)), (A, 2, B, 2, 24 / (13 * 5))
    )


def test_related_items_and_association_rules(ratings):
    related_df = cooccurrence.related_items(ratings, k=1)
    assert_rows_approx_equal(
        related_df, (A, 1, B, 2, 2 / 3), (B, 1, A, 2, 1), (C, 1, A, 1, 1)
    )
    rules_df = cooccurrence.association_rules(ratings, min_users=2)
    assert_rows_approx_equal(
        rules_df, (A, B, 2, 0.5, 2 / 3, 4 / 3), (B, A, 2, 0.5, 1, 4 / 3)
    )


def test_log_likelihood_ratio(ratings):
    llr = 2 * (2 * math.log(2 / 1.5) + math.log(1 / 1.5) + math.log(1 / 0.5))
    actual = cooccurrence.significant_cooccurrences(ratings, min_users=2)
    assert_rows_approx_equal(actual, (A, 1, B, 2, llr), (B, 1, A, 2, llr))


def test_user_scoring_load(ratings):
    actual = cooccurrence.user_scoring_load(ratings).filter("user_id > 2")
    assert_rows_approx_equal(actual, (3, 2, 4 / 13, 5), (4, 1, 1 / 13, 1))


def test_item_statistics(ratings):
    actual = item_rating_stats(ratings).filter(f"item_id <= {B}")
    assert_rows_approx_equal(
        actual, (A, 3, 19 / 3, math.sqrt(146) / 3, 4, 1), (B, 2, 3.5, 0.5, 3.5, 2)
    )


def test_predictions_are_means_weighted_by_cooccurrence(spark, ratings):
    holdout_df = make_ratings_df(spark, {(3, B): 1.0, (4, A): 1.0})
    actual = evaluation.predict_ratings_weighted(ratings, holdout_df)
    assert_rows_approx_equal(actual, (3, B, 1, 2, 12), (4, A, 1, 0, None))


def test_exposure_distinguishes_unrated_from_rated_recommendations(ratings):
    actual = evaluation.recommendation_exposure(
        ratings, scoring.recommend(ratings, k=2)
    )
    assert_rows_approx_equal(
        actual, (A, 3, 3, 3, 0), (B, 2, 3, 0, 1), (C, 1, 0, 0, 0), (D, 1, 1, 1, 0)
    )


def test_bought_together_and_basket_suggestions_use_distinct_products(shop):
    bought_together_df = baskets.rank_bought_together(*shop, k=1)
    assert_rows_approx_equal(
        bought_together_df,
        (1, 1, 2, "ink", 2),
        (2, 1, 1, "pen", 2),
        (3, 1, 1, "pen", 1),
    )
    assert_rows_approx_equal(
        baskets.suggest_basket_items(shop[0]), ("x", 3, 2), ("z", 1, 1)
    )


def test_revenue_totals_exclude_unpriced_lines(shop):
    totals_df = revenue.order_totals(*shop)
    assert_rows_approx_equal(
        totals_df,
        ("x", 3, 2, 1, 6),
        ("y", 3, 3, 1, Decimal("6.5")),
        ("z", 1, 1, 1, None),
    )
    top_products_df = revenue.monthly_top_products(*shop, k=1)
    assert_rows_approx_equal(
        top_products_df, ("2024-01", 1, 1, "pen", 5), ("2024-02", 1, 2, "ink", 4)
    )


def test_product_history_as_of_join_and_repricing_error(spark):
    revisions = [(2, 7, "pen", "2"), (4, 7, "pen", "2"), (6, 7, "pen", "2.50")]
    records_df = table(spark, revisions, PRODUCT_RECORDS_SCHEMA)
    history_df = catalogue.build_product_history(records_df)
    assert_rows_approx_equal(
        history_df, (7, 1, "pen", "2", 2, 6), (7, 2, "pen", "2.50", 6, None)
    )

    lines = [(1, 7, "100"), (5, 7, "3"), (9, 7, "1")]
    orders_df = table(spark, lines, "seq bigint, product_key bigint, quantity string")
    as_of_df = enrich_orders_as_of(orders_df, records_df)
    assert_rows_approx_equal(
        as_of_df.select("seq", "product_seq"), (1, None), (5, 4), (9, 6)
    )
    error_df = revenue.repricing_error(as_of_df, catalogue.latest_products(records_df))
    assert_rows_approx_equal(error_df, (7, 2, 1, Decimal("8.5"), Decimal("1.5")))


def test_duplicate_order_lines_are_counted_across_files(spark):
    lines = [
        (5, "a", *ORDERS[0]),
        (3, "b", *ORDERS[0]),
        (4, "b", *ORDERS[0]),
        (1, "a", *ORDERS[1]),
    ]
    orders_df = table(
        spark, lines, f"seq bigint, file_name string, {SCHEMAS['order_log']}"
    )
    assert_rows_approx_equal(find_duplicate_orders(orders_df), (*ORDERS[0], 3, 2, 3))


def test_order_lines_are_sorted_by_product_key_then_seq(spark, data_root):
    actual = shop_files.order_by_key(spark, f"{data_root}/sf0.001").collect()
    keys = [(row.product_key, row.seq) for row in actual]
    assert keys == sorted(keys) != sorted(keys, key=lambda key: key[1])
