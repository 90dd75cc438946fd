"""Tests that digit-wise sums match exact rational sums for any term order and partitioning."""

import math
import random
from collections import Counter
from fractions import Fraction

from shelfmate.operators import scoring
from shelfmate.operators.cooccurrence import counts_and_large_groups
from shelfmate.operators.digits import sum_digits, split_digits
from shelfmate.operators.matrix import Factors
from tests.helpers import top_k_per_group, make_ratings_df, rows, table
from tests.test_threshold import (
    DECIMAL_RATINGS,
    exact_scores,
    make_ratings_with_hot_items,
)

TERMS_SCHEMA = "user_id bigint, item_id bigint, partial_score double"


def test_digits_are_small_integers_and_round_trip_any_double(spark):
    rng = random.Random(0)
    edge_cases = [
        0.0,
        5e-324,
        2.0**-1022,
        1.7976931348623157e308,
        *(2.0**n for n in range(-70, 70, 5)),
    ]
    values = [*edge_cases, *(math.nextafter(x, 0) for x in edge_cases)]
    values += [
        math.ldexp(rng.uniform(-1, 1), rng.randint(-1070, 1020)) for _ in range(2000)
    ]
    values_df = table(spark, enumerate(values), "id int, value double")
    digits_df = split_digits(values_df, "value")
    assert digits_df.filter("value != rint(value) OR abs(value) > pow(2, 20)").isEmpty()
    assert rows(sum_digits(digits_df, ["id"], "value")) == rows(values_df)


def test_sum_is_correctly_rounded_regardless_of_term_order(spark):
    rng = random.Random(1)
    term_groups = [
        [0.1, 0.2, -0.3],
        [1e30, 1.0, -1e30],
        [0.0],
        [1e308, 1e308, -1e308],
        [0.1] * 10,
    ]
    term_groups += [
        [rng.uniform(-9, 9) * 10 ** rng.randint(0, 6) for _ in range(9)]
        for _ in range(300)
    ]
    terms = [
        (1, item, term) for item, group in enumerate(term_groups) for term in group
    ]
    expected = Counter(
        (1, item, float(sum(map(Fraction, group))))
        for item, group in enumerate(term_groups)
    )
    for n_partitions in (1, 7):
        rng.shuffle(terms)
        assert (
            rows(
                scoring.sum_scores(
                    table(spark, terms, TERMS_SCHEMA).repartition(n_partitions)
                )
            )
            == expected
        )


def test_sum_overflows_to_infinity(spark):
    terms_df = table(spark, [(1, 1, -1e308), (1, 1, -1e308), (1, 1, 0.1)], TERMS_SCHEMA)
    assert rows(scoring.sum_scores(terms_df)) == {(1, 1, -math.inf): 1}


def test_all_scores_are_exact_for_mixed_representable_and_inexact_ratings(session):
    ratings = make_ratings_with_hot_items(30, 1, DECIMAL_RATINGS) | {
        (-1, item): 0.7 for item in range(60)
    }
    ratings |= {(50, 3): 4.5, (50, 4): 1.0}
    ratings_df = make_ratings_df(session, ratings)
    counts, large_groups = counts_and_large_groups(ratings_df)
    result_df = scoring.all_scores(
        ratings_df, counts, unrated_only=True, giants=large_groups
    )
    assert {row[:2]: row.score for row in result_df.collect()} == exact_scores(
        ratings, unrated_only=True
    )


def test_user_exceeding_tile_size_is_scored_in_chunks(cramped, monkeypatch):
    ratings = {(7, item): item % 9 / 2 for item in range(330)} | {
        (1, 5): 2.0,
        (1, 400): 1.0,
    }
    max_group_sizes = []
    original_cells = Factors.cells

    def spy(factors, *args, **kwargs):
        group_cols = factors.left.drop("inner", "product", "factor").columns
        max_group_sizes.append(
            factors.left.groupBy(group_cols).count().agg({"count": "max"}).first()[0]
        )
        return original_cells(factors, *args, **kwargs)

    monkeypatch.setattr(Factors, "cells", spy)
    result_df = scoring.recommend(make_ratings_df(cramped, ratings), 3)
    assert (
        rows(result_df) == top_k_per_group(exact_scores(ratings), 3)
        and max(max_group_sizes) < 120
    )
