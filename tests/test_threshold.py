"""Threshold top-k over prefixes of long co-occurrence rows matches brute force with linear work."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from shelfmate.operators import scoring, threshold
from shelfmate.operators.matrix import Factors
from tests.helpers import (
    top_k_per_group,
    count_cooccurrences,
    group_by_first,
    make_ratings_df,
    rows,
)
from tests.test_matrix import transpose, product, tables

STAR_RATINGS = [0.5, 1.0, 2.5, 3.0, 4.0, 4.5, 5.0]
SIGNED_RATINGS = [-2.0, -1.0, 0.0, 0.5, 1.0, 3.0]
DECIMAL_RATINGS = [0.1, 0.2, 0.3, 3.7, 4.9]


def make_ratings_with_hot_items(n_users, n_hot_items, values=STAR_RATINGS, seed=0):
    """Generate ratings where each user rates all hot items and up to 3 of ``n_users`` others."""
    rng = random.Random(seed)
    return {
        (user, item): rng.choice(values)
        for user in range(n_users)
        for item in (*range(-n_hot_items, 0), user, *rng.sample(range(n_users), 2))
    }


def exact_scores(ratings, unrated_only=False):
    """Compute reference scores by summing exact fractions and rounding to float once."""
    scores = defaultdict(Fraction)
    counts = count_cooccurrences(ratings)
    neighbors = group_by_first(counts)
    for (user, item), rating in ratings.items():
        for neighbor in neighbors[item]:
            scores[user, neighbor] += Fraction(rating) * counts[item, neighbor]
    return {
        pair: float(s)
        for pair, s in scores.items()
        if not (unrated_only and pair in ratings)
    }


def dense_recommendations(ratings, unrated_only):
    """Compute each user's top 10 by dense matrix multiplication.

    The result is exact for half-star ratings. User IDs must start at zero.
    """
    users, items = np.array(list(ratings)).T
    item_ids, items = np.unique(items, return_inverse=True)
    matrix = np.zeros((users.max() + 1, len(item_ids)))
    matrix[users, items] = list(ratings.values())
    rated = (matrix > 0).astype(float)
    scores = np.where(unrated_only & (matrix > 0), -1, matrix @ (rated.T @ rated))
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    return Counter(
        (user, rank, int(item_ids[item]), scores[user, item])
        for user, ranked_items in enumerate(top_indices)
        for rank, item in enumerate(ranked_items, 1)
    )


@pytest.mark.parametrize("n_hits, unrated_only", [(10, False), (2, False), (10, True)])
def test_work_scales_linearly_with_users_and_items(spark, terms, n_hits, unrated_only):
    term_counts = []
    for n_users in (2000, 4000):
        ratings = make_ratings_with_hot_items(n_users, n_hits)
        actual = scoring.recommend(
            make_ratings_df(spark, ratings), unrated_only=unrated_only
        )
        assert rows(actual) == dense_recommendations(ratings, unrated_only)
        term_counts.append(sum(terms) - sum(term_counts))
    assert term_counts[1] < 2.5 * term_counts[0] and term_counts[1] < 4000 * 4000 / 5


def test_ties_with_constant_tail_resolve_despite_float_rounding(spark, terms):
    ratings = {(user, item): 3.7 for user in range(3000) for item in (-1, -2, user)}
    actual = scoring.recommend(make_ratings_df(spark, ratings), 5).filter(
        "user_id = 77"
    )
    hot_score, own_score, tail_score = (float(Fraction(3.7) * n) for n in (6001, 3, 2))
    expected = [
        (-2, hot_score),
        (-1, hot_score),
        (77, own_score),
        (0, tail_score),
        (1, tail_score),
    ]
    assert rows(actual) == Counter(
        (77, rank, *entry) for rank, entry in enumerate(expected, 1)
    )
    assert sum(terms) < 100 * 3000


@pytest.mark.parametrize(
    "values",
    [SIGNED_RATINGS, DECIMAL_RATINGS, [*DECIMAL_RATINGS, *SIGNED_RATINGS, 1e30]],
    ids=len,
)
@pytest.mark.parametrize("unrated_only", [False, True])
def test_recommendations_match_brute_force_with_hot_items_and_heavy_users(
    eager, passes, values, unrated_only
):
    rng = random.Random(1)
    ratings = {
        p: r
        for p, r in make_ratings_with_hot_items(150, 3, values).items()
        if rng.random() < 0.8
    }
    ratings |= {
        (-n, item): rng.choice(values) for n in (1, 2) for item in range(50 * n, 200)
    }
    actual = scoring.recommend(
        make_ratings_df(eager, ratings), 2, unrated_only=unrated_only
    )
    assert rows(actual) == top_k_per_group(exact_scores(ratings, unrated_only), 2)
    assert passes and passes[0] < 140


def test_threshold_passes_do_not_require_broadcast(cramped, passes):
    ratings = make_ratings_with_hot_items(60, 2, [*STAR_RATINGS, 3.7])
    actual = scoring.recommend(make_ratings_df(cramped, ratings), 2)
    assert rows(actual) == top_k_per_group(exact_scores(ratings), 2) and passes


def test_top_users_per_item_matches_brute_force_with_hot_item(eager, passes):
    ratings = make_ratings_with_hot_items(150, 1, SIGNED_RATINGS) | {
        (3, 4): 3.7,
        (9, -1): 0.1,
    }
    actual = scoring.top_users_per_item(make_ratings_df(eager, ratings), 1)
    assert rows(actual) == top_k_per_group(
        transpose(exact_scores(ratings, unrated_only=True)), 1
    )
    assert passes and passes[0] < 150 / 2


@pytest.mark.parametrize("unseen_only", [False, True])
def test_threshold_pass_resolves_only_rows_with_complete_top_k(spark, unseen_only):
    """Use few distinct values to force ties across full and partial rows and all signs."""
    rng = random.Random(2)
    right = {
        (inner, column): rng.choice([[1.0], [1.0, 2.0], SIGNED_RATINGS][inner % 3])
        for inner, length in enumerate([40, 40, 40, 30, 30, 30, 4, 4, 4, 1])
        for column in rng.sample([-(2**63), *range(38), 2**63 - 1], length)
    }
    left = {
        (row, inner): rng.choice(SIGNED_RATINGS)
        for row in range(3000)
        for inner in rng.sample(range(11), rng.randint(1, 3))
    }
    factors = Factors.of(tables(spark, left, right), unseen_only=unseen_only)
    resolved_df, remaining = threshold.threshold_pass(
        factors, threshold.measure_rows(factors), k=2, depth=3
    )

    unresolved_rows = {row.row for row in remaining.rows.collect()}
    all_cells = product(left, right, unseen_only)
    actual = {(row, column): value for row, column, value, _ in resolved_df.collect()}
    assert actual.items() <= all_cells.items() and 0 < len(unresolved_rows) < 2000
    resolved_cells = {
        cell: value
        for cell, value in all_cells.items()
        if cell[0] not in unresolved_rows
    }
    assert top_k_per_group(actual, 2) == top_k_per_group(resolved_cells, 2)


def test_negative_weights_do_not_cause_false_tie_with_tail(spark):
    constant_row = {(0, column): 1.0 for column in range(40)}
    negative_row = {(1, n): -1.0 for n in range(3)}
    factors = Factors.of(
        tables(spark, {(5, 0): 1.0, (5, 1): 1.0}, constant_row | negative_row)
    )
    resolved_df, remaining = threshold.threshold_pass(
        factors, threshold.measure_rows(factors), k=2, depth=3
    )
    assert resolved_df.isEmpty() and remaining.n_plain == 1
