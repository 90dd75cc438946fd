"""Test that audiences pruned to the top raters of hot items match brute force with linear work."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfmate.operators import scoring, threshold
from shelfmate.operators.leaders import leader_pass
from shelfmate.operators.matrix import Factors
from tests.helpers import top_k_per_group, make_ratings_df, rows
from tests.test_matrix import transpose, product, tables
from tests.test_threshold import (
    SIGNED_RATINGS,
    STAR_RATINGS,
    exact_scores,
    make_ratings_with_hot_items,
)


def dense_top_users_per_item(ratings):
    """Rank users by dense matrix product, exact for half-star ratings. User IDs are zero-based."""
    users, items = np.array(list(ratings)).T
    item_ids, items = np.unique(items, return_inverse=True)
    matrix = np.zeros((len(item_ids), users.max() + 1))
    matrix[items, users] = list(ratings.values())
    rated = (matrix > 0).astype(float)
    scores = np.where(matrix > 0, -1, rated @ rated.T @ matrix)
    top_users = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    return Counter(
        (int(item_ids[item]), rank, int(user), scores[item, user])
        for item, ranked_users in enumerate(top_users)
        for rank, user in enumerate(ranked_users, 1)
        if not rated[item, user]
    )


def run_single_pass(session, left, right, k, depth, unseen_only=False):
    """Run one leader pass and return the computed cells and the unresolved row IDs."""
    factors = Factors.of(tables(session, left, right), unseen_only=unseen_only)
    cells_df, remaining = leader_pass(
        factors, threshold.measure_rows(factors, exact=True), k, depth
    )
    cells = {(row, column): value for row, column, value, _ in cells_df.collect()}
    return cells, {row.row for row in remaining.rows.collect()}


def test_work_scales_linearly_with_ten_hot_items(spark, terms):
    term_counts = []
    for n_users in (2000, 4000):
        ratings = make_ratings_with_hot_items(n_users, 10)
        result_df = scoring.top_users_per_item(make_ratings_df(spark, ratings))
        assert rows(result_df) == dense_top_users_per_item(ratings)
        term_counts.append(sum(terms) - sum(term_counts))
    assert (
        term_counts[1] < 2.5 * term_counts[0] and term_counts[1] < 10 * 4000 * 4000 / 20
    )


def test_leader_pass_matches_hand_computed_values(spark):
    """Column 50 is not the top entry of either long row, but has the highest total weight, 8."""
    right = {(inner, column): 1.0 for inner in (0, 1) for column in range(60)}
    right |= {(0, 50): 4.0, (1, 50): 4.0, (0, 7): 5.0, (1, 8): 5.0, (2, 30): 9.0}
    uniform = {(0, 0): 2.0, (0, 1): 2.0}
    skewed = {(1, 0): 9.0, (1, 1): 1.0}
    with_short_row = {(2, 0): 1.0, (2, 1): 1.0, (2, 2): 1.0}
    cells, unresolved = run_single_pass(
        spark, uniform | skewed | with_short_row, right, k=1, depth=1
    )
    assert cells == {(0, 50): 16.0, (2, 30): 11.0} and unresolved == {1}


@pytest.mark.parametrize("limits, unseen_only", [("spark", False), ("cramped", True)])
def test_leader_pass_resolves_only_rows_with_complete_top_k(
    request, limits, unseen_only
):
    """Use few distinct values to force ties, covering full and partial rows and all signs."""
    rng = random.Random(3)
    right = {
        (inner, column): rng.choice(
            [[1.0], [1.0, 2.0], [-1.0, 0.0], SIGNED_RATINGS][min(inner, 3)]
        )
        for inner, length in enumerate([30, 40, 30, 12, 8, 4, 4, 1])
        for column in rng.sample([-(2**63), *range(38), 2**63 - 1], length)
    }
    left = {
        (row, inner): rng.choice([1.0, 1.0, 2.0])
        for row in range(400)
        for inner in rng.sample(range(9), rng.randint(1, 6))
    }
    actual, unresolved = run_single_pass(
        request.getfixturevalue(limits), left, right, 2, 3, unseen_only
    )
    cells = product(left, right, unseen_only)
    resolved_cells = {
        cell: value for cell, value in cells.items() if cell[0] not in unresolved
    }
    assert top_k_per_group(actual, 2) == top_k_per_group(resolved_cells, 2)
    assert (
        unresolved and len({row for row, inner in left if inner < 3} - unresolved) > 20
    )


def test_top_users_match_brute_force_with_partial_hot_items_heavy_users_and_irregular_ratings(
    eager, passes, monkeypatch
):
    rng, resolved_counts = random.Random(1), []

    def spy(factors, workload, *args):
        cells_df, remaining = leader_pass(factors, workload, *args)
        resolved_counts.append(workload.n_plain - remaining.n_plain)
        return cells_df, remaining

    monkeypatch.setattr(scoring, "leader_pass", spy)
    ratings = {
        p: r
        for p, r in make_ratings_with_hot_items(
            200, 8, STAR_RATINGS + SIGNED_RATINGS
        ).items()
        if rng.random() < 0.97
    }
    ratings |= {(-1, item): rng.choice(SIGNED_RATINGS) for item in range(150, 220)} | {
        (3, 4): 3.7
    }
    result_df = scoring.top_users_per_item(make_ratings_df(eager, ratings), 4)
    assert rows(result_df) == top_k_per_group(
        transpose(exact_scores(ratings, unrated_only=True)), 4
    )
    assert resolved_counts[0] > passes[0] / 2
