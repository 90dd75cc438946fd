"""Tests that the bias solver iterates on item biases only, across multiple user blocks."""

import numpy as np
import pytest

from shelfmate.models.bias import fit_biases
from tests.helpers import make_ratings_df


def test_solver_iterations_do_not_materialize_per_user_state(eager, written):
    ratings = {
        (u, (u + n * n) % 7): float(u * n % 5) for u in range(100) for n in range(3)
    }
    model = fit_biases(make_ratings_df(eager, ratings))
    assert 107 not in written and written.count(7) > 3

    design = np.array(
        [np.eye(107)[user] + np.eye(107)[100 + item] for user, item in ratings]
    )
    values = np.array(list(ratings.values()))
    expected = np.linalg.solve(
        design.T @ design + 5 * np.eye(107), design.T @ (values - values.mean())
    )
    actual = [
        bias
        for bias_df in (model.users, model.items)
        for _, bias in sorted(bias_df.collect())
    ]
    assert actual == pytest.approx(expected, abs=1e-6)
