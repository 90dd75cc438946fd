"""Test trained models against dense linear algebra references and held-out ratings."""

import math

import numpy as np
import pytest

from shelfmate.models.bias import BiasModel, fit_biases
from shelfmate.models.factors import (
    FactorModel,
    Hyperparameters,
    fit_factors,
    tune_factors,
)
from shelfmate.models.segments import user_taste_segments
from shelfmate.operators.ratings import leave_last_out_split
from shelfmate.operators.scoring import recommend
from shelfmate.sources.tables import read_table
from tests.helpers import (
    get_latest_ratings,
    generate_events,
    make_ratings_df,
    rows,
    table,
)

RATINGS = get_latest_ratings(generate_events())


def build_incidence_matrix(ratings):
    """Return the sorted users, the sorted items, and the binary user-item matrix."""
    users, items = (sorted({pair[axis] for pair in ratings}) for axis in (0, 1))
    return (
        users,
        items,
        np.array([[(u, i) in ratings for i in items] for u in users], float),
    )


@pytest.fixture(scope="module")
def sample(spark, data_root):
    """Return the sample data directory and its training and held-out ratings."""
    data_dir = f"{data_root}/sf0.01"
    return data_dir, *leave_last_out_split(read_table(spark, data_dir, "rating_log"))


def test_bias_model_matches_ridge_solution_after_save_and_load(spark, tmp_path):
    users, items, _ = build_incidence_matrix(RATINGS)
    design = np.array(
        [[*np.equal(users, u), *np.equal(items, i)] for u, i in RATINGS], float
    )
    values = np.array(list(RATINGS.values()))
    normal_matrix = design.T @ design + 5 * np.eye(design.shape[1])
    biases = np.linalg.solve(normal_matrix, design.T @ (values - values.mean()))
    expected = dict(zip(RATINGS, values.mean() + design @ biases))
    expected[users[0], 777] = values.mean() + biases[0]

    fit_biases(make_ratings_df(spark, RATINGS)).save(str(tmp_path / "model"))
    predictions_df = BiasModel.load(spark, str(tmp_path / "model")).predict(
        make_ratings_df(spark, expected)
    )
    assert {
        row[:2]: row.prediction for row in predictions_df.collect()
    } == pytest.approx(expected, abs=1e-6)


def make_latent_factor_split():
    """Generate ratings from two latent factors and split them into training and test sets."""
    rng = np.random.default_rng(0)
    values = 3 + rng.normal(size=(80, 2)) @ rng.normal(size=(2, 40))
    ratings = {
        (user << 33, item): float(value)
        for (user, item), value in np.ndenumerate(values)
    }
    train = {pair: value for pair, value in ratings.items() if rng.random() < 0.7}
    return train, {pair: value for pair, value in ratings.items() if pair not in train}


def test_factor_model_recovers_latent_factors_and_handles_cold_start(spark, tmp_path):
    train, test = make_latent_factor_split()
    fit_factors(make_ratings_df(spark, train), Hyperparameters(2, 0.1)).save(
        str(tmp_path / "model")
    )
    model = FactorModel.load(spark, str(tmp_path / "model"))
    predictions = model.predict(make_ratings_df(spark, test)).collect()
    assert (
        len(predictions) == len(test)
        and np.std([row.prediction - row.rating for row in predictions]) < 0.1
    )
    cold_start_df = model.predict(
        make_ratings_df(spark, {(0, 777): 0.0, (777, 0): 0.0, (777, 777): 0.0})
    )
    assert [math.isfinite(row.prediction) for row in cold_start_df.collect()] == [
        True
    ] * 3


def test_tuning_selects_hyperparameters_that_fit_latent_factors(spark):
    train, _ = make_latent_factor_split()
    grid = [Hyperparameters(1, 0.5), Hyperparameters(2, 0.5), Hyperparameters(2, 500.0)]
    best_model, trials_df = tune_factors(make_ratings_df(spark, train), grid)
    assert {row[:2]: row.chosen for row in trials_df.collect()} == {
        params: params == grid[1] for params in grid
    }
    assert {row.n_ratings for row in trials_df.collect()} == {len(train)}
    assert {len(row.vector) for row in best_model.items.collect()} == {3}


def assert_valid_embeddings(actual, ratings, dimension):
    _, items, incidence = build_incidence_matrix(ratings)
    counts = incidence.T @ incidence
    embeddings = np.array([row.embedding for row in actual])
    assert [row[:2] for row in actual] == list(zip(items, counts.diagonal()))
    assert embeddings.shape == (len(items), dimension)
    min_squared_error = (np.linalg.eigvalsh(counts)[:-dimension] ** 2).sum()
    assert (
        (counts - embeddings @ embeddings.T) ** 2
    ).sum() <= 1.05 * min_squared_error + 1e-9


def assert_valid_segments(actual, ratings, n_segments):
    users, _, incidence = build_incidence_matrix(ratings)
    points = incidence / np.linalg.norm(incidence, axis=1, keepdims=True)
    assert [row[:2] for row in actual] == list(zip(users, incidence.sum(axis=1)))
    segment_ids, labels = np.unique(
        [row.segment for row in actual], return_inverse=True
    )
    assert (
        len(segment_ids) == n_segments and 0 <= segment_ids[0] and segment_ids[-1] < 12
    )
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(n_segments)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(users)), labels]
    assert [row.distance for row in actual] == pytest.approx(
        assigned_distances, abs=5e-7
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-6) >= 0.95
    assert (
        np.square(assigned_distances).sum()
        <= 0.98 * np.square(points - points.mean(axis=0)).sum()
    )


def test_segments_are_non_empty_and_converged(spark):
    assert_valid_segments(
        sorted(user_taste_segments(make_ratings_df(spark, RATINGS)).collect()),
        RATINGS,
        12,
    )


def test_segment_count_is_capped_by_distinct_vectors(spark):
    item_sets = [[1], [1, 2], [1, 2, 3], [2, 3], [3]]
    ratings = {(user, item): 1.0 for user in range(40) for item in item_sets[user % 5]}
    assert_valid_segments(
        sorted(user_taste_segments(make_ratings_df(spark, ratings)).collect()),
        ratings,
        5,
    )
