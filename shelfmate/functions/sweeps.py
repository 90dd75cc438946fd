"""Alternating least squares (ALS) kernels for one block of ratings, partitioned by user.

Spark merges the partial sums of items that span multiple blocks.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from shelfmate.functions.dense import to_lists, to_matrix

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Trial(NamedTuple):
    """One model, trained with ``fold`` held out. Item ``values`` concatenate all trials' factors."""

    width: int
    penalty: float
    mean: float
    fold: int


class _UserFit(NamedTuple):
    """One model's user factors for a block, and its train/test user indices, item indices and ratings."""

    users: np.ndarray
    training: list[np.ndarray]
    tested: list[np.ndarray]


def sweep(slices: pa.Table, items: pa.Table, trials: Sequence[Trial]) -> pa.Table:
    """Run one ALS iteration: solve for the users, then for the block-local (``whole``) items.

    For all other items, return this block's partial normal equations.
    """
    sums = []
    for fit in _fit_users(slices, items, trials):
        user_idx, item_idx, ratings = fit.training
        sums.append(
            _build_normal_equations(item_idx, len(items), fit.users[user_idx], ratings)
        )
    sums = np.hstack(sums)
    is_local = items["whole"].to_numpy()
    parts = (is_local, _solve_normal_equations(sums[is_local], trials)), (
        ~is_local,
        sums[~is_local],
    )
    keys = items.select(["item_id", "whole"])
    return pa.concat_tables(
        keys.filter(mask).append_column("values", to_lists(v)) for mask, v in parts
    )


def merge_and_solve_items(partial_sums: pa.Table, trials: Sequence[Trial]) -> pa.Table:
    """Sum each item's partial normal equations across blocks and solve for its factors."""
    ids = partial_sums["item_id"].combine_chunks().dictionary_encode()
    values = to_matrix(partial_sums["values"], len(partial_sums["values"][0]))
    sums = np.zeros((len(ids.dictionary), values.shape[1]))
    np.add.at(sums, ids.indices.to_numpy(), values)
    return pa.table(
        {
            "item_id": ids.dictionary,
            "values": to_lists(_solve_normal_equations(sums, trials)),
        }
    )


def user_vectors(
    slices: pa.Table, items: pa.Table, trials: Sequence[Trial]
) -> pa.Table:
    """Return each user's fitted factor ``vector`` for a single trial."""
    (fit,) = _fit_users(slices, items, trials)
    ids = slices["user_id"].combine_chunks().flatten().dictionary_encode().dictionary
    return pa.table({"user_id": ids, "vector": to_lists(fit.users)})


def fold_errors(slices: pa.Table, items: pa.Table, trials: Sequence[Trial]) -> pa.Table:
    """Sum each model's squared errors on its held-out fold, using the ``final`` item factors."""
    totals = []
    for fit, item_factors in zip(
        _fit_users(slices, items, trials), _split_by_trial(items["final"], trials)
    ):
        user_idx, item_idx, ratings = fit.tested
        u, v = fit.users[user_idx], item_factors[item_idx]
        errors = u[:, 0] + v[:, 0] + (u[:, 1:] * v[:, 1:]).sum(axis=1) - ratings
        totals.append(
            {"model": len(totals), "n": len(errors), "squares": errors @ errors}
        )
    return pa.Table.from_pylist(totals)


def _fit_users(
    slices: pa.Table, items: pa.Table, trials: Sequence[Trial]
) -> Iterator[_UserFit]:
    user_ids, ratings, folds = (
        slices[name].combine_chunks() for name in ("user_id", "rating", "fold")
    )
    indices = (
        user_ids.flatten().dictionary_encode().indices,
        user_ids.value_parent_indices(),
    )
    user_idx, item_idx = (column.to_numpy().astype(np.intp) for column in indices)
    ratings = ratings.flatten().to_numpy()
    folds = folds.flatten().to_numpy()
    for trial, item_factors in zip(trials, _split_by_trial(items["values"], trials)):
        columns, is_test = (
            user_idx,
            item_idx,
            ratings - trial.mean,
        ), folds == trial.fold
        training = [column[~is_test] for column in columns]
        sums = _build_normal_equations(
            training[0], user_idx.max() + 1, item_factors[training[1]], training[2]
        )
        yield _UserFit(
            _solve_normal_equations(sums, [trial]),
            training,
            [column[is_test] for column in columns],
        )


def _split_by_trial(
    values: pa.ChunkedArray, trials: Sequence[Trial]
) -> list[np.ndarray]:
    ends = np.cumsum([trial.width for trial in trials])
    return np.hsplit(to_matrix(values, ends[-1]), ends[:-1])


def _build_normal_equations(
    keys: np.ndarray, n_keys: int, fixed_factors: np.ndarray, ratings: np.ndarray
) -> np.ndarray:
    """Return each key's normal equations: the Gram matrix's upper triangle, then the right-hand side."""
    features = [np.ones(len(keys)), *fixed_factors.T[1:].copy()]
    residuals = ratings - fixed_factors[:, 0]
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i:]]
    pairs += [(feature, residuals) for feature in features]
    return np.stack(
        [np.bincount(keys, a * b, n_keys) for a, b in pairs], axis=1, dtype=float
    )


def _solve_normal_equations(sums: np.ndarray, trials: Sequence[Trial]) -> np.ndarray:
    solutions = []
    for width, penalty, _, _ in trials:
        upper = np.triu_indices(width)
        gram_upper, rhs, sums = np.hsplit(sums, [len(upper[0]), len(upper[0]) + width])
        gram = np.empty((len(sums), width, width))
        gram[:, *upper] = gram[:, *upper[::-1]] = gram_upper
        solutions.append(
            np.linalg.solve(gram + penalty * np.eye(width), rhs[:, :, None])
        )
    return np.hstack(solutions)[:, :, 0]
