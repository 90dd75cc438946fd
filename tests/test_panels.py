"""Long rows that share columns are summed as dense vectors and need no threshold passes."""

import math
import random
from collections import Counter

import pytest

from shelfmate.functions import kernels
from shelfmate.operators import threshold
from shelfmate.operators.matrix import Factors
from tests.test_matrix import VALUES, cells, product, make_tile


def test_panels_with_missing_entries_match_sparse_product(monkeypatch):
    monkeypatch.setattr(kernels, "PANEL_LENGTH", 20)
    rng = random.Random(0)
    right = {
        (inner, inner % 2 + column): rng.choice(VALUES[:2] + VALUES[3:])
        for inner in range(12)
        for column in (0, *rng.sample(range(1, 40), 30 if inner < 8 else 3))
    }
    left = {
        (row, i): rng.choice(VALUES)
        for row in range(50)
        for i in rng.sample(range(12), 3)
    }
    left[50, 0] = math.inf
    expected = Counter((*cell, value) for cell, value in product(left, right).items())
    assert cells(kernels.multiply_tile(make_tile(left, right))) == expected


def test_dense_factors_are_multiplied_without_threshold_pass(spark, monkeypatch):
    monkeypatch.setattr(threshold, "threshold_pass", None)
    left = spark.range(20_000).selectExpr("id DIV 20 AS a", "id % 20 AS b", "1D AS v")
    right = spark.range(20 * 500).selectExpr(
        "id % 20 AS a", "id DIV 20 AS b", "id DIV 20 AS v"
    )
    candidates = threshold.find_row_candidates(Factors.of((left, right)), k=10).cells
    assert sorted(candidates.collect()) == [
        (r, c, 20 * c) for r in range(1000) for c in range(490, 500)
    ]


def make_overlapping_panels_tile():
    """Return a tile with two panels, short rows that overlap them, ties and infinite sums."""
    rng = random.Random(1)
    right = {
        (inner, inner % 2 + column): rng.choice(VALUES)
        for inner in range(12)
        for column in (0, *rng.sample(range(1, 40), 34 if inner < 8 else 3))
    }
    values = [*VALUES, *VALUES, 3.7, math.inf]
    left = {
        (r, i): rng.choice(values)
        for r in range(600)
        for i in rng.sample(range(12), r % 4)
    }
    return make_tile(left, right)


def to_sorted_strings(batches):
    return sorted(str(cell) for batch in batches for cell in batch.to_pylist())


@pytest.mark.parametrize(
    "k, decimals, batch_size", [(1, None, 10_000), (3, 0, 500), (3, None, 40)]
)
def test_row_prefilter_prunes_cells_without_changing_top_k(
    monkeypatch, k, decimals, batch_size
):
    monkeypatch.setattr(kernels, "PANEL_LENGTH", 20)
    unfiltered = list(kernels.multiply_tile(make_overlapping_panels_tile()))
    monkeypatch.setattr(kernels, "TERMS_PER_BATCH", batch_size)
    filtered = list(
        kernels.multiply_tile(
            make_overlapping_panels_tile(),
            sieve=kernels.make_row_prefilter(k, decimals),
        )
    )
    actual, expected = (
        [kernels.top_k_per_row(b, k, decimals) for b in batches]
        for batches in (filtered, unfiltered)
    )
    assert to_sorted_strings(actual) == to_sorted_strings(expected)
    assert sum(map(len, filtered)) < 0.8 * sum(map(len, unfiltered))
