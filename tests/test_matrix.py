"""Test tiled sparse matrix multiplication against a naive reference implementation."""

import math
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmate.functions import kernels
from shelfmate.operators.matrix import multiply, multiply_top_k
from tests.helpers import top_k_per_group, group_by_first, rows, table

VALUES = [-2.0, -1.0, 0.0, 0.5, 1.0, 1.0, 1.0, 3.0]
POSITIVE_VALUES = [1.0, 1.0, 2.0, 7.0]
LABELLED_CELLS_SCHEMA = "a bigint, b bigint, v double, label int"


def product(left, right, unseen_only=False):
    cells = defaultdict(float)
    for (row, inner), a in left.items():
        for (other_inner, column), b in right.items():
            if inner == other_inner:
                cells[row, column] += a * b
    return {
        cell: value
        for cell, value in cells.items()
        if not (unseen_only and cell in left)
    }


def transpose(cells):
    return {(column, row): value for (row, column), value in cells.items()}


def tables(session, *matrices):
    records = ([(*cell, value) for cell, value in cells.items()] for cells in matrices)
    return tuple(
        table(session, entries, "a bigint, b bigint, v double") for entries in records
    )


@pytest.fixture(scope="module")
def matrices():
    """Return a left matrix with a dense column and a right one with a dense row and a diagonal."""
    rng = random.Random(0)
    left = {(rng.randrange(-9, 60) << 33, rng.randrange(30)) for _ in range(200)}
    left |= {(row, 0) for row, _ in left}
    right = {(rng.randrange(28), rng.randrange(-5, 300)) for _ in range(400)}
    right |= {(0, column) for column in range(300)} | {
        (inner, inner) for inner in range(30)
    }
    return (
        {cell: rng.choice(VALUES) for cell in sorted(left)},
        {
            cell: rng.choice(VALUES if cell[0] else POSITIVE_VALUES)
            for cell in sorted(right)
        },
    )


def test_multiply_returns_every_cell_with_at_least_one_term(session, matrices):
    result_df = multiply(tables(session, *matrices))
    assert rows(result_df) == Counter(
        (*cell, value) for cell, value in product(*matrices).items()
    )


@pytest.mark.parametrize("unseen_only", [False, True])
def test_top_k_per_row(session, matrices, unseen_only):
    result_df = multiply_top_k(tables(session, *matrices), k=4, unseen_only=unseen_only)
    expected = top_k_per_group(product(*matrices, unseen_only), 4)
    assert rows(result_df.select("row", "rank", "column", "value")) == expected


def test_top_k_per_column(session, matrices):
    result_df = multiply_top_k(
        tables(session, *matrices), k=3, per="column", unseen_only=True
    )
    expected = top_k_per_group(transpose(product(*matrices, unseen_only=True)), 3)
    assert rows(result_df.select("column", "rank", "row", "value")) == expected


def test_nan_sum_is_retained_and_ranked_last(spark):
    left = {(1, 1): 1e308, (1, 2): -1e308}
    right = {(1, 5): 2.5, (2, 5): 2.5, (2, 6): 0.5}
    first, last = (
        multiply_top_k(tables(spark, left, right), k=2).orderBy("rank").collect()
    )
    assert (first.column, last.column) == (6, 5) and math.isnan(last.value)


def test_top_k_ranks_by_rounded_values_but_returns_unrounded_values(session):
    factors = tables(
        session, {(1, 1): 1.0}, {(1, 5): 0.3, (1, 6): 0.1 + 0.2, (1, 7): 0.2}
    )
    assert rows(multiply_top_k(factors, k=1, decimals=9)) == {(1, 5, 0.3, 1): 1}


def test_products_are_summed_without_inner_id_collisions(spark):
    first = tables(spark, {(1, 0): 2.0}, {(0, 5): 3.0})
    second = tables(spark, {(1, 0): 10.0}, {(0, 5): 1.0, (0, 6): 4.0})
    assert set(rows(multiply(first, second))) == {(1, 5, 16.0), (1, 6, 40.0)}


def test_product_is_empty_without_matching_non_null_entries(session):
    left = {(1, 1): 1.0, (1, 2): None}
    assert multiply(tables(session, left, {(2, 1): 1.0})).count() == 0
    assert multiply_top_k(tables(session, left, {}), k=3).count() == 0


def entries(row_ids, column_ids, values):
    return st.dictionaries(
        st.tuples(row_ids, column_ids), st.sampled_from(values), max_size=60
    )


def make_tile(left, right):
    rows_by_inner = group_by_first(transpose(left))
    columns_by_inner = group_by_first(right)
    records = [
        {
            "rows": list(rows_by_inner[inner]),
            "factors": [left[row, inner] for row in rows_by_inner[inner]],
            "columns": list(columns_by_inner[inner]),
            "weights": [right[inner, column] for column in columns_by_inner[inner]],
        }
        for inner in rows_by_inner.keys() & columns_by_inner.keys()
    ]
    return pa.Table.from_pylist(records)


def cells(batches):
    return Counter(
        tuple(cell.values()) for batch in batches for cell in batch.to_pylist()
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    left=entries(st.integers(0, 12), st.integers(0, 8), VALUES),
    right=entries(st.integers(1, 8), st.integers(0, 50), VALUES),
    long_row=st.lists(st.sampled_from(POSITIVE_VALUES), min_size=60, max_size=90)
    | st.lists(st.sampled_from(VALUES), min_size=1),
    k=st.integers(1, 4),
    batch_size=st.sampled_from([1, 40, 10_000]),
)
def test_tile_kernels_match_reference_product_and_top_k(
    left, right, long_row, k, batch_size
):
    left = {(row, 0): VALUES[row % 8] for row in range(10)} | left
    right = {(0, column): value for column, value in enumerate(long_row)} | right
    expected = product(left, right)
    with patch.object(kernels, "TERMS_PER_BATCH", batch_size):
        batches = list(kernels.multiply_tile(make_tile(left, right)))
    assert cells(batches) == Counter((*cell, value) for cell, value in expected.items())
    expected_top_k = Counter(
        (row, column, value) for row, _, column, value in top_k_per_group(expected, k)
    )
    assert cells(kernels.top_k_per_row(batch, k) for batch in batches) == expected_top_k


def test_entries_with_different_labels_are_multiplied_separately(session):
    left = table(
        session,
        [(1, 0, 2.0, 7), (1, 1, 3.0, 7), (1, 1, 5.0, -1)],
        LABELLED_CELLS_SCHEMA,
    )
    (right,) = tables(session, {(0, 9): 10.0, (1, 9): 100.0})
    assert set(rows(multiply((left, right)))) == {(1, 9, 320.0, 7), (1, 9, 500.0, -1)}
