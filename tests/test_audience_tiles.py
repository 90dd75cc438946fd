"""The best cells of each column are found in blocks of rows, so no hit's raters are copied."""

import random

import pyarrow as pa
import pytest

from shelfmate.functions import kernels
from shelfmate.operators import matrix, scoring, threshold
from tests.helpers import top_k_per_group, make_ratings_df, rows
from tests.test_matrix import transpose
from tests.test_panels import make_overlapping_panels_tile, to_sorted_strings
from tests.test_threshold import SIGNED_RATINGS, exact_scores


def test_audiences_of_a_mainstream_need_no_copies_of_its_ratings(eager, monkeypatch):
    draw = random.Random(0)
    shipped = []
    tiles = matrix._tiles

    def spy(*arguments):
        records = tiles(*arguments)
        shipped.append(records.selectExpr("sum(size(rows) + size(columns))").first()[0])
        return records

    monkeypatch.setattr(matrix, "_tiles", spy)
    monkeypatch.setattr(threshold, "threshold_pass", None)
    ratings = {
        (u, i): draw.choice(SIGNED_RATINGS)
        for u in range(2000)
        for i in draw.sample(range(20), 4)
    }
    got = scoring.top_users_per_item(make_ratings_df(eager, ratings))
    assert rows(got) == top_k_per_group(
        transpose(exact_scores(ratings, unrated_only=True))
    )
    assert 0 < sum(shipped) < 4 * len(ratings)


@pytest.mark.parametrize(
    "k, decimals, most", [(1, None, 1000), (3, 0, 50), (300, None, 20_000)]
)
def test_a_tile_keeps_the_best_cells_of_each_column(monkeypatch, k, decimals, most):
    def best_of_columns(batches):
        cells = pa.concat_batches(batches).rename_columns(["column", "row", "value"])
        by_column = cells.sort_by([("row", "ascending"), ("column", "ascending")])
        return to_sorted_strings([kernels.top_k_per_row(by_column, k, decimals)])

    for name, value in dict(
        PANEL_LENGTH=20, TERMS_PER_BATCH=500, MOST_LEADERS=most
    ).items():
        monkeypatch.setattr(kernels, name, value)
    leaders = kernels.ColumnTopK(k, decimals)
    whole = kernels.multiply_tile(make_overlapping_panels_tile())
    got = list(
        leaders.pick(
            kernels.multiply_tile(make_overlapping_panels_tile(), sieve=leaders.sieve)
        )
    )
    assert best_of_columns(got) == best_of_columns(list(whole))
    assert max(map(len, got)) <= 41 * k
