"""Queries that list the best items take little Python memory, however many candidates there are."""

import tracemalloc

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfmate.functions import kernels
from shelfmate.sources.tables import SCHEMAS
from tests.helpers import NEW_YEAR, make_arrow_table
from tests.test_queries_match_sql import SQL_BY_QUERY, in_order

QUERIES = [
    "stream_attribute_ratings",
    "explain_recommendations",
    "recommend_resume",
    "recommendation_exposure",
    "ranked_lists",
    "recommend_with_fallback",
    "format_recommendations",
    "recommend_from_profiles",
]


@pytest.fixture(scope="module")
def mainstream(tmp_path_factory):
    """Made-up tables in which one account links 500 items, and 4,000 users rate one of them."""
    pairs = [(0, item) for item in range(500)] + [
        (user, user % 500) for user in range(1, 4001)
    ]
    events = [(seq, *pair, 1 + seq % 9 / 2, NEW_YEAR) for seq, pair in enumerate(pairs)]
    tables = {
        "rating_log": events,
        "rating_lines": [(e[0], "a.txt", f"{e[1]},{e[2]},{e[3]}") for e in events],
        "rating_updates": [
            (9000 + user, user, user % 20, 3.0, NEW_YEAR) for user in range(50)
        ],
        "score_requests": [(user, user, NEW_YEAR) for user in range(4010)],
    }
    folder = tmp_path_factory.mktemp("mainstream")
    with duckdb.connect() as database:
        for name, records in tables.items():
            pq.write_table(
                make_arrow_table(records, SCHEMAS[name]), f"{folder}/{name}.parquet"
            )
            database.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        yield str(folder), database


@pytest.mark.parametrize("name", QUERIES)
def test_candidates_that_cannot_be_listed_take_no_room(
    spark, mainstream, tmp_path, monkeypatch, name
):
    (folder, database), multiply_tile = mainstream, kernels.multiply_tile

    def measured(*arguments):
        # Arrow loads further modules on first use, which must not count as the tile's.
        pa.array([0]).take([0]).to_numpy()
        tracemalloc.start()
        try:
            yield from multiply_tile(*arguments)
            (tmp_path / str(tracemalloc.get_traced_memory()[1])).touch()
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(kernels, "multiply_tile", measured)
    (query,) = (query for query in SQL_BY_QUERY if query.__name__ == name)
    got = database.from_arrow(query(spark, folder).toArrow())
    assert max(int(peak.name) for peak in tmp_path.iterdir()) < 10_000_000
    assert in_order(got) == in_order(database.sql(SQL_BY_QUERY[query]))
