"""Tests that exact deduplication gives the same result whichever digests are heavy hitters."""

from collections import Counter

import duckdb
import pytest

from shelfmate.llm import queries
from shelfmate.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_heavy_hitters,
)
from tests.helpers import make_arrow_table, rows, table
from tests.llm.helpers import (
    CONFLICTING_COLUMNS,
    make_edge_case_records,
    get_executed_plan,
    sample,
    make_df_with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def run_duckdb_query(records, query=queries.EXACT_DUPLICATES_SQL):
    with duckdb.connect() as connection:
        connection.register("documents", make_arrow_table(records, DOCUMENTS_SCHEMA))
        return Counter(connection.sql(query).fetchall())


def make_skewed_records():
    duplicates = [
        (n, "very" + " \t\n"[: 1 + n % 3] + "common") for n in range(1000, 1200)
    ]
    unique_records = [(n, f"text {n}") for n in range(2000, 2200)]
    return (
        make_edge_case_records()
        + duplicates
        + [duplicates[0]] * 30
        + [(None, "no id")] * 90
        + unique_records
    )


def test_whitespace_is_collapsed_but_not_trimmed(spark):
    texts = ["a b", "a\tb", "a \r\n\v\f b", " a b", "a\u00a0b", "A b", "ab", "\na b"]
    result = exact_duplicates(table(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA))
    assert [row.keep_id for row in sorted(result.collect())] == [0, 0, 0, 3, 4, 5, 6, 3]


@pytest.mark.parametrize("counters", [1, 32, None])
def test_deduplicates_edge_case_rows_and_skewed_groups(session, counters):
    records = make_skewed_records()
    docs = make_df_with_conflicting_columns(session, records)
    expected = run_duckdb_query(records)
    assert rows(exact_duplicates(docs, counters)) == expected

    deduped_df = drop_exact_duplicates(docs, counters)
    deduped_rows = deduped_df.collect()
    assert deduped_df.columns == docs.columns
    assert all(
        row[:2] in records and list(row[2:]) == CONFLICTING_COLUMNS
        for row in deduped_rows
    )
    digests = run_duckdb_query([row[:2] for row in deduped_rows]).elements()
    assert Counter((doc_id, digest) for doc_id, *_, digest in digests) == Counter(
        (doc_id, digest) for doc_id, _, _, is_kept, digest in expected if is_kept
    )


def test_dropping_few_duplicates_does_not_shuffle_or_rehash_texts(spark, data_root):
    deduped_df = drop_exact_duplicates(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    )
    assert "hashpartitioning" not in get_executed_plan(
        deduped_df
    ) and "sha2" not in get_executed_plan(deduped_df)
    expected = run_duckdb_query(sample(data_root, "documents", "doc_id", "text"))
    assert rows(deduped_df.select("doc_id")) == Counter(
        row[:1] for row in expected if row[3]
    )


def test_heavy_hitters_are_bounded_and_include_all_frequent_values(spark):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    values = no_coalesce_session.range(0, 60_000, 1, 130).selectExpr(
        "string(CASE WHEN id % 3 = 0 THEN -1 WHEN id >= 54000 THEN -2 ELSE id END) AS value"
    )
    heavy_hitters = [
        row.value for row in find_heavy_hitters(values, "value", 128).collect()
    ]
    assert {"-1", "-2"} <= set(heavy_hitters) and len(heavy_hitters) <= 128


def test_empty_input_returns_empty_result(spark):
    assert exact_duplicates(make_df_with_conflicting_columns(spark, [])).isEmpty()


def test_query_matches_reference_sql_without_python_udfs(spark, data_root):
    result = queries.exact_duplicates(spark, f"{data_root}/sf0.01")
    assert rows(result) == run_duckdb_query(
        sample(data_root, "documents", "doc_id", "text")
    )
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )
