"""Tests that each stage processes the previous stage's output and handles edge-case or empty input."""

import pytest

import corpus_pipeline
from shelfmate.sources.scratch import materialize
from tests.helpers import table
from tests.llm.helpers import (
    checksum,
    reference_token_ids,
    made_up_prose,
    make_edge_case_records,
    make_df_with_conflicting_columns,
)


def write_tables(spark, directory, records, labels):
    make_df_with_conflicting_columns(spark, records).write.parquet(
        f"{directory}/documents.parquet"
    )
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


def test_removes_low_quality_then_exact_then_near_duplicates(spark, tmp_path):
    clean = {n: made_up_prose(n, 1500) for n in range(40)}
    # These texts are deliberately corrupted for the test.
    low_quality = {
        n: made_up_prose(n, 1500).upper().replace(" ", "## ") for n in range(100, 130)
    }
    exact_dups = {200: clean[1], 201: clean[2].replace(" ", "  ")}
    near_dups = {300: "So " + clean[3]}
    labels = [*((n, 1) for n in clean), *((n, 0) for n in list(low_quality)[:20])]
    data_dir = write_tables(
        spark,
        tmp_path,
        list((clean | low_quality | exact_dups | near_dups).items()),
        labels,
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_by_stage = [clean | exact_dups | near_dups, clean | near_dups, clean]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        columns = docs.columns
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == columns
        assert sorted(docs.select("doc_id", "text").collect()) == sorted(
            expected.items()
        )

    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        assert piece.ids_crc32 == checksum(piece.token_ids)
        tokens_by_doc.setdefault(piece.doc_id, []).extend(piece.token_ids)
    assert tokens_by_doc == {
        n: reference_token_ids(text, 0) for n, text in clean.items()
    }


@pytest.mark.parametrize(
    ("records", "n_documents"), [(make_edge_case_records(), 19), ([], 0)]
)
def test_handles_edge_case_and_empty_tables(spark, tmp_path, records, n_documents):
    pieces = corpus_pipeline.run(spark, write_tables(spark, tmp_path, records, []))
    assert pieces.filter("piece = 0").count() == n_documents
