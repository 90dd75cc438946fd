"""Tests that token files store all documents in order and support parallel reads and pushdown."""

import random
from itertools import accumulate

import pytest
from pyarrow import orc

from shelfmate.llm import queries
from shelfmate.llm.token_files import OrcLayout, read_token_files, write_token_files
from shelfmate.llm.tokens import get_vocabulary_path
from tests.helpers import rows, table
from tests.llm.helpers import (
    checksum,
    reference_token_ids,
    made_up_prose,
    make_edge_case_records,
    get_executed_plan,
    sample,
    make_df_with_conflicting_columns,
)


def write(docs, path, **options):
    write_token_files(
        docs, str(path), get_vocabulary_path(queries.WORD_VOCABULARY_FILE), 2, **options
    )
    return read_token_files(docs.sparkSession, str(path))


def test_edge_case_rows_round_trip_in_order_with_contiguous_offsets(session, tmp_path):
    records = make_edge_case_records() + [(12, "the same row")] * 40
    stored = write(
        make_df_with_conflicting_columns(session, records), tmp_path / "out", n_files=9
    )
    encoded = [(doc_id, reference_token_ids(text, 2)) for doc_id, text in records]
    expected = table(session, encoded, "doc_id bigint, token_ids array<int>")
    assert rows(stored.select("doc_id", "token_ids")) == rows(expected)
    sorted_rows = sorted(stored.collect(), key=lambda row: row.start)
    assert [row.start for row in sorted_rows] == [
        0,
        *accumulate(row.n_tokens for row in sorted_rows[:-1]),
    ]
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in sorted_rows]
    assert sort_keys == sorted(sort_keys)


def test_empty_table_round_trips_and_is_not_overwritten(spark, tmp_path):
    docs = make_df_with_conflicting_columns(spark, [])
    assert write(docs, tmp_path / "out").isEmpty()
    with pytest.raises(FileExistsError):
        write(docs, tmp_path / "out")


def test_orc_files_have_stripes_run_length_encoding_indexes_and_bloom_filters(
    spark, tmp_path
):
    records = [(2 * n, made_up_prose(n, 40)) for n in range(6000)]
    random.Random(0).shuffle(records)
    layout = OrcLayout(stripe_bytes=100_000, rows_per_index_entry=1000)
    docs = table(spark, records, "doc_id bigint, text string")
    stored = write(docs, tmp_path / "out", n_files=1, layout=layout)
    (path,) = (tmp_path / "out" / "tokens").glob("*.orc")
    assert orc.ORCFile(path).nstripes > 1
    assert orc.ORCFile(path).row_index_stride == 1000
    assert orc.read_table(path)["doc_id"].to_pylist() == list(range(0, 12_000, 2))

    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(path)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), str(stream.getKind()))
        for stream in footer.getStreamsList()
    }
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert {str(column.getKind()) for column in list(footer.getColumnsList())[1:]} == {
        "DIRECT_V2"
    }

    assert "EqualTo(doc_id,5000)" in get_executed_plan(stored.filter("doc_id = 5000"))
    assert 0 < count_scanned_rows(spark, path, "doc_id = 5000") <= 1000
    assert count_scanned_rows(spark, path, "doc_id = 5001") == 0

    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    partition_ids = read_token_files(
        small_split_session, str(tmp_path / "out")
    ).selectExpr("spark_partition_id()")
    assert len(rows(partition_ids)) == orc.ORCFile(path).nstripes


def count_scanned_rows(spark, path, condition):
    filtered_df = spark.read.orc(str(path)).filter(condition)
    filtered_df.collect()
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_query_matches_reference_tokenizer(spark, data_root):
    records = sorted(sample(data_root, "documents", "doc_id", "text"))
    token_id_lists = [reference_token_ids(text, 2) for _, text in records]
    starts = accumulate(map(len, token_id_lists), initial=0)
    assert sorted(queries.store_token_ids(spark, f"{data_root}/sf0.01").collect()) == [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, _), start, ids in zip(records, starts, token_id_lists)
    ]
