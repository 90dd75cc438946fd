"""Table commits are atomic, and scratch data is written to shared storage and cleaned up."""

import sys
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from shelfmate.plans.store import Change, TableStore
from shelfmate.session import BUCKET_BYTES
from shelfmate.sources.folders import Folder
from shelfmate.sources.scratch import (
    LoopCheckpointer,
    materialize,
    scratch_path,
    scratch_scope,
)
from shelfmate.sources.sizes import get_size
from shelfmate.sources.stages import read_stage
from tests.helpers import rows, table, write_files


def make_key_value_df(spark, *records):
    return table(spark, records, "key int, value bigint")


def session_with_bucket_size(spark, n_bytes):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES.key, n_bytes)
    return session


def count_scanned_rows(df):
    """Run a query and return the total number of rows output by its Parquet scans."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    n_rows = 0
    for node in nodes:
        children = node.children()
        nodes += [children.apply(n) for n in range(children.size())]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else []
        if node.nodeName().startswith("Scan parquet"):
            n_rows += node.metrics().apply("numOutputRows").value()
    return n_rows


@pytest.mark.parametrize("bucket_bytes", [10**6, 200])
def test_upserts_appends_and_deletes_with_one_or_many_buckets(
    spark, tmp_path, bucket_bytes
):
    spark = session_with_bucket_size(spark, bucket_bytes)
    store = TableStore(spark, str(tmp_path))
    key = ["key"]
    removed_keys = make_key_value_df(spark, (2, 0)).select("key")
    changes = [
        Change(
            key, appended=make_key_value_df(spark, (1, 1), (1, 1), (2, 2), (None, 0))
        ),
        Change(key, upserted=make_key_value_df(spark, (1, 5), (1, 6))),
        Change(
            key, appended=make_key_value_df(spark, (1, 7), (2, 8)), removed=removed_keys
        ),
        Change(key, removed=removed_keys),
        Change(key, upserted=make_key_value_df(spark, (1, 9))),
    ]
    snapshots = [
        [(1, 1), (1, 1), (2, 2)],
        [(1, 5), (1, 6), (2, 2)],
        [(1, 5), (1, 6), (1, 7), (2, 8)],
        [(1, 5), (1, 6), (1, 7)],
        [(1, 9)],
    ]
    for change in changes:
        store.commit({"table": change})
    for version, expected in enumerate(snapshots, 1):
        assert rows(store.read("table", as_of=version)) == Counter(
            [*expected, (None, 0)]
        )
    assert rows(store.written_since("table", 2)) == {(1, 9): 1}
    live_files = {
        uri.removeprefix("file://") for uri in store.read("table").inputFiles()
    }
    obsolete_files = {
        file for path in store.obsolete_paths() for file in Path(path).rglob("part-*")
    }
    assert {
        str(file) for file in set(tmp_path.rglob("part-*")) - obsolete_files
    } == live_files


@pytest.mark.parametrize("bucket_bytes", [10**6, 200])
def test_increments_are_summed_per_key(spark, tmp_path, bucket_bytes):
    spark = session_with_bucket_size(spark, bucket_bytes)
    store = TableStore(spark, str(tmp_path))
    for n in range(1, 5):
        store.commit(
            {
                "totals": Change(
                    ["key"], increments=make_key_value_df(spark, (0, n), (n, 1))
                )
            }
        )
    assert dict(store.read("totals").collect()) == {0: 10, 1: 1, 2: 1, 3: 1, 4: 1}
    assert rows(
        store.read("totals", matching=make_key_value_df(spark, (0, 0)).select("key"))
    ) == {(0, 10): 1}


def test_small_upsert_and_lookup_touch_only_a_fraction_of_large_table(spark, tmp_path):
    spark = session_with_bucket_size(spark, 100_000)
    n_rows = 2_000_000
    spark.conf.set("parquet.page.row.count.limit", 100)
    store = TableStore(spark, str(tmp_path))
    initial_df = spark.range(n_rows).selectExpr(
        "int(id) AS key", "xxhash64(id) AS value"
    )
    store.commit({"table": Change(["key"], initial_df)})
    n_buckets = len(list(tmp_path.glob("commit-*/*/_bucket=*")))
    batch = make_key_value_df(spark, *((99_991 * n, n) for n in range(20)))
    store.commit({"table": Change(["key"], batch)})

    matched = store.read("table", matching=batch.selectExpr("bigint(key) AS key"))
    assert rows(matched) == rows(batch) and store.read("table").count() == n_rows
    assert (
        n_buckets > 200
        and len(list(tmp_path.glob("commit-0000000002-*/*/_bucket=*"))) <= 20
    )
    assert (
        len(matched.inputFiles()) <= 20
        and 0 < count_scanned_rows(matched) <= n_rows / 50
    )


def test_growing_table_is_rebucketed_and_bulk_lookup_still_matches(spark, tmp_path):
    spark = session_with_bucket_size(spark, 20_000)
    store = TableStore(spark, str(tmp_path))
    n_files = []
    for start, end in [(0, 10), (10, 20_000)]:
        batch = spark.range(start, end).selectExpr("id AS key", "xxhash64(id) AS value")
        store.commit({"table": Change(["key"], batch)})
        n_files.append(len(store.read("table").inputFiles()))
    assert n_files[0] == 1 and n_files[1] > 8
    assert (
        store.read("table", matching=spark.range(-50, 5000).toDF("key")).count() == 5000
    )


def test_table_without_key_is_never_rewritten(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for value in range(6):
        store.commit({"log": Change(appended=make_key_value_df(spark, (1, value)))})
    assert rows(store.read("log")) == Counter((1, value) for value in range(6))
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 6
    assert store.obsolete_paths() == []


def test_crash_before_manifest_is_published_leaves_only_orphan_files(
    spark, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    store.commit({"table": Change(["key"], make_key_value_df(spark, (1, 1)))})
    with monkeypatch.context() as patched, pytest.raises(SystemExit):
        patched.setattr(Folder, "move_to", lambda *_: sys.exit())
        store.commit({"table": Change(["key"], make_key_value_df(spark, (1, 2)))})
    assert rows(store.read("table")) == {(1, 1): 1}
    store.commit({"table": Change(["key"], make_key_value_df(spark, (1, 3)))})
    assert rows(store.read("table")) == {(1, 3): 1} and len(store.obsolete_paths()) == 2


def test_loop_checkpointer_keeps_only_latest_checkpoint(spark, tmp_path):
    with scratch_scope(spark, str(tmp_path)):
        checkpointer, state = LoopCheckpointer(spark), spark.range(1)
        for _ in range(3):
            state, metrics = checkpointer.advance(
                state.selectExpr("id + 1 AS id"), {"id": "max(id)"}
            )
        assert metrics == {"id": 3} and rows(state) == {(3,): 1}
        assert len(list(tmp_path.glob("*/*"))) == 1


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit(
        {
            name: Change(["key"], upserted=make_key_value_df(spark, (1, 1)))
            for name in "ab"
        }
    )
    failing_df = spark.range(9).selectExpr(
        "1 AS key", "if(id < 8, id, raise_error('lost')) AS value"
    )
    with pytest.raises(PySparkException, match="lost"):
        store.commit(
            {
                "a": Change(["key"], make_key_value_df(spark, (1, 2))),
                "b": Change(["key"], failing_df),
            }
        )
    assert rows(store.read("a")) == rows(store.read("b")) == {(1, 1): 1}
    assert len(list(tmp_path.glob("commit-*"))) == 1


def test_commit_based_on_stale_version_is_rejected(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit({"table": Change(appended=make_key_value_df(spark, (1, 1)))}, after=0)
    with pytest.raises(FileExistsError):
        store.commit(
            {"table": Change(appended=make_key_value_df(spark, (2, 2)))}, after=0
        )
    assert rows(store.read("table")) == {(1, 1): 1}


def test_reading_missing_or_partially_written_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TableStore(spark, str(tmp_path)).read("nothing")
    with pytest.raises(FileNotFoundError):
        read_stage(spark, write_files(tmp_path / "stage", part=["cut off"]))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        materialized = materialize(spark.range(5))
        files = [Path(uri.removeprefix("file://")) for uri in materialized.inputFiles()]
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
        assert (
            get_size(materialized).rows == 5
            and materialize(materialized) is materialized
        )
    assert files and not any(file.exists() for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=cluster_context), "table")
