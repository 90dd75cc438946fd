"""Stage tables preserve bucketing and vector chunks, and incomplete output is never readable."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfmate.operators import vectors
from shelfmate.plans import staged
from shelfmate.plans.enrichment import enrich_order_files, read_enriched_orders
from shelfmate.plans.recommendation import read_recommendations, recommend_from_files
from shelfmate.queries import rating_files
from shelfmate.sources.folders import Folder
from shelfmate.sources.stages import (
    Buckets,
    buckets_of,
    persist_stage,
    read_stage,
    register_stage,
)
from tests.helpers import read_part_lines, rows, table, write_files
from tests.test_file_jobs import RATINGS, SHOP_LINES

TEXT_JOBS = [
    (enrich_order_files, read_enriched_orders, {"shop": SHOP_LINES}),
    (recommend_from_files, read_recommendations, RATINGS),
]


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing `except Exception` handlers."""


def kill(*_arguments, **_options):
    raise SimulatedCrash


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_buckets_are_sorted_and_join_without_shuffle_in_another_session(
    spark, cramped, tmp_path
):
    path = tmp_path / "it's a stage+1%"
    df = spark.range(500).selectExpr("hash(id) AS key", "id AS value").repartition(5)
    assert rows(persist_stage(df, str(path), Buckets(["key"], 3))) == rows(df)
    keys_per_file = [
        pq.read_table(part)["key"].to_pylist() for part in path.glob("part-*")
    ]
    assert len(keys_per_file) == 3 and all(
        keys == sorted(keys) for keys in keys_per_file
    )

    left, right = (read_stage(cramped, str(path)) for _ in range(2))
    joined = left.join(right.toDF("key", "again"), "key")
    assert (
        "Exchange" not in get_executed_plan(joined)
        and joined.filter("value = again").count() == 500
    )
    assert not spark.catalog.listTables()


def test_stage_can_be_registered_as_sql_table(spark, tmp_path):
    persist_stage(spark.range(100), str(tmp_path / "stage"), Buckets(["id"], 4))
    register_stage(spark, str(tmp_path / "stage"), "numbers")
    try:
        counts = spark.sql("SELECT id, count(*) FROM numbers WHERE id = 7 GROUP BY id")
        assert "SelectedBucketsCount: 1 out of 4" in get_executed_plan(counts)
        assert rows(counts) == {(7, 1): 1}
    finally:
        spark.sql("DROP TABLE numbers")
    assert read_stage(spark, str(tmp_path / "stage")).count() == 100


@pytest.mark.parametrize("piece_size", [None, 100])
def test_item_profiles_read_stored_count_vectors_without_shuffle(
    spark, tmp_path, monkeypatch, piece_size
):
    users_path, counts_path, ratings_path, profiles_path = (
        str(tmp_path / name) for name in "ucrp"
    )
    staged.store_user_vectors(
        spark, write_files(tmp_path / "in", **RATINGS), users_path
    )
    staged.store_count_vectors(spark, users_path, counts_path, piece_size)
    staged.store_item_ratings(spark, users_path, ratings_path)
    new_session, plans = spark.newSession(), []
    new_session.conf.set("spark.sql.shuffle.partitions", 53)

    def persist_stage_spy(df, path, buckets):
        plans.append(get_executed_plan(df.repartition(buckets.number, *buckets.key)))
        return persist_stage(df, path, buckets)

    monkeypatch.setattr(staged, "persist_stage", persist_stage_spy)
    profiles = staged.store_item_profiles(
        new_session, counts_path, ratings_path, profiles_path, piece_size
    )
    # In the plan string, each line of the join's left side starts with a colon.
    join_input_lines = plans[0].split("SortMergeJoin")[1].splitlines()[1:]
    vector_side = "".join(
        line for line in join_input_lines if not line.lstrip().startswith(":")
    )
    assert "Bucketed: true" in vector_side and "Exchange" not in vector_side, plans[0]
    assert buckets_of(spark, profiles_path) == buckets_of(spark, counts_path)
    expected = (10, (1, 2), (5.0, 2.0), (10, 20, 30), (2, 2, 1))
    assert rows(profiles.filter("item_id = 10").drop("piece")) == {expected: 1}


def test_vector_just_over_chunk_size_is_split_into_numbered_chunks(spark, tmp_path):
    size = vectors.VECTOR_CHUNK_SIZE
    user_expr = f"if(id > {size}, 8, 7)"
    exprs = (
        "id AS seq",
        "'a.txt' AS file_name",
        f"concat({user_expr}, ',', id, ',2') AS line",
    )
    spark.range(size + 2).selectExpr(*exprs).write.parquet(
        f"{tmp_path}/rating_lines.parquet"
    )
    actual = rating_files.persist_stage(spark, str(tmp_path))
    assert sorted(
        actual.select("user_id", "piece", "n_pieces", "item_ids").collect()
    ) == [
        (7, 0, 2, list(range(size))),
        (7, 1, 2, [size]),
        (8, 0, 1, [size + 1]),
    ]


def test_item_records_distinguish_chunked_from_complete_count_vectors(spark):
    size = vectors.VECTOR_CHUNK_SIZE
    counts = spark.range(size + 2).selectExpr(
        f"int(id > {size}) AS item_id", "int(id) AS other_item_id", "1L AS n_users"
    )
    ratings = table(spark, [(0, 9, 2.0)], "item_id int, user_id bigint, rating double")
    records = vectors.union_item_records(
        vectors.cooccurrence_vectors(counts, size), ratings
    )
    actual = records.selectExpr(
        "kind", "item_id", "piece", "n_pieces", "array_size(n_users)"
    )
    assert sorted(actual.collect()) == [
        ("counts", 0, 0, 2, size),
        ("counts", 0, 1, 2, 1),
        ("counts", 1, 0, 1, 1),
        ("rating", 0, None, None, None),
    ]


@pytest.mark.parametrize("job, read, files", TEXT_JOBS)
def test_text_output_is_published_without_directory_rename(
    spark, tmp_path, monkeypatch, job, read, files
):
    original_move_to = Folder.move_to

    def move_files_only(source, target):
        assert Path(source.path).is_file()
        original_move_to(source, target)

    monkeypatch.setattr(Folder, "move_to", move_files_only)
    job(spark, write_files(tmp_path / "in", **files), str(tmp_path / "out"))
    assert (
        read(spark, str(tmp_path / "out")).count()
        == len(read_part_lines(tmp_path / "out"))
        > 0
    )

    (tmp_path / "out" / "part-of-a-stray-task").write_text("")
    with pytest.raises(OSError, match="was finished with"):
        read(spark, str(tmp_path / "out"))


@pytest.mark.parametrize("step", ["usage", "write_bytes", "move_to"])
@pytest.mark.parametrize("job, read, files", TEXT_JOBS)
def test_crash_during_publish_leaves_output_uncommitted(
    spark, tmp_path, monkeypatch, job, read, files, step
):
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(Folder, step, kill)
        patched.setattr(Folder, "remove", lambda folder: None)
        job(spark, write_files(tmp_path / "in", **files), str(tmp_path / "out"))
    assert (
        read_part_lines(tmp_path / "out")
        and not (tmp_path / "out" / "_SUCCESS").exists()
    )
    with pytest.raises(FileNotFoundError, match="no finished output"):
        read(spark, str(tmp_path / "out"))


def test_partially_moved_stage_is_not_readable(spark, tmp_path, monkeypatch):
    def copy_and_crash(source, target):
        """Copy files in name order, as an object store does, and crash before the last one."""
        Path(target.path).mkdir()
        for file in sorted(Path(source.path.removeprefix("file:")).iterdir())[:-1]:
            (Path(target.path) / file.name).write_bytes(file.read_bytes())
        raise SimulatedCrash

    monkeypatch.setattr(Folder, "move_to", copy_and_crash)
    with pytest.raises(SimulatedCrash):
        persist_stage(spark.range(100, numPartitions=3), str(tmp_path / "stage"))
    with pytest.raises(FileNotFoundError):
        read_stage(spark, str(tmp_path / "stage"))
