"""Stage tables: write-once results that are passed between jobs.

A stage table can be bucketed and sorted by its key. The bucket spec is stored in its directory, so
any later session can register the table in its own catalog without a shared metastore. Spark can
then join and aggregate on that key without shuffling the table.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmate.session import parallelism, run_concurrently
from shelfmate.sources.folders import Folder, writer_without_success_marker
from shelfmate.sources.scratch import read_materialized
from shelfmate.sources.sizes import SizeEstimate, cache_size_estimate


class Buckets(NamedTuple):
    """A bucket spec: the columns to hash and sort by, and the number of buckets (one file each)."""

    key: Sequence[str]
    number: int

    @classmethod
    def per_task(cls, spark: SparkSession, key: Sequence[str]) -> "Buckets":
        """Return a spec with one bucket per task of a large stage, capped at Spark's maximum."""
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(key, min(parallelism(spark), max_buckets))


def persist_stage(
    table: DataFrame, path: str, buckets: Buckets | None = None
) -> DataFrame:
    """Write a table atomically to a new path and return the stored copy.

    The bucket key should be unique or nearly so, because all rows for a key go to one task.
    """
    folder = Folder(table.sparkSession, path)
    with folder.publishing() as temp_dir:
        _write(table, temp_dir, buckets)
    _mark_complete(table, folder, buckets)
    return read_stage(table.sparkSession, path)


def persist_tables(tables: Mapping[str, DataFrame], path: str) -> None:
    """Write related tables under one new path, marking them complete only after all are written."""
    folder = Folder(next(iter(tables.values())).sparkSession, path)
    with folder.publishing() as temp_dir:
        writes = [
            partial(_write, table, temp_dir / name, None)
            for name, table in tables.items()
        ]
        run_concurrently(folder.spark, writes)
    for name, table in tables.items():
        _mark_complete(table, folder / name, None)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` was fully written."""
    return Folder(spark, path).is_finished()


def buckets_of(spark: SparkSession, path: str) -> Buckets | None:
    """Return a stage table's bucket spec, or ``None`` if it is not bucketed."""
    bucket_spec = Folder(spark, path).facts().get("buckets")
    return bucket_spec and Buckets(*bucket_spec)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a stage table, preserving its bucketing. Raise if it is missing or incomplete."""
    if not buckets_of(spark, path):
        return read_materialized(spark, path, _read_stored_schema(spark, path))
    name = _generate_table_name()
    try:
        return register_stage(spark, path, name)
    finally:
        # The DataFrame keeps its bucket spec, and dropping an external table leaves its files.
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def register_stage(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Register a stage as an external table in the session catalog, so SQL can query it."""
    schema = _read_stored_schema(spark, path)
    buckets = buckets_of(spark, path)
    bucket_clause = ""
    if buckets:
        key = ", ".join(f"`{column.replace('`', '``')}`" for column in buckets.key)
        bucket_clause = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets.number} BUCKETS"
        )
    columns = f"({schema.toDDL()})" if schema else ""
    location = Folder(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} {columns} USING parquet {bucket_clause} LOCATION '{location}'"
    )
    return cache_size_estimate(spark.table(name), SizeEstimate(stored=True))


def _write(table: DataFrame, folder: Folder, buckets: Buckets | None) -> None:
    if not buckets:
        return writer_without_success_marker(table).parquet(folder.path)
    # Repartition to one bucket per task, so each bucket is written as a single sorted file.
    key = list(buckets.key)
    name = _generate_table_name()
    writer = writer_without_success_marker(
        table.repartition(buckets.number, *key)
    ).bucketBy(buckets.number, key)
    try:
        writer.sortBy(key).saveAsTable(name, "parquet", path=folder.qualified())
    finally:
        folder.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _mark_complete(table: DataFrame, folder: Folder, buckets: Buckets | None) -> None:
    folder.finish(schema=table.schema.toNullable().jsonValue(), buckets=buckets)


def _read_stored_schema(spark: SparkSession, path: str) -> StructType | None:
    schema_json = Folder(spark, path).facts().get("schema")
    return schema_json and StructType.fromJson(schema_json)


def _generate_table_name() -> str:
    return f"shelfmate_stage_{uuid.uuid4().hex}"
