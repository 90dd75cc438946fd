"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

Writing a result down lets several steps read it, cuts the lineage of iterative jobs, survives
the loss of any executor, and tells its true size, which decides whether it may be broadcast.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from shelfmate.sources.folders import Folder
from shelfmate.sources.sizes import (
    SizeEstimate,
    TableSize,
    known,
    cache_size_estimate,
    size_aggregates,
)

CHECKPOINT_DIR = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted when the enclosing scope (or else the application) exits."""
    return f"{_scope.get() or get_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession, parent: str | None = None) -> Iterator[None]:
    """Store the block's intermediate tables in a temporary directory that is deleted on exit.

    DataFrames created inside the block must not be used after it exits.
    """
    parent = parent or _scope.get() or get_run_folder(spark)
    with Folder(spark, parent).temporary_child("work") as work_dir:
        token = _scope.set(work_dir.path)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(table: DataFrame) -> DataFrame:
    """Write a table to scratch storage and read it back, unless it is already materialized."""
    return table if known(table).stored else materialize_with_metrics(table, {})[0]


def materialize_with_metrics(
    table: DataFrame, metrics: dict[str, str], spark: SparkSession | None = None
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a table to scratch storage, computing the SQL aggregates in ``metrics`` in one pass.

    Returns the materialized DataFrame, read using ``spark`` if provided, and the metric values.
    """
    spark = spark or table.sparkSession
    return _write(table, metrics, spark, scratch_path(spark, "table"))


class LoopCheckpointer:
    """Checkpoints each iteration of a loop, retaining only the latest checkpoint."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: Folder | None = None

    def advance(
        self, table: DataFrame, metrics: dict[str, str]
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write a table like ``materialize_with_metrics``, then delete the previous checkpoint."""
        folder = Folder(self._spark, scratch_path(self._spark, "state"))
        result = _write(table, metrics, self._spark, folder.path)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return result


def _write(
    table: DataFrame, metrics: dict[str, str], spark: SparkSession, path: str
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_columns = [expr(f"{metric} AS `{name}`") for name, metric in metrics.items()]
    table.observe(observation, *size_aggregates(table), *metric_columns).write.parquet(
        path
    )
    values = dict(observation.get)
    size = TableSize(values.pop("_rows"), values.pop("_bytes"))
    materialized_df = read_materialized(spark, path, table.schema)
    return (
        cache_size_estimate(
            materialized_df, SizeEstimate(size, exact=True, stored=True)
        ),
        values,
    )


def read_materialized(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read an immutable Parquet table and flag it as stored, so ``materialize`` skips it."""
    reader = spark.read.schema(schema) if schema else spark.read
    return cache_size_estimate(reader.parquet(path), SizeEstimate(stored=True))


def get_run_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, creating it on first use."""
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        base_dir = f"file://{tempfile.gettempdir()}"
    run_key = (spark.sparkContext.applicationId, base_dir)
    if run_key not in _run_folders:
        folder = Folder(spark, base_dir) / f"shelfmate-{uuid.uuid4().hex}"
        _run_folders[run_key] = folder.create_until_exit().path
    return _run_folders[run_key]
