"""Spark session defaults and the size thresholds that operators use to choose a plan."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# None of these settings is required for correctness.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording a call site for every column expression slows iterative jobs down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs exceed the default of 100 codegen cache entries, and loops reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
SESSION_DEFAULTS = {"spark.sql.session.timeZone": "UTC"}


@dataclass(frozen=True)
class Setting:
    """An integer threshold that can be overridden in the Spark configuration.

    These thresholds control how work is partitioned. They never affect results.
    """

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast table.
BROADCAST_BYTES = Setting("spark.shelfmate.broadcastBytes", 32 * 1024 * 1024)
# Keys with more rows than this are treated as skewed and split across tasks.
HOT_KEY_ROWS = Setting("spark.shelfmate.hotKeyRows", 50_000)
# Groups with more members than this use tiled pair generation.
PAIR_TILE_SIDE = Setting("spark.shelfmate.pairTileSide", 512)
# Approximate number of entries per task during matrix multiplication.
MATRIX_TILE_ENTRIES = Setting("spark.shelfmate.matrixTileEntries", 4_000_000)
# Target on-disk size of each bucket of a stored table.
BUCKET_BYTES = Setting("spark.shelfmate.bucketBytes", 64 * 1024 * 1024)


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for a large stage in this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent Spark jobs concurrently. Errors are raised only after all jobs end."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        make_inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, make_inheritable(job)) for job in jobs
        ]
    return [future.result() for future in futures]


def build_session(
    name: str = "shelfmate",
    master: str | None = None,
    config: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``spark-submit`` settings take precedence over session defaults."""
    builder = SparkSession.builder.appName(name).config(
        map={**STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    submitted_conf = spark.sparkContext.getConf()
    for key, value in SESSION_DEFAULTS.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, (config or {}).get(key, value))
    return spark
