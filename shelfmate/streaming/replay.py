"""Replay archived tables through a streaming job, for backfills or testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelfmate.functions.keys import hash_bucket
from shelfmate.sources.folders import Folder
from shelfmate.sources.scratch import scratch_path


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int = 64 * 2**30,
) -> DataFrame:
    """Stream Parquet files from a directory tree, splitting any backlog into micro-batches."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    return reader.schema(schema).parquet(path)


def replay(
    archives: DataFrame | Sequence[DataFrame],
    job: Callable[..., DataStreamWriter],
    n_chunks: int = 3,
) -> None:
    """Feed each archive to ``job`` as a separate stream, split into ``n_chunks`` chunks.

    Rows are hash-partitioned regardless of order, so the job sees late and duplicate rows. For
    each chunk, the job resumes from its checkpoint, processes all available data and stops.
    """
    archives = [archives] if isinstance(archives, DataFrame) else archives
    spark = archives[0].sparkSession
    work_dirs = [Folder(spark, scratch_path(spark, "replay")) for _ in archives]
    chunk_id = hash_bucket(n_chunks, monotonically_increasing_id()).alias("delivery")
    streams = []
    for archive, work_dir in zip(archives, work_dirs):
        archive.select("*", chunk_id).write.partitionBy("delivery").parquet(
            (work_dir / "waiting").path
        )
        # An empty file guarantees a first micro-batch, so the job always creates its tables.
        archive.limit(0).write.parquet((work_dir / "landing").path)
        streams.append(
            read_parquet_stream(spark, (work_dir / "landing").path, archive.schema)
        )

    for partition in (f"delivery={index}" for index in range(n_chunks)):
        for work_dir in work_dirs:
            if (work_dir / "waiting" / partition).exists():
                (work_dir / "waiting" / partition).move_to(
                    work_dir / "landing" / partition
                )
        job(*streams).trigger(availableNow=True).start().awaitTermination()
