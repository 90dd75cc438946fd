"""Read and write token ids as ORC files sorted by document id.

In the output directory, ``tokens`` holds one file per document range and ``shards`` records each
file's offset in the global token stream. All columns are integers, which ORC run-length encodes.
Stripes are small so that Spark can split one file across many tasks. Stripe statistics, the row
index and a Bloom filter on ``doc_id`` let document filters skip nearly all of the data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, xxhash64

from shelfmate.llm.tokens import text_encoder
from shelfmate.llm.workers import (
    chunk_slices,
    lengths_to_offsets,
    prepare_workers,
    sanitize_text,
)
from shelfmate.operators.joins import lookup_join
from shelfmate.operators.windows import with_preceding_aggregate
from shelfmate.session import parallelism
from shelfmate.sources.folders import Folder
from shelfmate.sources.scratch import materialize

TOKENS_SCHEMA = "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, token_ids array<int>"
SHARDS_SCHEMA = (
    "shard int, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint, "
    "shard_start bigint"
)


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings for read parallelism (stripes) and data skipping (indexed row groups)."""

    stripe_bytes: int = 16 * 1024 * 1024
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            # Format version 0.12 uses the more compact RLEv2 integer encoding.
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.rows_per_index_entry),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    n_files: int | None = None,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each document, append ``end_id``, and atomically write the ids to a new path.

    A null or empty text is stored as just ``end_id``. Every row is written: null ids sort first,
    and rows with the same id are ordered by text hash. Empty input produces a directory that reads
    back as empty. Writes one file per shuffle partition by default.
    """
    spark = docs.sparkSession

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        tokens_written = 0
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        ):
            ids = encoder.encode(chunk["text"], end_id)
            lengths = ids.value_lengths().cast(pa.int64())
            offsets = tokens_written + lengths_to_offsets(lengths.to_numpy())
            tokens_written = offsets[-1]
            token_columns = {
                "shard_offset": offsets[:-1],
                "n_tokens": lengths,
                "token_ids": ids,
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "shard": chunk["shard"], **token_columns}
            )

    # Sort before tokenizing, since token ids take more space than text. The last sort key lets
    # duplicate rows be split across range partitions.
    sort_keys = ["doc_id", "text_hash", "origin"]
    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(n_files or parallelism(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            "doc_id",
            spark_partition_id().alias("shard"),
            sanitize_text("text").alias("text"),
        )
    )
    prepare_workers()
    with Folder(spark, path).publishing() as staging_dir:
        tokens_path = (staging_dir / "tokens").path
        sorted_docs.mapInArrow(tokenize_partition, TOKENS_SCHEMA).write.options(
            **layout.options()
        ).orc(tokens_path)
        _summarise_shards(spark.read.schema(TOKENS_SCHEMA).orc(tokens_path)).write.orc(
            (staging_dir / "shards").path
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader to skip stripes and row groups.
    """
    shards = (
        spark.read.schema(SHARDS_SCHEMA)
        .orc(f"{path}/shards")
        .select("shard", "shard_start")
    )
    tokens = lookup_join(
        spark.read.schema(TOKENS_SCHEMA).orc(f"{path}/tokens"), shards, "shard"
    )
    return tokens.selectExpr(
        "doc_id", "shard_start + shard_offset AS start", "n_tokens", "token_ids"
    )


def _summarise_shards(tokens: DataFrame) -> DataFrame:
    """Compute each shard's statistics and starting token offset without reading ``token_ids``."""
    shard_stats = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    shard_stats = materialize(shard_stats.withColumn("corpus", lit(0)))
    with_offsets = with_preceding_aggregate(
        shard_stats, "corpus", "shard", "sum", col("n_tokens"), "shard_start"
    )
    return with_offsets.drop("corpus").fillna(0, "shard_start")
