"""Exactly-once streaming sink for incremental tables."""

from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfmate.plans.store import IncrementalTables
from shelfmate.sources.scratch import materialize_with_metrics, scratch_scope

# Deduplication state may be retained indefinitely, so store it on disk rather than on the heap.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class RocksDBStateWriter(DataStreamWriter):
    """Starts a query with the RocksDB state store, unless the session configures a provider.

    A query copies the session config on start, so the config is restored immediately afterwards.
    """

    _starting = Lock()

    def start(self, *args, **kwargs) -> StreamingQuery:
        conf = self._spark.conf
        with self._starting:
            if conf.get(STATE_STORE_PROVIDER_KEY, None) is not None:
                return super().start(*args, **kwargs)
            conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
            try:
                return super().start(*args, **kwargs)
            finally:
                conf.unset(STATE_STORE_PROVIDER_KEY)


def deduplicate_stream(
    stream: DataFrame, key: str, remember_for: timedelta | None
) -> DataFrame:
    """Deduplicate a stream on ``key``, keeping the first occurrence.

    Without ``remember_for`` the state is unbounded. With it, a key is retained for at least that
    long after it first arrives, and the state holds about twice that period's keys. A duplicate
    that arrives after its key expires is treated as new. The watermark uses processing time, so
    late rows are never dropped. Do not change this setting for an existing checkpoint.
    """
    if remember_for is None:
        return stream.dropDuplicates([key])
    ttl_ms = remember_for // timedelta(milliseconds=1)
    if ttl_ms < 1:
        raise ValueError("remember_for must be at least a millisecond")
    timestamped = stream.select(struct("*"), key, current_timestamp()).toDF(
        "row", "id", "arrival"
    )
    watermarked = timestamped.withWatermark("arrival", f"{ttl_ms} milliseconds")
    return watermarked.dropDuplicatesWithinWatermark(["id"]).select("row.*")


def maintain(
    stream: DataFrame,
    tables: IncrementalTables,
    once_per: str | None = None,
    costly: bool = False,
    remember_for: timedelta | None = None,
) -> DataStreamWriter:
    """Return a writer that applies each micro-batch to ``tables``; set a trigger and start it.

    Each commit records its batch id, so a batch that Spark replays after a crash is detected and
    skipped. ``once_per`` names the id column used to deduplicate redelivered rows, and
    ``remember_for`` sets the TTL of those ids (see ``deduplicate_stream``). If ``costly`` is set,
    each batch is materialized to avoid recomputation.
    """
    spark = tables.store.spark

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Spark only updates its state once a batch is fully consumed, even a skipped batch.
            if once_per or costly:
                batch, _ = materialize_with_metrics(batch, {}, spark)
            if batch_id > tables.store.last_batch():
                tables.apply(batch, batch_id)

    if tables.store.last_batch() >= 0 and not tables.checkpoint.exists():
        raise FileNotFoundError(
            f"{tables.checkpoint.path} is gone, so batch ids would start again"
        )
    writer = stream.writeStream
    if once_per:
        writer = RocksDBStateWriter(deduplicate_stream(stream, once_per, remember_for))
    return writer.foreachBatch(process_batch).option(
        "checkpointLocation", tables.checkpoint.path
    )
