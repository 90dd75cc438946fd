"""Compute checksums over groups of rows."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmate.llm.workers import prepare_workers

EMPTY_SHA256 = hashlib.sha256().hexdigest()
DIGESTS_PER_BATCH = 10_000


def ordered_sha256_by_key(
    df: DataFrame, key: str, order: str, text: Column, separator: str
) -> DataFrame:
    """Return the hex ``sha256`` of each ``key``'s texts, concatenated in ascending ``order``.

    Texts must not be null. SHA-256 reads its input sequentially, so a group cannot be split across
    tasks. Each group is instead sorted on disk and streamed through the hash, so it is never held
    in memory.
    """
    schema = StructType([df.schema[key]]).add("sha256", "string").toNullable()
    arrow_schema = to_arrow_schema(schema)
    separator_bytes = separator.encode()

    def hash_group(group: Iterator[tuple[object, bytes]]) -> str:
        hasher = hashlib.sha256(next(group)[1])
        for _, part in group:
            hasher.update(separator_bytes + part)
        return hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        digests = (
            (group_key, hash_group(group))
            for group_key, group in groupby(pairs, itemgetter(0))
        )
        while chunk := list(islice(digests, DIGESTS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    prepare_workers()
    partitioned = df.select(key, order, text.cast("binary").alias("_part")).repartition(
        key
    )
    return (
        partitioned.sortWithinPartitions(key, order)
        .drop(order)
        .mapInArrow(hash_partition, schema)
    )
