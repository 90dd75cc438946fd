"""Skew-aware exact deduplication using only built-in Spark functions.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space; they are compared by SHA-256 digest. A Misra-Gries sketch finds candidate heavy hitters (hot
digests), and a single aggregation verifies them and selects their canonical rows. These few rows
are broadcast, so their duplicates are resolved without a shuffle. Only the remaining digests are
shuffled, and none of their groups is large.

The row with the smallest ``doc_id`` in each group is kept, with null IDs sorted last. Exactly one
copy of a repeated row is kept. Null text is treated as empty, and empty input gives an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from shelfmate.operators.joins import fits_broadcast
from shelfmate.operators.windows import top_k
from shelfmate.session import parallelism
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import get_size, aggregate_by_keys

# Matches whitespace runs other than a single space, which is already normalised.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
# With this many counters per task, any digest the sketch misses has under half an average task's rows.
COUNTERS_PER_TASK = 16
MIN_COUNTERS = 4096
# Caps the sketch size, which limits the broadcast to about 25 MB.
MAX_COUNTERS = 200_000
# Number of per-partition sketches merged at a time.
MERGE_FAN_IN = 64


def text_digest(text: Column | str) -> Column:
    """Return the lowercase hex SHA-256 of the whitespace-normalised, UTF-8 encoded text."""
    return sha2(
        regexp_replace(coalesce(text, lit("")), IRREGULAR_WHITESPACE_PATTERN, " "), 256
    )


def exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are read once and never shuffled. ``counters`` sets the sketch size and does not affect
    the result.
    """
    digests = _materialize_digests(docs)
    return _with_canonical_rows(
        digests, _aggregate_hot_digests(digests, counters)
    ).selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "row_key = winner.row_key AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Deduplicate by text, keeping one row per group with all its columns unchanged.

    Rows are selected by digest. If the measured size of the duplicate keys is small enough to
    broadcast, they are removed with an anti join that avoids shuffling texts. Otherwise, all rows
    except the duplicates of hot digests are shuffled once.
    """
    join_key = struct("doc_id", xxhash64("text").alias("hash")).alias("key")
    digests = _materialize_digests(docs, join_key)
    hot_digests = _aggregate_hot_digests(digests, counters)
    duplicates = _with_canonical_rows(digests, hot_digests).filter(
        "row_key != winner.row_key"
    )
    # Copies of the canonical row share its join key, so flag them to add one back after the anti join.
    duplicates = materialize(
        aggregate_by_keys(duplicates, "key", repeated="bool_or(key = winner.key)")
    )
    if fits_broadcast(duplicates):
        keyed_docs = docs.select(struct("*").alias("row"), join_key)
        deduplicated = keyed_docs.join(
            broadcast(duplicates), "key", "left_anti"
        ).select("row.*")
        if duplicates.filter("repeated").isEmpty():
            return deduplicated
        canonical_copies = keyed_docs.join(
            broadcast(duplicates.filter("repeated")), "key", "left_semi"
        )
        return deduplicated.union(
            top_k(canonical_copies, "key", [col("key")], 1).select("row.*")
        )

    digest = text_digest("text").alias("text_sha256")
    keyed_docs = docs.select(struct("*").alias("row"), "doc_id", digest)
    candidates = keyed_docs.join(broadcast(hot_digests), "text_sha256", "left").filter(
        "winner IS NULL OR doc_id <=> winner.doc_id"
    )
    return top_k(candidates, "text_sha256", [asc_nulls_last("doc_id")], 1).select(
        "row.*"
    )


def find_heavy_hitters(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Return at most ``counters`` values, including all with a frequency above ``7 / counters``.

    Spark's top-k sketch is the mergeable Misra-Gries summary of Anderson et al. (2017): when no
    counter is free, all are decremented and those that reach zero are evicted. Each task builds a
    sketch of its own rows, so only sketches are shuffled.
    """
    partial_sketches = df.withColumn(
        "batch", expr(f"spark_partition_id() DIV {MERGE_FAN_IN}")
    )
    partial_sketches = partial_sketches.groupBy("batch").agg(
        expr(f"approx_top_k_accumulate(`{column}`, {counters}) AS summary")
    )
    # Without a grouping key, an empty partition would emit an empty sketch, which makes Spark fail.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(summary, {counters}) AS summary")
    )
    estimates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(summary, {counters}))"
    )
    return estimates.select(col("item").alias(column))


def _materialize_digests(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Materialize each row's digest, with a unique ``row_key`` to distinguish identical rows."""
    row_key = monotonically_increasing_id().alias("row_key")
    digest = text_digest("text")
    return materialize(
        docs.select("doc_id", row_key, *extra_cols, digest.alias("text_sha256"))
    )


def _dedup_sort_key(digests: DataFrame) -> Column:
    return struct(
        isnull("doc_id").alias("unnamed"), *digests.drop("text_sha256").columns
    )


def _with_canonical_rows(digests: DataFrame, hot_digests: DataFrame) -> DataFrame:
    """Add each digest's canonical row (``winner``) and ``group_size``, shuffling only cold digests."""
    hot_digests = broadcast(hot_digests)
    window = Window.partitionBy("text_sha256")
    cold_rows = digests.join(hot_digests, "text_sha256", "left_anti").withColumns(
        {
            "winner": F.min(_dedup_sort_key(digests)).over(window),
            "group_size": count("*").over(window),
        }
    )
    return digests.join(hot_digests, "text_sha256").unionByName(cold_rows)


def _aggregate_hot_digests(digests: DataFrame, counters: int | None) -> DataFrame:
    """Return the exact ``winner`` and ``group_size`` of at most ``counters`` hot digests."""
    default_counters = max(
        MIN_COUNTERS, COUNTERS_PER_TASK * parallelism(digests.sparkSession)
    )
    counters = min(counters or default_counters, MAX_COUNTERS)
    n_rows = get_size(digests).rows
    candidates = find_heavy_hitters(digests, "text_sha256", counters)
    candidate_stats = (
        digests.join(broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(
            F.min(_dedup_sort_key(digests)).alias("winner"),
            count("*").alias("group_size"),
        )
    )
    return materialize(
        candidate_stats.filter(col("group_size") > max(1, n_rows // counters))
    )
