"""Skew-tolerant rankings and running aggregates that never send a whole hot key to one task."""

from itertools import accumulate
from typing import Literal

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from shelfmate.functions.keys import hash_fraction
from shelfmate.operators.joins import (
    MAX_PARTS_PER_TASK,
    Keys,
    find_hot_keys,
    as_key_list,
)
from shelfmate.session import parallelism
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import get_size

# Number of low bits in which monotonically_increasing_id stores the per-partition row number.
ROW_NUMBER_BITS = 33


def top_k(
    rows: DataFrame, by: Keys, order: list[Column], k: int, name: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each group, adding a 1-based rank column.

    For ``k`` up to 1,000, Spark applies the limit both before and after the shuffle, so each task
    shuffles at most ``k`` rows per group.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rank = row_number().over(Window.partitionBy(*as_key_list(by)).orderBy(*order))
    return rows.withColumn(name, rank).filter(col(name) <= k)


def hash_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` distinct rows with the lowest key hashes.

    Rows are pre-filtered by hash, so the sort stays small regardless of table size.
    """
    n_keys = rows.agg(approx_count_distinct(key)).first()[0]
    candidates = rows.filter(
        hash_fraction(key) * n_keys <= 2 * max_rows + 100
    ).distinct()
    return candidates.orderBy(xxhash64(key), *rows.columns).limit(max_rows)


def global_rank(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add a 1-based global row number by numbering each sorted partition and adding its offset."""
    sorted_rows = materialize(
        rows.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", ROW_NUMBER_BITS).cast("int")
    partition_sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(p, 0) for p in range(max(partition_sizes, default=0))),
        initial=0,
    )
    local_index = col("_id").bitwiseAND((1 << ROW_NUMBER_BITS) - 1)
    return sorted_rows.withColumn(
        name, lit(list(offsets))[partition_id] + local_index + 1
    ).drop("_id")


def with_preceding_aggregate(
    rows: DataFrame,
    by: str,
    order: str,
    how: Literal["max", "sum"],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the maximum or sum of ``value`` over the preceding rows of each group; null if none.

    ``order`` must be numeric and unique within a group, and ``by`` must be non-null. Rows of a hot
    key are split into buckets at quantiles of ``order``. Each bucket is a separate window
    partition, whose result is combined with the aggregate of the preceding buckets.
    """
    agg_func = {"max": F.max, "sum": F.sum}[how]

    def aggregate_preceding(
        column: Column, partition_cols: list[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return agg_func(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    hot_keys = find_hot_keys(rows, by)
    if get_size(hot_keys).rows == 0:
        return rows.withColumn(name, aggregate_preceding(value, [by], order))

    flagged = rows.join(
        broadcast(hot_keys.select(by, lit(True).alias("_hot"))), by, "left"
    )
    n_buckets = MAX_PARTS_PER_TASK * parallelism(rows.sparkSession)
    bucketizer = QuantileDiscretizer(
        inputCol=order,
        outputCol="_stretch",
        numBuckets=n_buckets,
        relativeError=0.5 / n_buckets,
    ).fit(flagged.filter("_hot"))
    bucket_id = when(col("_hot"), col("_stretch").cast("int")).otherwise(0)
    bucketed = bucketizer.transform(flagged).withColumn("_stretch", bucket_id)
    prefix_aggregates = (
        bucketed.filter("_hot")
        .groupBy(by, "_stretch")
        .agg(agg_func(value).alias("_total"))
        .select(
            by,
            "_stretch",
            aggregate_preceding(col("_total"), [by], "_stretch").alias("_carried"),
        )
    )
    prefix_agg = col("_carried")
    local_agg = col("_inside")
    combined_agg = (
        greatest(prefix_agg, local_agg) if how == "max" else prefix_agg + local_agg
    )
    return (
        bucketed.join(prefix_aggregates, [by, "_stretch"], "left")
        .withColumn("_inside", aggregate_preceding(value, [by, "_stretch"], order))
        .select(
            *rows.columns, coalesce(combined_agg, prefix_agg, local_agg).alias(name)
        )
    )
