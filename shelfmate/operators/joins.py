"""Skew-resistant equi-joins.

The right side is broadcast if its measured size is small enough. Otherwise each hot key is salted
into a grid of tiles: a left row goes to one grid row and a right row to one grid column, so every
match is produced exactly once. Spark's built-in skew handling cannot replace this: it skips joins
that follow an aggregation, and it only considers a key's input size, while output can be quadratic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampType

from shelfmate.functions.keys import hash_bucket
from shelfmate.session import BROADCAST_BYTES, HOT_KEY_ROWS, PAIR_TILE_SIDE, parallelism
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import (
    known,
    get_max_row_count,
    get_size,
    aggregate_by_keys,
)

# Caps the broadcast list of keys to salt. Any remaining key accounts for less than 1/100,000 of
# the work and is joined without salting.
MAX_SPLIT_KEYS = 100_000
# Hot keys are detected from a sample in which a key at the threshold has this many rows.
SAMPLED_ROWS_PER_HOT_KEY = 25
# Maximum salt buckets per task for one key, enough for hashing to balance them across tasks.
MAX_PARTS_PER_TASK = 8

Keys = str | Sequence[str]


def as_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, measuring its size if necessary."""
    return known_broadcastable(df) or get_size(df).bytes <= BROADCAST_BYTES.get(
        df.sparkSession
    )


def known_broadcastable(df: DataFrame) -> bool:
    """Return whether an already known size bound shows that ``df`` can be broadcast."""
    size_bound = known(df).ceiling
    return size_bound is not None and size_bound.bytes <= BROADCAST_BYTES.get(
        df.sparkSession
    )


def fan_out_partitions(df: DataFrame) -> int:
    """Choose the partition count for a step that expands each row of ``df`` into many.

    Adaptive query execution sizes a stage by its input and would give such a step too few tasks.
    """
    spark = df.sparkSession
    size_bound = known(df).ceiling
    if size_bound is None:
        return parallelism(spark)
    cores = spark.sparkContext.defaultParallelism
    task_waves = 1 + size_bound.rows // (cores * HOT_KEY_ROWS.get(spark))
    return min(cores * task_waves, MAX_PARTS_PER_TASK * parallelism(spark))


def repartition_by_size(
    df: DataFrame, keys: Keys, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys``, sized by the row count of ``df`` or the cheaper ``sized_like``.

    Grouping by the keys then needs no shuffle, and memory per task does not grow with the table.
    """
    reference_df = sized_like or df
    get_max_row_count(reference_df)
    return df.repartition(fan_out_partitions(reference_df), *as_key_list(keys))


def find_hot_keys(df: DataFrame, keys: Keys) -> DataFrame:
    """Find the keys with too many rows for one task, with their estimated ``n_rows``."""
    threshold = HOT_KEY_ROWS.get(df.sparkSession)
    hot_keys = _estimate_rows_per_key(df, as_key_list(keys), threshold).filter(
        col("n_rows") > threshold
    )
    return materialize(hot_keys.orderBy(desc("n_rows")).limit(MAX_SPLIT_KEYS))


def find_keys_above_threshold(df: DataFrame, keys: Keys, threshold: int) -> DataFrame:
    """Find all keys whose estimated row count exceeds ``threshold``, with no result limit."""
    key_counts = _estimate_rows_per_key(df, as_key_list(keys), threshold)
    return materialize(key_counts.filter(col("n_rows") > threshold).drop("n_rows"))


def join_one_to_one(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames that both have unique join keys, so no skew handling is needed."""
    strategy = "broadcast" if fits_broadcast(right) else "merge"
    return left.join(right.hint(strategy), as_key_list(on), how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has at most a few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Either side may be read twice,
    so expensive inputs should be materialized first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    keys = as_key_list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    hot_keys = find_hot_keys(df, keys)
    if get_size(hot_keys).rows == 0:
        return df.join(lookup_df.hint("merge"), keys, how)
    n_buckets = _parts(df, "n_rows", HOT_KEY_ROWS.get(df.sparkSession))
    grid = hot_keys.select(
        *keys, n_buckets.alias("_tile_rows"), lit(1).alias("_tile_columns")
    )
    left, right, join_keys = _assign_tiles(df, lookup_df, keys, grid)
    return left.join(right.hint("merge"), join_keys, how).drop(
        "_tile_row", "_tile_column"
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``df`` on all columns of ``keys_df``, which may contain duplicates."""
    distinct_keys = aggregate_by_keys(keys_df, *keys_df.columns)
    return lookup_join(df, distinct_keys, keys_df.columns, "left_semi").select(
        *df.columns
    )


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left anti join ``df`` on all columns of ``keys_df``; the complement of ``semi_join``."""
    distinct_keys = aggregate_by_keys(keys_df, *keys_df.columns)
    return lookup_join(df, distinct_keys, keys_df.columns, "left_anti").select(
        *df.columns
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    partition_by: Keys,
    tile_side: int | None = None,
) -> DataFrame:
    """Inner-join two DataFrames that may both have many rows per key.

    When ``right`` can be broadcast, ``left`` is repartitioned on ``partition_by``, so an
    aggregation that groups by those columns needs no further shuffle. Each ``partition_by`` value
    should have one row per join key, which bounds its output by the row count of ``right``.
    ``tile_side`` overrides the number of rows per tile side, for use when rows are large.
    """
    keys, spark = as_key_list(on), left.sparkSession
    n_partitions = fan_out_partitions(left)
    if fits_broadcast(right):
        return left.repartition(n_partitions, *as_key_list(partition_by)).join(
            broadcast(right), keys
        )
    rows_per_side = tile_side or PAIR_TILE_SIDE.get(spark)
    key_counts = _estimate_rows_per_key(left, keys, rows_per_side).withColumnRenamed(
        "n_rows", "_left"
    )
    key_counts = key_counts.join(
        _estimate_rows_per_key(right, keys, rows_per_side).toDF(*keys, "_right"),
        keys,
        "full",
    )
    key_counts = key_counts.fillna(1, ["_left", "_right"])
    n_matches = col("_left") * col("_right")
    grid = materialize(
        key_counts.filter(n_matches > rows_per_side * rows_per_side)
        .orderBy(n_matches.desc())
        .limit(MAX_SPLIT_KEYS)
        .select(
            *keys,
            _parts(left, "_left", rows_per_side).alias("_tile_rows"),
            _parts(right, "_right", rows_per_side).alias("_tile_columns"),
        )
    )
    join_keys = keys
    if get_size(grid).rows:
        left, right, join_keys = _assign_tiles(left, right, keys, grid)
    left = left.repartition(n_partitions, *join_keys)
    right = right.repartition(n_partitions, *join_keys)
    return left.join(right.hint("merge"), join_keys).drop("_tile_row", "_tile_column")


def _estimate_rows_per_key(df: DataFrame, keys: list[str], threshold: int) -> DataFrame:
    """Estimate ``n_rows`` per key by sampling, accurately near ``threshold``. For planning only."""
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    return aggregate_by_keys(
        df.sample(fraction, seed=0), *keys, n_rows=f"count(*) / {fraction}D"
    )


def _parts(df: DataFrame, count_col: str, rows_per_bucket: int) -> Column:
    max_buckets = MAX_PARTS_PER_TASK * parallelism(df.sparkSession)
    return least(ceil(col(count_col) / rows_per_bucket), lit(max_buckets)).cast("int")


def _salt_columns(df: DataFrame) -> list[str | Column]:
    """Return the columns to hash for a deterministic salt, so task retries pick the same tile.

    Computed floating-point values and collected lists can differ between attempts, so they are
    excluded. The partition id spreads out otherwise identical rows.
    """
    stable_types = (IntegralType, StringType, DateType, TimestampType)
    names = [
        field.name for field in df.schema if isinstance(field.dataType, stable_types)
    ]
    return [*names, spark_partition_id()]


def _assign_tiles(
    left: DataFrame, right: DataFrame, keys: list[str], grid: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add tile coordinates to both sides. A key that is not in ``grid`` gets a single tile."""
    grid = broadcast(
        grid.select(struct(*keys).alias("_key"), "_tile_rows", "_tile_columns")
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        n_buckets, n_replicas = (
            coalesce(f"{axis}s", lit(1)) for axis in (salt_col, replica_col)
        )
        # Struct comparison is null-safe, so a hot null key is salted too.
        return df.join(grid, struct(*keys) == col("_key"), "left").select(
            *df.columns,
            hash_bucket(n_buckets, *_salt_columns(df)).alias(salt_col),
            explode(sequence(lit(0), n_replicas - 1)).alias(replica_col),
        )

    return (
        salt_and_replicate(left, "_tile_row", "_tile_column"),
        salt_and_replicate(right, "_tile_column", "_tile_row"),
        [*keys, "_tile_row", "_tile_column"],
    )
