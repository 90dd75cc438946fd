"""Convert between long-format tables and sparse vectors of parallel arrays, one per user or item.

An unchunked vector must fit in one row. If a user or item may be too large for that, pass
``piece_size`` to split vectors into chunks. Every row then has a zero-based chunk index ``piece``
and a chunk count ``n_pieces``, even for short vectors. Concatenating the chunks in index order
gives the full vector. Unpacking handles both forms the same way.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from shelfmate.functions.keys import hash_bucket
from shelfmate.operators.joins import Keys, as_key_list, lookup_join
from shelfmate.operators.windows import with_preceding_aggregate
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import filter_rows, get_max_row_count, aggregate_by_keys

# Recommended number of entries per chunk of a stored vector.
VECTOR_CHUNK_SIZE = 50_000

# Mappings from long-format columns to array columns, one per vector type.
USER_VECTOR_COLUMNS = {"item_id": "item_ids", "rating": "ratings"}
RATER_VECTOR_COLUMNS = {"user_id": "user_ids", "rating": "ratings"}
COUNT_VECTOR_COLUMNS = {"other_item_id": "other_item_ids", "n_users": "n_users"}


def pack_vectors(
    df: DataFrame,
    key: Keys,
    column_mapping: dict[str, str],
    piece_size: int | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Collect the source columns of ``column_mapping`` into arrays, sorted by the first column.

    With ``n_partitions``, the result is partitioned like a table with that many buckets.
    """
    keys, chunk_count_cols = as_key_list(key), []
    if piece_size:
        df = assign_chunks(df, *keys, next(iter(column_mapping)), piece_size)
        keys = [*keys, "piece"]
        chunk_count_cols = ["n_pieces"]
    partitioned = df.repartition(n_partitions, *keys) if n_partitions else df
    entries = sort_array(collect_list(struct(*column_mapping)))
    packed = partitioned.groupBy(*keys, *chunk_count_cols).agg(entries.alias("entries"))
    array_cols = (
        col("entries")[column].alias(name) for column, name in column_mapping.items()
    )
    return packed.select(*keys, *chunk_count_cols, *array_cols)


def assign_chunks(df: DataFrame, key: str, order: str, piece_size: int) -> DataFrame:
    """Add ``piece`` and ``n_pieces``, chunking each key's rows by the numeric ``order`` column."""
    # Spark would drop a literal zero from the join keys and then fail to use the bucketing.
    df = materialize(df)
    single_chunk_cols = {"piece": hash_bucket(1, key), "n_pieces": lit(1)}
    chunk_counts = aggregate_by_keys(
        df, key, n_pieces=f"int(ceil(count(*) / {piece_size}))"
    )
    large_keys = filter_rows(chunk_counts, "n_pieces > 1")
    if get_max_row_count(df) <= piece_size or large_keys.isEmpty():
        return df.withColumns(single_chunk_cols)
    large_keys = materialize(large_keys)
    numbered = with_preceding_aggregate(
        materialize(lookup_join(df, large_keys, key)), key, order, "sum", lit(1), "_n"
    )
    chunked = numbered.withColumn(
        "piece", expr(f"int(coalesce(_n, 0) DIV {piece_size})")
    ).drop("_n")
    return (
        lookup_join(df, large_keys, key, "left_anti")
        .withColumns(single_chunk_cols)
        .unionByName(chunked)
    )


def row_key(key: str, piece_size: int | None) -> list[str]:
    """Return the primary key columns of a vector table."""
    return [key, "piece"] if piece_size else [key]


def unpack_vectors(
    vectors: DataFrame, key: Keys, column_mapping: dict[str, str]
) -> DataFrame:
    """Explode vectors into one row per array element; the inverse of ``pack_vectors``."""
    return vectors.select(
        *as_key_list(key),
        inline(arrays_zip(*column_mapping.values())).alias(*column_mapping),
    )


def user_vectors(
    ratings: DataFrame, piece_size: int | None = None, n_partitions: int | None = None
) -> DataFrame:
    """Pack ratings as ``(user_id, item_ids, ratings)``."""
    return pack_vectors(
        ratings, "user_id", USER_VECTOR_COLUMNS, piece_size, n_partitions
    )


def transpose_ratings(vectors: DataFrame) -> DataFrame:
    """Explode user vectors into ``(item_id, user_id, rating)``, one row per rating."""
    return unpack_vectors(vectors, "user_id", USER_VECTOR_COLUMNS).select(
        "item_id", "user_id", "rating"
    )


def cooccurrence_vectors(
    counts: DataFrame, piece_size: int | None = None, n_partitions: int | None = None
) -> DataFrame:
    """Pack co-occurrence counts as ``(item_id, other_item_ids, n_users)``."""
    return pack_vectors(
        counts, "item_id", COUNT_VECTOR_COLUMNS, piece_size, n_partitions
    )


def union_item_records(count_vectors: DataFrame, item_ratings: DataFrame) -> DataFrame:
    """Union count vectors and item ratings, tagging each row with its ``kind``.

    Chunked vectors keep their ``piece`` and ``n_pieces``, which are null for rating rows.
    """
    ratings = item_ratings.select(
        "item_id", lit("rating").alias("kind"), *RATER_VECTOR_COLUMNS
    )
    counts = count_vectors.withColumn("kind", lit("counts"))
    return ratings.unionByName(counts, allowMissingColumns=True)


def item_profiles(
    item_ratings: DataFrame,
    count_vectors: DataFrame,
    piece_size: int | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Full-join each item's raters and ratings to its count vector, with empty arrays for nulls.

    Pass ``piece_size`` if and only if the count vectors are chunked; the profiles then also have a
    ``piece`` column. If the vectors are stored in ``n_buckets`` buckets by their ``row_key``, the
    ratings are repartitioned to match, which avoids shuffling the much larger vectors.
    """
    keys = row_key("item_id", piece_size)
    array_cols = [*RATER_VECTOR_COLUMNS.values(), *COUNT_VECTOR_COLUMNS.values()]
    raters = pack_vectors(
        item_ratings, "item_id", RATER_VECTOR_COLUMNS, piece_size, n_buckets
    )
    profiles = raters.join(count_vectors, keys, "full")
    return profiles.select(
        *keys, *(coalesce(name, array()).alias(name) for name in array_cols)
    )


def unpack_profiles(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unpack item profiles into ratings and co-occurrence counts."""
    return unpack_vectors(profiles, "item_id", RATER_VECTOR_COLUMNS), unpack_vectors(
        profiles, "item_id", COUNT_VECTOR_COLUMNS
    )
