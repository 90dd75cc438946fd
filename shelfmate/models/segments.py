"""User segmentation: k-means clustering on the sets of items that users rated.

A user with ``n`` items is represented by the unit vector with ``1 / sqrt(n)`` at each of them. The
centroids have one dimension per catalogue item, so they are stored in a table with one row per item
instead of being broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    expr,
    lit,
    struct,
    when,
)

from shelfmate.operators.joins import lookup_join
from shelfmate.operators.ratings import USER_ITEM_KEY, rater_counts
from shelfmate.operators.similarity import set_fingerprint
from shelfmate.sources.scratch import LoopCheckpointer, materialize
from shelfmate.sources.sizes import project, get_size, aggregate_by_keys

# Round squared distances so that users with identical vectors always get the same segment.
DISTANCE_DECIMALS = 13


def user_taste_segments(
    ratings: DataFrame,
    n_segments: int = 12,
    tolerance: float = 0.025,
    max_steps: int = 100,
) -> DataFrame:
    """Return ``(user_id, n_items, segment, distance)``, with the distance to the segment centroid.

    Converges when the fraction of users closer to another centroid than to their own is at most
    ``tolerance``. A segment is empty only if there are too few distinct vectors to fill it.
    """
    ratings = project(materialize(ratings), *USER_ITEM_KEY)
    size_exprs = {f"size_{n}": f"count_if(nearest = {n})" for n in range(n_segments)}
    user_checkpointer = LoopCheckpointer(ratings.sparkSession)
    centroid_checkpointer = LoopCheckpointer(ratings.sparkSession)
    users, metrics = user_checkpointer.advance(
        _init_segments(ratings, n_segments), size_exprs
    )
    for _ in range(max_steps):
        segment_sizes = [metrics[name] for name in size_exprs]
        assignments = project(
            users, "user_id", "n_items", "fingerprint", segment="nearest"
        )
        users, metrics = user_checkpointer.advance(
            _with_centroid_distances(
                ratings, assignments, segment_sizes, centroid_checkpointer
            ),
            {
                **size_exprs,
                "unsettled": "count_if(nearest != segment)",
                "spread": "max(squared)",
            },
        )
        empty_segments = [n for n, size in enumerate(segment_sizes) if size == 0]
        if empty_segments and metrics["spread"]:
            reseeded = users.withColumn(
                "nearest", _reseed_empty_segments(users, empty_segments)
            )
            users, metrics = user_checkpointer.advance(reseeded, size_exprs)
        elif metrics["unsettled"] <= tolerance * get_size(users).rows:
            return project(
                users, "user_id", "n_items", "segment", distance="sqrt(squared)"
            )
    raise RuntimeError(f"the segments did not settle in {max_steps} steps")


def _init_segments(ratings: DataFrame, n_segments: int) -> DataFrame:
    """Seed a segment from each of the most rated items, plus one for users who rated none of them."""
    top_items = (
        rater_counts(ratings).orderBy(desc("n_raters"), "item_id").take(n_segments - 1)
    )
    top_item_ids = lit([row.item_id for row in top_items]).cast("array<bigint>")
    popularity_rank = array_position(top_item_ids, col("item_id"))
    return ratings.groupBy("user_id").agg(
        count("*").alias("n_items"),
        set_fingerprint("item_id").alias("fingerprint"),
        F.max(popularity_rank).cast("int").alias("nearest"),
    )


def _with_centroid_distances(
    ratings: DataFrame,
    users: DataFrame,
    segment_sizes: list[int],
    checkpointer: LoopCheckpointer,
) -> DataFrame:
    """Add each user's ``squared`` distance to their own centroid, and the ``nearest`` segment."""
    active_segments = [n for n, size in enumerate(segment_sizes) if size] or [0]
    centroid_exprs = [
        f"sum(if(segment = {n}, weight, 0)) / {segment_sizes[n] or 1} AS centre_{n}"
        for n in active_segments
    ]
    members = project(users, "user_id", "segment", weight="1 / sqrt(n_items)")
    centroids, squared_norms = checkpointer.advance(
        lookup_join(ratings, members, "user_id")
        .groupBy("item_id")
        .agg(*map(expr, centroid_exprs)),
        {str(n): f"sum(centre_{n} * centre_{n})" for n in active_segments},
    )

    def squared_distance(n: int) -> str:
        if n not in active_segments:
            return "double('inf')"
        unrounded = (
            f"1 - 2 * sum(centre_{n}) / sqrt(count(*)) + {squared_norms[str(n)] or 0}D"
        )
        return (
            f"abs(rint(({unrounded}) * 1e{DISTANCE_DECIMALS}) / 1e{DISTANCE_DECIMALS})"
        )

    distances_expr = (
        f"array({', '.join(map(squared_distance, range(len(segment_sizes))))}) AS gaps"
    )
    distances = (
        lookup_join(ratings, centroids, "item_id")
        .groupBy("user_id")
        .agg(expr(distances_expr))
    )
    nearest_segment = "int(array_position(gaps, array_min(gaps))) - 1"
    return users.join(distances, "user_id").selectExpr(
        *users.columns,
        "gaps[segment] AS squared",
        f"if(gaps[segment] = array_min(gaps), segment, {nearest_segment}) AS nearest",
    )


def _reseed_empty_segments(users: DataFrame, empty_segments: list[int]) -> Column:
    """Reseed each empty segment with one of the vectors farthest from their centroids."""
    vectors = aggregate_by_keys(
        users.filter("squared > 0"), "fingerprint", squared="max(squared)"
    )
    farthest = vectors.orderBy(desc("squared"), "fingerprint").take(len(empty_segments))
    segment = col("segment")
    for segment_id, vector in zip(empty_segments, farthest):
        fingerprint_parts = (lit(part).cast("bigint") for part in vector.fingerprint)
        segment = when(
            col("fingerprint") == struct(*fingerprint_parts), segment_id
        ).otherwise(segment)
    return segment
