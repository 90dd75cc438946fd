"""The latest rating per user and item, and summary statistics of those ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
)

from shelfmate.functions.keys import format_year_month, to_utc_date
from shelfmate.functions.parsing import is_finite
from shelfmate.operators.joins import join_one_to_one, lookup_join
from shelfmate.operators.windows import global_rank, with_preceding_aggregate
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import project, aggregate_by_keys

USER_ITEM_KEY = ["user_id", "item_id"]
# A HyperLogLog sketch has at most 2**14 registers, for a standard error under 1%.
SKETCH_PRECISION = 14


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep the rating events that have a user, an item and a finite rating."""
    events_with_keys = events.filter("user_id IS NOT NULL AND item_id IS NOT NULL")
    return events_with_keys.filter(is_finite(col("rating")))


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Keep the valid events that also have an event time."""
    return filter_valid_events(events).filter(col("rated_at").isNotNull())


def latest_ratings(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate valid events by user and item, keeping the ``rating`` with the highest ``seq``.

    ``extra_cols`` names additional columns to take from that event. Events that share a ``seq``
    must be exact duplicates.
    """
    latest_values = [
        max_by(name, "seq").alias(name) for name in ("rating", *extra_cols)
    ]
    return filter_valid_events(events).groupBy(*USER_ITEM_KEY).agg(*latest_values)


def purchase_ratings(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Derive implicit ratings: the number of a customer's orders that contain each part."""
    order_customers = orders.select(
        col("o_orderkey").alias("l_orderkey"), "o_custkey"
    ).dropna()
    order_parts = lineitem.select("l_orderkey", "l_partkey").dropna().distinct()
    return (
        lookup_join(order_parts, order_customers, "l_orderkey")
        .groupBy(col("o_custkey").alias("user_id"), col("l_partkey").alias("item_id"))
        .agg(count("*").cast("double").alias("rating"))
    )


def leave_last_out_split(
    events: DataFrame, min_ratings: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split the latest ratings into a training set and a held-out set.

    For each user with at least ``min_ratings`` ratings, the last one to arrive is held out.
    """
    ratings = materialize(latest_ratings(events, "seq"))
    last_rating_aggs = {name: f"max_by({name}, seq)" for name in ("item_id", "rating")}
    last_per_user = aggregate_by_keys(
        ratings, "user_id", **last_rating_aggs, n="count(*)"
    )
    held_out = materialize(last_per_user.filter(col("n") >= min_ratings).drop("n"))
    training = join_one_to_one(
        ratings.drop("seq"),
        project(held_out, *USER_ITEM_KEY),
        USER_ITEM_KEY,
        "left_anti",
    )
    return materialize(training), held_out


def rater_counts(ratings: DataFrame) -> DataFrame:
    """Count the raters of each item, as ``(item_id, n_raters)``."""
    return aggregate_by_keys(ratings, "item_id", n_raters="count(*)")


def with_popularity_rank(items: DataFrame) -> DataFrame:
    """Rank items from 1 by ``n_raters`` descending, breaking ties by the smaller id."""
    return global_rank(items, [desc("n_raters"), asc("item_id")], "popularity_rank")


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute each item's count, mean, standard deviation, exact median and popularity rank.

    Everything is computed from a histogram of each item's values, so no task holds all the
    ratings of a popular item.
    """
    histogram = materialize(
        aggregate_by_keys(ratings, "item_id", "rating", n="count(*)")
    )
    totals = aggregate_by_keys(
        histogram, "item_id", n_raters="sum(n)", mean_rating="sum(rating * n) / sum(n)"
    )
    cumulative = with_preceding_aggregate(
        histogram, "item_id", "rating", "sum", col("n"), "below"
    )
    lower_median = "max(rating) FILTER (WHERE 2 * below < n_raters)"
    upper_median = "max(rating) FILTER (WHERE 2 * below <= n_raters)"
    stats = aggregate_by_keys(
        lookup_join(cumulative.fillna({"below": 0}), totals, "item_id"),
        *totals.columns,
        stddev_rating="sqrt(sum(n * pow(rating - mean_rating, 2)) / n_raters)",
        median_rating=f"{lower_median} / 2 + {upper_median} / 2",
    )
    return with_popularity_rank(stats)


def rater_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact row count and a HyperLogLog sketch of the users per item and UTC month."""
    return (
        filter_timestamped_events(events)
        .groupBy("item_id", format_year_month(to_utc_date("rated_at")).alias("month"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("user_id", SKETCH_PRECISION).alias("raters"),
        )
    )


def estimate_raters(sketches: DataFrame) -> DataFrame:
    """Estimate each item's distinct raters per month and, as period ``all``, over all months."""
    monthly = sketches.select(
        "item_id", col("month").alias("period"), "n_rows", "raters"
    )
    overall = sketches.groupBy("item_id", lit("all").alias("period")).agg(
        F.sum("n_rows").alias("n_rows"), hll_union_agg("raters").alias("raters")
    )
    return monthly.unionByName(overall).select(
        "item_id", "period", "n_rows", hll_sketch_estimate("raters").alias("n_raters")
    )
