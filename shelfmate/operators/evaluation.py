"""Offline evaluation of co-occurrence recommendations: held-out accuracy and item exposure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, log2

from shelfmate.operators.cooccurrence import counts_and_large_groups
from shelfmate.operators.ratings import USER_ITEM_KEY
from shelfmate.operators.scoring import (
    LIST_LENGTH,
    popular_items,
    recommend,
    score_terms_for_targets,
)
from shelfmate.sources.scratch import materialize


def ranking_metrics(
    recommendations: DataFrame, held_out: DataFrame, method: str
) -> DataFrame:
    """Compute hit rate and NDCG against one held-out item per user; empty if ``held_out`` is."""
    gain = coalesce(1 / log2(1 + col("rank")), lit(0.0))
    return (
        held_out.join(recommendations, USER_ITEM_KEY, "left")
        .groupBy(lit(method).alias("method"))
        .agg(
            count("*").alias("n_users"),
            count("rank").alias("n_hits"),
            (count("rank") / count("*")).alias("hit_rate"),
            avg(gain).alias("ndcg"),
        )
    )


def evaluate_recommendations(
    training: DataFrame, held_out: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compare co-occurrence recommendations of unrated items with a popularity baseline."""
    training = materialize(training)
    held_out = materialize(held_out)
    cooccurrence_recs = recommend(training, k, users=held_out, unrated_only=True)
    popularity_recs = popular_items(training, held_out, training, k)
    return ranking_metrics(cooccurrence_recs, held_out, "cooccurrence").union(
        ranking_metrics(popularity_recs, held_out, "popularity")
    )


def predict_ratings_weighted(training: DataFrame, held_out: DataFrame) -> DataFrame:
    """Predict each held-out rating as the user's mean rating, weighted by co-occurrence.

    ``prediction`` is null if the item does not co-occur with any item the user rated.
    """
    training = materialize(training)
    held_out = materialize(held_out)
    terms = score_terms_for_targets(
        held_out, training, *counts_and_large_groups(training)
    )
    predictions = terms.groupBy(*USER_ITEM_KEY).agg(
        F.sum("n_users").alias("weight"),
        (F.sum("partial_score") / F.sum("n_users")).alias("prediction"),
    )
    return held_out.join(predictions, USER_ITEM_KEY, "left").fillna({"weight": 0})


def recommendation_exposure(
    ratings: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Count each item's raters and its recommendations: total, ranked first, and to non-raters."""
    is_recommended = col("rank").isNotNull()
    return (
        ratings.join(recommendations, USER_ITEM_KEY, "full")
        .groupBy("item_id")
        .agg(
            count("rating").alias("n_raters"),
            count_if(is_recommended).alias("n_lists"),
            count_if(col("rank") == 1).alias("n_first"),
            count_if(is_recommended & col("rating").isNull()).alias("n_new"),
        )
    )
