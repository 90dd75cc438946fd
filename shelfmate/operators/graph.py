"""The co-occurrence graph: nodes are items, and edges are weighted by their shared raters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_or, coalesce, col, expr, lit

from shelfmate.functions.keys import rounded_desc
from shelfmate.operators.cooccurrence import (
    counts_and_large_groups,
    top_cooccurring_items,
)
from shelfmate.operators.joins import lookup_join
from shelfmate.operators.pairs import ITEM_PAIR
from shelfmate.operators.ratings import USER_ITEM_KEY
from shelfmate.operators.scoring import LIST_LENGTH, filter_ratings_by_users
from shelfmate.operators.solver import solve_symmetric
from shelfmate.operators.windows import top_k
from shelfmate.sources.scratch import LoopCheckpointer, materialize
from shelfmate.sources.sizes import project, aggregate_by_keys


def build_item_edges(counts: DataFrame) -> DataFrame:
    """Convert co-occurrence counts to weighted edges, excluding self-loops."""
    edges = counts.filter("item_id != other_item_id")
    return edges.selectExpr(*ITEM_PAIR, "double(n_users) AS weight")


def item_degrees(ratings: DataFrame) -> DataFrame:
    """Compute each rated item's weighted ``degree`` without generating item pairs."""
    with_counts = lookup_join(
        ratings,
        aggregate_by_keys(ratings, "user_id", n_others="count(*) - 1D"),
        "user_id",
    )
    return aggregate_by_keys(with_counts, "item_id", degree="sum(n_others)")


def item_components(ratings: DataFrame) -> DataFrame:
    """Label each item with its connected component's smallest item id, and item and user counts.

    Connecting each item to its raters' smallest item ids gives the same components as all pairs.
    """
    ratings = materialize(ratings)
    user_min_items = aggregate_by_keys(ratings, "user_id", low="min(item_id)")
    edges = lookup_join(ratings, user_min_items, "user_id").selectExpr(
        "item_id AS high", "low"
    )
    roots = contract_to_stars(edges.filter("high > low").distinct()).toDF(
        "item_id", "root"
    )
    user_indicators = ratings.select("item_id", lit(0).alias("n")).union(
        user_min_items.select("low", lit(1))
    )
    items = materialize(
        user_indicators.groupBy("item_id")
        .agg(F.sum("n").alias("n_anchored"))
        .join(roots, "item_id", "left")
        .select(
            "item_id", coalesce("root", "item_id").alias("component_id"), "n_anchored"
        )
    )
    component_sizes = aggregate_by_keys(
        items, "component_id", n_items="count(*)", n_users="sum(n_anchored)"
    )
    labelled = lookup_join(items, component_sizes, "component_id")
    return labelled.select("item_id", "component_id", "n_items", "n_users")


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire ``(high, low)`` edges until each node points to the smallest node in its component.

    This alternates the large-star and small-star steps of Kiveris et al. (2014), which halve long
    paths in every iteration and never increase the edge count.
    """
    checkpointer = LoopCheckpointer(edges.sparkSession)
    edges = materialize(edges)
    while True:
        min_neighbours = aggregate_by_keys(edges, "high", lowest="min(low)")
        large_star = lookup_join(
            edges, project(min_neighbours, "lowest", low="high"), "low", "left"
        ).selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS changed"
        )
        large_star, _ = checkpointer.advance(large_star, {})
        min_neighbours = aggregate_by_keys(large_star, "high", lowest="min(low)")
        small_star = lookup_join(large_star, min_neighbours, "high").selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "changed OR low != lowest AS changed",
        )
        updated_edges, metrics = checkpointer.advance(
            small_star.groupBy("high", "low").agg(bool_or("changed").alias("changed")),
            {"changed": "count_if(changed)"},
        )
        edges = project(updated_edges, "high", "low")
        if not metrics["changed"]:
            return edges


def item_pagerank(
    ratings: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each item's weighted PageRank, within a relative error of twice ``tolerance``.

    With degrees ``D`` and weights ``W``, the ranks of an undirected graph are proportional to
    ``D x`` where ``(D - damping W) x = 1``. Solving this takes far fewer passes than power iteration.
    """
    ratings = materialize(ratings)
    counts, large_groups = counts_and_large_groups(ratings)
    edges = materialize(build_item_edges(counts))

    def multiply_off_diagonal(vector: DataFrame) -> DataFrame:
        messages = lookup_join(edges, vector, "item_id")
        messages = messages.selectExpr(
            "other_item_id AS item_id", "weight * value AS value"
        )
        if large_groups:
            # Each item in a large group receives the sum over that group's other items.
            member_values = lookup_join(large_groups.members, vector, "item_id")
            group_totals = materialize(
                aggregate_by_keys(member_values, "giant", total="sum(value)")
            )
            with_totals = lookup_join(member_values, group_totals, "giant")
            messages = messages.union(
                with_totals.selectExpr("item_id", "total - value")
            )
        return messages.selectExpr("item_id", f"-{damping}D * value AS value")

    nodes = project(
        item_degrees(ratings), "item_id", diagonal="greatest(degree, 1D)", target="1D"
    )
    raw_ranks = project(
        solve_symmetric(nodes, multiply_off_diagonal, tolerance),
        "item_id",
        n="diagonal * x",
    )
    total = raw_ranks.select(F.sum("n")).scalar()
    return raw_ranks.select("item_id", (col("n") / total).alias("pagerank"))


def recommend_random_walk(
    ratings: DataFrame,
    users: DataFrame,
    k: int = LIST_LENGTH,
    n_steps: int = 4,
    n_neighbours: int = 10,
) -> DataFrame:
    """Recommend to ``users`` the unrated items with the most expected visits in a random walk.

    The walk starts at one of the user's items and moves to each item's top co-occurring items in
    proportion to shared raters. Probabilities are propagated exactly, without sampling.
    """
    ratings = materialize(ratings)
    transitions = materialize(
        top_cooccurring_items(ratings, n_neighbours).selectExpr(
            *ITEM_PAIR, "n_users / sum(n_users) OVER (PARTITION BY item_id) AS chance"
        )
    )
    user_ratings = filter_ratings_by_users(ratings, users)
    start_probabilities = aggregate_by_keys(
        user_ratings, "user_id", score="1 / count(*)"
    )
    distribution = lookup_join(
        user_ratings.select(*USER_ITEM_KEY), start_probabilities, "user_id"
    )
    visits = distribution.limit(0)
    for _ in range(n_steps):
        distribution = materialize(
            lookup_join(distribution, transitions, "item_id")
            .groupBy("user_id", col("other_item_id").alias("item_id"))
            .agg(expr("sum(score * chance)").alias("score"))
        )
        visits = visits.unionByName(distribution)
    scores = (
        visits.groupBy(*USER_ITEM_KEY)
        .agg(F.sum("score").alias("score"))
        .join(user_ratings, USER_ITEM_KEY, "left_anti")
    )
    top_items = top_k(scores, "user_id", [rounded_desc("score"), asc("item_id")], k)
    return top_items.select("user_id", "rank", "item_id", "score")
