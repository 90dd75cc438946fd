"""Top-k recommendations from a pruned co-occurrence matrix, with bounds on the pruning error.

Most entries of the co-occurrence matrix are small. Both jobs here score without them, use a bound
to check which users' results are reliable, and fall back to exact scoring for the other users only.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, expr

from shelfmate.operators.cooccurrence import counts_and_large_groups, to_rating_members
from shelfmate.operators.joins import join_one_to_one, semi_join, lookup_join
from shelfmate.operators.matrix import multiply_top_k
from shelfmate.operators.pairs import ITEM_PAIR, symmetrize, count_repeated_pairs
from shelfmate.operators.ratings import USER_ITEM_KEY
from shelfmate.operators.scoring import (
    LIST_LENGTH,
    top_k_items,
    large_group_products,
    filter_ratings_by_users,
    recommend,
    score_columns,
)
from shelfmate.operators.windows import top_k
from shelfmate.sources.scratch import materialize, materialize_with_metrics
from shelfmate.sources.sizes import filter_rows, project, get_size, aggregate_by_keys


def recommend_sparse(ratings: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the same result as ``recommend``, much faster if most item pairs share a single user.

    That is typical of purchases from a large catalogue. Subtracting one from every count removes
    those pairs. It lowers the score of a user's rated items by exactly the sum of that user's
    ratings, and of other items by at most that. So a top-k list of only rated items is exact.
    """
    ratings = materialize(ratings)
    counts, large_groups = count_repeated_pairs(to_rating_members(ratings))
    reduced_counts = symmetrize(
        counts.selectExpr(*ITEM_PAIR, "n_groups - 1 AS n_users")
    )
    top_items = materialize(
        top_k_items(ratings, reduced_counts, k, giants=large_groups)
    )

    rated_top_items = join_one_to_one(
        filter_rows(top_items, "score > 0"),
        project(ratings, *USER_ITEM_KEY),
        USER_ITEM_KEY,
        "left_semi",
    )
    completeness = aggregate_by_keys(rated_top_items, "user_id", full=f"count(*) = {k}")
    if large_groups:
        heavy_users = project(
            aggregate_by_keys(large_groups.members, "giant"), user_id="giant"
        )
        completeness = join_one_to_one(
            completeness, heavy_users, "user_id", "left_anti"
        )
    # The bound requires non-negative ratings, and small integers sum without rounding error.
    all_small_integers = "bool_and(rating BETWEEN 0 AND 1e6 AND rating = rint(rating))"
    user_stats = aggregate_by_keys(
        ratings, "user_id", total="sum(rating)", counted=all_small_integers
    )
    user_stats = materialize(
        user_stats.join(completeness, "user_id", "left").selectExpr(
            "user_id", "total", "(counted AND full) <=> true AS settled"
        )
    )
    accepted = lookup_join(top_items, filter_rows(user_stats, "settled"), "user_id")
    accepted = accepted.selectExpr(
        "user_id", "rank", "item_id", "score + total AS score"
    )
    fallback_users = filter_rows(user_stats, "NOT settled")
    return (
        accepted.union(recommend(ratings, k, fallback_users))
        if get_size(fallback_users).rows
        else accepted
    )


def approx_recommend(
    ratings: DataFrame,
    k: int = LIST_LENGTH,
    n_neighbours: int = 40,
    max_uncertain_fraction: float = 0.1,
) -> DataFrame:
    """Return each user's approximate top ``k`` items, ranked by ``estimated_score``.

    In every list, all but ``max_uncertain_fraction`` of the items are guaranteed to score at least
    as high as the user's true ``k``-th best. Each matrix row is truncated to its ``n_neighbours``
    largest counts, and the rest are assumed to equal the next largest, which gives upper bounds to
    rank by. A recommended item is certain if its lower bound reaches the upper bound of every item
    outside the list. Users with too many uncertain items are scored exactly, so ``n_neighbours``
    affects the cost but not the guarantee.
    """
    ratings = materialize(ratings)
    counts, large_groups = counts_and_large_groups(ratings)
    counts = materialize(counts)
    top_counts = _truncate_counts(counts, max(n_neighbours, k))
    rating_matrix = project(ratings, *USER_ITEM_KEY, "rating")
    cells = multiply_top_k(
        (
            filter_rows(rating_matrix, "rating > 0"),
            project(top_counts, *ITEM_PAIR, excess="n_users - tail"),
        ),
        (
            filter_rows(rating_matrix, "rating <= 0"),
            project(top_counts, *ITEM_PAIR, "n_users"),
        ),
        *large_group_products(rating_matrix, large_groups),
        k=k + 1,
    )
    ranked = materialize(cells.select("rank", *score_columns(ratings)))

    next_best_score = f"max(if(rank > {k}, score, NULL)) OVER (PARTITION BY user_id)"
    is_uncertain = f"(score - gap < greatest({next_best_score}, 0)) <=> true"
    with_uncertainty, metrics = materialize_with_metrics(
        ranked.join(_tail_bounds(ratings, ranked, top_counts), USER_ITEM_KEY, "left")
        .withColumn("doubtful", expr(is_uncertain))
        .filter(col("rank") <= k)
        .withColumn("doubt", expr("avg(int(doubtful)) OVER (PARTITION BY user_id)")),
        {"worst": "coalesce(max(doubt), 0)"},
    )
    accepted = with_uncertainty.filter(
        col("doubt") <= max_uncertain_fraction
    ).selectExpr(
        "user_id", "rank", "item_id", "score + coalesce(slack, 0) AS estimated_score"
    )
    if metrics["worst"] <= max_uncertain_fraction:
        return accepted
    fallback_ratings = filter_ratings_by_users(
        ratings, filter_rows(with_uncertainty, col("doubt") > max_uncertain_fraction)
    )
    fallback_counts = semi_join(counts, project(fallback_ratings, "item_id"))
    return accepted.union(
        top_k_items(fallback_ratings, fallback_counts, k, giants=large_groups)
    )


def _truncate_counts(counts: DataFrame, n_neighbours: int) -> DataFrame:
    """Keep each item's largest counts and add ``tail``: its largest dropped count, or zero."""
    order = [desc("n_users"), asc("other_item_id")]
    tail = expr(
        f"max(if(rank > {n_neighbours}, n_users, 0)) OVER (PARTITION BY item_id)"
    )
    top_counts = top_k(counts, "item_id", order, n_neighbours + 1).withColumn(
        "tail", tail
    )
    return materialize(top_counts.filter(col("rank") <= n_neighbours))


def _tail_bounds(
    ratings: DataFrame, candidates: DataFrame, top_counts: DataFrame
) -> DataFrame:
    """Compute bounds on the candidate scores of users who rated an item with truncated counts.

    The upper bound is ``score + slack``, and the lower bound is the upper bound minus ``gap``.
    """
    tails = project(
        filter_rows(top_counts, "rank = 1 AND tail > 0"), "tail", source="item_id"
    )
    source_ratings = lookup_join(
        project(ratings, "user_id", "rating", source="item_id"), tails, "source"
    )
    retained_pairs = project(
        top_counts, source="item_id", item_id="other_item_id", known="true"
    )
    terms = lookup_join(source_ratings, project(candidates, *USER_ITEM_KEY), "user_id")
    return aggregate_by_keys(
        lookup_join(terms, retained_pairs, ["source", "item_id"], "left"),
        *USER_ITEM_KEY,
        slack="sum(greatest(rating, 0) * tail)",
        gap="sum(if(known, 0, abs(rating) * tail))",
    )
