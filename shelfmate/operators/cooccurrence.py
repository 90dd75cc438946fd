"""The item co-occurrence matrix and the item-to-item metrics derived from it.

``C(i, j)`` is the number of users who rated both ``i`` and ``j``, regardless of rating value. It is
symmetric, and ``C(i, i)`` is the number of raters of ``i``. ``ratings`` always has one row per
user and item.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    nullif,
)

from shelfmate.functions.keys import RANKING_DECIMALS, rounded_desc
from shelfmate.operators.joins import (
    join_one_to_one,
    semi_join,
    lookup_join,
    many_to_many_join,
)
from shelfmate.operators.pairs import (
    ITEM_PAIR,
    LargeGroups,
    count_candidate_pairs,
    count_pairs,
    count_partners,
    join_item_attributes,
    deduplicate_sets,
    frequent_itemsets,
    symmetrize,
    split_large_groups,
    top_partners,
    weighted_pairs,
)
from shelfmate.operators.ratings import rater_counts
from shelfmate.operators.windows import top_k
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import (
    union_by_position,
    filter_rows,
    project,
    get_size,
    aggregate_by_keys,
)


def to_rating_members(ratings: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert ratings to group membership rows, with one group of rated items per user."""
    return project(materialize(ratings), "item_id", *extra_cols, group_id="user_id")


def cooccurrence_counts(ratings: DataFrame) -> DataFrame:
    """Return the full co-occurrence matrix as ``(item_id, other_item_id, n_users)``."""
    return symmetrize(upper_triangle_counts(ratings))


def upper_triangle_counts(ratings: DataFrame) -> DataFrame:
    """Return the upper triangle of the matrix, where ``item_id <= other_item_id``."""
    return count_pairs(to_rating_members(ratings))[0].toDF(*ITEM_PAIR, "n_users")


def counts_and_large_groups(
    ratings: DataFrame, items: DataFrame | None = None
) -> tuple[DataFrame, LargeGroups | None]:
    """Return pair counts for regular users and, separately, the items of very large accounts.

    A single account that rated the whole catalogue would otherwise make the matrix dense.
    ``items`` restricts the counts to the matrix rows of those items.
    """
    if items is None:
        counts, large_groups = count_pairs(
            to_rating_members(ratings), spare_giants=True
        )
        return symmetrize(counts.toDF(*ITEM_PAIR, "n_users")), large_groups
    regular_members, large_groups = split_large_groups(to_rating_members(ratings))
    members, _ = deduplicate_sets(regular_members)
    selected_members = semi_join(members, project(items, "item_id"))
    other_members = project(members, "group_id", other_item_id="item_id")
    return (
        _count_users_per_pair(
            many_to_many_join(selected_members, other_members, "group_id", "item_id")
        ),
        large_groups,
    )


def cooccurrence_delta(
    existing_ratings: DataFrame, new_ratings: DataFrame
) -> DataFrame:
    """Return the increments to ``upper_triangle_counts`` from appending ``new_ratings``."""
    return _count_users_per_pair(incremental_pairs(existing_ratings, new_ratings))


def incremental_pairs(existing_ratings: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Return the item pairs created by ``new_ratings``, each representing ``weight`` users.

    The cost is the number of new ratings times their users' item counts, rather than quadratic in
    the item counts. Users with identical existing and new items are deduplicated before pairing.
    """
    members, _ = deduplicate_sets(
        union_by_position(
            project(existing_ratings, "item_id", group_id="user_id", is_fresh="false"),
            project(new_ratings, "item_id", group_id="user_id", is_fresh="true"),
        )
    )
    new_members = project(
        filter_rows(members, "is_fresh"), "group_id", "item_id", "weight"
    )
    other_members = project(members, "group_id", "is_fresh", other_item_id="item_id")
    pairs = many_to_many_join(new_members, other_members, "group_id", "item_id")
    return pairs.filter("NOT is_fresh OR item_id <= other_item_id").selectExpr(
        "least(item_id, other_item_id) AS item_id",
        "greatest(item_id, other_item_id) AS other_item_id",
        "weight",
    )


def top_cooccurring_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each item's top ``k`` items by shared raters, breaking ties by the smaller id."""
    return top_partners(to_rating_members(ratings), k).withColumnRenamed(
        "n_groups", "n_users"
    )


def related_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each item's top co-occurring items, with the ``share`` of its raters who rated them."""
    ratings = materialize(ratings)
    share = col("n_users") / col("n_raters")
    related = top_cooccurring_items(ratings, k).join(rater_counts(ratings), "item_id")
    return related.select(
        "item_id", "rank", "other_item_id", "n_users", share.alias("share")
    )


def similar_items_cosine(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each item's top ``k`` items by the cosine similarity of their rating vectors."""
    ratings = materialize(ratings)
    norms = filter_rows(
        aggregate_by_keys(ratings, "item_id", norm="sqrt(sum(rating * rating))"),
        "norm > 0",
    )
    members, large_groups = split_large_groups(
        to_rating_members(ratings, "rating"), few_kinds=True
    )
    agg_exprs = {"n_users": "sum(weight)", "dot": "sum(rating * other_rating * weight)"}
    dot_products = symmetrize(
        aggregate_by_keys(weighted_pairs(members), *ITEM_PAIR, **agg_exprs)
    )
    if large_groups:
        candidate_pairs = large_groups.pairs_with(
            _top_cosine_candidates(large_groups, norms, k)
        ).selectExpr("*", "0L", "0D")
        dot_products = aggregate_by_keys(
            dot_products.union(candidate_pairs),
            *ITEM_PAIR,
            n="sum(n_users)",
            dot="sum(dot)",
        )
        with_terms = join_item_attributes(
            dot_products, large_groups.holders, "left"
        ).withColumn("terms", _large_group_dot_terms())
        dot_products = with_terms.selectExpr(
            *ITEM_PAIR,
            "n + array_size(terms) AS n_users",
            "aggregate(terms, dot, (total, term) -> total + term) AS dot",
        )
    similarities = join_item_attributes(
        dot_products.filter("item_id != other_item_id"), norms
    ).selectExpr(*ITEM_PAIR, "n_users", "dot / (norm * other_norm) AS cosine")
    top_pairs = top_k(
        similarities, "item_id", [rounded_desc("cosine"), asc("other_item_id")], k
    )
    return top_pairs.select("item_id", "rank", "other_item_id", "n_users", "cosine")


def _large_group_dot_terms() -> Column:
    """Return an array of two items' rating products, one per large group containing both."""
    left_ratings, right_ratings = (
        map_from_arrays(f"{prefix}giants", f"{prefix}rating")
        for prefix in ("", "other_")
    )
    terms = map_values(map_zip_with(left_ratings, right_ratings, lambda _, a, b: a * b))
    return coalesce(array_compact(terms), array().cast("array<double>"))


def _top_cosine_candidates(
    large_groups: LargeGroups, norms: DataFrame, k: int
) -> DataFrame:
    """Select the top-``k`` candidates for item pairs that co-occur only in large groups.

    Items with the same signature (large groups and their ratings) have the same dot product with
    a given item. The best candidates therefore have the smallest norms if that product is
    positive, the largest norms if it is negative, and the smallest ids if it is zero.
    """
    signature_cols = ["giants", "rating"]
    id_order = [asc("item_id")]
    items = materialize(join_one_to_one(large_groups.holders, norms, "item_id"))
    signatures = aggregate_by_keys(items, *signature_cols, norm="max(norm)").withColumn(
        "giant", explode("giants")
    )
    signatures = materialize(signatures)
    other_signatures = project(
        signatures, "giant", other_giants="giants", other_rating="rating"
    )
    scale = F.abs(
        aggregate(_large_group_dot_terms(), lit(0.0), lambda acc, x: acc + x)
    ) / col("norm")
    min_scale = (
        many_to_many_join(signatures, other_signatures, "giant", signature_cols)
        .agg(F.min(nullif(scale, lit(0))))
        .first()[0]
    )
    # Two cosines can tie after rounding if 1 / norm differs by less than this.
    tie_tolerance = 2 / 10**RANKING_DECIMALS / (min_scale or 1)

    candidate_dfs = [top_k(items, signature_cols, id_order, k + 1)]
    for sign in ("+", "-"):
        scored = project(items, "item_id", *signature_cols, merit=f"{sign}1 / norm")
        top_items = top_k(scored, signature_cols, [desc("merit")], k + 1)
        candidates = lookup_join(
            scored,
            aggregate_by_keys(top_items, *signature_cols, bar="min(merit)"),
            signature_cols,
        )
        candidates = candidates.filter(col("merit") >= col("bar") - tie_tolerance)
        candidate_dfs.append(
            top_k(candidates, [*signature_cols, "merit"], id_order, k + 1)
        )
    return union_by_position(*(df.select("item_id") for df in candidate_dfs))


def nearest_neighbours(ratings: DataFrame, k: int = 50) -> DataFrame:
    """Return each item's ``k`` nearest neighbours as ``(item_id, other_item_id, weight)``.

    The weight is ``C(i, j) / sqrt(C(i, i) * C(j, j))``, which corrects for popularity bias.
    """
    ratings = materialize(ratings)
    item_rater_counts = materialize(rater_counts(ratings))
    # Two items' weights can tie after rounding if 1 / sqrt(n_raters) differs by less than this.
    tie_tolerance = math.sqrt(get_size(ratings).rows) / 10**RANKING_DECIMALS

    def select_least_rated(large_group_items: DataFrame) -> DataFrame:
        items = materialize(
            join_one_to_one(large_group_items, item_rater_counts, "item_id")
        )
        least_rated = top_k(items, "giants", [asc("n_raters")], k + 1)
        candidates = lookup_join(
            items,
            aggregate_by_keys(least_rated, "giants", most="max(n_raters)"),
            "giants",
        )
        candidates = candidates.filter(
            f"1 / sqrt(most) - 1 / sqrt(n_raters) <= {tie_tolerance}D"
        )
        return top_k(candidates, ["giants", "n_raters"], [asc("item_id")], k + 1)

    pairs = count_candidate_pairs(to_rating_members(ratings), select_least_rated)
    weights = join_item_attributes(pairs, item_rater_counts).selectExpr(
        *ITEM_PAIR, "n_groups / sqrt(double(n_raters) * other_n_raters) AS weight"
    )
    order = [rounded_desc("weight"), asc("other_item_id")]
    return top_k(weights, "item_id", order, k).drop("rank")


def frequent_pairs(ratings: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Find the pairs rated by at least a ``min_support`` fraction of users, smaller id first.

    Only items that meet the minimum support individually are paired. There are few of them
    regardless of catalogue size, so exact counts are as cheap as approximate ones.
    """
    ratings = materialize(ratings)
    return _pairs_with_min_support(
        ratings,
        max(1, math.ceil(round(min_support * _count_distinct_users(ratings), 6))),
    )


def association_rules(ratings: DataFrame, min_users: int = 5) -> DataFrame:
    """Find item-to-item association rules with lift above 1, with their support and confidence."""
    ratings = materialize(ratings)
    total_users = _count_distinct_users(ratings)
    return _positively_associated_pairs(ratings, min_users, total_users).selectExpr(
        *ITEM_PAIR,
        "n_users",
        f"try_divide(n_users, {total_users}) AS support",
        "n_users / n_raters AS confidence",
        f"double(n_users) * {total_users} / (double(n_raters) * other_n_raters) AS lift",
    )


def significant_cooccurrences(
    ratings: DataFrame, k: int = 10, min_users: int = 3
) -> DataFrame:
    """Return each item's top ``k`` positively associated items by log-likelihood ratio.

    Raw counts favour popular items, and lift is noisy for rare ones. The log-likelihood ratio
    (Dunning, 1993) accounts for both effect size and sample size.
    """
    ratings = materialize(ratings)
    total_users = _count_distinct_users(ratings)
    a = "double(n_raters)"
    b = "double(other_n_raters)"
    not_a = f"({total_users} - {a})"
    not_b = f"({total_users} - {b})"
    contingency_cells = [
        ("n_users", a, b),
        (f"({a} - n_users)", a, not_b),
        (f"({b} - n_users)", not_a, b),
        (f"({not_a} - {b} + n_users)", not_a, not_b),
    ]
    terms = (
        f"if({n} > 0, {n} * ln({n} / {x} * {total_users} / {y}), 0)"
        for n, x, y in contingency_cells
    )
    pairs = _positively_associated_pairs(ratings, min_users, total_users)
    scored = pairs.withColumn("llr", expr(f"2 * ({' + '.join(terms)})"))
    top_pairs = top_k(scored, "item_id", [rounded_desc("llr"), asc("other_item_id")], k)
    return top_pairs.select("item_id", "rank", "other_item_id", "n_users", "llr")


def user_scoring_load(ratings: DataFrame) -> DataFrame:
    """Return each user's item count, share of all item pairs, and number of scoring terms."""
    ratings = materialize(ratings)
    row_lengths = materialize(count_partners(to_rating_members(ratings)))
    terms = lookup_join(ratings, row_lengths, "item_id")
    users = materialize(
        aggregate_by_keys(
            terms, "user_id", n_items="count(*)", n_terms="sum(n_partners)"
        )
    )
    n_pairs = F.pow("n_items", 2)
    share = n_pairs / users.select(F.sum(n_pairs)).scalar()
    return users.select("user_id", "n_items", share.alias("pair_share"), "n_terms")


def _count_users_per_pair(pairs: DataFrame) -> DataFrame:
    return aggregate_by_keys(pairs, *ITEM_PAIR, n_users="sum(weight)")


def _count_distinct_users(ratings: DataFrame) -> int:
    return ratings.select("user_id").distinct().count()


def _positively_associated_pairs(
    ratings: DataFrame, min_users: int, total_users: int
) -> DataFrame:
    """Return the ordered pairs with lift above 1, compared using exact decimal arithmetic."""
    pairs = join_item_attributes(
        symmetrize(_pairs_with_min_support(ratings, min_users)), rater_counts(ratings)
    )
    observed = col("n_users").cast("decimal(18,0)") * total_users
    return pairs.filter(
        observed > col("n_raters").cast("decimal(18,0)") * col("other_n_raters")
    )


def _pairs_with_min_support(ratings: DataFrame, min_users: int) -> DataFrame:
    pairs = frequent_itemsets(to_rating_members(ratings), min_users, max_size=2)
    return pairs.selectExpr(
        "item_ids[0] AS item_id", "item_ids[1] AS other_item_id", "n_groups AS n_users"
    )
