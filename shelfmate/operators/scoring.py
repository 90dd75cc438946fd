"""Scores and top-k recommendations from ratings and item-to-item weights.

A user's score for item ``j`` is the sum of ``rating(i) * C(i, j)`` over the items ``i`` they
rated. An item is a candidate if it has at least one such term, even when the sum is zero or
negative. Recommendations are ``(user_id, rank, item_id, score)`` rows, ordered by score descending
with ties broken by the smaller item id.

Scores do not depend on partitioning. Ratings such as half stars sum exactly in floating point.
Ratings such as 3.7 do not, so a user who has them gets their ratings split into digits, which are
multiplied and summed separately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, asc, col, count, desc, expr, lit

from shelfmate.functions.keys import RANKING_DECIMALS, hash_bucket
from shelfmate.operators.cooccurrence import counts_and_large_groups
from shelfmate.operators.digits import sum_digits, split_digits
from shelfmate.operators.joins import (
    fan_out_partitions,
    join_one_to_one,
    semi_join,
    lookup_join,
    many_to_many_join,
)
from shelfmate.operators.leaders import leader_pass
from shelfmate.operators.matrix import (
    Factors,
    MatrixProduct,
    entries_per_block,
    multiply_top_k,
)
from shelfmate.operators.pairs import ITEM_PAIR, LargeGroups
from shelfmate.operators.ratings import (
    USER_ITEM_KEY,
    rater_counts,
    with_popularity_rank,
)
from shelfmate.operators.threshold import (
    find_column_candidates,
    find_row_candidates,
    measure_rows,
    compute_product_stats,
)
from shelfmate.operators.vectors import pack_vectors
from shelfmate.operators.windows import top_k
from shelfmate.session import HOT_KEY_ROWS
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import (
    union_by_position,
    filter_rows,
    project,
    aggregate_by_keys,
)

LIST_LENGTH = 10


def partial_scores(
    ratings: DataFrame, counts: DataFrame, giants: LargeGroups | None = None
) -> DataFrame:
    """Return one ``(user_id, source_item_id, item_id, partial_score)`` row per score term.

    Only the counts of the rated items are shuffled or broadcast, and only those rows get the
    contribution of the heavy users (``giants``) that the counts exclude.
    """
    ratings = materialize(_rating_matrix(ratings))
    rated_items = materialize(aggregate_by_keys(ratings, "item_id"))
    rated_item_counts = lookup_join(
        project(counts, *ITEM_PAIR, "n_users"), rated_items, "item_id", "left_semi"
    )
    if giants:
        large_group_pairs = giants.pairs_with(rated_items).selectExpr(
            "other_item_id", "item_id", "1L"
        )
        rated_item_counts = aggregate_by_keys(
            rated_item_counts.union(large_group_pairs),
            *ITEM_PAIR,
            n_users="sum(n_users)",
        )
    return many_to_many_join(
        ratings, materialize(rated_item_counts), "item_id", USER_ITEM_KEY
    ).select(
        "user_id",
        col("item_id").alias("source_item_id"),
        col("other_item_id").alias("item_id"),
        (col("rating") * col("n_users")).alias("partial_score"),
    )


def sum_scores(partials: DataFrame) -> DataFrame:
    """Sum finite partial scores into ``(user_id, item_id, score)``, independently of row order.

    Input with a ``place`` column is treated as already split by ``digits.split_digits``.
    """
    if "place" not in partials.columns:
        partials = split_digits(
            partials.select(*USER_ITEM_KEY, "partial_score"), "partial_score"
        )
    return sum_digits(partials, USER_ITEM_KEY, "partial_score").toDF(
        *USER_ITEM_KEY, "score"
    )


def all_scores(
    ratings: DataFrame,
    counts: DataFrame,
    unrated_only: bool = False,
    giants: LargeGroups | None = None,
) -> DataFrame:
    """Compute ``(user_id, item_id, score)`` for every candidate, without a row per score term."""
    exact_factors, fallback_scores = _exact_factors_and_fallback_scores(
        ratings, counts, unrated_only, giants
    )
    return union_by_position(
        exact_factors.cells().select(*score_columns(ratings)), *fallback_scores
    )


def top_k_per_user(scores: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Rank each user's items by score and keep the top ``k``."""
    return _select_list_columns(
        top_k(scores, "user_id", [desc("score"), asc("item_id")], k)
    )


def top_k_items(
    ratings: DataFrame,
    counts: DataFrame,
    k: int = LIST_LENGTH,
    unrated_only: bool = False,
    giants: LargeGroups | None = None,
) -> DataFrame:
    """Return the top ``k`` candidates of every user in ``ratings``, using the given counts.

    ``giants`` holds the heavy users, if any, that the counts exclude.
    """
    rated = materialize(_rating_matrix(ratings))
    scores = top_candidate_scores(rated, counts, k, unrated_only, giants)
    # The tiles already applied a partial top-k; repartition so the window does not repeat it
    # before its shuffle.
    return top_k_per_user(scores.repartition(fan_out_partitions(rated), "user_id"), k)


def top_candidate_scores(
    ratings: DataFrame,
    counts: DataFrame,
    k: int,
    unrated_only: bool,
    giants: LargeGroups | None,
) -> DataFrame:
    """Return a small subset of ``all_scores`` that includes each user's top ``k``.

    However many popular items and heavy users there are, their long matrix rows are scanned only
    until a bound on the remaining entries shows that the top ``k`` cannot change.
    """
    rated = materialize(_rating_matrix(ratings))
    factors = score_factors(rated, counts, giants, unrated_only)
    candidates = find_row_candidates(factors, k)
    user_col, item_col, score_col = score_columns(ratings)
    scores = [candidates.cells.select(user_col, item_col, score_col)]
    if candidates.shortlisted:
        targets = candidates.shortlisted.select(user_col, item_col)
        scores.append(
            score_targets(targets, rated, _counts_from_factors(factors), giants)
        )
    if candidates.unsettled:
        scores.append(_scores_by_digits(rated, candidates.unsettled, factors, giants))
    return union_by_position(*scores)


def score_targets(
    targets: DataFrame,
    ratings: DataFrame,
    counts: DataFrame,
    giants: LargeGroups | None,
) -> DataFrame:
    """Return the rows of ``all_scores`` for a few ``(user_id, item_id)`` targets per user."""
    digits = split_digits(ratings, "rating")
    return sum_scores(
        score_terms_for_targets(materialize(targets), digits, counts, giants, "place")
    )


def recommend(
    ratings: DataFrame,
    k: int = LIST_LENGTH,
    users: DataFrame | None = None,
    unrated_only: bool = False,
) -> DataFrame:
    """Return the top ``k`` items per user, from ratings with one row per user and item.

    ``users`` restricts which users are scored. The counts still come from all users, but only the
    matrix rows that the selected users need are built.
    """
    ratings = materialize(ratings)
    target_ratings = (
        ratings if users is None else filter_ratings_by_users(ratings, users)
    )
    counts, giants = counts_and_large_groups(
        ratings, items=None if users is None else target_ratings
    )
    return top_k_items(target_ratings, counts, k, unrated_only, giants)


def filter_ratings_by_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the ratings of the users that appear in ``users``."""
    return materialize(semi_join(ratings, project(users, "user_id")))


def totals_per_large_group(values: DataFrame, giants: LargeGroups) -> DataFrame:
    """Sum a ``(user_id, item_id, value)`` matrix per user over the items of each large group.

    Any additional columns are used as extra grouping keys.
    """
    user_col, item_col, value_col, *extra_keys = values.columns
    entries = project(
        values, *extra_keys, user_id=user_col, item_id=item_col, value=value_col
    )
    group_entries = many_to_many_join(
        entries, project(giants.members, "giant", "item_id"), "item_id", USER_ITEM_KEY
    )
    totals = aggregate_by_keys(
        group_entries, "user_id", "giant", *extra_keys, total="sum(value)"
    )
    return totals.select("user_id", "giant", "total", *extra_keys)


def recommend_from_neighbours(
    ratings: DataFrame, neighbours: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top unrated items using an ``(item_id, other_item_id, weight)`` model."""
    product = _rating_matrix(ratings), project(neighbours, *ITEM_PAIR, "weight")
    cells = multiply_top_k(product, k=k, decimals=RANKING_DECIMALS, unseen_only=True)
    return _select_list_columns(cells.select("rank", *score_columns(ratings)))


def top_users_per_item(ratings: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return for each item the ``k`` highest-scoring users who have not rated it.

    Users are scored in blocks, each of which emits its top users for every item. Where popular
    items make that expensive, their raters are scanned only until a bound shows that the ranking
    cannot change. The bound uses a user's rating of each popular item, or their total over all.
    """
    ratings = materialize(ratings)
    counts, giants = counts_and_large_groups(ratings)
    exact_factors, fallback_scores = _exact_factors_and_fallback_scores(
        ratings, counts, True, giants
    )
    cells = find_column_candidates(exact_factors, k, other_passes=[leader_pass])
    scores = union_by_position(cells.select(*score_columns(ratings)), *fallback_scores)
    top_users = top_k(scores, "item_id", [desc("score"), asc("user_id")], k)
    return top_users.select("item_id", "rank", "user_id", "score")


def popular_items(
    ratings: DataFrame, users: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` most rated items for each of ``users``, skipping their ``excluded`` pairs.

    A user with ``n`` exclusions only needs the first ``n + k`` items of the popularity ranking.
    That range is long for a heavy user, so it is split into pages and spread across partitions.
    """
    popularity = with_popularity_rank(rater_counts(ratings)).select(
        "popularity_rank", "item_id"
    )
    exclusion_counts = aggregate_by_keys(excluded, "user_id", n="count(*)")
    page_size = HOT_KEY_ROWS.get(ratings.sparkSession)
    candidate_ranks = (
        join_one_to_one(users.select("user_id"), exclusion_counts, "user_id", "left")
        .selectExpr("user_id", f"coalesce(n, 0) + {k} AS depth")
        .selectExpr("*", f"explode(sequence(1L, depth, {page_size})) AS start")
        .repartition(fan_out_partitions(users), "user_id", "start")
        .selectExpr(
            "user_id",
            f"explode(sequence(start, least(start + {page_size - 1}, depth)))",
        )
        .toDF("user_id", "popularity_rank")
    )
    candidates = join_one_to_one(
        lookup_join(candidate_ranks, popularity, "popularity_rank"),
        excluded,
        USER_ITEM_KEY,
        "left_anti",
    )
    return top_k(candidates, "user_id", [asc("popularity_rank")], k).drop(
        "popularity_rank"
    )


def recommend_with_fallback(
    ratings: DataFrame, users: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend ``k`` unrated items to each of ``users``, including cold-start users.

    Co-occurrence candidates come first, and popular items fill any remaining ranks.
    """
    ratings = materialize(ratings)
    users = users.select("user_id").dropna().distinct()
    personalized = materialize(recommend(ratings, k, users, unrated_only=True))
    fallback_users = materialize(
        users.join(
            personalized.groupBy("user_id").agg(count("*").alias("n_listed")),
            "user_id",
            "left",
        )
        .fillna({"n_listed": 0})
        .filter(col("n_listed") < k)
    )
    excluded = filter_ratings_by_users(
        ratings.select(*USER_ITEM_KEY).union(personalized.select(*USER_ITEM_KEY)),
        fallback_users,
    )
    fallback_items = (
        popular_items(ratings, fallback_users, excluded, k)
        .join(fallback_users, "user_id")
        .withColumns({"rank": expr("int(rank + n_listed)"), "source": lit("popular")})
        .filter(col("rank") <= k)
    )
    return (
        personalized.withColumn("source", lit("cooccurrence"))
        .unionByName(fallback_items, allowMissingColumns=True)
        .select("user_id", "rank", "item_id", "source", "score")
    )


def score_terms_for_targets(
    targets: DataFrame,
    ratings: DataFrame,
    counts: DataFrame,
    giants: LargeGroups | None = None,
    *extra_cols: str,
) -> DataFrame:
    """Expand a few ``(user_id, item_id)`` targets per user into one row per score term.

    Adds ``source_item_id``, ``n_users``, ``partial_score`` and the ``extra_cols`` of ``ratings``.
    """
    source_ratings = project(
        ratings, "user_id", *extra_cols, other_item_id="item_id", source_rating="rating"
    )
    pairs = lookup_join(source_ratings, materialize(targets), "user_id")
    terms = lookup_join(
        pairs, materialize(counts), ITEM_PAIR, "left" if giants else "inner"
    )
    if giants:
        terms = giants.add_to(terms, "n_users").filter("n_users > 0")
    return terms.selectExpr(
        *targets.columns,
        "other_item_id AS source_item_id",
        "n_users",
        "source_rating * n_users AS partial_score",
        *extra_cols,
    )


def score_terms_for_lists(ratings: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Expand each user's recommendations into their score terms: up to ``k`` rows per rating."""
    ratings = materialize(ratings)
    counts, giants = counts_and_large_groups(ratings)
    counts = materialize(counts)
    return score_terms_for_targets(
        top_k_items(ratings, counts, k, giants=giants), ratings, counts, giants
    )


def explain_recommendations(
    ratings: DataFrame, k: int = LIST_LENGTH, n_reasons: int = 3
) -> DataFrame:
    """Return for each recommendation the rated items that contribute most to its score."""
    terms = score_terms_for_lists(ratings, k)
    order = [desc("partial_score"), asc("source_item_id")]
    return top_k(terms, ["user_id", "rank"], order, n_reasons, "reason_rank").select(
        "user_id",
        "rank",
        "reason_rank",
        "item_id",
        "score",
        "source_item_id",
        "partial_score",
    )


def ranked_lists(lists: DataFrame) -> DataFrame:
    """Collect each user's list into one ``(user_id, item_ids, scores)`` row, in rank order."""
    packed = pack_vectors(
        lists, "user_id", {"rank": "ranks", "item_id": "item_ids", "score": "scores"}
    )
    return packed.drop("ranks")


def format_recommendations(ranked: DataFrame) -> DataFrame:
    """Format ranked lists as ``item:score item:score ...``, with scores as 32-bit floats."""
    entries = expr(
        "zip_with(item_ids, scores, (item, score) -> item || ':' || float(score))"
    )
    return ranked.select("user_id", array_join(entries, " ").alias("recommendations"))


def _rating_matrix(ratings: DataFrame) -> DataFrame:
    return project(ratings, *USER_ITEM_KEY, "rating")


def large_group_products(
    rated: DataFrame, giants: LargeGroups | None
) -> list[MatrixProduct]:
    """Express the contribution of heavy users, if any, to the scores as a matrix product.

    A heavy user adds one to the count of every pair of their items. So each of those items gains
    the same amount in a user's score: the sum of that user's ratings of those items.
    """
    if not giants:
        return []
    return [
        (
            totals_per_large_group(rated, giants),
            project(giants.members, "giant", "item_id", one="1"),
        )
    ]


def score_factors(
    rated: DataFrame,
    counts: DataFrame,
    giants: LargeGroups | None,
    unrated_only: bool = False,
) -> Factors:
    """Express the scores as a sum of matrix products, the first being ratings times counts."""
    product = rated, project(counts, *ITEM_PAIR, "n_users")
    return Factors.of(
        product, *large_group_products(rated, giants), unseen_only=unrated_only
    )


def _counts_from_factors(factors: Factors) -> DataFrame:
    count_entries = filter_rows(factors.right, "product = 0")
    return project(
        count_entries, item_id="inner", other_item_id="column", n_users="weight"
    )


def _exact_factors_and_fallback_scores(
    ratings: DataFrame,
    counts: DataFrame,
    unrated_only: bool,
    giants: LargeGroups | None,
) -> tuple[Factors, list[DataFrame]]:
    """Return the factors of users that a tile can score exactly, and all scores of other users."""
    rated = materialize(_rating_matrix(ratings))
    factors = score_factors(rated, counts, giants, unrated_only)
    if compute_product_stats(factors).plain:
        return factors, []
    row_stats = measure_rows(factors)
    fallback_scores = _scores_by_digits(
        rated, filter_rows(row_stats.rows, "NOT plain"), factors, giants
    )
    return factors.of_rows(filter_rows(row_stats.rows, "plain")), [fallback_scores]


def _scores_by_digits(
    rated: DataFrame, rows: DataFrame, factors: Factors, giants: LargeGroups | None
) -> DataFrame:
    """Score all candidates of ``rows`` from ``measure_rows``, multiplying each digit place apart.

    Spark sums the partial results, so a user with too many ratings for one tile can be split into
    hash buckets.
    """
    users = project(
        rows, user_id="row", n_parts=f"ceil(n_factors / {entries_per_block(rows)})"
    )
    user_ratings = lookup_join(rated, users, "user_id")
    bucketed_ratings = user_ratings.select(
        *USER_ITEM_KEY, "rating", hash_bucket(col("n_parts"), "item_id").alias("part")
    )
    digits = materialize(split_digits(bucketed_ratings, "rating"))
    cells = score_factors(digits, _counts_from_factors(factors), giants).cells()
    user_col, item_col, _ = score_columns(rated)
    scores = sum_scores(
        cells.select(user_col, item_col, "place", col("value").alias("partial_score"))
    )
    return (
        join_one_to_one(scores, rated, USER_ITEM_KEY, "left_anti")
        if factors.excluded
        else scores
    )


def score_columns(ratings: DataFrame) -> list[Column]:
    """Alias matrix product cells as score columns, casting ids to their types in ``ratings``."""
    return [
        col("row").cast(ratings.schema["user_id"].dataType).alias("user_id"),
        col("column").cast(ratings.schema["item_id"].dataType).alias("item_id"),
        col("value").alias("score"),
    ]


def _select_list_columns(ranked: DataFrame) -> DataFrame:
    return ranked.select("user_id", "rank", "item_id", "score")
