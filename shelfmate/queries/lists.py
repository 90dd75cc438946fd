"""Queries on ``rating_log`` that score items for users and evaluate the resulting recommendations."""

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators import allocation, evaluation, graph, pruning, scoring
from shelfmate.operators.cooccurrence import counts_and_large_groups, nearest_neighbours
from shelfmate.plans.incremental import StoredModel
from shelfmate.queries.common import (
    HOLD_OUT_CTE,
    RATINGS_CTE,
    current_ratings,
    scoring_cte,
    top_ten_sql,
    training_and_held_out,
)
from shelfmate.sources.scratch import materialize, scratch_path
from shelfmate.sources.stages import persist_stage
from shelfmate.sources.tables import read_table

SCORING_CTE = f"{RATINGS_CTE}, {scoring_cte()}"


def _read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def partial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partial scores (rating * co-occurrence count) for each user's top ten items."""
    terms = scoring.score_terms_for_lists(current_ratings(spark, data_dir))
    return terms.select("user_id", "source_item_id", "item_id", "partial_score")


SCORE_TERMS_SQL = f"""
WITH {SCORING_CTE} SELECT * EXCLUDE (n_users) FROM terms SEMI JOIN lists USING (user_id, item_id)"""


def requested_partial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist ratings and counts, then return all partial scores for users in ``score_requests``.

    The count rows to read are selected at run time, based on the items those users have rated.
    """
    model = StoredModel(spark, scratch_path(spark, "model"))
    model.apply(read_table(spark, data_dir, "rating_log"))
    return model.terms(_read_score_requests(spark, data_dir))


REQUESTED_TERMS_SQL = f"""
WITH {SCORING_CTE} SELECT * EXCLUDE (n_users) FROM terms SEMI JOIN score_requests USING (user_id)"""


def sum_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's score for every candidate item."""
    ratings = materialize(current_ratings(spark, data_dir))
    counts, large_groups = counts_and_large_groups(ratings)
    return scoring.all_scores(ratings, counts, giants=large_groups)


ALL_SCORES_SQL = f"WITH {SCORING_CTE} FROM scores"


def top_k_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten items, including those already rated."""
    return scoring.recommend(current_ratings(spark, data_dir))


TOP_LISTS_SQL = f"WITH {SCORING_CTE} FROM lists"


def ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's top ten items into a single row for serving."""
    return scoring.ranked_lists(scoring.recommend(current_ratings(spark, data_dir)))


RANKED_LISTS_SQL = f"WITH {SCORING_CTE} FROM ranked"


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only the users in ``score_requests``, using co-occurrence counts from all users."""
    return scoring.recommend(
        current_ratings(spark, data_dir), users=_read_score_requests(spark, data_dir)
    )


REQUESTED_LISTS_SQL = (
    f"WITH {SCORING_CTE} FROM lists SEMI JOIN score_requests USING (user_id)"
)


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unrated items."""
    return scoring.recommend(current_ratings(spark, data_dir), unrated_only=True)


UNRATED_LISTS_SQL = f"WITH {SCORING_CTE} FROM unrated_lists"


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated items per requesting user, falling back to popular items to fill the list."""
    ratings = current_ratings(spark, data_dir)
    return scoring.recommend_with_fallback(
        ratings, _read_score_requests(spark, data_dir)
    )


FILLED_LISTS_SQL = f"""
WITH {SCORING_CTE},
offers AS (
    SELECT user_id, unnest((SELECT list(raters) FROM raters), recursive := true)
    FROM (SELECT DISTINCT user_id FROM score_requests WHERE user_id IS NOT NULL))
SELECT user_id, row_number() OVER (
           PARTITION BY user_id
           ORDER BY score DESC NULLS LAST, if(score IS NULL, n_raters, 0) DESC, item_id
       )::INT AS rank,
       item_id, if(score IS NULL, 'popular', 'cooccurrence') AS source, score
FROM offers ANTI JOIN ratings USING (user_id, item_id) LEFT JOIN scores USING (user_id, item_id)
QUALIFY rank <= 10"""


def recommend_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist each item's 50 nearest neighbours, normalized for popularity, and recommend from them."""
    ratings = materialize(current_ratings(spark, data_dir))
    neighbours = persist_stage(
        nearest_neighbours(ratings), scratch_path(spark, "neighbours")
    )
    return scoring.recommend_from_neighbours(ratings, neighbours)


NEIGHBOUR_LISTS_SQL = f"""
WITH {SCORING_CTE},
neighbours AS (
    SELECT c.item_id, other_item_id, n_users / sqrt(a.n_raters * b.n_raters) AS weight
    FROM counts c JOIN raters a ON a.item_id = c.item_id JOIN raters b ON b.item_id = other_item_id
    WHERE c.item_id <> other_item_id
    QUALIFY row_number() OVER (
        PARTITION BY c.item_id ORDER BY round(weight, 9) DESC, other_item_id) <= 50),
votes AS (
    SELECT user_id, other_item_id AS item_id, sum(rating * weight) AS score
    FROM ratings JOIN neighbours USING (item_id) GROUP BY user_id, other_item_id)
{top_ten_sql("votes ANTI JOIN ratings USING (user_id, item_id)", "round(score, 9)")}"""


def recommend_random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the items most visited by a four-step random walk from each requesting user's items."""
    return graph.recommend_random_walk(
        current_ratings(spark, data_dir), _read_score_requests(spark, data_dir)
    )


WALK_LISTS_SQL = f"""
WITH RECURSIVE {SCORING_CTE},
moves AS (
    SELECT *, n_users / sum(n_users) OVER (PARTITION BY item_id) AS chance
    FROM (FROM counts WHERE item_id <> other_item_id QUALIFY row_number() OVER (
        PARTITION BY item_id ORDER BY n_users DESC, other_item_id) <= 10)),
walk AS (
    SELECT 0 AS step, user_id, item_id, 1 / count(*) OVER (PARTITION BY user_id) AS share
    FROM ratings SEMI JOIN score_requests USING (user_id)
    UNION ALL
    SELECT step + 1, user_id, other_item_id, sum(share * chance)
    FROM walk JOIN moves USING (item_id) WHERE step < 4 GROUP BY ALL),
visits AS (SELECT user_id, item_id, sum(share) AS score FROM walk WHERE step > 0 GROUP BY ALL)
{top_ten_sql("visits ANTI JOIN ratings USING (user_id, item_id)", "round(score, 9)")}"""


def approx_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top ten items at a fraction of the cost of exact scoring."""
    return pruning.approx_recommend(current_ratings(spark, data_dir))


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three rated items that contribute most to each recommendation's score."""
    return scoring.explain_recommendations(current_ratings(spark, data_dir))


EXPLANATIONS_SQL = f"""
WITH {SCORING_CTE}
SELECT user_id, rank, row_number() OVER (
           PARTITION BY user_id, rank ORDER BY partial_score DESC, source_item_id
       )::INT AS reason_rank,
       item_id, score, source_item_id, partial_score
FROM lists JOIN terms USING (user_id, item_id) QUALIFY reason_rank <= 3"""


def item_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, return the ten highest-scoring users who have not rated it."""
    return scoring.top_users_per_item(current_ratings(spark, data_dir))


AUDIENCES_SQL = f"""
WITH {SCORING_CTE}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS rank,
       user_id, score
FROM unrated_scores QUALIFY rank <= 10"""


def allocate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist recommendations of unrated items, capping each item's exposure at its rating count."""
    recommendations = allocation.allocate_recommendations(
        current_ratings(spark, data_dir)
    )
    return persist_stage(recommendations, scratch_path(spark, "campaign"))


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how often each item is recommended, and how often to users who already rated it."""
    ratings = materialize(current_ratings(spark, data_dir))
    return evaluation.recommendation_exposure(ratings, scoring.recommend(ratings))


EXPOSURE_SQL = f"""
WITH {SCORING_CTE}
SELECT item_id, n_raters, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first,
       count(rank) - count(rating) AS n_new
FROM raters LEFT JOIN lists USING (item_id) LEFT JOIN ratings USING (user_id, item_id)
GROUP BY ALL"""


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate and NDCG on each user's held-out last item, against a popularity baseline."""
    return evaluation.evaluate_recommendations(*training_and_held_out(spark, data_dir))


LIST_ACCURACY_SQL = f"""
WITH {HOLD_OUT_CTE}, {scoring_cte("training")},
offers AS (
    SELECT user_id, unnest((SELECT list({{item_id: item_id, score: n_raters}}) FROM raters),
                           recursive := true)
    FROM held_out),
popular_lists AS ({top_ten_sql("offers ANTI JOIN training USING (user_id, item_id)")}),
outcomes AS (
    SELECT 'cooccurrence' AS method, rank
    FROM held_out LEFT JOIN unrated_lists USING (user_id, item_id)
    UNION ALL
    SELECT 'popularity', rank FROM held_out LEFT JOIN popular_lists USING (user_id, item_id))
SELECT method, count(*) AS n_users, count(rank) AS n_hits, count(rank) / count(*) AS hit_rate,
       avg(coalesce(1 / log2(1 + rank), 0)) AS ndcg
FROM outcomes GROUP BY method"""


def predict_ratings_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings as the co-occurrence-weighted mean of the user's other ratings."""
    return evaluation.predict_ratings_weighted(*training_and_held_out(spark, data_dir))


WEIGHTED_PREDICTIONS_SQL = f"""
WITH {HOLD_OUT_CTE}, {scoring_cte("training")}
SELECT user_id, item_id, rating, coalesce(sum(n_users), 0)::BIGINT AS weight,
       sum(partial_score) / sum(n_users) AS prediction
FROM held_out LEFT JOIN terms USING (user_id, item_id) GROUP BY ALL"""
