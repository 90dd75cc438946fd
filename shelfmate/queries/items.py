"""Item and user statistics, similarity and graph queries over ``rating_log``."""

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators import (
    communities,
    cooccurrence,
    graph,
    peeling,
    ratings,
    similarity,
)
from shelfmate.queries.common import RATINGS_CTE, current_ratings, scoring_cte
from shelfmate.sources.scratch import scratch_path
from shelfmate.sources.stages import persist_stage
from shelfmate.sources.tables import read_table

SCORING_CTE = f"{RATINGS_CTE}, {scoring_cte()}"


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rating events to the latest rating per user and item."""
    return ratings.latest_ratings(
        read_table(spark, data_dir, "rating_log"), "seq", "rated_at"
    )


CURRENT_RATINGS_SQL = f"WITH {RATINGS_CTE} FROM ratings"


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per item, and rank all items by popularity."""
    return ratings.item_rating_stats(current_ratings(spark, data_dir))


ITEM_STATS_SQL = f"""
WITH {RATINGS_CTE}
SELECT item_id, count(*) AS n_raters, avg(rating) AS mean_rating,
       stddev_pop(rating) AS stddev_rating, median(rating) AS median_rating,
       row_number() OVER (ORDER BY count(*) DESC, item_id) AS popularity_rank
FROM ratings GROUP BY item_id"""


def ratings_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core in which every user and every item has at least five ratings."""
    return peeling.k_core(current_ratings(spark, data_dir))


def approx_item_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's distinct raters per month and overall, from persisted sketches."""
    sketches = ratings.rater_sketches(read_table(spark, data_dir, "rating_log"))
    return ratings.estimate_raters(
        persist_stage(sketches, scratch_path(spark, "sketches"))
    )


def cooccurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full item co-occurrence matrix in long format."""
    return cooccurrence.cooccurrence_counts(current_ratings(spark, data_dir))


COOCCURRENCE_SQL = f"WITH {SCORING_CTE} FROM counts"


def related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top ten related items by co-occurrence count."""
    return cooccurrence.related_items(current_ratings(spark, data_dir))


RELATED_ITEMS_SQL = f"""
WITH {SCORING_CTE}
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY n_users DESC, other_item_id)::INT AS rank,
       other_item_id, n_users, n_users / n_raters AS share
FROM counts JOIN raters USING (item_id) WHERE item_id <> other_item_id QUALIFY rank <= 10"""


def similar_items_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's ten nearest neighbours by cosine similarity of rating vectors."""
    return cooccurrence.similar_items_cosine(current_ratings(spark, data_dir))


COSINE_NEIGHBOURS_SQL = f"""
WITH {RATINGS_CTE},
normed AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY item_id)) AS norm
    FROM ratings QUALIFY norm > 0),
cosines AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_users,
           sum(a.rating * b.rating) / max(a.norm * b.norm) AS cosine
    FROM normed a JOIN normed b USING (user_id) WHERE a.item_id <> b.item_id GROUP BY ALL)
SELECT item_id, row_number() OVER (
           PARTITION BY item_id ORDER BY round(cosine, 9) DESC, other_item_id)::INT AS rank,
       other_item_id, n_users, cosine
FROM cosines QUALIFY rank <= 10"""


def item_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item association rules with a support of at least five users and lift above 1."""
    return cooccurrence.association_rules(current_ratings(spark, data_dir))


ASSOCIATION_RULES_SQL = f"""
WITH {SCORING_CTE},
pairs AS (SELECT *, (SELECT count(DISTINCT user_id) FROM ratings) AS everybody FROM counts)
SELECT p.item_id, other_item_id, n_users, n_users / everybody AS support,
       n_users / a.n_raters AS confidence, n_users * everybody / (a.n_raters * b.n_raters) AS lift
FROM pairs p JOIN raters a ON a.item_id = p.item_id JOIN raters b ON b.item_id = other_item_id
WHERE p.item_id <> other_item_id AND n_users >= 5
  AND n_users * everybody > a.n_raters * b.n_raters"""


def significant_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top ten positively associated items by log-likelihood ratio."""
    return cooccurrence.significant_cooccurrences(current_ratings(spark, data_dir))


SIGNIFICANT_PARTNERS_SQL = f"""
WITH {SCORING_CTE},
margins AS (
    SELECT c.*, x.n_raters AS a, y.n_raters AS b, (SELECT count(DISTINCT user_id) FROM ratings) AS n
    FROM counts c JOIN raters x ON x.item_id = c.item_id JOIN raters y ON y.item_id = other_item_id
    WHERE c.item_id <> other_item_id AND n_users >= 3),
cells AS (
    SELECT *, unnest([n_users, a - n_users, b - n_users, n - a - b + n_users]) AS observed,
           unnest([a * b, a * (n - b), (n - a) * b, (n - a) * (n - b)]) / n AS expected
    FROM margins WHERE n_users * n > a * b),
ratios AS (
    SELECT item_id, other_item_id, n_users, 2 * sum(observed * ln(observed / expected)) AS llr
    FROM cells WHERE observed > 0 GROUP BY ALL)
SELECT item_id, row_number() OVER (
           PARTITION BY item_id ORDER BY round(llr, 9) DESC, other_item_id)::INT AS rank,
       other_item_id, n_users, llr
FROM ratios QUALIFY rank <= 10"""


def user_scoring_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each user's contribution to the co-occurrence counts and the cost of scoring."""
    return cooccurrence.user_scoring_load(current_ratings(spark, data_dir))


SCORING_LOAD_SQL = f"""
WITH {SCORING_CTE}
SELECT user_id, n_items, n_items * n_items / sum(n_items * n_items) OVER () AS pair_share, n_terms
FROM (SELECT user_id, count(DISTINCT source_item_id) AS n_items, count(*) AS n_terms
      FROM terms GROUP BY user_id)"""


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs rated by at least 2% of users, without building the full matrix."""
    return cooccurrence.frequent_pairs(current_ratings(spark, data_dir))


FREQUENT_PAIRS_SQL = f"""
WITH {SCORING_CTE}
FROM counts
WHERE item_id < other_item_id AND 50 * n_users >= (SELECT count(DISTINCT user_id) FROM ratings)"""


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of items rated by largely the same users."""
    return similarity.similar_items(current_ratings(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who rated nearly the same items, inflating the co-occurrence counts."""
    return similarity.similar_users(current_ratings(spark, data_dir))


def item_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the item graph, which recommendations never cross."""
    return graph.item_components(current_ratings(spark, data_dir))


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by PageRank in the co-occurrence graph."""
    return graph.item_pagerank(current_ratings(spark, data_dir))


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of items that tend to be rated by the same users."""
    return communities.item_communities(current_ratings(spark, data_dir))
