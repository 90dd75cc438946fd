"""Queries that build stored tables from the logs, then update them with an incremental batch."""

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators.ratings import USER_ITEM_KEY
from shelfmate.plans import upserts
from shelfmate.plans.incremental import StoredCooccurrence, StoredRecommendations
from shelfmate.plans.order_book import OrderEnrichmentStore, build_shop_feed
from shelfmate.queries.common import (
    PRODUCTS_CTE,
    RATINGS_CTE,
    VALID_EVENT_PREDICATE,
    scoring_cte,
)
from shelfmate.queries.sales import ENRICHED_COLUMNS
from shelfmate.sources.scratch import materialize, scratch_path
from shelfmate.sources.tables import read_table

MERGED_RATINGS_CTE = f"""
merged AS (
    FROM (SELECT *, 0 AS batch FROM rating_log UNION ALL SELECT *, 1 FROM rating_updates)
    WHERE {VALID_EVENT_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq DESC, batch) = 1)"""

MERGED_PRODUCTS_CTE = """
merged AS (
    FROM (SELECT *, 0 AS batch FROM product_log UNION ALL SELECT *, 1 FROM product_updates)
    WHERE product_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY seq DESC, batch) = 1)"""


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, changed and replayed ratings into the stored table of current ratings."""
    table = upserts.CurrentRatings(spark, scratch_path(spark, "ratings"))
    base_version = table.apply(read_table(spark, data_dir, "rating_log"))
    table.apply(read_table(spark, data_dir, "rating_updates"))
    return table.rows_with_action(since=base_version)


MERGED_RATINGS_SQL = f"""
WITH {RATINGS_CTE}, {MERGED_RATINGS_CTE}
SELECT user_id, item_id, m.rating, m.seq,
       CASE WHEN r.seq IS NULL THEN 'inserted' WHEN batch = 1 THEN 'updated' ELSE 'kept' END
           AS action
FROM merged m LEFT JOIN ratings r USING (user_id, item_id)"""


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, changed and replayed product records into the stored product catalog."""
    table = upserts.CurrentProducts(spark, scratch_path(spark, "products"))
    base_version = table.apply(read_table(spark, data_dir, "product_log"))
    table.apply(read_table(spark, data_dir, "product_updates"))
    return table.rows_with_action(since=base_version)


MERGED_PRODUCTS_SQL = f"""
WITH {PRODUCTS_CTE}, {MERGED_PRODUCTS_CTE}
SELECT product_key, m.seq, m.name, m.price,
       CASE WHEN p.seq IS NULL THEN 'inserted' WHEN batch = 1 THEN 'updated' ELSE 'kept' END
           AS action
FROM merged m LEFT JOIN products p USING (product_key)"""


def update_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a stored co-occurrence matrix, generating pairs for new ratings only."""
    matrix = StoredCooccurrence(spark, scratch_path(spark, "cooccurrence"))
    base_version = matrix.apply(read_table(spark, data_dir, "rating_log"))
    matrix.apply(read_table(spark, data_dir, "rating_updates"))
    return matrix.counts_with_growth(since=base_version)


UPDATED_COOCCURRENCE_SQL = f"""
WITH {RATINGS_CTE}, {MERGED_RATINGS_CTE},
earlier AS (WITH {scoring_cte()} FROM counts),
later AS (WITH {scoring_cte("merged")} FROM counts)
SELECT later.*, later.n_users - coalesce(earlier.n_users, 0) AS n_added
FROM later LEFT JOIN earlier USING (item_id, other_item_id)"""


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored top-10 recommendations and return added, removed and re-ranked entries."""
    recommendations = StoredRecommendations(spark, scratch_path(spark, "lists"))
    base_version = recommendations.apply(read_table(spark, data_dir, "rating_log"))
    recommendations.apply(read_table(spark, data_dir, "rating_updates"))
    return recommendations.rank_changes(since=base_version)


RANK_CHANGES_SQL = f"""
WITH {RATINGS_CTE}, {MERGED_RATINGS_CTE},
earlier AS (WITH {scoring_cte()} FROM lists),
later AS (WITH {scoring_cte("merged")} FROM lists)
SELECT user_id, item_id, earlier.rank AS old_rank, later.rank AS new_rank
FROM earlier FULL JOIN later USING (user_id, item_id)
WHERE earlier.rank IS DISTINCT FROM later.rank"""


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the requesting users from stored tables and return the other users' new and old ranks.

    This query creates the original tables itself and deletes them once they have been replaced.
    """
    requests = read_table(spark, data_dir, "score_requests")
    path = scratch_path(spark, "lists")
    before = StoredRecommendations(spark, scratch_path(spark, "lists"))
    before.apply(read_table(spark, data_dir, "rating_log"))
    after = before.without_users(requests, path)
    old_ranks = before.lists().selectExpr(*USER_ITEM_KEY, "rank AS old_rank")
    report = materialize(after.lists().join(old_ranks, USER_ITEM_KEY, "left"))
    if after is not before:
        before.store.folder.remove()
    return report.select("user_id", "rank", "item_id", "score", "old_rank")


LISTS_AFTER_ERASURE_SQL = f"""
WITH {RATINGS_CTE},
remaining AS (FROM ratings ANTI JOIN score_requests USING (user_id)),
earlier AS (WITH {scoring_cte()} FROM lists),
later AS (WITH {scoring_cte("remaining")} FROM lists)
SELECT later.*, earlier.rank AS old_rank FROM later LEFT JOIN earlier USING (user_id, item_id)"""


def reenrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enrich stored orders after product catalog changes and return the affected rows."""
    order_store = OrderEnrichmentStore(spark, scratch_path(spark, "order_book"))
    orders, products = (
        read_table(spark, data_dir, name) for name in ("order_log", "product_log")
    )
    base_version = order_store.apply(build_shop_feed(orders, products))
    order_store.revise_products(read_table(spark, data_dir, "product_updates"))
    return order_store.corrections(since=base_version).select(
        *ENRICHED_COLUMNS, "action"
    )


CORRECTED_ORDERS_SQL = f"""
WITH {PRODUCTS_CTE}, {MERGED_PRODUCTS_CTE}
SELECT order_id, order_date, product_key, m.name, m.price, quantity,
       if(p.seq IS NULL, 'added', 'changed') AS action
FROM order_log JOIN merged m USING (product_key) LEFT JOIN products p USING (product_key)
WHERE p.seq IS NULL OR m.name IS DISTINCT FROM p.name OR m.price IS DISTINCT FROM p.price"""
