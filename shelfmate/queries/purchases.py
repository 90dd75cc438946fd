"""Co-occurrence queries on purchase data: market basket analysis and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmate.operators import baskets
from shelfmate.operators.pruning import recommend_sparse
from shelfmate.operators.ratings import purchase_ratings
from shelfmate.queries.common import PRODUCTS_CTE, current_products, scoring_cte
from shelfmate.sources.tables import read_table

BASKETS_CTE = """
baskets AS (
    SELECT DISTINCT order_id, product_key FROM order_log
    WHERE order_id IS NOT NULL AND product_key IS NOT NULL),
shared AS (
    SELECT a.product_key, b.product_key AS other_product_key, count(*) AS n_orders
    FROM baskets a JOIN baskets b USING (order_id)
    WHERE a.product_key <> b.product_key GROUP BY ALL),
partners AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_key ORDER BY n_orders DESC, other_product_key)::INT AS rank
    FROM shared QUALIFY rank <= 10)"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the ten products most often bought in the same order."""
    orders = read_table(spark, data_dir, "order_log")
    return baskets.rank_bought_together(orders, current_products(spark, data_dir))


BOUGHT_TOGETHER_SQL = f"""
WITH {BASKETS_CTE}, {PRODUCTS_CTE}
SELECT b.product_key, rank, other_product_key, name AS other_name, n_orders
FROM partners b LEFT JOIN products p ON other_product_key = p.product_key"""


def basket_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, suggest the highest-scoring product that it does not already contain."""
    return baskets.suggest_basket_items(read_table(spark, data_dir, "order_log"))


BASKET_SUGGESTIONS_SQL = f"""
WITH {BASKETS_CTE},
candidates AS (
    SELECT order_id, other_product_key AS product_key, sum(n_orders)::BIGINT AS score
    FROM baskets JOIN partners USING (product_key) GROUP BY order_id, other_product_key)
FROM candidates ANTI JOIN baskets USING (order_id, product_key)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY score DESC, product_key) = 1"""


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products, with a minimum support of ten orders."""
    return baskets.find_frequent_itemsets(read_table(spark, data_dir, "order_log"))


FREQUENT_BUNDLES_SQL = f"""
WITH RECURSIVE {BASKETS_CTE},
held AS (
    SELECT order_id, [product_key] AS product_keys FROM baskets
    UNION ALL
    SELECT order_id, list_append(product_keys, product_key)
    FROM held JOIN baskets USING (order_id)
    WHERE len(product_keys) < 4 AND product_key > product_keys[-1]
    QUALIFY count(*) OVER (PARTITION BY product_keys, product_key) >= 10)
SELECT product_keys, len(product_keys)::INT AS n_products, count(*) AS n_orders
FROM held WHERE len(product_keys) > 1 GROUP BY product_keys"""


def recommend_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten parts per customer, using their order count for each part as an implicit rating."""
    tables = (read_table(spark, data_dir, name) for name in ("lineitem", "orders"))
    recommendations = recommend_sparse(purchase_ratings(*tables))
    return recommendations.withColumn("score", col("score").cast("bigint"))


PURCHASE_LISTS_SQL = f"""
WITH ratings AS (
    SELECT o_custkey AS user_id, l_partkey AS item_id, count(DISTINCT o_orderkey) AS rating
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL GROUP BY ALL),
{scoring_cte()}
SELECT user_id, rank, item_id, score::BIGINT AS score FROM lists"""
