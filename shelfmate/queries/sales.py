"""Queries on ``order_log`` and ``product_log``: the catalogue, enriched orders and revenue."""

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators import catalogue, orders, revenue
from shelfmate.queries.common import PRODUCTS_CTE, current_products
from shelfmate.sources.tables import read_table

ENRICHED_COLUMNS = [
    "order_id",
    "order_date",
    "product_key",
    "name",
    "price",
    "quantity",
]

SALES_CTE = f"""{PRODUCTS_CTE},
sales AS (
    SELECT order_id, o.product_key, name,
           CASE WHEN regexp_full_match(quantity, '-?[0-9]{{1,9}}')
                 AND regexp_full_match(price, '[0-9]{{1,9}}([.][0-9]{{1,2}})?')
                THEN try_cast(quantity AS BIGINT) END AS units,
           units * try_cast(price AS DECIMAL(19, 2)) AS amount,
           CASE WHEN regexp_full_match(order_date, '[0-9]{{8}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 AND order_date NOT LIKE '0000%'
                THEN try_strptime(replace(order_date, '-', ''), '%Y%m%d')::DATE END AS order_day
    FROM order_log o LEFT JOIN products USING (product_key))"""


def _read_orders_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "order_log"), current_products(spark, data_dir)


def latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current catalogue: the latest record for each product."""
    return current_products(spark, data_dir)


CATALOGUE_SQL = f"WITH {PRODUCTS_CTE} FROM products"


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's version history (SCD Type 2), with validity ranges over ``seq``."""
    return catalogue.build_product_history(read_table(spark, data_dir, "product_log"))


PRODUCT_HISTORY_SQL = """
WITH starts AS (
    FROM (SELECT DISTINCT * FROM product_log WHERE product_key IS NOT NULL)
    WINDOW w AS (PARTITION BY product_key ORDER BY seq)
    QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
                                    OR price IS DISTINCT FROM lag(price) OVER w)
SELECT product_key, (row_number() OVER w)::INT AS version, name, price, seq AS from_seq,
       lead(seq) OVER w AS to_seq
FROM starts WINDOW w AS (PARTITION BY product_key ORDER BY seq)"""


def join_orders_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order records to the catalogue to add the current product name and price."""
    enriched = orders.join_orders_products(
        *_read_orders_and_products(spark, data_dir), strict=False
    )
    return enriched.select(*ENRICHED_COLUMNS)


ENRICHED_ORDERS_SQL = f"""
WITH {PRODUCTS_CTE}
SELECT order_id, order_date, product_key, name, price, quantity
FROM order_log JOIN products USING (product_key)"""


def find_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order records with no matching product, which would fail a strict join."""
    product_records = read_table(spark, data_dir, "product_log")
    return orders.find_orphan_orders(
        read_table(spark, data_dir, "order_log"), product_records
    )


ORPHAN_ORDERS_SQL = "FROM order_log ANTI JOIN product_log USING (product_key)"


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue per product, including products with no sales."""
    return revenue.product_revenue(*_read_orders_and_products(spark, data_dir))


PRODUCT_REVENUE_SQL = f"""
WITH {SALES_CTE}
SELECT p.product_key, p.name, count(s.product_key) AS n_rows, count(amount) AS n_priced,
       coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue
FROM products p LEFT JOIN sales s ON p.product_key = s.product_key GROUP BY ALL"""


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten products by revenue in each month, at current prices."""
    return revenue.monthly_top_products(*_read_orders_and_products(spark, data_dir))


MONTHLY_TOP_PRODUCTS_SQL = f"""
WITH {SALES_CTE}
SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_key)::INT AS rank,
       product_key, name, revenue
FROM (SELECT strftime(order_day, '%Y-%m') AS month, product_key, name, sum(amount) AS revenue
      FROM sales WHERE order_day IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10"""


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's total and count its rows that could not be priced."""
    return revenue.order_totals(*_read_orders_and_products(spark, data_dir))


ORDER_TOTALS_SQL = f"""
WITH {SALES_CTE}
SELECT order_id, count(*) AS n_rows, count(DISTINCT product_key) AS n_products,
       count(*) - count(amount) AS n_unpriced, sum(amount) AS total
FROM sales WHERE order_id IS NOT NULL GROUP BY order_id"""


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order row amounts per month."""
    return revenue.order_value_quantiles(*_read_orders_and_products(spark, data_dir))
