"""Shared query inputs and their equivalent reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators.catalogue import latest_products
from shelfmate.operators.ratings import leave_last_out_split, latest_ratings
from shelfmate.sources.scratch import scratch_path
from shelfmate.sources.tables import read_table
from shelfmate.sources.text import restore_line_files


def restore_text_files(
    spark: SparkSession, data_dir: str, table: str, keep_names: bool = False
) -> str:
    """Restore an archived table of lines to text files for file-based jobs, and return the path."""
    path = scratch_path(spark, table)
    restore_line_files(read_table(spark, data_dir, table), path, keep_names)
    return path


def read_numbered_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an archived table of lines as ``(seq, line)``."""
    return read_table(spark, data_dir, table).select("seq", "line")


SHOP_LINES_CTE = """
split_lines AS (SELECT *, string_split(rtrim(line, ' '), ' ') AS f FROM shop_lines),
records AS (
    SELECT *,
           CASE len(f) WHEN 3 THEN 'product' WHEN 4 THEN 'order' ELSE 'unknown' END AS kind,
           CASE len(f) WHEN 3 THEN f[1] WHEN 4 THEN f[3] END AS pid,
           CASE WHEN regexp_full_match(pid, '[+-]?[0-9]+') THEN try_cast(pid AS INT) END
               AS product_key
    FROM split_lines),
product_lines AS (
    SELECT seq, product_key, f[2] AS name, f[3] AS price
    FROM records WHERE kind = 'product' AND product_key IS NOT NULL),
order_lines AS (
    SELECT seq, file_name, f[1] AS order_id, f[2] AS order_date, f[3] AS product_id,
           f[4] AS quantity, product_key
    FROM records WHERE kind = 'order' AND product_key IS NOT NULL),
enriched AS (
    SELECT o.*, name, price,
           concat_ws(' ', order_id, order_date, product_id, name, price, quantity) AS line
    FROM order_lines o
    JOIN (FROM product_lines QUALIFY seq = max(seq) OVER (PARTITION BY product_key))
    USING (product_key))"""

RATING_LINES_CTE = r"""
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END
               AS user_id,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INT) END
               AS item_id,
           CASE WHEN regexp_full_match(f[3], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                 AND isfinite(try_cast(f[3] AS DOUBLE)) THEN try_cast(f[3] AS DOUBLE) END AS rating,
           user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AS valid
    FROM (SELECT *, string_split(line, ',') AS f FROM rating_lines)),
ratings AS (
    SELECT user_id, item_id, arg_max(rating, seq) AS rating FROM parsed WHERE valid GROUP BY ALL)"""


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each product in ``product_log``."""
    return latest_products(read_table(spark, data_dir, "product_log"))


PRODUCTS_CTE = """
products AS (
    SELECT product_key, seq, name, price FROM product_log WHERE product_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY seq DESC) = 1)"""


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user and item in ``rating_log``."""
    return latest_ratings(read_table(spark, data_dir, "rating_log"))


VALID_EVENT_PREDICATE = (
    "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"
)

RATINGS_CTE = f"""
ratings AS (
    SELECT user_id, item_id, rating, seq, rated_at FROM rating_log WHERE {VALID_EVENT_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq DESC) = 1)"""


def training_and_held_out(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rating_log``, holding out the latest rating of each user who has at least five."""
    return leave_last_out_split(read_table(spark, data_dir, "rating_log"))


HOLD_OUT_CTE = f"""{RATINGS_CTE},
held_out AS (
    FROM ratings WINDOW history AS (PARTITION BY user_id)
    QUALIFY count(*) OVER history >= 5 AND seq = max(seq) OVER history),
training AS (FROM ratings ANTI JOIN held_out USING (user_id, item_id))"""


def scoring_cte(ratings_table: str = "ratings") -> str:
    """Build the ``counts``, ``terms``, ``scores`` and top-ten ``lists`` CTEs for a ratings table."""
    return f"""
counts AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_users
    FROM {ratings_table} a JOIN {ratings_table} b USING (user_id) GROUP BY ALL),
raters AS (SELECT item_id, count(*) AS n_raters FROM {ratings_table} GROUP BY ALL),
terms AS (
    SELECT user_id, r.item_id AS source_item_id, other_item_id AS item_id, n_users,
           rating * n_users AS partial_score
    FROM {ratings_table} r JOIN counts USING (item_id)),
scores AS (SELECT user_id, item_id, sum(partial_score) AS score FROM terms GROUP BY ALL),
unrated_scores AS (FROM scores ANTI JOIN {ratings_table} USING (user_id, item_id)),
lists AS ({top_ten_sql("scores")}),
unrated_lists AS ({top_ten_sql("unrated_scores")}),
ranked AS (
    SELECT user_id, list(item_id ORDER BY rank) AS item_ids, list(score ORDER BY rank) AS scores
    FROM lists GROUP BY ALL)"""


def top_ten_sql(scores_table: str, order_by: str = "score") -> str:
    """Build the SQL that selects each user's top ten rows from a scores table."""
    return f"""
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY {order_by} DESC, item_id)::INT AS rank,
           item_id, score
    FROM {scores_table} QUALIFY rank <= 10"""
