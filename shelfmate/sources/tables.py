"""Schemas and reader for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "seq bigint, file_name string, line string"
RATING_EVENTS_SCHEMA = (
    "seq bigint, user_id bigint, item_id bigint, rating double, rated_at timestamp"
)
PRODUCT_RECORDS_SCHEMA = "seq bigint, product_key bigint, name string, price string"

SCHEMAS = {
    "shop_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "rating_log": RATING_EVENTS_SCHEMA,
    "rating_updates": RATING_EVENTS_SCHEMA,
    "product_log": PRODUCT_RECORDS_SCHEMA,
    "product_updates": PRODUCT_RECORDS_SCHEMA,
    "order_log": "order_id string, order_date string, product_key bigint, quantity string",
    "score_requests": "request_id bigint, user_id bigint, requested_at timestamp",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, ignoring any extra columns."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
