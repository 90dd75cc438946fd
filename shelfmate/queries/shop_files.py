"""Queries on ``shop_lines``, the archive of text files with mixed product and order records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmate.operators import catalogue, ingest, orders, revenue, validation
from shelfmate.plans import enrichment, loading
from shelfmate.queries.common import (
    SHOP_LINES_CTE,
    read_numbered_lines,
    restore_text_files,
)
from shelfmate.sources import text
from shelfmate.sources.scratch import materialize, scratch_path
from shelfmate.sources.tables import read_table


def _read_shop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_numbered_lines(spark, data_dir, "shop_lines")


def _read_lines_with_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.scan_text_lines(
        spark, restore_text_files(spark, data_dir, "shop_lines", keep_names=True)
    )


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job on text files in non-strict mode and read back its text output."""
    output_path = scratch_path(spark, "enriched")
    input_path = restore_text_files(spark, data_dir, "shop_lines")
    enrichment.enrich_order_files(spark, input_path, output_path, strict=False)
    return enrichment.read_enriched_orders(spark, output_path)


def format_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order with a matching product as an output line, without any text file I/O."""
    enriched = orders.enrich_orders(_read_shop_lines(spark, data_dir), strict=False)
    return orders.format_enriched_orders(enriched)


def write_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's enriched orders to sorted text files and read them back."""
    output_path = scratch_path(spark, "enriched")
    enriched = orders.enrich_orders(_read_shop_lines(spark, data_dir), strict=False)
    enrichment.write_enriched_orders(enriched, output_path)
    return enrichment.read_enriched_orders(spark, output_path)


ENRICHED_LINES_SQL = f"WITH {SHOP_LINES_CTE} SELECT product_key, line FROM enriched"


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the text files along with its source file name."""
    lines = _read_lines_with_file_names(spark, data_dir)
    return lines.select(
        text.extract_file_name(col("seq.path")).alias("file_name"), "line"
    )


NAMED_LINES_SQL = "SELECT file_name, line FROM shop_lines"


def validate_shop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per file, the errors that would fail the enrichment job in strict mode."""
    return validation.validate_shop_files(_read_lines_with_file_names(spark, data_dir))


SHOP_FILE_REPORT_SQL = f"""
WITH {SHOP_LINES_CTE}
SELECT file_name, count(*) AS n_lines,
       count(product_key) FILTER (kind = 'product') AS n_products,
       count(product_key) FILTER (kind = 'order') AS n_orders,
       count(*) FILTER (kind <> 'unknown' AND product_key IS NULL) AS n_bad_keys,
       count(*) FILTER (kind = 'unknown') AS n_ignored,
       count(product_key) FILTER (product_key NOT IN (SELECT product_key FROM product_lines))
           AS n_orphans,
       n_bad_keys = 0 AND n_orphans = 0 AS passes
FROM records GROUP BY file_name"""


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line as product, order or unknown, and derive its join key."""
    records = ingest.derive_join_key(
        ingest.classify_records(_read_shop_lines(spark, data_dir))
    )
    return records.select("seq", "kind", "product_key")


CLASSIFIED_LINES_SQL = (
    f"WITH {SHOP_LINES_CTE} SELECT seq, kind, product_key FROM records"
)


def drop_unknown_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out lines that are neither product nor order records."""
    records = ingest.drop_unknown_records(
        ingest.classify_records(_read_shop_lines(spark, data_dir))
    )
    return records.select("seq", "kind", "line")


KNOWN_LINES_SQL = f"""
WITH {SHOP_LINES_CTE} SELECT seq, kind, line FROM records WHERE kind <> 'unknown'"""


def derive_join_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the product join key to the raw lines, so a product can be traced to all its source lines."""
    records = ingest.derive_join_key(
        ingest.classify_records(_read_shop_lines(spark, data_dir))
    )
    return records.select("product_key", "seq", "line")


KEYED_LINES_SQL = f"WITH {SHOP_LINES_CTE} SELECT product_key, seq, line FROM records"


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product lines into a typed table, quarantining lines with an invalid key."""
    path = scratch_path(spark, "products")
    return loading.load_products(
        _read_shop_lines(spark, data_dir), path, strict=False
    ).table


PRODUCT_LINES_SQL = f"WITH {SHOP_LINES_CTE} FROM product_lines"


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order lines into a typed table, quarantining lines with an invalid key."""
    path = scratch_path(spark, "orders")
    return loading.load_orders(
        _read_shop_lines(spark, data_dir), path, strict=False
    ).table


def order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all order lines by product key, then by arrival order."""
    order_lines = ingest.ingest_orders(_read_shop_lines(spark, data_dir), strict=False)
    return text.order_by_key(order_lines, "product_key", "seq")


ORDER_LINES_SQL = f"WITH {SHOP_LINES_CTE} SELECT * EXCLUDE (file_name) FROM order_lines"


def enrich_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each order to the product name and price in effect when the order arrived."""
    lines = _read_shop_lines(spark, data_dir)
    order_lines = ingest.ingest_orders(lines, strict=False).select(
        "seq", "order_id", "product_key"
    )
    return orders.enrich_orders_as_of(
        order_lines, ingest.ingest_products(lines, strict=False)
    )


ORDERS_AS_OF_SQL = f"""
WITH {SHOP_LINES_CTE}
SELECT o.seq, order_id, o.product_key, p.seq AS product_seq, name, price
FROM order_lines o ASOF LEFT JOIN product_lines p
ON o.product_key = p.product_key AND o.seq > p.seq"""


def repricing_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue error per product caused by the enrichment job using the latest price."""
    lines = _read_shop_lines(spark, data_dir)
    product_records = materialize(ingest.ingest_products(lines, strict=False))
    order_lines = ingest.ingest_orders(lines, strict=False).select(
        "seq", "product_key", "quantity"
    )
    orders_as_of = orders.enrich_orders_as_of(order_lines, product_records)
    return revenue.repricing_error(
        orders_as_of, catalogue.latest_products(product_records)
    )


REPRICING_ERROR_SQL = f"""
WITH {SHOP_LINES_CTE},
priced AS (
    SELECT e.product_key, try_cast(quantity AS BIGINT) AS units,
           try_cast(p.price AS DECIMAL(19, 2)) AS earlier,
           try_cast(e.price AS DECIMAL(19, 2)) AS later
    FROM enriched e ASOF JOIN product_lines p ON e.product_key = p.product_key AND e.seq > p.seq
    WHERE regexp_full_match(concat_ws(' ', quantity, p.price, e.price),
                            '-?[0-9]{{1,9}}( [0-9]{{1,9}}([.][0-9]{{1,2}})?){{2}}'))
SELECT product_key, count(*) AS n_priced, count(*) FILTER (earlier <> later) AS n_repriced,
       sum(units * earlier) AS revenue_on_arrival, sum(units * (later - earlier)) AS overstated_by
FROM priced GROUP BY product_key"""


def repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order lines."""
    lines = read_table(spark, data_dir, "shop_lines")
    return orders.find_duplicate_orders(ingest.ingest_orders(lines, strict=False))


DUPLICATE_ORDERS_SQL = f"""
WITH {SHOP_LINES_CTE}
SELECT order_id, order_date, product_key, quantity, count(*) AS n_copies,
       count(DISTINCT file_name) AS n_files, min(seq) AS first_seq
FROM order_lines GROUP BY ALL HAVING n_copies > 1"""
