"""The order enrichment job, which reads and writes directories of text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split, when

from shelfmate.functions.keys import hash_bucket
from shelfmate.operators.catalogue import latest_products
from shelfmate.operators.ingest import (
    classify_records,
    derive_join_key,
    ingest_orders,
    ingest_products,
)
from shelfmate.operators.orders import (
    ENRICHED_FIELDS,
    format_enriched_orders,
    join_orders_products,
)
from shelfmate.sources.folders import Folder
from shelfmate.sources.scratch import scratch_scope
from shelfmate.sources.sizes import SizeEstimate, cache_size_estimate, get_size
from shelfmate.sources.text import (
    salted_key_position,
    materialize_with_bounds,
    read_committed_lines,
    scan_text_lines,
    write_sorted_lines,
)

# Sample one in this many orders to choose the range partition bounds of the output files.
ORDERS_PER_SAMPLE = 200


def enrich_order_files(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = True
) -> None:
    """Write every order in a mixed feed, enriched with its product's latest name and price.

    The output directory must not exist, and is committed only if the job succeeds. If ``strict``,
    an invalid product id or an unmatched order fails the job; otherwise the line is skipped.
    The feed is scanned once for products and once for orders, followed by a single join.
    """
    Folder(spark, output_path).refuse_existing()
    with scratch_scope(spark):
        lines = scan_text_lines(spark, input_path)
        products, bounds = _catalogue_and_bounds(lines, strict)
        enriched = join_orders_products(ingest_orders(lines, strict), products, strict)
        write_enriched_orders(enriched, output_path, bounds)


def write_enriched_orders(
    enriched: DataFrame, path: str, bounds: Sequence[float] = ()
) -> None:
    """Write ``id date pid name price num`` lines, globally sorted by ascending product key."""
    write_sorted_lines(format_enriched_orders(enriched), "product_key", path, bounds)


def read_enriched_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read the job's output as ``(product_key, line)``, raising if it is not committed."""
    product_id = split("line", " ")[ENRICHED_FIELDS.index("product_id")]
    lines = read_committed_lines(spark, path)
    return lines.select(product_id.cast("int").alias("product_key"), "line")


def _catalogue_and_bounds(
    lines: DataFrame, strict: bool
) -> tuple[DataFrame, list[float]]:
    """Compute the latest products and balanced range partition bounds for orders in one scan."""
    is_sampled = hash_bucket(ORDERS_PER_SAMPLE, "seq.row") == 0
    products_and_sample = derive_join_key(
        classify_records(lines).filter((col("kind") == "product") | is_sampled)
    )
    position = when(col("kind") == "order", salted_key_position("product_key", "line"))
    lines = products_and_sample.select("seq", "line", position.alias("position"))
    materialized, bounds = materialize_with_bounds(lines, "position")
    products = latest_products(ingest_products(materialized.drop("position"), strict))
    # The size of the source lines is an upper bound on the size of the catalogue.
    return cache_size_estimate(products, SizeEstimate(get_size(materialized))), bounds
