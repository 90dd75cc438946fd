"""Order enrichment with product data. Names, prices, dates and quantities pass through as is."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    format_string,
    raise_error,
    struct,
)

from shelfmate.operators.catalogue import latest_products
from shelfmate.operators.ingest import ingest_orders, ingest_products
from shelfmate.operators.joins import known_broadcastable, lookup_join
from shelfmate.operators.windows import with_preceding_aggregate
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import project, aggregate_by_keys

# The fields of an output line, in order.
ENRICHED_FIELDS = ["order_id", "order_date", "product_id", "name", "price", "quantity"]


def join_orders_products(
    orders: DataFrame, products: DataFrame, strict: bool = True
) -> DataFrame:
    """Add ``name`` and ``price`` to each order, from a catalogue with one row per product.

    An order with no matching product fails the job if ``strict``, and is dropped otherwise.
    """
    lookup = project(products, "product_key", "name", "price", _listed="true")
    lookup = lookup if known_broadcastable(lookup) else materialize(lookup)
    joined = lookup_join(orders, lookup, "product_key", "left" if strict else "inner")
    if strict:
        error_message = format_string(
            "order %s names unknown product %s", "order_id", "product_key"
        )
        joined = joined.filter(coalesce("_listed", raise_error(error_message)))
    return joined.select(*orders.columns, "name", "price")


def find_orphan_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the orders whose product key is null or matches no product."""
    product_keys = aggregate_by_keys(products, "product_key")
    return lookup_join(orders, product_keys, "product_key", "left_anti").select(
        *orders.columns
    )


def enrich_orders(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Enrich each order line of a mixed feed with the latest name and price of its product."""
    products = latest_products(ingest_products(lines, strict))
    return join_orders_products(ingest_orders(lines, strict), products, strict)


def format_enriched_orders(enriched: DataFrame) -> DataFrame:
    """Format enriched orders as ``(product_key, line)``."""
    return enriched.select(
        "product_key", concat_ws(" ", *ENRICHED_FIELDS).alias("line")
    )


def enrich_orders_as_of(orders: DataFrame, product_records: DataFrame) -> DataFrame:
    """Add the ``product_seq``, ``name`` and ``price`` that were current when each order arrived.

    Orders and product records share one numeric ``seq``. This as-of join unions them into a
    timeline per product, which avoids joining every order to every revision.
    """
    revision = struct(col("seq").alias("product_seq"), "name", "price")
    revisions = product_records.select(
        "product_key", "seq", revision.alias("_revision")
    )
    timeline = materialize(orders.unionByName(revisions, allowMissingColumns=True))
    return (
        with_preceding_aggregate(
            timeline, "product_key", "seq", "max", col("_revision"), "_current"
        )
        .filter(col("_revision").isNull())
        .select(*orders.columns, "_current.*")
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return duplicate order lines with their occurrence count, file count and first ``seq``."""
    return (
        orders.groupBy("order_id", "order_date", "product_key", "quantity")
        .agg(
            count("*").alias("n_copies"),
            count_distinct("file_name").alias("n_files"),
            F.min("seq").alias("first_seq"),
        )
        .filter(col("n_copies") > 1)
    )
