"""The product catalogue, derived from ``(seq, product_key, name, price)`` records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from shelfmate.operators.windows import with_preceding_aggregate
from shelfmate.sources.scratch import materialize


def latest_products(records: DataFrame) -> DataFrame:
    """Return the latest record by ``seq`` for each product, preserving its null fields."""
    return (
        records.filter(col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.max(struct("seq", "name", "price")).alias("latest"))
        .select("product_key", "latest.*")
    )


def build_product_history(records: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD) with numbered versions of each product.

    A record starts a new version if its name or price differs from the previous record. A version
    is valid from ``from_seq`` (inclusive) to ``to_seq`` (exclusive, null for the current version).
    """
    revisions = records.filter(col("product_key").isNotNull())
    revisions = revisions.select("product_key", "seq", "name", "price").distinct()
    attributes = struct("name", "price")
    record = struct("seq", attributes.alias("terms"))
    changes = materialize(
        with_preceding_aggregate(
            revisions, "product_key", "seq", "max", record, "previous"
        )
        .filter(~attributes.eqNullSafe(col("previous.terms")))
        .select("product_key", "name", "price", col("seq").alias("from_seq"))
    )
    versions = with_preceding_aggregate(
        changes, "product_key", "from_seq", "sum", lit(1), "earlier"
    )
    versions = versions.withColumn(
        "version", (coalesce("earlier", lit(0)) + 1).cast("int")
    )
    version_ends = versions.select(
        "product_key",
        (col("version") - 1).alias("version"),
        col("from_seq").alias("to_seq"),
    )
    return versions.drop("earlier").join(
        version_ends, ["product_key", "version"], "left"
    )
