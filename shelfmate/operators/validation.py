"""Per-file validation reports on the text input lines that would fail a job in strict mode."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from shelfmate.operators.ingest import (
    classify_records,
    derive_join_key,
    parse_rating_lines,
)
from shelfmate.operators.joins import lookup_join
from shelfmate.sources.scratch import materialize
from shelfmate.sources.text import extract_file_name


def validate_shop_files(lines: DataFrame) -> DataFrame:
    """Count each file's products, orders, invalid keys, ignored lines and unmatched orders."""
    line_counts = materialize(
        derive_join_key(classify_records(lines))
        .groupBy(col("seq.path").alias("path"), "kind", "product_key")
        .count()
    )
    kind = col("kind")
    has_key = col("product_key").isNotNull()
    product_keys = (
        line_counts.filter(has_key & (kind == "product"))
        .select("product_key")
        .distinct()
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        lookup_join(
            line_counts,
            product_keys.withColumn("listed", lit(True)),
            "product_key",
            "left",
        )
        .groupBy(extract_file_name(col("path")).alias("file_name"))
        .agg(
            F.sum("count").alias("n_lines"),
            count_lines_where(has_key & (kind == "product")).alias("n_products"),
            count_lines_where(has_key & (kind == "order")).alias("n_orders"),
            count_lines_where(~has_key & (kind != "unknown")).alias("n_bad_keys"),
            count_lines_where(kind == "unknown").alias("n_ignored"),
            count_lines_where(has_key & col("listed").isNull()).alias("n_orphans"),
        )
        .withColumn("passes", (col("n_bad_keys") == 0) & (col("n_orphans") == 0))
    )


def validate_rating_files(lines: DataFrame) -> DataFrame:
    """Count each file's valid and invalid lines, and report the first invalid line number.

    Lines are aggregated per input split first, so the line-number window runs over splits rather
    than individual lines.
    """
    reason, row = col("reason"), col("seq.row")
    count_aggs = {
        "n_lines": F.count("*"),
        "n_valid": count_if(reason.isNull()),
        "n_bad_user": count_if(reason == "bad_user"),
        "n_bad_item": count_if(reason == "bad_item"),
        "n_bad_rating": count_if(reason == "bad_rating"),
    }
    split_stats = (
        parse_rating_lines(lines)
        .groupBy(col("seq.path").alias("path"), col("seq.split").alias("split"))
        .agg(
            *(count.alias(name) for name, count in count_aggs.items()),
            (F.min(when(reason.isNotNull(), row)) - F.min(row) + 1).alias("first_bad"),
        )
        .withColumn("file_name", extract_file_name(col("path")))
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("path", "split")
    )
    return (
        split_stats.withColumn(
            "first_bad", cumulative_lines - col("n_lines") + col("first_bad")
        )
        .groupBy("file_name")
        .agg(
            *(F.sum(name).alias(name) for name in count_aggs),
            F.min("first_bad").alias("first_bad_line"),
        )
        .withColumn("passes", col("first_bad_line").isNull())
    )
