"""Parse ``(seq, line)`` tables into typed products, orders and ratings.

A shop feed mixes ``pid name price`` product lines with ``id date pid num`` order lines. A rating
feed contains ``user,item,rating`` lines. In strict mode the first invalid line fails the job; in
lenient mode it is skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    raise_error,
    rtrim,
    size,
    split,
    struct,
    when,
)

from shelfmate.functions.parsing import evaluate_once, parse_id, parse_rating

# Ordered field names for each shop record type. The field count identifies the type.
SHOP_FIELDS = {
    "product": ["product_id", "name", "price"],
    "order": ["order_id", "order_date", "product_id", "quantity"],
}
RATING_FIELDS = ["user_id", "item_id", "rating"]


def classify_records(lines: DataFrame) -> DataFrame:
    """Add each shop line's ``fields`` and its ``kind``: product, order or unknown.

    Every space is a delimiter. Trailing empty fields are dropped; leading and inner ones are kept.
    """
    split_limit = max(map(len, SHOP_FIELDS.values())) + 1
    type_cases = [
        when(size("fields") == len(names), record_type)
        for record_type, names in SHOP_FIELDS.items()
    ]
    tokenized = lines.withColumn(
        "fields", evaluate_once(split(rtrim("line"), " ", split_limit))
    )
    return tokenized.withColumn("kind", coalesce(*type_cases, lit("unknown")))


def drop_unknown_records(records: DataFrame) -> DataFrame:
    """Drop the classified lines that are neither products nor orders."""
    return records.filter(col("kind") != "unknown")


def derive_join_key(records: DataFrame) -> DataFrame:
    """Add ``product_key`` to classified lines; it is null for unknown lines and invalid ids."""
    raw_ids = [
        when(col("kind") == record_type, _get_field(record_type, "product_id"))
        for record_type in SHOP_FIELDS
    ]
    return records.withColumn("product_key", parse_id(coalesce(*raw_ids), "int"))


def ingest_products(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Parse each product ``line`` into ``product_key``, ``name`` and ``price``."""
    products = _parse_shop_records(lines, "product", strict)
    return products.select(*_carried(lines), "product_key", "name", "price")


def ingest_orders(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Parse each order ``line`` into its four raw string fields and its ``product_key``."""
    orders = _parse_shop_records(lines, "order", strict)
    return orders.select(*_carried(lines), *SHOP_FIELDS["order"], "product_key")


def find_invalid_key_lines(lines: DataFrame, record_type: str) -> DataFrame:
    """Return the lines of ``record_type`` whose product id is not a 32-bit integer."""
    records = derive_join_key(classify_records(lines))
    invalid_records = records.filter(
        (col("kind") == record_type) & col("product_key").isNull()
    )
    return invalid_records.select(*lines.columns)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add the three parsed values of each rating line, and a ``reason`` if the line is invalid.

    The reason identifies the first missing or malformed field. Extra fields are ignored.
    """
    user, item, rating = (get("_fields", position) for position in range(3))
    values = struct(
        parse_id(user, "bigint").alias("user_id"),
        parse_id(item, "int").alias("item_id"),
        parse_rating(rating).alias("rating"),
    )
    reason = """CASE WHEN user_id IS NULL THEN 'bad_user'
                     WHEN item_id IS NULL THEN 'bad_item'
                     WHEN rating IS NULL THEN 'bad_rating' END"""
    return (
        lines.withColumn(
            "_fields", evaluate_once(split("line", ",", len(RATING_FIELDS) + 1))
        )
        .withColumn("_values", evaluate_once(values))
        .select(*lines.columns, "_values.*")
        .withColumn("reason", expr(reason))
    )


def ingest_ratings(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Parse each valid ``line`` into ``user_id``, ``item_id`` and ``rating``."""
    ratings = _require_non_null(
        parse_rating_lines(lines), RATING_FIELDS, strict, "invalid rating line"
    )
    return ratings.select(*_carried(lines), *RATING_FIELDS)


def find_invalid_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid rating lines, each with its ``reason``."""
    invalid_records = parse_rating_lines(lines).filter(col("reason").isNotNull())
    return invalid_records.select(*lines.columns, "reason")


def _carried(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "line"]


def _get_field(record_type: str, name: str) -> Column:
    return get("fields", SHOP_FIELDS[record_type].index(name))


def _parse_shop_records(lines: DataFrame, record_type: str, strict: bool) -> DataFrame:
    records = (
        classify_records(lines)
        .filter(size("fields") == len(SHOP_FIELDS[record_type]))
        .withColumns(
            {name: _get_field(record_type, name) for name in SHOP_FIELDS[record_type]}
        )
        .withColumn("product_key", parse_id(col("product_id"), "int"))
    )
    return _require_non_null(
        records, ["product_key"], strict, f"invalid product id in {record_type} line"
    )


def _require_non_null(
    df: DataFrame, columns: list[str], strict: bool, error_message: str
) -> DataFrame:
    """Drop rows with a null in any of ``columns``, or fail on them if ``strict``.

    The error is embedded in each column so inferred or pushed-down filters cannot hide a bad line.
    """
    if strict:
        error = raise_error(concat(lit(f"{error_message}: "), col("line")))
        df = df.withColumns({name: coalesce(name, error) for name in columns})
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
