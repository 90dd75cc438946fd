"""Parsers from text fields to typed columns. Each returns null for invalid input.

Spark's casts are more lenient than the feed formats allow (they accept `` 7`` and ``2024-1-5``),
so every field is validated against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, explode, octet_length, when

# Validation regex for each field type.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
QUANTITY_PATTERN = r"-?[0-9]{1,9}"
PRICE_PATTERN = r"[0-9]{1,9}(\.[0-9]{1,2})?"
DATE_PATTERN = r"(?!0000)([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that predicate pushdown does not evaluate it again."""
    return explode(array(value))


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def parse_id(text: Column, sql_type: str) -> Column:
    """Parse optionally signed ASCII digits that fit ``sql_type``; ``007`` and ``+7`` give 7."""
    return when(_full_match(text, INTEGER_PATTERN), text.try_cast(sql_type))


def parse_rating(text: Column) -> Column:
    """Parse a finite decimal number, allowing an exponent and surrounding whitespace."""
    number = text.try_cast("double")
    return when(_full_match(text, DECIMAL_PATTERN) & is_finite(number), number)


def parse_quantity(text: Column) -> Column:
    """Parse an integer quantity, which is negative for returned items."""
    return when(_full_match(text, QUANTITY_PATTERN), text.try_cast("bigint"))


def parse_price(text: Column) -> Column:
    """Parse a price with at most two decimal places as an exact decimal."""
    return when(_full_match(text, PRICE_PATTERN), text.try_cast("decimal(11,2)"))


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyyMMdd`` or ``yyyy-MM-dd`` format."""
    dashed = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    iso = when(octet_length(text) == 8, dashed).otherwise(text)
    return when(_full_match(text, DATE_PATTERN), iso.try_cast("date"))
