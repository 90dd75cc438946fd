"""Key expressions for grouping, partitioning and ranking."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring_index,
    unix_seconds,
    xxhash64,
)

SECONDS_PER_DAY = 24 * 60 * 60
RANKING_DECIMALS = 9


def hash_bucket(n_buckets: int | Column, *columns: str | Column) -> Column:
    """Assign a zero-based hash bucket. Unlike ``rand``, it is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(n_buckets)).cast("int")


def hash_fraction(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic value uniformly distributed between 0 and 1."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def rounded_desc(column: str) -> Column:
    """Sort descending by the rounded value, so that floating-point noise does not break ties."""
    return F.round(column, RANKING_DECIMALS).desc()


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    days = floor(unix_seconds(timestamp) / SECONDS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def format_year_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(date.cast("string"), "-", 2)
