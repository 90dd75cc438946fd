"""Reproducible, order-independent summation of doubles.

Each double is split into integer digits at fixed binary places. Digits at the same place, and their
integer multiples, sum exactly in Spark or in a matrix tile, as long as the multipliers total less
than 2**33. Rounding only occurs when the places are recombined, which is done in a fixed order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, expr, lit, sort_array

DIGIT_BITS = 20
# Fractional bits covered by place 0, so that whole and half-star ratings fit in a single digit.
FRACTION_BITS = 10
# The 53-bit significand of a double spans at most this many places.
N_DIGITS = 4


def split_digits(df: DataFrame, value_col: str) -> DataFrame:
    """Explode each row into one row per ``place``, replacing ``value_col`` with that digit.

    Values must be finite. Zero digits are dropped, but every input row keeps at least one digit.
    """
    top_place = f"int(coalesce(floor((log2(abs({value_col})) + {FRACTION_BITS}) / {DIGIT_BITS}), 0))"
    remainder = f"if(_n = 0, {value_col}, {value_col} % {_place_value('place + 1')})"
    digit = f"({remainder} - {value_col} % {_place_value('place')}) / {_place_value('place')}"
    return (
        df.withColumn("_n", explode(lit(list(range(N_DIGITS)))))
        .withColumn("place", expr(f"{top_place} - _n"))
        .withColumn(value_col, expr(digit))
        .filter(f"_n = 0 OR {value_col} != 0")
        .drop("_n")
    )


def sum_digits(digits: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sum the digits in ``value_col`` per key and ``place``, then recombine them into one double.

    Places are added from highest to lowest using compensated summation (Neumaier, 1974). A total
    that overflows a double is infinite.
    """
    place_totals = digits.groupBy(*keys, "place").agg(F.sum(value_col).alias("total"))
    part = expr(f"struct(place, total * {_place_value('place')} AS amount)")
    sorted_parts = place_totals.groupBy(*keys).agg(
        sort_array(collect_list(part), False).alias("parts")
    )
    rounding_error = (
        "if(abs(s.sum) >= abs(x), s.sum - (s.sum + x) + x, x - (s.sum + x) + s.sum)"
    )
    merge = f"if(abs(s.sum) = double('inf'), s, struct(s.sum + x AS sum, s.lost + {rounding_error} AS lost))"
    initial = "struct(0D AS sum, 0D AS lost)"
    finish = "nanvl(s.sum + s.lost, s.sum)"
    total = f"aggregate(parts.amount, {initial}, (s, x) -> {merge}, s -> {finish})"
    return sorted_parts.selectExpr(*keys, f"{total} AS {value_col}")


def _place_value(place: str) -> str:
    """Return SQL for the place value, clamped to the smallest positive double, 2**-1074."""
    return f"pow(2, greatest(({place}) * {DIGIT_BITS} - {FRACTION_BITS}, -1074))"
