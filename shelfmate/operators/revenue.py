"""Revenue from order records, priced by a catalogue with one row per product.

An order row is priced if its quantity and its product's price are both well formed. Units are
pre-aggregated per product before the catalogue join, so a hot product key reduces to a few rows and
the exact decimal arithmetic is done once per group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    get,
    lit,
    min_by,
    percentile_approx,
    when,
)

from shelfmate.functions.keys import format_year_month
from shelfmate.functions.parsing import (
    evaluate_once,
    parse_day,
    parse_price,
    parse_quantity,
)
from shelfmate.operators.joins import (
    anti_join,
    find_hot_keys,
    semi_join,
    lookup_join,
    repartition_by_size,
)
from shelfmate.operators.windows import top_k
from shelfmate.sources.scratch import materialize, materialize_with_metrics
from shelfmate.sources.sizes import (
    union_by_position,
    project,
    get_size,
    aggregate_by_keys,
)

MONEY = "decimal(38,2)"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Amounts below this round-trip through a double without losing cent precision.
MAX_EXACT_AMOUNT = 10**13


def product_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate row counts, units and revenue per product, with zeros for unsold products."""
    prices = products.select("product_key", "name", _unit_price())
    sales = _with_amounts(
        prices.join(_units_per_product(orders), "product_key", "left")
    )
    return sales.select(
        "product_key",
        "name",
        _coalesce_zero(col("n_rows")).alias("n_rows"),
        "n_priced",
        when(col("n_priced") > 0, col("units")).otherwise(0).alias("units"),
        _coalesce_zero(col("amount")).cast(MONEY).alias("revenue"),
    )


def monthly_top_products(
    orders: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by revenue in each month, breaking ties by the smaller key."""
    products = materialize(products)
    month = format_year_month(col("order_day")).alias("month")
    sales = _aggregate_sales(
        _with_valid_order_day(orders), build_price_list(products), month
    ).filter(col("n_priced") > 0)
    top_products = top_k(sales, "month", [desc("amount"), asc("product_key")], k)
    return lookup_join(top_products, products, "product_key").select(
        "month",
        "rank",
        "product_key",
        "name",
        col("amount").cast(MONEY).alias("revenue"),
    )


def order_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each order's total, and count the rows that could not be priced.

    Most orders have few rows, so map-side aggregation would only waste memory, and their rows are
    shuffled as they are. Only orders that are too large for one task are pre-aggregated.
    """
    prices = build_price_list(products)
    order_rows = orders.filter("order_id IS NOT NULL").select(
        "order_id", "product_key", "quantity"
    )
    hot_keys = project(find_hot_keys(order_rows, "order_id"), "order_id")
    hot_key_totals = []
    if get_size(hot_keys).rows:
        hot_key_totals.append(
            _aggregate_per_order(
                _aggregate_sales(
                    semi_join(order_rows, hot_keys), prices, col("order_id")
                )
            )
        )
        order_rows = anti_join(order_rows, hot_keys)
    priced = repartition_by_size(
        lookup_join(order_rows, prices, "product_key", "left"),
        "order_id",
        sized_like=order_rows,
    )
    units = _units_per_product(priced, col("order_id"), col("unit_price"))
    return union_by_position(
        _aggregate_per_order(_with_amounts(units)), *hot_key_totals
    )


def _aggregate_per_order(sales: DataFrame) -> DataFrame:
    return sales.groupBy("order_id").agg(
        F.sum("n_rows").alias("n_rows"),
        count("product_key").alias("n_products"),
        F.sum(col("n_rows") - col("n_priced")).alias("n_unpriced"),
        F.sum("amount").cast(MONEY).alias("total"),
    )


def build_price_list(products: DataFrame) -> DataFrame:
    """Parse the catalogue's prices once and materialize them as ``(product_key, unit_price)``."""
    return materialize(products.select("product_key", _unit_price()))


def daily_revenue(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate rows, priced rows and revenue per day, using prices from ``build_price_list``."""
    sales = _aggregate_sales(_with_valid_order_day(orders), prices, col("order_day"))
    return merge_daily_revenue(
        sales.withColumn("revenue", _coalesce_zero(col("amount")))
    )


def merge_daily_revenue(partial_totals: DataFrame) -> DataFrame:
    """Merge partial daily totals into one row per order day."""
    return partial_totals.groupBy("order_day").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_priced").alias("n_priced"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )


def repricing_error(orders_as_of: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each product's revenue at the latest price with its revenue at point-in-time prices.

    ``orders_as_of`` holds each order's ``price`` as of its arrival. Only rows that can be priced
    both ways are included, and ``n_repriced`` counts those whose price differs from the latest.
    """
    as_of_price = parse_price(col("price")).alias("price_then")
    sales = _aggregate_sales(orders_as_of, build_price_list(products), as_of_price)
    return aggregate_by_keys(
        sales.filter("n_priced > 0 AND price_then IS NOT NULL"),
        "product_key",
        n_priced="sum(n_priced)",
        n_repriced="sum(if(price_then = unit_price, 0, n_priced))",
        revenue_on_arrival=f"CAST(sum(units * price_then) AS {MONEY})",
        overstated_by=f"CAST(sum(units * (unit_price - price_then)) AS {MONEY})",
    )


def order_value_quantiles(
    orders: DataFrame, products: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, p90 and p99 of each month's row amounts with a mergeable sketch.

    Each estimate is an actual amount from that month, whose rank is off by at most ``rank_error``.
    """
    amount = parse_quantity(col("quantity")).cast("decimal(9,0)") * col("unit_price")
    amounts = lookup_join(
        _with_valid_order_day(orders), build_price_list(products), "product_key"
    ).select(
        format_year_month(col("order_day")).alias("month"),
        amount.cast(MONEY).alias("amount"),
    )
    sketch = percentile_approx(
        "amount", list(QUANTILES.values()), round(1 / rank_error)
    )
    estimates, max_abs_estimates = materialize_with_metrics(
        amounts.groupBy("month")
        .agg(count("amount").alias("n_rows"), sketch.alias("values"))
        .filter(col("n_rows") > 0)
        .select(
            "month",
            "n_rows",
            *(get("values", i).alias(q) for i, q in enumerate(QUANTILES)),
        ),
        {q: f"max(abs(double({q})))" for q in QUANTILES},
    )
    if all((max_abs or 0) < MAX_EXACT_AMOUNT for max_abs in max_abs_estimates.values()):
        return estimates
    # The sketch stores doubles, so very large estimates are snapped to the nearest actual amount.
    nearest_amounts = [
        min_by("amount", F.abs(col("amount") - col(q))).alias(q) for q in QUANTILES
    ]
    return (
        lookup_join(amounts, estimates, "month")
        .groupBy("month", "n_rows")
        .agg(*nearest_amounts)
    )


def _coalesce_zero(value: Column) -> Column:
    return coalesce(value, lit(0))


def _unit_price() -> Column:
    return parse_price(col("price")).alias("unit_price")


def _with_valid_order_day(orders: DataFrame) -> DataFrame:
    with_order_day = orders.withColumn(
        "order_day", evaluate_once(parse_day(col("order_date")))
    )
    return with_order_day.filter(col("order_day").isNotNull())


def _units_per_product(orders: DataFrame, *group_cols: Column) -> DataFrame:
    return (
        orders.withColumn("quantity", parse_quantity(col("quantity")))
        .groupBy(*group_cols, "product_key")
        .agg(
            count("*").alias("n_rows"),
            count("quantity").alias("n_quantities"),
            F.sum("quantity").alias("units"),
        )
    )


def _with_amounts(units: DataFrame) -> DataFrame:
    n_priced = when(col("amount").isNotNull(), col("n_quantities")).otherwise(0)
    amounts = units.withColumn("amount", col("units") * col("unit_price"))
    return amounts.withColumn("n_priced", n_priced)


def _aggregate_sales(
    orders: DataFrame, prices: DataFrame, group_col: Column
) -> DataFrame:
    """Return ``n_rows``, ``n_priced`` and ``amount`` per group and product, even unmatched ones."""
    units = _units_per_product(orders, group_col)
    return _with_amounts(lookup_join(units, prices, "product_key", "left"))
