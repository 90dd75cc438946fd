"""Streaming jobs for orders. Late-arriving orders are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfmate.operators.ingest import ingest_orders, ingest_products
from shelfmate.operators.revenue import (
    merge_daily_revenue,
    daily_revenue,
    build_price_list,
)
from shelfmate.plans.order_book import OrderEnrichmentStore, build_shop_feed
from shelfmate.plans.store import Change, IncrementalTables
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import project
from shelfmate.streaming.sink import maintain


def enrich_order_stream(
    lines: DataFrame, book: OrderEnrichmentStore
) -> DataStreamWriter:
    """Return a writer that enriches orders from a mixed order and product ``(seq, line)`` stream.

    An order stays pending until its product arrives, and is updated by later product records.
    Invalid lines are skipped.
    """
    lines = lines.select("seq", "line")
    feed = build_shop_feed(
        ingest_orders(lines, strict=False), ingest_products(lines, strict=False)
    )
    return maintain(feed, book, costly=True)


class DailyRevenue(IncrementalTables):
    """Maintains revenue per order day, pricing each batch of orders from a product catalogue."""

    def __init__(self, spark: SparkSession, path: str, products: DataFrame):
        super().__init__(spark, path)
        self.prices = build_price_list(products)

    def changes(self, batch: DataFrame) -> dict[str, Change]:
        delta = materialize(daily_revenue(batch, self.prices))
        existing = self.store.read(
            "days", matching=project(delta, "order_day"), like=delta
        )
        return {
            "days": Change(
                ["order_day"], upserted=merge_daily_revenue(delta.union(existing))
            )
        }

    def days(self) -> DataFrame:
        """Return ``(order_day, n_rows, n_priced, revenue)``."""
        return self.store.read("days")
