"""A table of enriched orders, updated incrementally from new orders and catalogue changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from shelfmate.operators.catalogue import latest_products
from shelfmate.operators.orders import find_orphan_orders, join_orders_products
from shelfmate.plans.store import Change, IncrementalTables
from shelfmate.plans.upserts import filter_newer_rows
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import filter_rows, project, get_size

KEY = ["product_key"]
PRODUCT_COLUMNS = ["seq", "name", "price"]


def build_shop_feed(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Union orders and product records into one feed of ``(product_key, order, product)``.

    Orders may have any columns besides ``product_key``. Both inputs may be streaming DataFrames.
    """
    orders = orders.select(*KEY, struct(*orders.drop(*KEY).columns).alias("order"))
    products = products.select(*KEY, struct(*PRODUCT_COLUMNS).alias("product"))
    return orders.unionByName(products, allowMissingColumns=True)


class OrderEnrichmentStore(IncrementalTables):
    """Maintains ``products``, ``enriched`` orders, and unmatched orders in ``waiting``.

    Stored orders are rewritten only for products whose name or price actually changes.
    """

    def changes(self, batch: DataFrame) -> dict[str, Change]:
        """Compute the per-table changes for a batch of ``build_shop_feed`` rows."""
        orders = batch.filter(col("order").isNotNull()).select(*KEY, "order.*")
        product_records = batch.filter(col("product").isNotNull()).select(
            *KEY, "product.*"
        )
        stored_products = self.store.read(
            "products", matching=batch.select(*KEY), like=product_records
        )
        newer_products = materialize(
            filter_newer_rows(latest_products(product_records), stored_products, KEY)
        )
        if (
            self.store.has("products")
            and not get_size(newer_products).rows
            and orders.isEmpty()
        ):
            return {}

        is_unchanged = "previous IS NOT NULL AND name <=> previous.name AND price <=> previous.price"
        changed_keys = project(
            filter_rows(newer_products, f"NOT ({is_unchanged})"), *KEY
        )
        pending_orders = orders.withColumn("action", lit("added"))
        for table, action in (("waiting", "added"), ("enriched", "changed")):
            stored_orders = self.store.read(table, matching=changed_keys, like=orders)
            pending_orders = pending_orders.union(
                stored_orders.select(*orders.columns, lit(action))
            )

        product_updates = newer_products.drop("previous")
        catalogue = materialize(
            latest_products(stored_products.unionByName(product_updates))
        )
        enriched_orders = join_orders_products(pending_orders, catalogue, strict=False)
        orphan_orders = find_orphan_orders(orders, catalogue)
        return {
            "products": Change(KEY, upserted=product_updates),
            "enriched": Change(KEY, appended=enriched_orders, removed=changed_keys),
            "waiting": Change(KEY, appended=orphan_orders, removed=changed_keys),
        }

    def revise_products(self, product_records: DataFrame) -> int:
        """Apply a batch that contains only product records."""
        return self.apply(build_shop_feed(self.store.empty("waiting"), product_records))

    def enriched(self) -> DataFrame:
        """Return the matched orders with their product's current ``name`` and ``price``."""
        return self.store.read("enriched").drop("action")

    def waiting(self) -> DataFrame:
        """Return the orders that have no matching product yet."""
        return self.store.read("waiting")

    def corrections(self, since: int) -> DataFrame:
        """Return orders written after commit ``since``; ``action`` is ``added`` or ``changed``."""
        written_orders = self.store.written_since("enriched", since)
        return written_orders.select(*written_orders.drop("action").columns, "action")
