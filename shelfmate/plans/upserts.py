"""Tables of current ratings and current products, maintained by upserting batches."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shelfmate.operators.catalogue import latest_products
from shelfmate.operators.ratings import USER_ITEM_KEY, latest_ratings
from shelfmate.plans.store import Change, IncrementalTables
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import project, get_size


def filter_newer_rows(
    incoming: DataFrame, existing: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Keep the incoming rows whose key is new or whose ``seq`` is greater than the existing one.

    Both inputs must have one row per key. The added ``previous`` column holds the existing row as a
    struct, or null for a new key.
    """
    previous = existing.select(
        *key_columns, struct(*existing.drop(*key_columns).columns).alias("previous")
    )
    joined = incoming.join(previous, list(key_columns), "left")
    return joined.filter("previous IS NULL OR seq > previous.seq")


class UpsertTable(IncrementalTables):
    """Keeps the row with the highest ``seq`` for each key. Replaying a batch is idempotent."""

    KEY: list[str]

    @abstractmethod
    def latest(self, batch: DataFrame) -> DataFrame:
        """Deduplicate a batch to the latest row per key."""

    def changes(self, batch: DataFrame) -> dict[str, Change]:
        next_commit = lit(self.store.last_commit() + 1)
        updates = self.latest(batch).withColumns(
            {"inserted_in": next_commit, "written_in": next_commit}
        )
        if self.store.has("rows"):
            updates = materialize(updates)
            existing = self.store.read("rows", matching=project(updates, *self.KEY))
            updates = materialize(
                filter_newer_rows(
                    updates, existing.select(*self.KEY, "seq", "inserted_in"), self.KEY
                )
                .withColumn(
                    "inserted_in", coalesce("previous.inserted_in", next_commit)
                )
                .drop("previous")
            )
            if not get_size(updates).rows:
                return {}
        return {"rows": Change(self.KEY, upserted=updates)}

    def rows(self) -> DataFrame:
        return self.store.read("rows").drop("inserted_in", "written_in")

    def rows_with_action(self, since: int) -> DataFrame:
        """Label each row as ``inserted``, ``updated`` or ``kept`` relative to commit ``since``."""
        action = (
            when(col("inserted_in") > since, "inserted")
            .when(col("written_in") > since, "updated")
            .otherwise("kept")
        )
        df = self.store.read("rows").withColumn("action", action)
        return df.drop("inserted_in", "written_in")


class CurrentRatings(UpsertTable):
    """Maintains ``(user_id, item_id, rating, seq)`` from batches of rating events."""

    KEY = USER_ITEM_KEY

    def latest(self, batch: DataFrame) -> DataFrame:
        return latest_ratings(batch, "seq")


class CurrentProducts(UpsertTable):
    """Maintains ``(product_key, seq, name, price)`` from batches of product records."""

    KEY = ["product_key"]

    def latest(self, batch: DataFrame) -> DataFrame:
        return latest_products(batch)
