"""Locality-aware partitioning that co-locates users with shared items to shuffle less item data.

With random partitioning, every block of users needs most of the catalogue. Instead, each user is
labelled with the minimum hash over their items and the items of users they share an item with.
Labels only affect which task does the work, never the results.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list

from shelfmate.functions.keys import hash_bucket
from shelfmate.operators.joins import lookup_join
from shelfmate.session import MATRIX_TILE_ENTRIES
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import project, get_size, aggregate_by_keys

# Approximate minimum number of neighbourhoods per block, which keeps block sizes balanced.
NEIGHBOURHOODS_PER_BLOCK = 32
# Memory footprint of one rating during model fitting, in matrix entries.
ENTRIES_PER_RATING = 32


def assign_neighbourhoods(
    entries: DataFrame, key_col: str, member_col: str, block_size: int
) -> DataFrame:
    """Return each key's ``n_entries`` and the ``neighbourhood`` used to assign it to a block."""
    edges = project(entries, key_col, member=f"hash({member_col})")
    key_labels = materialize(aggregate_by_keys(edges, key_col, label="min(member)"))
    member_labels = materialize(
        aggregate_by_keys(
            lookup_join(edges, key_labels, key_col), "member", label="min(label)"
        )
    )
    labelled_edges = lookup_join(edges, member_labels, "member")
    key_labels = materialize(
        aggregate_by_keys(
            labelled_edges, key_col, label="min(label)", n_entries="count(*)"
        )
    )
    n_parts = f"ceil(sum(n_entries) * {NEIGHBOURHOODS_PER_BLOCK} / {block_size})"
    oversized_labels = materialize(
        aggregate_by_keys(key_labels, "label", n_parts=n_parts).filter("n_parts > 1")
    )
    neighbourhood_expr = (
        f"hash(label, pmod(xxhash64({key_col}), coalesce(n_parts, 1))) AS neighbourhood"
    )
    return materialize(
        lookup_join(key_labels, oversized_labels, "label", "left").selectExpr(
            key_col, "n_entries", neighbourhood_expr
        )
    )


@dataclass(frozen=True)
class UserBlocks:
    """Ratings partitioned into blocks by user, for jobs that alternate between items and users.

    ``slices`` has one row per ``block`` and ``item_id``, with aligned arrays of the other rating
    columns. ``stock`` has the same keys, and a ``whole`` flag that is true if the block contains
    all of the item's ratings.
    """

    slices: DataFrame
    stock: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, ratings: DataFrame) -> "UserBlocks | None":
        """Partition non-null ratings into blocks, or return None if a user exceeds the block size."""
        ratings = materialize(ratings)
        block_size = max(
            1, MATRIX_TILE_ENTRIES.get(ratings.sparkSession) // ENTRIES_PER_RATING
        )
        n_blocks = max(1, math.ceil(get_size(ratings).rows / block_size))
        with_neighbourhood = project(ratings, "*", neighbourhood="user_id")
        if n_blocks > 1:
            users = assign_neighbourhoods(ratings, "user_id", "item_id", block_size)
            if not users.filter(col("n_entries") > block_size).isEmpty():
                return None
            with_neighbourhood = lookup_join(
                ratings, project(users, "user_id", "neighbourhood"), "user_id"
            )
        with_block = with_neighbourhood.withColumn(
            "block", hash_bucket(n_blocks, "neighbourhood")
        )
        agg_exprs = [
            collect_list(name).alias(name)
            for name in ratings.columns
            if name != "item_id"
        ]
        non_null_ratings = with_block.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in ratings.columns)
        )
        grouped = non_null_ratings.repartitionById(n_blocks, "block").groupBy(
            "block", "item_id"
        )
        slices = materialize(grouped.agg(*agg_exprs))
        single_block_expr = "count(*) OVER (PARTITION BY item_id) = 1 AS whole"
        return cls(
            slices,
            materialize(slices.selectExpr("block", "item_id", single_block_expr)),
            n_blocks,
        )

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        items: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's slices and matching ``items`` rows, sorted by item id."""

        def apply_sorted(slices: pa.Table, block_items: pa.Table) -> pa.Table:
            return func(slices.sort_by("item_id"), block_items.sort_by("item_id"))

        grouped_slices, grouped_items = (
            df.repartitionById(self.n_blocks, "block").groupBy("block")
            for df in (self.slices, lookup_join(self.stock, items, "item_id"))
        )
        return grouped_slices.cogroup(grouped_items).applyInArrow(apply_sorted, schema)
