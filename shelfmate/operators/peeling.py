"""K-core filtering of the rating matrix by iteratively peeling low-degree users and items."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least

from shelfmate.functions import kernels
from shelfmate.operators.joins import join_one_to_one, lookup_join
from shelfmate.operators.ratings import USER_ITEM_KEY
from shelfmate.session import MATRIX_TILE_ENTRIES
from shelfmate.sources.scratch import LoopCheckpointer, materialize
from shelfmate.sources.sizes import filter_rows, project, aggregate_by_keys

# Blocks are this many times smaller than a tile, since a rating uses more memory during peeling.
BLOCKS_PER_TILE = 4


def k_core(ratings: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Return the largest subset in which every user and item has at least ``min_ratings`` ratings.

    Ratings whose user or item has fewer than twice that many are candidates for removal. Each
    iteration partitions them into bounded blocks and peels every block to convergence, however many
    rounds that takes. The degree table is then updated incrementally from the removed ratings.
    """

    def peel_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the block's ratings that must be removed even if all ratings outside it remain."""
        if not (batches := list(batches)):
            return
        block = pa.Table.from_batches(batches)
        endpoints = np.array(
            [np.unique(block[side], return_inverse=True)[1] for side in USER_ITEM_KEY]
        )
        endpoints[1] += endpoints[0].max() + 1
        local_degrees = np.bincount(endpoints.ravel())
        degrees = np.empty_like(local_degrees)
        is_active = np.ones(len(block), bool)
        degrees[endpoints] = [
            block[f"{side}_degree"].to_numpy() for side in USER_ITEM_KEY
        ]
        edges_by_node = endpoints.argsort(axis=None) % len(block)
        offsets = local_degrees.cumsum() - local_degrees
        frontier = np.flatnonzero(degrees < min_ratings)
        while len(frontier):
            incident_edges = edges_by_node[
                kernels.concat_ranges(offsets[frontier], local_degrees[frontier])
            ]
            removed_edges = np.unique(incident_edges[is_active[incident_edges]])
            is_active[removed_edges] = False
            nodes, n_removed = np.unique(
                endpoints[:, removed_edges], return_counts=True
            )
            degrees[nodes] -= n_removed
            frontier = nodes[degrees[nodes] < min_ratings]
        yield from block.select(USER_ITEM_KEY).filter(~is_active).to_batches()

    spark = ratings.sparkSession
    core = materialize(ratings)
    core_checkpointer, degree_checkpointer, removal_checkpointer = (
        LoopCheckpointer(spark) for _ in range(3)
    )
    metric_exprs = {
        "sparse": f"count_if(degree < {min_ratings})",
        "at_risk": f"sum(if(degree < {2 * min_ratings}, degree, 0))",
    }
    degree_deltas = _endpoint_degrees(core, 1)
    while True:
        totals = aggregate_by_keys(
            degree_deltas, "side", "id", degree="sum(degree)"
        ).filter("degree > 0")
        degrees, metrics = degree_checkpointer.advance(totals, metric_exprs)
        if not metrics["sparse"]:
            return core.select(*ratings.columns)
        n_blocks = math.ceil(
            BLOCKS_PER_TILE * metrics["at_risk"] / MATRIX_TILE_ENTRIES.get(spark)
        )
        blocks = _low_degree_ratings(core, degrees, 2 * min_ratings).repartitionByRange(
            n_blocks, *USER_ITEM_KEY
        )
        removed, _ = removal_checkpointer.advance(
            blocks.mapInArrow(peel_block, core.select(*USER_ITEM_KEY).schema), {}
        )
        core, _ = core_checkpointer.advance(
            join_one_to_one(core, removed, USER_ITEM_KEY, "left_anti"), {}
        )
        degree_deltas = degrees.union(_endpoint_degrees(removed, -1))


def _endpoint_degrees(ratings: DataFrame, delta: int) -> DataFrame:
    """Emit a degree ``delta`` for the user and the item of each rating, as ``(side, id, degree)``."""
    stack_args = ", ".join(f"'{side}', bigint({side})" for side in USER_ITEM_KEY)
    return ratings.selectExpr(
        f"stack(2, {stack_args}) AS (side, id)", f"{delta}L AS degree"
    )


def _low_degree_ratings(
    core: DataFrame, degrees: DataFrame, degree_threshold: int
) -> DataFrame:
    pairs = core.select(*USER_ITEM_KEY)
    for side in USER_ITEM_KEY:
        side_degrees = filter_rows(degrees, col("side") == side)
        pairs = lookup_join(
            pairs,
            project(side_degrees, **{side: "id", f"{side}_degree": "degree"}),
            side,
        )
    return pairs.filter(
        least(*(f"{side}_degree" for side in USER_ITEM_KEY)) < degree_threshold
    )
