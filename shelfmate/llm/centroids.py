"""Compute subtree totals of a forest using centroid decomposition.

A component's centroid is the deepest node whose subtree holds more than half of the component's
load. The nodes above that threshold form exactly the path from the centroid to the component's
root. The centroid's subtree total is added to each node on this path, and removing the centroid
then splits the component into parts with at most half the load. Each node therefore contributes to
each ancestor once, in the iteration that separates them, and the number of iterations is
logarithmic regardless of tree depth.

Components too large for a single task are split with Spark operations. The remaining recursion
runs locally within tasks, on many components at a time.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, when

from shelfmate.functions.keys import hash_bucket
from shelfmate.llm.workers import prepare_workers
from shelfmate.operators.joins import lookup_join
from shelfmate.sources.scratch import materialize, materialize_with_metrics
from shelfmate.sources.sizes import (
    union_by_position,
    filter_rows,
    project,
    get_size,
    aggregate_by_keys,
)

# Maximum load of a component processed in a single task, and the approximate node count per task.
MAX_TASK_LOAD = 500_000


def compute_subtree_totals(
    nodes: DataFrame,
    paths: DataFrame,
    value_cols: Sequence[str],
    max_task_load: int = MAX_TASK_LOAD,
) -> DataFrame:
    """Return each ``node`` with the integer ``value_cols`` summed over its subtree.

    ``nodes`` has the columns ``node``, ``parent``, ``component`` (the root of the node's tree),
    ``load`` (the subtree total of any weight that is at least one per node) and ``path`` (the ID of
    a path from the root that contains the node). ``paths`` lists the ``node`` and ``parent`` of
    every edge on each path.
    """
    initial_totals = {f"total_{name}": "0L" for name in value_cols}
    state = project(
        nodes,
        "node",
        "parent",
        "path",
        "component",
        "load",
        *value_cols,
        **initial_totals,
    )
    max_load = state.agg(F.max("load")).first()[0] or 0
    # Split the largest tree across tasks even when the forest is small.
    load_limit = max(1, min(max_task_load, max_load // 2))
    small_components = []
    while max_load > load_limit:
        large_roots = filter_rows(state, f"node = component AND load > {load_limit}")
        large_components = materialize(project(large_roots, "component", whole="load"))
        small_components.append(
            lookup_join(state, large_components, "component", "left_anti").select(
                *state.columns
            )
        )
        split_nodes = _split_at_centroids(
            lookup_join(state, large_components, "component"), paths, value_cols
        )
        state, metrics = materialize_with_metrics(
            split_nodes.select(*state.columns), {"largest": "max(load)"}
        )
        max_load = metrics["largest"]

    def compute_task_totals(components: pa.Table) -> pa.Table:
        values, partial_totals = (
            np.column_stack([components[c] for c in cols])
            for cols in (value_cols, initial_totals)
        )
        is_root = pc.equal(components["node"], components["component"])
        parent_ids = pc.if_else(is_root, components["node"], components["parent"])
        parents = pc.index_in(
            parent_ids, components["node"].combine_chunks()
        ).to_numpy()
        totals = partial_totals + compute_local_subtree_totals(
            parents, components["load"].to_numpy(), values
        )
        return pa.table({"node": components["node"], **dict(zip(value_cols, totals.T))})

    prepare_workers()
    n_cores = nodes.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, math.ceil(get_size(nodes).rows / max_task_load))
    bucketed = union_by_position(state, *small_components).withColumn(
        "task", hash_bucket(n_tasks, "component")
    )
    grouped = bucketed.drop("path").repartitionById(n_tasks, "task").groupBy("task")
    return grouped.applyInArrow(
        compute_task_totals, nodes.select("node", *value_cols).schema.toNullable()
    )


def compute_local_subtree_totals(
    parents: np.ndarray, loads: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the subtree totals of an in-memory forest in which each root is its own parent."""
    totals = np.zeros_like(values)
    remaining = np.arange(len(parents))
    while len(remaining):
        indices = np.arange(len(parents))
        roots = _find_roots(parents)
        on_path = 2 * loads > loads[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents != indices)]] = False

        parents = np.where(is_centroid[parents], indices, parents)
        in_subtree = is_centroid | (_find_roots(parents) != roots)
        subtree_sums = np.zeros_like(values)
        removed_loads = np.zeros_like(loads)
        np.add.at(subtree_sums, roots[in_subtree], values[in_subtree])
        totals[remaining[on_path]] += subtree_sums[roots[on_path]]
        removed_loads[roots[is_centroid]] = loads[is_centroid]

        keep = ~is_centroid
        parents = (keep.cumsum() - 1)[parents[keep]]
        loads = (loads - on_path * removed_loads[roots])[keep]
        values, remaining = values[keep], remaining[keep]
    return totals


def _find_roots(parents: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def _split_at_centroids(
    nodes: DataFrame, paths: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Run one distributed decomposition step. ``whole`` holds each component's total load.

    A component is identified by its root. Each descendant of the centroid looks up its new root,
    ``branch``, on its own path. The centroid becomes a single-node component with its values set to
    zero, so it contributes nothing further.
    """
    on_path = expr("2 * load > whole")
    centroid_aggs = {"centroid": "min_by(node, load)", "removed": "min(load)"}
    centroids = materialize(
        aggregate_by_keys(nodes.filter(on_path), "component", **centroid_aggs)
    )
    path_edges = project(paths, "path", centroid="parent", branch="node")
    branches = materialize(
        lookup_join(path_edges, project(centroids, "centroid"), "centroid", "left_semi")
    )
    joined = lookup_join(
        lookup_join(nodes, centroids, "component"),
        branches,
        ["path", "centroid"],
        "left",
    )
    # An ancestor's path may continue through the centroid, so clear any branch it matched.
    joined = materialize(joined.withColumn("branch", when(~on_path, col("branch"))))

    is_centroid = col("node") == col("centroid")
    subtree_nodes = filter_rows(joined, is_centroid | isnotnull("branch"))
    subtree_sums = aggregate_by_keys(
        subtree_nodes,
        "component",
        **{f"sum_{name}": f"sum({name})" for name in value_cols},
    )
    remaining_load = col("load") - when(on_path, col("removed")).otherwise(0)
    updates = {
        "component": coalesce(when(is_centroid, col("node")), "branch", "component"),
        "load": when(is_centroid, 1).otherwise(remaining_load),
    }
    for name in value_cols:
        increment = when(on_path, col(f"sum_{name}")).otherwise(0)
        updates[f"total_{name}"] = col(f"total_{name}") + increment
        updates[name] = when(is_centroid, 0).otherwise(col(name))
    return lookup_join(joined, subtree_sums, "component").withColumns(updates)
