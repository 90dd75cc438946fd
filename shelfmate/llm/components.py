"""Compute the connected components of an edge list."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from shelfmate.llm.workers import prepare_workers
from shelfmate.operators.graph import contract_to_stars
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import project, get_size

# Number of edges a task contracts at a time.
EDGES_PER_BLOCK = 250_000


def connected_components(
    edges: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``edges`` has two columns of the same sortable type. Direction, duplicates, self-loops and nulls
    are ignored. Each task first contracts a range-partitioned block of edges into stars, which
    resolves most components. Distributed star contraction then merges the components that span
    blocks, iterating until convergence.
    """
    src, dst = (edges[name] for name in edges.columns)
    canonical_edges = edges.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    canonical_edges = materialize(canonical_edges.distinct())
    prepare_workers()
    n_blocks = max(1, math.ceil(get_size(canonical_edges).rows / block_links))
    blocks = canonical_edges.repartitionByRange(n_blocks, "low", "high")
    contract_partition = partial(contract_links, block_links=block_links)
    stars = contract_to_stars(
        blocks.mapInArrow(contract_partition, canonical_edges.schema)
    )
    return project(stars, node="high", root="low")


def contract_links(
    batches: Iterator[pa.RecordBatch], block_links: int = EDGES_PER_BLOCK
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of ``(high, low)`` edges into stars with the same connectivity.

    Buffered stars are merged with each new block, and flushed only when they exceed
    ``block_links`` edges or the input ends.
    """
    buffer, n_new_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_new_edges += len(batch)
        if n_new_edges >= block_links:
            buffer = [_contract_to_stars(buffer)]
            n_new_edges = 0
            if len(buffer[0]) > block_links:
                yield buffer.pop()
    if buffer:
        yield _contract_to_stars(buffer)


def label_local_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes ``0 .. n_nodes - 1`` of an in-memory graph with their component's smallest node."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Connect each node directly to the smallest node reachable from it within ``batches``."""
    endpoints = pa.chunked_array(
        [batch[column] for column in ("high", "low") for batch in batches]
    )
    nodes = endpoints.unique().sort()
    roots = label_local_components(
        len(nodes), *pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    )
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"high": nodes.take(leaves), "low": nodes.take(roots[leaves])}
    )
