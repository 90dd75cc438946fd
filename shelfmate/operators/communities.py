"""Item community detection by modularity optimisation on the co-occurrence graph.

This is the Louvain method (Blondel et al., 2008) with parallel moves. Nodes move to the neighbouring
community with the highest modularity gain; once the remaining gain is small, each community is
collapsed into one node of a coarser graph and the process repeats. Edges from a large group (a user
with very many items, identified by the ``giant`` column) are never materialized: its total edge
weight between two sets of items is the product of its item counts in each.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    collect_list,
    desc,
    expr,
    inline,
    sort_array,
    struct,
)

from shelfmate.operators.cooccurrence import counts_and_large_groups
from shelfmate.operators.graph import item_degrees, build_item_edges
from shelfmate.operators.joins import join_one_to_one, lookup_join, many_to_many_join
from shelfmate.operators.pairs import ITEM_PAIR, join_item_attributes
from shelfmate.operators.windows import top_k
from shelfmate.sources.scratch import LoopCheckpointer, materialize
from shelfmate.sources.sizes import filter_rows, project, aggregate_by_keys

# Only a fraction of the nodes may move per sweep, or two neighbours could swap communities forever.
# The fraction is halved whenever a sweep lowers the modularity. A level's first sweep does not
# sample, and instead only moves nodes towards higher-degree ones.
MOVE_FRACTION = 0.7


class Graph(NamedTuple):
    """Nodes with their ``degree``, explicit edges, and each large group's item count per node."""

    nodes: DataFrame
    links: DataFrame
    held: DataFrame | None
    total_weight: float


def item_communities(
    ratings: DataFrame, tolerance: float = 0.02, max_sweeps: int = 300
) -> DataFrame:
    """Label each item with the lowest item id in its community, and the community's size.

    A level converges once it has raised the modularity and the total potential gain of all moves
    is below ``tolerance`` times the modularity; failing to converge in ``max_sweeps`` is an error.
    The algorithm stops only when no two communities gain by merging, since merges with small gains
    can enable ones with large gains.
    """
    ratings = materialize(ratings)
    counts, large_groups = counts_and_large_groups(ratings)
    nodes = materialize(item_degrees(ratings))
    memberships = (
        project(large_groups.members, "giant", "item_id", n_held="1D")
        if large_groups
        else None
    )
    graph = Graph(
        nodes,
        build_item_edges(counts),
        memberships,
        nodes.agg(F.sum("degree")).first()[0],
    )
    checkpointer = LoopCheckpointer(ratings.sparkSession)
    labels = nodes.selectExpr("item_id", "item_id AS node")
    while graph.total_weight and (
        assignments := _move_nodes(graph, tolerance, max_sweeps)
    ):
        relabelled = lookup_join(
            labels, project(assignments, "community", node="item_id"), "node"
        )
        labels, _ = checkpointer.advance(
            relabelled.selectExpr("item_id", "community AS node"), {}
        )
        graph = _coarsen_graph(assignments, graph)
    communities = aggregate_by_keys(
        labels, "node", community_id="min(item_id)", n_items="count(*)"
    )
    return lookup_join(labels, communities, "node").drop("node")


def _move_nodes(graph: Graph, tolerance: float, max_sweeps: int) -> DataFrame | None:
    """Run the local moving phase. Returns ``(item_id, degree, community)``, or None if no move helps."""
    graph = graph._replace(
        links=materialize(lookup_join(graph.links, graph.nodes, "item_id"))
    )
    if graph.held:
        graph = graph._replace(held=_with_node_signatures(graph))
    assignments = project(graph.nodes, "item_id", "degree", community="item_id")
    metric_exprs = {
        "modularity": f"sum(degree - linked + own_gain - degree * degree / {graph.total_weight}D)",
        "promised": "2 * sum(best_gain - own_gain)",
    }
    large_group_weight = _total_inter_node_weight(graph.held)
    epsilon = 1e-9 * graph.total_weight
    checkpointer = LoopCheckpointer(assignments.sparkSession)
    move_fraction = MOVE_FRACTION
    previous_modularity = float("-inf")
    for sweep in range(max_sweeps):
        best_moves, metrics = checkpointer.advance(
            _find_best_moves(assignments, graph), metric_exprs
        )
        modularity = metrics["modularity"] - large_group_weight
        if not sweep:
            initial_modularity = modularity
        min_gain = (
            tolerance * modularity if modularity > initial_modularity + epsilon else 0
        )
        if metrics["promised"] <= max(min_gain, epsilon):
            return (
                project(best_moves, "item_id", "degree", community="own")
                if sweep
                else None
            )
        move_fraction = (
            move_fraction / 2
            if modularity < previous_modularity - epsilon
            else min(1.5 * move_fraction, MOVE_FRACTION)
        )
        is_sampled = f"xxhash64(item_id, {sweep}) / pow(2, 64) + 0.5 < {move_fraction}D"
        has_lower_degree = (
            "(degree < best_volume OR degree = best_volume AND own > best)"
        )
        should_move = (
            f"best_gain > own_gain AND {is_sampled if sweep else has_lower_degree}"
        )
        assignments = project(
            best_moves, "item_id", "degree", community=f"if({should_move}, best, own)"
        )
        previous_modularity = modularity
    raise RuntimeError(f"the communities did not settle in {max_sweeps} sweeps")


def _find_best_moves(assignments: DataFrame, graph: Graph) -> DataFrame:
    """Return each node's ``own`` and ``best`` community, with the modularity gain of each."""
    volumes = aggregate_by_keys(assignments, "community", volume="sum(degree)")
    neighbour_labels = project(assignments, "community", other_item_id="item_id")
    keys = ["item_id", "degree", "community"]
    edge_weights = (
        lookup_join(graph.links, neighbour_labels, "other_item_id")
        .selectExpr(*keys, "weight", "weight AS linked", "false AS is_own")
        .union(assignments.selectExpr(*keys, "0D", "0D", "true"))
    )
    if graph.held:
        large_group_weights = _compute_large_group_weights(
            edge_weights.select(*keys), assignments, volumes, graph
        )
        edge_weights = edge_weights.union(
            large_group_weights.selectExpr(*keys, "weight", "0D", "false")
        )
    aggregates = {
        "weight": "sum(weight)",
        "linked": "sum(linked)",
        "is_own": "bool_or(is_own)",
    }
    totals = aggregate_by_keys(
        lookup_join(edge_weights, volumes, "community"), *keys, "volume", **aggregates
    )
    gain = f"weight - degree * (volume - if(is_own, degree, 0)) / {graph.total_weight}D"
    return aggregate_by_keys(
        totals.withColumn("gain", expr(gain)),
        "item_id",
        "degree",
        linked="sum(linked)",
        own="max_by(community, is_own)",
        own_gain="max_by(gain, is_own)",
        best="min(struct(-gain, community)).community",
        best_volume="min(struct(-gain, community, volume)).volume",
        best_gain="max(gain)",
    )


def _compute_large_group_weights(
    candidates: DataFrame, assignments: DataFrame, volumes: DataFrame, graph: Graph
) -> DataFrame:
    """Compute large-group edge weights from nodes to their candidate and best other communities."""
    memberships = materialize(
        lookup_join(graph.held, project(assignments, "item_id", "community"), "item_id")
    )
    community_counts = aggregate_by_keys(
        memberships, "giant", "community", n_present="sum(n_held)"
    )
    extra_candidates = lookup_join(
        graph.held,
        _find_best_communities_by_signature(community_counts, volumes, graph),
        "kind",
    )

    candidates = candidates.union(
        extra_candidates.select(*candidates.columns)
    ).distinct()
    node_counts = project(memberships, "item_id", "giant", "n_held", own="community")
    edges = lookup_join(
        many_to_many_join(candidates, node_counts, "item_id", candidates.columns),
        community_counts,
        ["giant", "community"],
    )
    weight = "n_held * (n_present - if(community = own, n_held, 0))"
    return edges.withColumn("weight", expr(weight))


def _with_node_signatures(graph: Graph) -> DataFrame:
    """Add ``degree`` and ``kind``, the lowest node id with the same degree and large-group counts."""
    group_counts = sort_array(collect_list(struct("giant", "n_held"))).alias("holdings")
    nodes = join_one_to_one(
        graph.held.groupBy("item_id").agg(group_counts), graph.nodes, "item_id"
    )
    nodes = materialize(nodes)
    signature_cols = ["holdings", "degree"]
    nodes = lookup_join(
        nodes,
        aggregate_by_keys(nodes, *signature_cols, kind="min(item_id)"),
        signature_cols,
    )
    return materialize(nodes.select("item_id", "degree", "kind", inline("holdings")))


def _find_best_communities_by_signature(
    community_counts: DataFrame, volumes: DataFrame, graph: Graph
) -> DataFrame:
    """Find the top two communities for each node signature (``kind``) by large-group edges alone.

    The second is needed for nodes already in the first. Explicit edges only increase a gain, so a
    node's best move is either to one of these or along an explicit edge. Among communities with
    identical large-group counts, those with the lowest volume have the highest gain.
    """
    group_counts = sort_array(collect_list(struct("giant", "n_present"))).alias(
        "holdings"
    )
    communities = join_one_to_one(
        community_counts.groupBy("community").agg(group_counts), volumes, "community"
    )
    lowest_volume = top_k(communities, "holdings", [asc("volume"), asc("community")], 2)
    lowest_volume = lowest_volume.select("community", "volume", inline("holdings"))
    overlaps = many_to_many_join(
        lowest_volume, filter_rows(graph.held, "item_id = kind"), "giant", "community"
    )
    gain = f"sum(n_held * n_present) - degree * volume / {graph.total_weight}D"
    gains = aggregate_by_keys(
        overlaps, "kind", "degree", "community", "volume", gain=gain
    )
    best = top_k(gains, "kind", [desc("gain"), asc("community")], 2)
    return materialize(best.select("kind", "community"))


def _total_inter_node_weight(memberships: DataFrame | None) -> float:
    if not memberships:
        return 0
    group_weights = aggregate_by_keys(
        memberships, "giant", weight="pow(sum(n_held), 2) - sum(n_held * n_held)"
    )
    return group_weights.agg(F.sum("weight")).first()[0]


def _coarsen_graph(assignments: DataFrame, graph: Graph) -> Graph:
    """Return the graph with each community collapsed into a single node."""
    labels = project(assignments, "item_id", "community")
    nodes = (
        assignments.groupBy("community").agg(F.sum("degree")).toDF("item_id", "degree")
    )
    community_edges = (
        join_item_attributes(graph.links, labels)
        .filter("community != other_community")
        .groupBy("community", "other_community")
        .agg(F.sum("weight"))
    )
    graph = graph._replace(
        nodes=materialize(nodes), links=community_edges.toDF(*ITEM_PAIR, "weight")
    )
    if not graph.held:
        return graph
    memberships = aggregate_by_keys(
        lookup_join(graph.held, labels, "item_id"),
        "giant",
        "community",
        n="sum(n_held)",
    )
    return graph._replace(held=materialize(memberships.toDF(*graph.held.columns)))
