"""Test graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfmate.operators.communities import (
    Graph,
    _find_best_moves,
    _with_node_signatures,
    item_communities,
)
from shelfmate.operators.graph import item_components, item_pagerank
from shelfmate.operators.peeling import k_core
from shelfmate.queries import common
from shelfmate.queries import items as item_queries
from tests.helpers import (
    count_cooccurrences,
    get_latest_ratings,
    group_by_first,
    generate_events,
    make_ratings_df,
    rows,
    table,
)


def make_chain_ratings(items, first_user):
    """Build ratings whose item co-occurrence graph is a path through the given items."""
    edges = enumerate(zip(items, items[1:]), first_user)
    return {(user, item): 1.0 for user, pair in edges for item in pair}


RATINGS = {
    **get_latest_ratings(generate_events()),
    **make_chain_ratings(range(1000, 1040), 1000),
    **make_chain_ratings(random.Random(0).sample(range(2000, 2040), 40), 2000),
}


def connected_components(ratings):
    components = []
    for items in group_by_first(ratings).values():
        overlapping = [component for component in components if component & items]
        components = [
            component for component in components if not component & items
        ] + [items.union(*overlapping)]
    return components


def modularity(ratings, community_of):
    edges = {(i, j): n for (i, j), n in count_cooccurrences(ratings).items() if i != j}
    total_weight = sum(edges.values())
    volumes = Counter()
    for (item, _), weight in edges.items():
        volumes[community_of[item]] += weight
    internal_weight = sum(
        n for (i, j), n in edges.items() if community_of[i] == community_of[j]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def test_connected_components_handle_long_chains(session):
    expected = Counter(
        (
            item,
            min(component),
            len(component),
            len({user for user, i in RATINGS if i in component}),
        )
        for component in connected_components(RATINGS)
        for item in component
    )
    assert rows(item_components(make_ratings_df(session, RATINGS))) == expected


def exact_pagerank(ratings):
    items = sorted({item for _, item in ratings})
    counts = count_cooccurrences(ratings)
    weights = np.array([[counts[i, j] * (i != j) for j in items] for i in items], float)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True) + 0.15 / len(
        items
    )
    return dict(zip(items, np.linalg.matrix_power(transitions, 512)[0]))


def test_pagerank_matches_stationary_distribution(spark):
    actual = dict(item_pagerank(make_ratings_df(spark, RATINGS)).collect())
    assert actual == pytest.approx(exact_pagerank(RATINGS), rel=2e-8)


def test_pagerank_with_hub_item_and_heavy_user(cramped):
    ratings = {(user, item): 1.0 for user in range(1, 30) for item in (0, user)} | {
        (99, 99): 1.0
    }
    ratings |= {(-1, item): 1.0 for item in range(20, 60)}
    actual = dict(item_pagerank(make_ratings_df(cramped, ratings)).collect())
    assert actual == pytest.approx(exact_pagerank(ratings), rel=2e-8)


def test_communities_recover_planted_genres_and_stay_within_components(spark):
    rng = random.Random(0)
    ratings = {(900, 900): 1.0, (901, 901): 1.0, (901, 902): 1.0}
    for user in range(150):
        genre = range(10 * (user % 6), 10 * (user % 6) + 10)
        ratings |= {
            (user, item): 1.0 for item in [*rng.sample(genre, 5), rng.randrange(60)]
        }
    actual = item_communities(make_ratings_df(spark, ratings)).collect()
    members = group_by_first((row.community_id, row.item_id) for row in actual)
    assert sorted(row.item_id for row in actual) == sorted(
        {item for _, item in ratings}
    )
    assert all(
        row[1:] == (min(members[row[1]]), len(members[row[1]])) for row in actual
    )
    assert all(
        any(m <= component for component in connected_components(ratings))
        for m in members.values()
    )
    planted_modularity = modularity(ratings, {item: item // 10 for _, item in ratings})
    assert (
        modularity(ratings, {row.item_id: row.community_id for row in actual})
        >= 0.95 * planted_modularity
    )


def sequential_louvain(ratings):
    """Cluster items with sequential Louvain: move one node at a time, aggregate, and repeat."""
    edges = {(i, j): n for (i, j), n in count_cooccurrences(ratings).items() if i != j}
    labels, total_weight = {item: item for _, item in ratings}, sum(edges.values())
    while True:
        adjacency = defaultdict(Counter)
        for (i, j), weight in edges.items():
            adjacency[labels[i]][labels[j]] += weight
        community_of, volumes = {n: n for n in adjacency}, {
            n: weights.total() for n, weights in adjacency.items()
        }
        previous = None
        while community_of != previous:
            previous = dict(community_of)
            for node in sorted(adjacency):
                degree, weights = adjacency[node].total(), Counter(
                    {community_of[node]: 0}
                )
                for neighbour in adjacency[node].keys() - {node}:
                    weights[community_of[neighbour]] += adjacency[node][neighbour]
                volumes[community_of[node]] -= degree
                gains = {
                    c: weight * total_weight - degree * volumes[c]
                    for c, weight in weights.items()
                }
                community_of[node] = max(gains, key=gains.get)
                volumes[community_of[node]] += degree
        if len(set(community_of.values())) == len(community_of):
            return labels
        labels = {
            item: community_of.get(label, label) for item, label in labels.items()
        }


def modularity_ratio_to_louvain(ratings, communities_df):
    actual = modularity(
        ratings, {row.item_id: row.community_id for row in communities_df.collect()}
    )
    return actual / modularity(ratings, sequential_louvain(ratings))


def test_modularity_on_sample_data_is_close_to_sequential_louvain(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    ratings = [row[:2] for row in common.current_ratings(spark, data_dir).collect()]
    assert (
        modularity_ratio_to_louvain(
            ratings, item_queries.item_communities(spark, data_dir)
        )
        >= 0.9
    )


def test_communities_account_for_heavy_users_without_pair_expansion(giant_prone):
    heavy_user_items = {-1: range(40), -2: range(35, 80), -3: range(100, 130)}
    ratings = {
        (user, item): 1.0 for user, items in heavy_user_items.items() for item in items
    }
    ratings |= {
        (user, 200 + (user + n) % 6): 1.0 for user in range(40) for n in range(4)
    }
    ratings |= make_chain_ratings([3, 105, 201], 1000)
    assert (
        modularity_ratio_to_louvain(
            ratings, item_communities(make_ratings_df(giant_prone, ratings))
        )
        >= 0.95
    )


def test_long_tail_connected_only_by_heavy_user_forms_one_community(spark):
    ratings = {(item // 3, item): 1.0 for item in range(1500)}
    ratings |= {
        (user, item): 1.0 for user in range(500, 1500) for item in range(1500, 1550)
    }
    ratings |= {(-1, item): 1.0 for item in range(1550)}
    result_df = item_communities(make_ratings_df(spark, ratings))
    assert {row[1:] for row in result_df.collect()} == {(0, 1500), (1500, 50)}
    assert modularity_ratio_to_louvain(ratings, result_df) == pytest.approx(1)


def test_best_moves_maximise_gain_with_overlapping_heavy_users(session):
    rng, total_weight = random.Random(0), 5000.0
    heavy_user_items = {-1: range(60), -2: range(20, 50), -3: range(40, 60)}
    incidence = {
        (user, n): rng.choice([1.0, 2.0])
        for user, items in heavy_user_items.items()
        for n in items
    }
    degrees = {n: rng.choice([40.0, 60.0, 150.0]) for n in range(60)}
    community_of = {n: rng.randrange(25) for n in degrees}

    def modularity_gain(node, community):
        others = [n for n in community_of if community_of[n] == community and n != node]
        weight = sum(
            incidence.get((u, node), 0) * incidence.get((u, n), 0)
            for u in heavy_user_items
            for n in others
        )
        return weight - degrees[node] * sum(degrees[n] for n in others) / total_weight

    assignment_rows = [(n, degrees[n], community_of[n]) for n in community_of]
    assignments_df = table(
        session, assignment_rows, "item_id bigint, degree double, community bigint"
    )
    incidence_rows = [(*pair, n) for pair, n in incidence.items()]
    graph = Graph(
        assignments_df.drop("community"),
        table(
            session,
            [],
            "item_id bigint, other_item_id bigint, weight double, degree double",
        ),
        table(session, incidence_rows, "giant bigint, item_id bigint, n_held double"),
        total_weight,
    )
    moves = _find_best_moves(
        assignments_df, graph._replace(held=_with_node_signatures(graph))
    ).collect()
    expected = {
        n: max(
            modularity_gain(n, community) for community in set(community_of.values())
        )
        for n in community_of
    }
    assert {row.item_id: row.best_gain for row in moves} == pytest.approx(expected)


def test_communities_raise_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not settle"):
        item_communities(make_ratings_df(spark, RATINGS), max_sweeps=1)


@pytest.mark.parametrize("measure", [item_components, item_pagerank, item_communities])
@pytest.mark.parametrize("n_items", [0, 3])
def test_graphs_without_edges(spark, measure, n_items):
    ratings_df = make_ratings_df(spark, {(n, n): 1.0 for n in range(n_items)})
    assert sorted(row.item_id for row in measure(ratings_df).collect()) == list(
        range(n_items)
    )


def compute_k_core(ratings, min_degree):
    while True:
        user_degrees, item_degrees = (
            Counter(pair[axis] for pair in ratings) for axis in (0, 1)
        )
        remaining = {
            (u, i): r
            for (u, i), r in ratings.items()
            if min(user_degrees[u], item_degrees[i]) >= min_degree
        }
        if remaining == ratings:
            return Counter((*pair, rating) for pair, rating in remaining.items())
        ratings = remaining


@pytest.mark.parametrize("least", [2, 5, 50])
def test_k_core_matches_iterative_peeling(spark, least):
    ratings = get_latest_ratings(generate_events()) | make_chain_ratings(
        range(1000, 1008), 1000
    )
    assert rows(k_core(make_ratings_df(spark, ratings), least)) == compute_k_core(
        ratings, least
    )


def test_k_core_peels_across_blocks(cramped):
    ratings = get_latest_ratings(generate_events()) | make_chain_ratings(
        range(1000, 1090), 1000
    )
    assert rows(k_core(make_ratings_df(cramped, ratings), 2)) == compute_k_core(
        ratings, 2
    )


def test_k_core_peels_long_chain_in_few_jobs(spark):
    sc = spark.sparkContext
    sc.setJobGroup("peeling", "")
    core_df = k_core(
        make_ratings_df(
            spark, make_chain_ratings(random.Random(0).sample(range(999), 400), 0)
        ),
        2,
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        core_df.isEmpty() and len(sc.statusTracker().getJobIdsForGroup("peeling")) < 20
    )
