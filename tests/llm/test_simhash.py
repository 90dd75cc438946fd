"""Tests that SimHash groups match an all-pairs comparison, even for dense fingerprint clusters."""

import random
import re
from collections import Counter
from itertools import combinations, combinations_with_replacement

import pytest
import xxhash

from shelfmate.llm import queries
from shelfmate.llm.components import connected_components
from shelfmate.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)
from tests.helpers import rows, table
from tests.llm.helpers import (
    CONFLICTING_COLUMNS,
    classes_of,
    made_up_prose,
    make_edge_case_records,
    sample,
    make_df_with_conflicting_columns,
)


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    majority_bits = (2 * bits.count("1") > len(hashes) for bits in zip(*hashes))
    return sum(bit << (63 - position) for position, bit in enumerate(majority_bits))


def signed(value):
    return value - (value >> 63 << 64)


def cluster_by_hamming_distance(values, distance=3):
    pairs = combinations_with_replacement(set(values), 2)
    return classes_of((a, b) for a, b in pairs if (a ^ b).bit_count() <= distance)


def expected_groups(records):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in records]
    clusters = cluster_by_hamming_distance(value for _, value in fingerprints)
    with_ids = [(doc_id, value) for doc_id, value in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            value,
            min((n for n, other in with_ids if other in clusters[value]), default=None),
        )
        for doc_id, value in fingerprints
    ]


def make_near_duplicate_records():
    long_text = made_up_prose(50, 3000)
    return make_edge_case_records() + [
        (101, long_text + " more"),
        (100, long_text.upper()),
        (102, "so " + long_text),
    ]


def make_clustered_fingerprints():
    """Return a dense cluster, values with (nearly) equal low 32 bits, chains, and singletons."""
    rng = random.Random(3)

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << position for position in rng.sample(positions, n_bits))

    centre = rng.getrandbits(64) | 1 << 63
    values = [flip_bits(centre, rng.randint(0, 6), range(0, 64, 3)) for _ in range(250)]
    values += [
        flip_bits(rng.getrandbits(32) << 32, rng.randint(0, 1)) for _ in range(120)
    ]
    values += [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    return values + [flip_bits(value, rng.randint(1, 5)) for value in values[250:] * 2]


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(3, 2048), (3, 8), (0, 8), (1, 8), (4, 64)]
)
def test_edges_give_same_components_as_all_pairs_comparison(spark, distance, cell_size):
    values = make_clustered_fingerprints()
    fingerprints = table(
        spark, [(signed(value),) for value in values], "fingerprint bigint"
    )
    edges = build_fingerprint_edges(fingerprints, distance, cell_size).collect()
    expected = cluster_by_hamming_distance(values, distance)
    actual = classes_of((src % 2**64, dst % 2**64) for src, dst in edges)
    assert actual == {
        value: group for value, group in expected.items() if len(group) > 1
    }


def test_hamming_distance_three_matches_but_four_does_not_at_any_bit_position(spark):
    rng = random.Random(0)
    positions = [0, 1, 30, 31, 32, 33, 62, 63]
    masks = [
        sum(1 << n for n in bits)
        for size in (3, 4)
        for bits in combinations(positions, size)
    ]
    pairs = [(base := rng.getrandbits(64), base ^ mask) for mask in masks]
    fingerprints = table(
        spark, [(signed(n),) for pair in pairs for n in pair], "fingerprint bigint"
    )
    assert set(map(frozenset, build_fingerprint_edges(fingerprints).collect())) == {
        frozenset(map(signed, (a, b))) for a, b in pairs if (a ^ b).bit_count() == 3
    }


def test_assigns_fingerprint_and_component_to_edge_case_rows(session):
    records = make_near_duplicate_records()
    expected = Counter(
        (n, signed(value), root) for n, value, root in expected_groups(records)
    )
    assert (
        rows(find_near_duplicates(make_df_with_conflicting_columns(session, records)))
        == expected
    )
    assert {root for n, _, root in expected if n in (100, 101, 102)} == {100}


def test_deduplication_keeps_one_row_per_component(session):
    records = make_near_duplicate_records()
    groups = expected_groups(records)
    representatives = {
        record for record, (n, _, root) in zip(records, groups) if n == root
    }
    deduped_df = drop_near_duplicates(
        make_df_with_conflicting_columns(session, records)
    )
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert rows(deduped_df) == Counter(
        (*record, *CONFLICTING_COLUMNS) for record in representatives
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(make_df_with_conflicting_columns(spark, [])).isEmpty()


def test_components_are_merged_across_blocks(session):
    chain = random.Random(0).sample(range(1000, 1100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100)),
        (7, 500),
        (600, 601),
    ]
    edges_df = table(
        session, [*edges, (None, 1), (700, 700)], "one bigint, other bigint"
    )
    expected = {
        node: min(group)
        for node, group in classes_of(edges).items()
        if node != min(group)
    }
    assert rows(connected_components(edges_df, block_links=20)) == Counter(
        expected.items()
    )


def test_query_matches_all_pairs_comparison(spark, data_root):
    groups = expected_groups(sample(data_root, "documents", "doc_id", "text"))
    expected = Counter(
        (doc_id, f"{value:016x}", root) for doc_id, value, root in groups
    )
    assert rows(queries.near_duplicates(spark, f"{data_root}/sf0.01")) == expected


def test_dense_cluster_yields_fewer_edges_per_partition_than_fingerprints(spark):
    rng = random.Random(0)
    bit_positions = (rng.sample(range(63), rng.randint(1, 4)) for _ in range(3000))
    cluster = {sum(1 << bit for bit in bits) for bits in bit_positions}
    edges = build_fingerprint_edges(
        table(spark, [(value,) for value in cluster], "fingerprint bigint")
    )
    edges_per_partition = rows(edges.selectExpr("spark_partition_id()"))
    assert 0 < max(edges_per_partition.values()) < len(cluster)
