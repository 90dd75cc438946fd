"""Tests that packing preserves all tokens, respects all three limits, and needs little padding."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from shelfmate.llm import queries
from shelfmate.llm.packing import (
    SCARCITY_EXPONENT,
    SequenceCapacity,
    assemble_sequences,
    best_fit_decreasing,
    dot_product,
    pack_documents,
    pack_token_ids,
    residual_norm,
)
from shelfmate.llm.tokens import get_vocabulary_path
from tests.helpers import rows, table
from tests.llm.helpers import (
    checksum,
    reference_token_ids,
    make_edge_case_records,
    sample,
    make_df_with_conflicting_columns,
)

ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"


def expected_pieces(records, max_length):
    encoded = ((doc_id, reference_token_ids(text, 0)) for doc_id, text in records)
    return Counter(
        (doc_id, piece, start, tuple(ids[start : start + max_length]))
        for doc_id, ids in encoded
        for piece, start in enumerate(range(0, len(ids), max_length))
    )


def validate_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        lengths = [piece.length for piece in sequence_pieces]
        assert [piece.offset for piece in sequence_pieces] == [
            0,
            *accumulate(lengths[:-1]),
        ]
        usage = (sum(lengths), len(lengths), sum(n * n for n in lengths))
        assert all(amount <= limit for amount, limit in zip(usage, capacity.vector))
    return sequences


def assert_placements_follow_rule(lengths, capacity, rule, sequence_ids):
    """Assert that each piece goes to the lowest-cost open sequence it fits in, or to a new one."""
    limits = np.array(capacity.vector, float)
    demands = [np.array([n, 1, n * n], float) for n in lengths]
    load = sum(demands) / limits
    weights = (load / load.max()) ** SCARCITY_EXPONENT / limits**2
    residuals = []
    for demand, sequence_id in zip(demands, sequence_ids):
        candidates = [
            n for n, residual in enumerate(residuals) if (residual >= demand).all()
        ]
        costs = {n: rule(residuals[n][:, None], demand, weights)[0] for n in candidates}
        if costs:
            assert costs[sequence_id] == pytest.approx(min(costs.values()))
        else:
            assert sequence_id == len(residuals)
            residuals.append(limits)
        residuals[sequence_id] = residuals[sequence_id] - demand


@pytest.mark.parametrize("rule", [residual_norm, dot_product])
@pytest.mark.parametrize(
    "capacity",
    [SequenceCapacity(64), SequenceCapacity(64, 3), SequenceCapacity(64, 5, 1000)],
)
def test_assigns_each_piece_to_best_fitting_sequence(rule, capacity):
    rng = random.Random(1)
    lengths = sorted(
        (rng.randint(1, capacity.longest_piece) for _ in range(300)), reverse=True
    )
    sequence_ids, _ = best_fit_decreasing(np.array(lengths), capacity, rule)
    assert_placements_follow_rule(lengths, capacity, rule, sequence_ids)


def test_rules_and_capacities_give_expected_assignments():
    def assign_sequences(lengths, capacity, rule=residual_norm):
        return best_fit_decreasing(np.array(lengths), capacity, rule)[0].tolist()

    assert assign_sequences([7, 6, 2], SequenceCapacity(10)) == [0, 1, 0]
    assert assign_sequences([7, 6, 2], SequenceCapacity(10), dot_product) == [0, 1, 1]
    assert assign_sequences([1, 1, 1], SequenceCapacity(10, documents=2)) == [0, 0, 1]
    assert assign_sequences([5, 5, 2], SequenceCapacity(10, attention=29)) == [0, 1, 0]


def test_packs_and_assembles_edge_case_rows(session):
    records = make_edge_case_records()
    capacity = SequenceCapacity(512, 4, 400**2)
    docs = make_df_with_conflicting_columns(session, records)
    packed = pack_documents(
        docs, get_vocabulary_path(queries.WORD_VOCABULARY_FILE), 0, capacity
    )
    pieces = packed.select("doc_id", "piece", "start", "token_ids")
    assert rows(pieces) == expected_pieces(records, 400)
    sequences = validate_sequences(packed.collect(), capacity)
    assert {
        row.sequence_id: row.token_ids for row in assemble_sequences(packed).collect()
    } == {
        sequence_id: [token for piece in sequence_pieces for token in piece.token_ids]
        for sequence_id, sequence_pieces in sequences.items()
    }


def test_sorted_input_packs_optimally_across_shards_regardless_of_partitioning(spark):
    records = [(n, [1] * (7 if n < 200 else 3)) for n in range(400)] + [
        (400, []),
        (401, None),
    ]
    encoded = table(spark, records, ENCODED_SCHEMA)
    baseline, repartitioned = (
        pack_token_ids(df, SequenceCapacity(10), shard_pieces=40).collect()
        for df in (encoded, encoded.repartition(5))
    )
    assert len(validate_sequences(baseline, SequenceCapacity(10))) == 200
    assert sorted(baseline) == sorted(repartitioned)


def test_empty_input_returns_no_pieces(spark):
    assert pack_token_ids(table(spark, [], ENCODED_SCHEMA)).isEmpty()


def test_query_packs_near_optimally(spark, data_root):
    pieces = queries.pack_documents(spark, f"{data_root}/sf0.01").collect()
    expected = expected_pieces(sample(data_root, "documents", "doc_id", "text"), 2048)
    assert sorted(piece[:5] for piece in pieces) == sorted(
        (*piece_key, len(ids), checksum(ids)) for *piece_key, ids in expected
    )
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert len(validate_sequences(pieces, SequenceCapacity())) <= 1.005 * min_sequences
