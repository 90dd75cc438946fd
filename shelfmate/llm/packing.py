"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost (the sum of its pieces'
squared lengths). Pieces are placed longest first, each in the best-scoring open sequence that has
enough capacity left in all three (Panigrahy et al., Heuristics for Vector Bin Packing, 2011).
"""

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    col,
    collect_list,
    desc,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from shelfmate.llm.tokens import token_ids
from shelfmate.llm.workers import prepare_workers
from shelfmate.operators.joins import join_one_to_one
from shelfmate.operators.windows import global_rank
from shelfmate.session import parallelism
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import get_size

# Target number of pieces packed together in one shard. Each shard wastes about half a sequence.
PIECES_PER_SHARD = 20_000
# Each capacity is weighted by its relative demand raised to this power, so the scarcest dominates.
SCARCITY_EXPONENT = 8

# Scores the open sequences, given their remaining capacity (one sequence per column), a piece's
# demand and the three weights. The sequence with the lowest score is chosen.
PlacementRule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def residual_norm(
    room: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Score sequences by weighted squared residual capacity, preferring the tightest fit."""
    return weights @ np.square(room - demand[:, None])


def dot_product(
    room: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Score sequences by the negated weighted dot product of demand and remaining capacity."""
    return -(weights * demand) @ room


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of one sequence. By default ``attention`` allows one full-length piece."""

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None

    def __post_init__(self):
        if min(self.vector) < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def vector(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.vector[2]))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    rule: PlacementRule = residual_norm,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the ids with ``pack_token_ids``.

    A null or empty text becomes a piece containing only ``end_id``. Empty input yields no pieces.
    """
    encoded_df = docs.select(
        "doc_id", token_ids("text", tokenizer_path, end_id).alias("token_ids")
    )
    return pack_token_ids(encoded_df, capacity, rule)


def pack_token_ids(
    encoded_df: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    rule: PlacementRule = residual_norm,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack each row's ``token_ids`` into sequences, splitting only rows too long for one sequence.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (in its document),
    ``length``, ``token_ids``, ``sequence_id`` and ``offset`` (in its sequence, without gaps).
    Duplicate rows and rows with a null ``doc_id`` are packed too; a row without tokens yields no
    pieces. Ties in length are broken by id, so the result is independent of input partitioning.

    Packing uses only the piece lengths. They are sorted and assigned to shards round-robin, which
    balances shard sizes and the mix of long and short pieces regardless of the input order.
    """
    pieces = materialize(_split_into_pieces(encoded_df, capacity.longest_piece))
    n_shards = max(1, math.ceil(get_size(pieces).rows / shard_pieces))
    sort_order = [desc("length"), asc("doc_id"), asc("piece"), asc("piece_key")]
    ranked_df = global_rank(
        pieces.drop("token_ids", "start"), sort_order, "rank"
    ).select(
        "piece_key",
        "length",
        "rank",
        pmod(col("rank") - 1, lit(n_shards)).alias("shard"),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        local_ids, offsets = best_fit_decreasing(
            shard["length"].to_numpy(), capacity, rule
        )
        global_ids = local_ids * n_shards + shard["shard"].to_numpy()
        return pa.table(
            {
                "piece_key": shard["piece_key"],
                "sequence_id": global_ids,
                "offset": offsets,
            }
        )

    prepare_workers()
    sharded_df = ranked_df.repartition(
        min(n_shards, parallelism(encoded_df.sparkSession)), "shard"
    )
    placements_df = sharded_df.groupBy("shard").applyInArrow(
        pack_shard, "piece_key bigint, sequence_id bigint, offset bigint"
    )
    return join_one_to_one(pieces, materialize(placements_df), "piece_key").drop(
        "piece_key"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence: ``token_ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.selectExpr(
        "sequence_id",
        "flatten(pieces.token_ids) AS token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: SequenceCapacity, rule: PlacementRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence id and offset. ``lengths`` must be in descending order."""
    full_capacity = np.array(capacity.vector, float)
    demands = np.stack(
        [lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)], axis=1
    )
    load = demands.sum(axis=0) / full_capacity
    weights = (load / load.max()) ** SCARCITY_EXPONENT / np.square(full_capacity)

    # A sequence stays in the heap, unscored, until pieces are short enough to fit its free tokens.
    pending_heap: list[tuple[float, int, np.ndarray]] = []
    open_capacity = np.empty((3, len(lengths)))
    open_ids = np.empty(len(lengths), np.int64)
    n_open = n_sequences = 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for piece_idx, demand in enumerate(demands):
        while pending_heap and -pending_heap[0][0] >= demand[0]:
            _, open_ids[n_open], open_capacity[:, n_open] = heapq.heappop(pending_heap)
            n_open += 1
        candidates = np.flatnonzero(
            (open_capacity[:, :n_open] >= demand[:, None]).all(axis=0)
        )
        if len(candidates):
            best = candidates[
                rule(open_capacity[:, candidates], demand, weights).argmin()
            ]
            sequence_id = int(open_ids[best])
            available = open_capacity[:, best].copy()
            n_open -= 1
            open_ids[best], open_capacity[:, best] = (
                open_ids[n_open],
                open_capacity[:, n_open],
            )
        else:
            sequence_id = n_sequences
            available = full_capacity
            n_sequences += 1
        sequence_ids[piece_idx], offsets[piece_idx] = (
            sequence_id,
            capacity.tokens - available[0],
        )
        remaining = available - demand
        if remaining.all():
            heapq.heappush(pending_heap, (-float(remaining[0]), sequence_id, remaining))
    return sequence_ids, offsets


def _split_into_pieces(encoded_df: DataFrame, max_length: int) -> DataFrame:
    """Split token arrays into pieces, each with a ``piece_key`` that is unique once materialized."""
    n_tokens = array_size("token_ids")
    starts = when(n_tokens > 0, sequence(lit(0), n_tokens - 1, lit(max_length)))
    exploded_df = encoded_df.select(
        "doc_id", "token_ids", posexplode(starts).alias("piece", "start")
    )
    return exploded_df.select(
        "doc_id",
        "piece",
        col("start").cast("bigint"),
        least(n_tokens - col("start"), lit(max_length)).cast("bigint").alias("length"),
        F.slice("token_ids", col("start") + 1, max_length).alias("token_ids"),
        monotonically_increasing_id().alias("piece_key"),
    )
