"""Byte-level BPE encoding and decoding from a rank file, with tiktoken-compatible token ids.

Texts are split into slices (pre-tokens) by ``pretokenize``. Slices that a worker has already seen
are served from its cache. The rest are encoded as a batch, merging the lowest-ranked pair of each
slice on every pass.
"""

import base64
import heapq
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from shelfmate.llm.pretokenize import find_slice_offsets
from shelfmate.llm.slice_cache import EncodedBatch, SliceCache
from shelfmate.llm.workers import (
    flatten_bytes,
    lengths_to_offsets,
    map_chunks,
    slice_bytes,
    sanitize_text,
)

ENCODING_SCHEMA = "struct<ids: array<int>, offsets: array<int>>"
ROUND_TRIP_SCHEMA = "struct<ids: array<int>, offsets: array<int>, decoded: binary>"
# Longer slices would need too many passes, so they are merged individually with a heap.
MAX_BATCHED_SLICE_LENGTH = 64
NO_MERGE = np.iinfo(np.int32).max


def bpe_encode(text: Column | str, ranks_path: str) -> Column:
    """Encode full texts as token ``ids``, with each token's starting UTF-8 byte in ``offsets``.

    There are no special tokens. Null or empty text produces empty lists. ``ranks_path`` must be
    readable from every executor. Rows are encoded independently, so duplicate rows get the same
    ids and empty input produces empty output.
    """
    return map_chunks(
        lambda texts: _load_codec(ranks_path).encode(texts),
        ENCODING_SCHEMA,
        sanitize_text(text),
    )


def bpe_decode(ids: Column, ranks_path: str) -> Column:
    """Decode a list of token ids to bytes. Null gives empty bytes; an unknown id fails the job.

    A sublist decodes to the bytes between its offsets, which may end mid-character.
    """
    return map_chunks(
        lambda id_lists: _load_codec(ranks_path).decode(id_lists), "binary", ids
    )


def bpe_round_trip(text: Column | str, ranks_path: str) -> Column:
    """Encode like ``bpe_encode`` and add the ``decoded`` bytes, without a second Python worker."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids, offsets = _load_codec(ranks_path).encode(texts).flatten()
        fields = {
            "ids": ids,
            "offsets": offsets,
            "decoded": _load_codec(ranks_path).decode(ids),
        }
        return pa.record_batch(fields).to_struct_array()

    return map_chunks(encode_and_decode, ROUND_TRIP_SCHEMA, sanitize_text(text))


class BytePairCodec:
    """BPE encoder and decoder for a vocabulary in which a token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._n_ids = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(self._n_ids)), pa.large_binary()
        )
        self._token_bytes = np.diff(flatten_bytes(self._tokens)[1]).astype(np.int32)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (ranks[token[:split]] * self._n_ids + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pair_keys, self._pair_ids = np.array(
            [*pairs, (self._n_ids**2, NO_MERGE)]
        ).T.copy()
        self._byte_pair_ids = self._merged(self._byte_ids[:, None], self._byte_ids)
        self._cache = SliceCache(self._encode_slices)

    def encode(self, texts: pa.Array) -> pa.StructArray:
        data, text_offsets = flatten_bytes(texts)
        slice_offsets = find_slice_offsets(data, text_offsets)
        ids, id_offsets = self._cache.encode(slice_bytes(data, slice_offsets))
        row_offsets = id_offsets[slice_offsets.searchsorted(text_offsets)]
        starts = lengths_to_offsets(self._token_bytes[ids])[:-1] - text_offsets[
            :-1
        ].repeat(np.diff(row_offsets))
        fields = [
            pa.ListArray.from_arrays(row_offsets, values)
            for values in (ids, starts.astype(np.int32))
        ]
        return pa.StructArray.from_arrays(fields, ["ids", "offsets"])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        tokens = self._tokens.take(id_lists.flatten())
        if tokens.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        data, token_offsets = flatten_bytes(tokens)
        row_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return slice_bytes(data, token_offsets[row_offsets]).cast(pa.binary())

    def _encode_slices(self, slices: list[bytes]) -> EncodedBatch:
        """Encode slices, storing each token id at its first byte's position to preserve order."""
        data, offsets = flatten_bytes(pa.array(slices, pa.large_binary()))
        lengths = np.diff(offsets)
        token_at = np.full(len(data), -1, np.int32)
        token_at[offsets[:-1]] = [self._ranks.get(piece, -1) for piece in slices]
        needs_merge = token_at[offsets[:-1]] < 0
        is_long = lengths > MAX_BATCHED_SLICE_LENGTH
        for i in np.flatnonzero(needs_merge & is_long):
            self._merge_by_heap(slices[i], token_at[offsets[i] : offsets[i + 1]])
        is_batched = needs_merge & ~is_long
        positions = np.flatnonzero(is_batched.repeat(lengths))
        self._merge_together(data[positions], lengths[is_batched], positions, token_at)
        starts = np.flatnonzero(token_at >= 0)
        return token_at[starts], starts.searchsorted(offsets)

    def _merge_together(
        self,
        data: np.ndarray,
        lengths: np.ndarray,
        positions: np.ndarray,
        token_at: np.ndarray,
    ) -> None:
        """Merge the leftmost lowest-ranked pair of every slice until no mergeable pairs remain."""
        ids = self._byte_ids[data]
        pair_ranks = self._byte_pair_ids[data, np.roll(data, -1)]
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            pair_ranks[offsets[1:] - 1] = NO_MERGE
            best_pairs = np.minimum.reduceat(
                (pair_ranks << 32) | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = (best_pairs >> 32) != NO_MERGE
            keep = can_merge.repeat(lengths)
            token_at[positions[~keep]] = ids[~keep]

            left = best_pairs[can_merge] & 0xFFFFFFFF
            ids[left] = pair_ranks[left]
            pair_ranks[left] = self._merged(ids[left], ids.take(left + 2, mode="clip"))
            pair_ranks[left - 1] = self._merged(ids[left - 1], ids[left])
            keep[left + 1] = False
            ids = ids[keep]
            pair_ranks = pair_ranks[keep]
            positions = positions[keep]
            lengths = lengths[can_merge] - 1

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the id that each pair of ids merges into, or ``NO_MERGE``."""
        keys = left * self._n_ids + right
        positions = self._pair_keys.searchsorted(keys)
        return np.where(
            self._pair_keys[positions] == keys, self._pair_ids[positions], NO_MERGE
        )

    def _merge_by_heap(self, piece: bytes, token_at: np.ndarray) -> None:
        """Merge one slice using a min-heap of packed (rank, start) keys, skipping stale entries."""
        size, heap = len(piece), []
        end_of = array("i", range(1, size + 1))
        start_of = array("i", range(-1, size))
        pair_ranks = array("i", [NO_MERGE]) * size

        def push_pair(start: int) -> None:
            pair = (
                piece[start : end_of[end_of[start]]] if end_of[start] < size else None
            )
            pair_ranks[start] = self._ranks.get(pair, NO_MERGE)
            if pair_ranks[start] != NO_MERGE:
                heapq.heappush(heap, pair_ranks[start] * size + start)

        token_at[:] = self._byte_ids[np.frombuffer(piece, np.uint8)]
        for start in range(size):
            push_pair(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if pair_ranks[start] == rank:
                middle, end = end_of[start], end_of[end_of[start]]
                token_at[start], token_at[middle], pair_ranks[middle] = (
                    rank,
                    -1,
                    NO_MERGE,
                )
                end_of[start], start_of[end] = end, start
                push_pair(start)
                if start:
                    push_pair(start_of[start])


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


@cache
def _load_codec(ranks_path: str) -> BytePairCodec:
    return BytePairCodec(read_ranks(ranks_path))
