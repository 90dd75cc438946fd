"""A cache that maps short text slices to token ids, with vectorized lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shelfmate.functions.kernels import concat_ranges
from shelfmate.llm.workers import flatten_bytes, lengths_to_offsets

# Flattened token ids, and the offsets that delimit each source text or slice.
EncodedBatch = tuple[np.ndarray, np.ndarray]

# Each entry is 64 bytes. Its key is the zero-padded slice followed by the slice length.
KEY_BYTES = 24
MAX_IDS_PER_ENTRY = 9
ENTRY_DTYPE = np.dtype(
    [("key", "<u8", 3), ("n_ids", "<i4"), ("ids", "<i4", MAX_IDS_PER_ENTRY)]
)
N_CACHE_ENTRIES = 1_500_000
# Limits peak memory usage on very long texts.
SLICES_PER_STEP = 100_000
# Bitmasks that select the key bytes occupied by a slice, indexed by slice length.
KEY_MASKS = (np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8) * 0xFF).view("<u8")
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class SliceCache:
    """Encodes text slices, calling ``encode_fn`` only for cache misses.

    The cache is direct-mapped: each slice hashes to one slot and evicts its previous entry, so
    memory usage is fixed. Slices with too many bytes or ids for an entry are encoded once per call.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[bytes]], EncodedBatch],
        n_entries: int = N_CACHE_ENTRIES,
    ):
        self._encode_new = encode_fn
        self._entries = np.zeros(n_entries, f"V{ENTRY_DTYPE.itemsize}")

    def encode(self, slices: pa.Array) -> EncodedBatch:
        starts = range(0, max(1, len(slices)), SLICES_PER_STEP)
        ids, counts = zip(
            *(self._look_up(slices[n : n + SLICES_PER_STEP]) for n in starts)
        )
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))

    def _look_up(self, slices: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-slice counts, encoding and caching any misses."""
        keys, fits_key = _build_cache_keys(slices)
        slots = self._places(keys)
        cached = self._entries.take(slots).view(ENTRY_DTYPE)
        key_diff = cached["key"] ^ keys
        misses = np.flatnonzero(
            key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2] | ~fits_key
        )

        unique_misses = slices.take(misses).cast(pa.large_binary()).dictionary_encode()
        dict_indices = unique_misses.indices.to_numpy()
        new_ids, offsets = self._encode_new(
            np.asarray(unique_misses.dictionary).tolist()
        )
        new_starts = offsets[dict_indices]
        new_counts = np.diff(offsets)[dict_indices]
        cacheable = fits_key[misses] & (new_counts <= MAX_IDS_PER_ENTRY)
        entries = np.empty(cacheable.sum(), ENTRY_DTYPE)
        entries["key"], entries["n_ids"] = (
            keys[misses[cacheable]],
            new_counts[cacheable],
        )
        entries["ids"] = np.pad(new_ids, (0, MAX_IDS_PER_ENTRY))[
            new_starts[cacheable, None] + np.arange(MAX_IDS_PER_ENTRY)
        ]
        self._entries[slots[misses[cacheable]]] = entries.view(self._entries.dtype)

        id_buffer = np.concatenate([new_ids, cached.view(np.int32)])
        stride = ENTRY_DTYPE.itemsize // 4
        starts = np.arange(
            len(new_ids) + stride - MAX_IDS_PER_ENTRY, len(id_buffer), stride
        )
        counts = cached["n_ids"].astype(np.int64)
        starts[misses], counts[misses] = new_starts, new_counts
        return id_buffer.take(concat_ranges(starts, counts)), counts

    def _places(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for word in keys.T:
            hashes = (hashes ^ (hashes >> 32) ^ word) * HASH_MULTIPLIER
        return ((hashes >> 32) * len(self._entries) >> 32).view(np.int64)


def _build_cache_keys(slices: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each slice's key as three 64-bit words, and a mask of the slices that fit in a key."""
    data, offsets = flatten_bytes(slices)
    lengths = np.minimum(np.diff(offsets), KEY_BYTES)
    windows = np.ndarray(
        len(data) + 1, f"V{KEY_BYTES}", np.pad(data, (0, KEY_BYTES)), strides=1
    )
    keys = windows[offsets[:-1]].view("<u8").reshape(-1, 3) & KEY_MASKS.take(
        lengths, axis=0
    )
    keys.view(np.uint8)[:, -1] = lengths
    return keys, lengths < KEY_BYTES
