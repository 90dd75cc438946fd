"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every k-gram of code points is hashed. Each sliding window of ``window`` hashes selects its minimum
and that hash's position, the rightmost on a tie. Two texts with a common substring of at least
``k + window - 1`` code points therefore share a selected hash, and the positions locate the match.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    try_divide,
    zip_with,
)

from shelfmate.llm.workers import map_texts, prepare_workers

FINGERPRINT_SCHEMA = "struct<positions: array<int>, hashes: array<bigint>>"
MATCHES_SCHEMA = "array<struct<position: int, other_position: int>>"
# The hash is packed into the upper 48 bits of a uint64. The lower bits hold its reversed offset in
# the text block, so that a single minimum finds the smallest hash and its rightmost position.
POSITION_BITS = 16
BLOCK_SIZE = 1 << POSITION_BITS
# Odd multipliers: the base of the polynomial rolling hash, and a bit-mixing constant.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_MULTIPLIER = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class Winnowing:
    """Ignores matches under ``k`` code points and detects all matches of at least ``guarantee``."""

    k: int = 20
    window: int = 45

    def __post_init__(self):
        if min(self.k, self.window) < 1 or self.guarantee > BLOCK_SIZE // 2:
            raise ValueError(
                f"k and window must be positive, and at most {BLOCK_SIZE // 2} together"
            )

    @property
    def guarantee(self) -> int:
        return self.k + self.window - 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return the selected ``hashes`` of the full text and their ``positions``, in code points.

        A text shorter than ``k`` is hashed as a single k-gram, and one with fewer than ``window``
        hashes is treated as a single window. A null or empty text has no hashes. Text is not
        normalized. Rows are processed independently, so duplicate rows get identical fingerprints
        and empty input gives empty output.
        """
        return map_texts(self.select, FINGERPRINT_SCHEMA, text)

    def select(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Winnow one text, using overlapping blocks so that each window is contained in a block."""
        positions = [np.empty(0, np.int32)]
        hashes = [np.empty(0, np.int64)]
        n_windows = max(len(text) - self.guarantee + 1, min(len(text), 1))
        last_position = -1
        for start in range(0, n_windows, BLOCK_SIZE - self.guarantee + 1):
            minima = self._window_minima(text[start : start + BLOCK_SIZE])
            block_positions = start + (~minima & (BLOCK_SIZE - 1)).astype(np.int32)
            is_new = block_positions > last_position
            positions.append(block_positions[is_new])
            hashes.append((minima[is_new] >> POSITION_BITS).view(np.int64))
            last_position = block_positions[-1]
        return np.concatenate(positions), np.concatenate(hashes)

    def _window_minima(self, block: str) -> np.ndarray:
        code_points = np.frombuffer(block.encode("utf-32-le"), np.uint32)
        minima = (
            rolling_hashes(code_points, min(self.k, len(code_points))) << POSITION_BITS
        )
        minima |= _build_hash_tables()[2][: len(minima)]
        window, span = min(self.window, len(minima)), 1
        while span < window:
            step = min(span, window - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span += step
        return np.concatenate([minima[:1], minima[1:][minima[1:] != minima[:-1]]])


def jaccard_similarity(one: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = array_size(array_intersect(one["hashes"], other["hashes"]))
    union_size = array_size(array_union(one["hashes"], other["hashes"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def find_matches(one: Column, other: Column) -> Column:
    """Pair each ``position`` in ``one`` with the first position of the same hash in ``other``.

    Unmatched positions are omitted. Runs in time linear in the two texts, and returns null if
    either fingerprint is null.
    """

    # Use a UDF because Spark's built-in array and map lookups do a linear scan for every value.
    @arrow_udf(MATCHES_SCHEMA)
    def match_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        match_type = pa.struct({"position": pa.int32(), "other_position": pa.int32()})
        return pa.array(list(map(_match_positions, left, right)), pa.list_(match_type))

    prepare_workers()
    return match_batch(one, other)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` entries, with hexadecimal hashes."""
    entries = zip_with(
        fingerprint["positions"],
        fingerprint["hashes"],
        lambda position, hash_value: concat_ws(":", position, F.hex(hash_value)),
    )
    return array_join(entries, " ")


def rolling_hashes(code_points: np.ndarray, k: int) -> np.ndarray:
    """Return a 48-bit hash of every k-gram in an array of at most ``BLOCK_SIZE`` code points.

    A k-gram's polynomial is the difference of two prefix sums, rescaled to the lowest power.
    """
    powers, inverse_powers, _ = _build_hash_tables()
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum((code_points + 1) * powers[: len(code_points)], out=prefix_sums[1:])
    hashes = prefix_sums[k:] - prefix_sums[:-k]
    hashes *= inverse_powers[: len(hashes)]
    hashes ^= hashes >> 32
    hashes *= HASH_MULTIPLIER
    return hashes >> POSITION_BITS


def _match_positions(
    one: pa.StructScalar, other: pa.StructScalar
) -> list[tuple[int, int]] | None:
    if not (one.is_valid and other.is_valid):
        return None
    match_indices = pc.index_in(one["hashes"].values, other["hashes"].values)
    positions = one["positions"].values.filter(match_indices.is_valid())
    other_positions = other["positions"].values.take(match_indices.drop_null())
    return list(zip(positions.to_pylist(), other_positions.to_pylist()))


@cache
def _build_hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the base's powers, their modular inverses and the reversed offsets for one block."""
    bases = (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
    powers, inverse_powers = (
        np.cumprod(np.full(BLOCK_SIZE, base, np.uint64)) for base in bases
    )
    return powers, inverse_powers, np.arange(BLOCK_SIZE, dtype=np.uint64)[::-1].copy()
