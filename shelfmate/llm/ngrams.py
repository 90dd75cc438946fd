"""Vectorised word counts and hashed n-gram features for a batch of complete texts.

A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Window size in words. Words count as repeated if their window occurs more than once in the text.
REPEAT_WINDOW = 3
# Fibonacci hashing multiplier (odd, about 2**64 / golden ratio) that mixes values into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Number of n-grams hashed per chunk, which bounds memory use for very long texts.
GRAMS_PER_STEP = 1 << 20


class Words(NamedTuple):
    """The dictionary-encoded words of a batch, in order.

    For each word, ``owners`` holds the index of its text and ``ids`` its index in ``distinct``.
    """

    owners: np.ndarray
    ids: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        return cls.listed_in(pc.ascii_split_whitespace(texts))

    @classmethod
    def listed_in(cls, lists: pa.Array) -> "Words":
        """Dictionary-encode one token list per text, dropping empty and whitespace-only tokens."""
        encoded = lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        vocabulary = encoded.dictionary
        non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(vocabulary)).to_numpy()[ids] > 0
        )
        text_ids = np.repeat(
            np.arange(len(lists)), pc.list_value_length(lists).to_numpy()
        )
        return cls(text_ids[non_blank], ids[non_blank], vocabulary)


class SparseRows(NamedTuple):
    """One sparse feature vector per text, in coordinate (COO) format, sorted by text and feature."""

    owners: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class HashedNgrams:
    """Hash word and character n-grams of the given lengths into ``2 ** bits`` feature buckets.

    A bucket's value is the square root of its relative frequency among the text's n-grams. Every
    vector therefore has unit L2 norm, which makes long and short texts comparable.
    """

    word_lengths: tuple[int, ...] = (1, 2)
    character_lengths: tuple[int, ...] = (1, 2, 3)
    bits: int = 17

    def vectors(self, texts: pa.Array, words: Words) -> SparseRows:
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, words.distinct.cast("binary").tolist()), "u8"
        )
        code_points = np.frombuffer(
            "".join(texts.tolist()).encode("utf-32-le"), np.uint32
        )
        text_ids = np.arange(len(texts), dtype=np.int32).repeat(
            pc.utf8_length(texts).to_numpy()
        )
        partial_counts = [
            *self._count(word_hashes[words.ids], words.owners, self.word_lengths),
            *self._count(code_points, text_ids, self.character_lengths),
        ]
        keys, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        keys = keys[order[group_starts]]
        counts = np.add.reduceat(counts[order], group_starts)
        text_ids = keys >> self.bits
        frequencies = counts / np.bincount(text_ids, counts)[text_ids]
        return SparseRows(text_ids, keys & (2**self.bits - 1), np.sqrt(frequencies))

    def _count(
        self, tokens: np.ndarray, text_ids: np.ndarray, lengths: tuple[int, ...]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk's sorted, bit-packed (text index, bucket) keys and their counts."""
        max_length = max(lengths, default=0)
        for start in range(0, len(tokens) + 1, GRAMS_PER_STEP):
            chunk = slice(start, start + GRAMS_PER_STEP + max_length)
            chunk_tokens = tokens[chunk].astype(np.uint64)
            chunk_text_ids = text_ids[chunk].astype(np.int64)
            hashes = np.full(len(chunk_tokens) + 1, GOLDEN_RATIO_64)
            keys = [np.empty(0, np.int64)]
            for n in range(1, max_length + 1):
                hashes = (
                    hashes[:-1] ^ (hashes[:-1] >> 29) ^ chunk_tokens[n - 1 :]
                ) * GOLDEN_RATIO_64
                if n in lengths:
                    start_text_ids = chunk_text_ids[: len(hashes)]
                    end_text_ids = chunk_text_ids[n - 1 :]
                    ngram_keys = start_text_ids << self.bits | (
                        hashes >> (64 - self.bits)
                    ).view(np.int64)
                    keys.append(
                        ngram_keys[:GRAMS_PER_STEP][
                            (start_text_ids == end_text_ids)[:GRAMS_PER_STEP]
                        ]
                    )
            yield np.unique(np.concatenate(keys), return_counts=True)


def compute_base_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Count each text's words, word code points, symbols, duplicate lines and repeated words.

    A duplicate line is a non-blank line that equals an earlier one. Words in a repeated window are
    counted at every occurrence, including the first. Lines and windows are compared by value, not
    by hash.
    """

    def count_per_text(
        text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, len(texts)).astype(np.int64)

    lines = Words.listed_in(pc.split_pattern(texts, "\n"))
    _, first_indices = np.unique(
        lines.owners * len(lines.distinct) + lines.ids, return_index=True
    )
    return {
        "n_words": count_per_text(words.owners),
        "word_chars": count_per_text(
            words.owners, pc.utf8_length(words.distinct).to_numpy()[words.ids]
        ),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN)
        .to_numpy()
        .astype(np.int64),
        "n_dup_lines": count_per_text(lines.owners)
        - count_per_text(lines.owners[first_indices]),
        "n_repeat_words": count_per_text(words.owners[_repeated_window_mask(words)]),
    }


def _repeated_window_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in its text.

    Windows are extended one word at a time and pruned as soon as their prefix is unique.
    """
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.owners[:-last_offset] == words.owners[last_offset:])
    prefix_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        extended_keys = pa.array(
            prefix_ids * len(words.distinct) + words.ids[starts + offset]
        )
        prefix_ids = (
            extended_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    mask = np.zeros(len(words.ids), bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
