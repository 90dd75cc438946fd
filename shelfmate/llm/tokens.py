"""Tokenization of text columns with a ``tokenizers`` vocabulary."""

import os
import zlib
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from shelfmate.llm.slice_cache import EncodedBatch, SliceCache
from shelfmate.llm.workers import flatten_bytes, map_chunks, slice_bytes, sanitize_text

WORDS_PER_CALL = 256
# Latin, Greek and Cyrillic code points. No two letters in this range compose into one character.
ALPHABET_CODE_POINTS = range(0x530)
# The word cache is enabled only if per-word and full-text encoding give the same ids for this text.
PROBE_TEXT = (
    " A word,\tit's  12.5 e.g., So...\r\n\n( é\v\u0301b\f) Qwzxjvk ÜBER straße. "
)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(text: Column | str, tokenizer_path: str, eos_id: int) -> Column:
    """Encode each text without truncation or added special tokens, and append ``eos_id``.

    A null or empty text yields only the EOS id. The path must be readable from every executor.
    """
    return map_chunks(
        lambda texts: text_encoder(tokenizer_path).encode(texts, eos_id),
        "array<int>",
        sanitize_text(text),
    )


def ids_crc32(ids_col: str) -> Column:
    """Return the unsigned CRC-32 of an id array, serialized as little-endian uint32 values."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(id_lists.offsets.to_numpy().tolist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return map_chunks(compute_checksums, "bigint", col(ids_col))


class TextEncoder:
    """A ``tokenizers`` wrapper that caches ids per word if words are tokenized independently."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = self._spellings()
        self._letters = frozenset(map(chr, self._spelling))
        self._words = SliceCache(self._encode_words)
        probe = pa.array([PROBE_TEXT])
        self.by_words = np.array_equal(self._by_words(probe)[0], self._whole(probe)[0])

    def encode(self, texts: pa.Array, eos_id: int) -> pa.ListArray:
        ids, offsets = self._by_words(texts) if self.by_words else self._whole(texts)
        ids_with_eos = np.insert(ids, offsets[1:], eos_id)
        return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids_with_eos)

    def _whole(self, texts: pa.Array) -> EncodedBatch:
        encode = self._tokenizer.encode
        return _flatten_lists(
            [encode(text.as_py(), add_special_tokens=False).ids for text in texts]
        )

    def _by_words(self, texts: pa.Array) -> EncodedBatch:
        words = pc.ascii_split_whitespace(_separate_punctuation(texts))
        ids, word_offsets = self._words.encode(words.values)
        return ids, word_offsets[words.offsets.to_numpy()]

    def _spellings(self) -> dict[int, str]:
        """Build a translation table for letters whose preprocessed form is context-independent."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(word: str) -> str:
            word = normalizer.normalize_str(word) if normalizer else word
            parts = (
                pre_tokenizer.pre_tokenize_str(word)
                if pre_tokenizer
                else [(word, None)]
            )
            return " ".join(part for part, _ in parts)

        candidates = (
            (letter, preprocess(letter))
            for letter in map(chr, ALPHABET_CODE_POINTS)
            if letter.isalpha()
        )
        return {
            ord(x): y
            for x, y in candidates
            if preprocess(f"{x}a{x}{x}") == f"{y}a{y}{y}"
        }

    def _encode_words(self, words: list[bytes]) -> EncodedBatch:
        """Encode words, bypassing the normalizer and pre-tokenizer if the translation table suffices."""
        tokenize = self._tokenizer.model.tokenize
        is_translatable = self._letters.issuperset
        id_lists, fallback_indices = [], []
        for word in map(bytes.decode, words):
            if is_translatable(word):
                id_lists.append(
                    [token.id for token in tokenize(word.translate(self._spelling))]
                )
            else:
                fallback_indices.append(len(id_lists))
                id_lists.append([])
        for start in range(0, len(fallback_indices), WORDS_PER_CALL):
            batch_indices = fallback_indices[start : start + WORDS_PER_CALL]
            batch = [words[index].decode() for index in batch_indices]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            for word_index, token_id in zip(encoding.word_ids, encoding.ids):
                id_lists[batch_indices[word_index]].append(token_id)
        return _flatten_lists(id_lists)


@cache
def text_encoder(path: str) -> TextEncoder:
    """Load a vocabulary once per worker, so that its word cache is reused across tasks."""
    return TextEncoder(path)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a-z and a following period or comma, to reduce word cardinality."""
    data, offsets = flatten_bytes(texts)
    positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    spaced = slice_bytes(
        np.insert(data, positions, ord(" ")), offsets + positions.searchsorted(offsets)
    )
    return spaced.view(pa.large_string())


def _flatten_lists(id_lists: list[list[int]]) -> EncodedBatch:
    list_array = pa.array(id_lists, pa.large_list(pa.int32()))
    return list_array.values.to_numpy(), list_array.offsets.to_numpy()
