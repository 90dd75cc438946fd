"""Tests that cached tokenization matches the reference tokenizer regardless of chunking."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmate.llm import slice_cache, workers
from shelfmate.llm.queries import WORD_VOCABULARY_FILE
from shelfmate.llm.slice_cache import SliceCache
from shelfmate.llm.tokens import text_encoder, token_ids, get_vocabulary_path
from tests.llm.helpers import EDGE_CASE_TEXTS, reference_token_ids, made_up_prose

EDGE_CASE_TEXT_STRATEGY = st.text(
    "abstIJ.,'1<|> \t\n\v\u00a0\u0301\u030c\u0338éİΣßЖ", max_size=30
)


def encode(texts, vocabulary_file=WORD_VOCABULARY_FILE):
    return (
        text_encoder(get_vocabulary_path(vocabulary_file))
        .encode(pa.array(texts, pa.string()), 7)
        .to_pylist()
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=5))
def test_cached_encoding_matches_reference_tokenizer(texts):
    assert encode(texts) == [reference_token_ids(text, 7) for text in texts]


def test_european_letters_match_reference_tokenizer():
    rng = random.Random(0)
    letters = [x for x in map(chr, range(0x530)) if x.isalpha()]
    text = " ".join(
        rng.choice(letters) + letter + rng.choice(letters) for letter in letters * 5
    )
    assert encode([text]) == [reference_token_ids(text, 7)]


@pytest.mark.parametrize(
    "name, by_words", [(WORD_VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_is_used_only_for_whitespace_insensitive_tokenizers(name, by_words):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert text_encoder(get_vocabulary_path(name)).by_words == by_words
    assert encode(texts, name) == [reference_token_ids(text, 7, name) for text in texts]


@pytest.mark.parametrize("n_entries", [1, 50, 100_000])
def test_slice_cache_is_correct_at_any_capacity_and_avoids_recomputation(n_entries):
    cache_misses = []

    def encode_every_other_byte(slices):
        cache_misses.append(set(slices))
        id_lists = pa.array(
            [list(piece[::2]) for piece in slices], pa.large_list(pa.int32())
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    short_slices = [
        b"",
        b"\0",
        b"\0\0\0",
        b"a" * 18,
        *made_up_prose(0).encode().split(),
    ]
    long_slices = [b"a" * 19, b"a" * 23, b"a" * 24, b"a" * 24 + b"b", b"a" * 24 + b"c"]
    cache = SliceCache(encode_every_other_byte, n_entries)
    for slices in (short_slices + long_slices, long_slices + short_slices):
        ids, offsets = cache.encode(pa.array(slices))
        assert [bytes(part.tolist()) for part in np.split(ids, offsets[1:-1])] == [
            piece[::2] for piece in slices
        ]
    assert cache_misses[1] == set(long_slices) or n_entries < len(short_slices)


def test_long_text_is_looked_up_in_batches(monkeypatch):
    monkeypatch.setattr(slice_cache, "SLICES_PER_STEP", 7)
    texts = [made_up_prose(0), "", made_up_prose(1)]
    assert encode(texts) == [reference_token_ids(text, 7) for text in texts]


def test_chunks_cover_every_row_once(monkeypatch):
    monkeypatch.setattr(workers, "CHUNK_LENGTH", 10)
    texts = pa.array(["abcd", "", "efghijk", "l" * 50, "m", "n"])
    assert workers.chunk_slices(texts) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert workers.chunk_slices(texts[:0]) == []


def test_invalid_utf8_bytes_are_replaced(spark):
    # The text is deliberately corrupted for the test.
    corrupt_df = spark.sql("SELECT string(X'61FF62') AS text")
    ids = corrupt_df.select(
        token_ids("text", get_vocabulary_path(WORD_VOCABULARY_FILE), 7)
    ).first()[0]
    assert ids == reference_token_ids("a\ufffdb", 7)
