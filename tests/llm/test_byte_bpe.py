"""Tests that pre-tokenization matches the reference regex and token ids match tiktoken."""

import hashlib
import sys
from collections import Counter
from functools import cache
from itertools import accumulate, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfmate.llm import queries
from shelfmate.llm.byte_bpe import BytePairCodec, bpe_decode, bpe_encode, read_ranks
from shelfmate.llm.pretokenize import SURROGATES, find_slice_offsets
from shelfmate.llm.tokens import get_vocabulary_path
from shelfmate.llm.workers import flatten_bytes, slice_bytes
from tests.helpers import rows
from tests.llm.helpers import (
    make_edge_case_records,
    get_executed_plan,
    sample,
    make_df_with_conflicting_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from([*"'strevmldS1!é  \n\u00a0\x1c"]), max_size=25
)
LONG_WORD_STRATEGY = st.text(st.sampled_from("abest"), min_size=60, max_size=200)


@cache
def codec():
    return BytePairCodec(read_ranks(get_vocabulary_path(queries.BYTE_RANKS_FILE)))


@cache
def library():
    ranks = read_ranks(get_vocabulary_path(queries.BYTE_RANKS_FILE))
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_round_trip(texts):
    ids = codec().encode(pa.array(texts, pa.string())).field("ids")
    assert ids.to_pylist() == [library().encode_ordinary(text) for text in texts]
    assert codec().decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars) for n in range(6) for chars in product("'slx1! \n", repeat=n)
    ]
    data, offsets = flatten_bytes(pa.array(texts))
    expected = [
        match.encode()
        for text in texts
        for match in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    assert slice_bytes(data, find_slice_offsets(data, offsets)).to_pylist() == expected


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | LONG_WORD_STRATEGY | st.text(), min_size=1, max_size=5
    )
)
def test_token_ids_match_tiktoken(texts):
    assert_round_trip(texts)


def test_code_point_classification_matches_tiktoken():
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point not in SURROGATES
    ]
    assigned_chars = regex.findall(r"\P{Cn}(?<!\p{Co})", "".join(chars))
    assert_round_trip(["".join(f"{char}'s1{char} " for char in assigned_chars)])


def test_decode_rejects_unknown_token_id():
    with pytest.raises((IndexError, ValueError)):
        codec().decode(pa.array([[10**6]], pa.list_(pa.int32())))


def test_edge_case_rows_round_trip_with_correct_offsets(spark):
    def expected_row(doc_id, text):
        ids = library().encode_ordinary(text or "")
        offsets = accumulate(map(len, library().decode_tokens_bytes(ids)), initial=0)
        return doc_id, tuple(ids), tuple(offsets)[:-1], (text or "").encode()

    def round_trip(records):
        ranks_path = get_vocabulary_path(queries.BYTE_RANKS_FILE)
        docs = make_df_with_conflicting_columns(spark, records).withColumn(
            "row", bpe_encode("text", ranks_path)
        )
        return rows(
            docs.select("doc_id", "row.*", bpe_decode(col("row.ids"), ranks_path))
        )

    assert round_trip(make_edge_case_records()) == Counter(
        expected_row(*record) for record in make_edge_case_records()
    )
    assert not round_trip([])


def test_query_hashes_token_ids_and_decoded_bytes(spark, data_root):
    def expected_row(doc_id, text):
        ids = library().encode_ordinary(text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    records = sample(data_root, "documents", "doc_id", "text")
    result = queries.byte_bpe_round_trip(spark, f"{data_root}/sf0.01")
    assert get_executed_plan(result).count("ArrowEvalPython") == 1
    assert rows(result) == Counter(expected_row(*record) for record in records)
