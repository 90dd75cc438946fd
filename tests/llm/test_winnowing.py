"""Tests that winnowing selects each window's rightmost minimum and detects long shared passages."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shelfmate.llm.winnowing import (
    BLOCK_SIZE,
    FINGERPRINT_SCHEMA,
    Winnowing,
    format_fingerprint,
    jaccard_similarity,
    find_matches,
    rolling_hashes,
)
from tests.helpers import rows, table
from tests.llm.helpers import (
    made_up_prose,
    make_edge_case_records,
    make_df_with_conflicting_columns,
)


def brute_force_fingerprints(text, winnowing):
    """Compute reference fingerprints by hashing each k-gram separately and scanning every window."""
    if not text:
        return [], []
    k = min(winnowing.k, len(text))
    code_points = np.array(list(map(ord, text)), np.uint32)
    hashes = [
        int(rolling_hashes(code_points[n : n + k], k)[0])
        for n in range(len(text) - k + 1)
    ]
    width = min(winnowing.window, len(hashes))
    windows = (reversed(range(n, n + width)) for n in range(len(hashes) - width + 1))
    positions = sorted({min(window, key=hashes.__getitem__) for window in windows})
    return positions, [hashes[position] for position in positions]


def select_fingerprints(text, winnowing):
    return tuple(array.tolist() for array in winnowing.select(text))


@settings(deadline=None, max_examples=300)
@given(st.text("ab\0🙂", max_size=60), st.integers(1, 5), st.integers(1, 9))
def test_selects_rightmost_minimum_of_each_window(text, k, window):
    assert select_fingerprints(text, Winnowing(k, window)) == brute_force_fingerprints(
        text, Winnowing(k, window)
    )


def test_ties_resolve_to_rightmost_position():
    assert select_fingerprints("aaaaaaa", Winnowing(2, 3))[0] == [2, 3, 4, 5]


@pytest.mark.parametrize("length", [BLOCK_SIZE, BLOCK_SIZE + 1, BLOCK_SIZE + 3000])
def test_block_boundaries_do_not_affect_fingerprints(length):
    text = made_up_prose(0, 15_000)[:length]
    assert select_fingerprints(text, Winnowing()) == brute_force_fingerprints(
        text, Winnowing()
    )


@settings(deadline=None)
@given(st.lists(st.text(), min_size=4, max_size=4), st.text(min_size=64, max_size=64))
def test_shared_passage_of_guaranteed_length_is_always_detected(affixes, passage):
    def get_relative_fingerprints(prefix, suffix):
        fingerprints = zip(*select_fingerprints(prefix + passage + suffix, Winnowing()))
        return {(position - len(prefix), value) for position, value in fingerprints}

    assert Winnowing().guarantee == 64
    assert get_relative_fingerprints(*affixes[:2]) & get_relative_fingerprints(
        *affixes[2:]
    )


def test_jaccard_similarity_and_match_offsets(spark):
    text, other = made_up_prose(1), made_up_prose(2)
    pairs = [
        (text, text),
        (text, other + text),
        (text, other),
        (None, ""),
        (text, None),
    ]
    left_col = Winnowing().fingerprint("a")
    right_col = Winnowing().fingerprint("b")
    df = table(spark, pairs, "a string, b string").select(
        left_col.alias("a"), right_col.alias("b")
    )
    results = df.select(
        jaccard_similarity(df.a, df.b), find_matches(df.a, df.b)
    ).collect()
    identical, contained, unrelated, both_empty, one_empty = (row[0] for row in results)
    assert (identical, unrelated, both_empty, one_empty) == (1, 0, 1, 0)
    assert 0.35 < contained < 0.65
    assert {right_pos - left_pos for left_pos, right_pos in results[1][1]} == {
        len(other)
    }


def test_find_matches_returns_first_occurrence_in_long_texts(spark):
    def compute_expected_matches(left_text, right_text):
        positions, hashes = select_fingerprints(right_text or "", dense_winnowing)
        first_positions = dict(zip(reversed(hashes), reversed(positions)))
        left_fingerprints = zip(*select_fingerprints(left_text or "", dense_winnowing))
        return [
            (position, first_positions[value])
            for position, value in left_fingerprints
            if value in first_positions
        ]

    dense_winnowing = Winnowing(12, 2)
    long_text = made_up_prose(3, 40_000)
    pairs = [
        (long_text, made_up_prose(4, 40_000) + long_text * 2),
        ("", long_text),
        ("short", None),
    ]
    left_col = dense_winnowing.fingerprint("a")
    right_col = dense_winnowing.fingerprint("b")
    null_col = lit(None).cast(FINGERPRINT_SCHEMA)
    texts_df = table(spark, pairs, "a string, b string")
    actual = texts_df.select(
        find_matches(left_col, right_col), find_matches(left_col, null_col)
    ).collect()
    assert actual == [(compute_expected_matches(*pair), None) for pair in pairs]


def test_fingerprints_edge_case_rows(spark):
    def format_actual(records):
        docs_df = make_df_with_conflicting_columns(spark, records)
        docs_df = docs_df.withColumn("fingerprint", Winnowing().fingerprint("text"))
        return rows(docs_df.select("doc_id", format_fingerprint(col("fingerprint"))))

    def format_expected(text):
        return " ".join(
            f"{n}:{value:X}"
            for n, value in zip(*select_fingerprints(text or "", Winnowing()))
        )

    assert format_actual(make_edge_case_records()) == Counter(
        (n, format_expected(text)) for n, text in make_edge_case_records()
    )
    assert not format_actual([])
