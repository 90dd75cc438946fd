"""Tests for rule counts and n-gram model accuracy and calibration. Corrupted text is synthetic."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmate.llm import ngrams, queries
from shelfmate.llm.ngrams import HashedNgrams, Words, compute_base_counts
from shelfmate.llm.quality import held_out
from shelfmate.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    drop_failing_documents,
    fit_platt_scaling,
    train_ngram_model,
)
from shelfmate.llm.tables import read_documents, read_labels
from tests.helpers import rows, table
from tests.llm.helpers import (
    made_up_prose,
    make_edge_case_records,
    get_executed_plan,
    sample,
    make_df_with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def counts_of(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    starts = [n for n, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1]
    repeated = {start + offset for start in starts for offset in range(3)}
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def expected_base_row(doc_id, text):
    counts = counts_of(text)
    return doc_id, *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0]


def compute_feature_vectors(texts, vectorizer=HashedNgrams()):
    array = pa.array(texts, pa.string())
    vectors = [{} for _ in texts]
    for text_index, feature, value in zip(*vectorizer.vectors(array, Words.of(array))):
        vectors[text_index][feature] = value
    return vectors


@settings(deadline=None, max_examples=400, database=None)
@given(st.lists(st.text("aab  \n\n\r\x0b\x1c\x85 é🙂#>", max_size=40), min_size=1))
def test_batch_counts_match_per_text_reference(texts):
    array = pa.array(["a b a b a b", *texts])[1:]
    assert list(zip(*compute_base_counts(array, Words.of(array)).values())) == list(
        map(counts_of, texts)
    )


def test_vectors_hold_sqrt_of_per_text_ngram_frequencies(monkeypatch):
    texts = ["to be or not to be", "", "é", " ", "🙂 ab ab", made_up_prose(0)]
    unbatched_vectors = [
        compute_feature_vectors([text], HashedNgrams(bits=40))[0] for text in texts
    ]
    monkeypatch.setattr(ngrams, "GRAMS_PER_STEP", 7)
    assert compute_feature_vectors(texts, HashedNgrams(bits=40)) == unbatched_vectors
    for text, vector in zip(texts, unbatched_vectors):
        ngram_counts = Counter(
            units[start : start + n]
            for units, lengths in ((tuple(text.split()), (1, 2)), (text, (1, 2, 3)))
            for n in lengths
            for start in range(len(units) - n + 1)
        )
        frequencies = sorted(
            count / ngram_counts.total() for count in ngram_counts.values()
        )
        assert sorted(value**2 for value in vector.values()) == pytest.approx(
            frequencies
        )


def test_platt_scaling_recovers_true_parameters_and_handles_empty_input():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 9, 50_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(-(0.2 * margins - 1)))
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.2, -1), abs=0.05)
    assert fit_platt_scaling(margins[:0], labels[:0]) == (1, 0)


def test_model_is_accurate_and_calibrated_on_held_out_labels(spark, data_root):
    docs, labels = (
        read(spark, f"{data_root}/sf0.1") for read in (read_documents, read_labels)
    )
    scored_df = apply_quality_rules(
        docs, train_ngram_model(docs, labels.filter(~held_out()))
    )
    assert (
        "Exchange" not in get_executed_plan(scored_df)
        and get_executed_plan(scored_df).count("ArrowEvalPython") == 1
    )
    prob_by_id = dict(scored_df.select("doc_id", "chance").collect())
    labelled = sample(data_root, "labels", "doc_id", "quality", scale="sf0.1")
    test_pairs = [
        (prob_by_id[n], label)
        for n, label in labelled
        if zlib.crc32(b"%d" % n) % 5 == 0
    ]
    y_prob, y_true = np.array(test_pairs).T
    assert (
        np.mean(y_prob[y_true == 1] >= 0.5) > 0.97
        and np.mean(y_prob[y_true == 0] < 0.5) > 0.7
    )
    assert abs(y_prob.mean() - y_true.mean()) < 0.02
    assert np.mean((y_prob - y_true) ** 2) < y_true.var() / 3


def test_query_counts_match_reference_for_every_sample_document(spark, data_root):
    actual = queries.evaluate_quality_rules(spark, f"{data_root}/sf0.01").collect()
    records = sample(data_root, "documents", "doc_id", "text")
    assert Counter(row[:7] for row in actual) == Counter(
        expected_base_row(*record) for record in records
    )
    assert all(
        row.kept == (row.chance >= 0.5 and not row.base_failed) for row in actual
    )
    assert any(row.kept for row in actual) and not all(
        row.kept or row.base_failed for row in actual
    )


def test_handles_edge_case_rows_and_invalid_labels(spark):
    corrupted = [
        (100 + n, made_up_prose(n).replace(" ", "$$$ | ").upper()) for n in range(30)
    ]
    clean = [(200 + n, made_up_prose(50 + n)) for n in range(30)]
    records = make_edge_case_records() + corrupted + clean
    labels = [(n, int(n >= 200)) for n, _ in corrupted[:20] + clean[:20]] * 2
    labels += [
        (None, 1),
        (1, 0),
        (2, None),
        (3, 7),
        *((n, 0) for n in range(1000, 9000)),
    ]
    docs = make_df_with_conflicting_columns(spark, records)
    model = train_ngram_model(
        docs, table(spark, labels, LABELS_SCHEMA), max_examples=50
    )

    actual = apply_quality_rules(docs, model).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        expected_base_row(*record) for record in records
    )
    kept_ids = Counter(row.doc_id for row in actual if row.kept)
    assert all(n in kept_ids for n, _ in clean) and not any(
        n in kept_ids for n, _ in corrupted
    )
    filtered_df = drop_failing_documents(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and Counter(r[0] for r in filtered_df.collect()) == kept_ids
    )


def test_only_base_rules_apply_without_labels_and_thresholds_are_inclusive(spark):
    words = [f"w{n}" for n in range(60)]
    word_lists = [
        words[:49],
        words[:50],
        words[:45] + words[:15],
        words[:44] + words[:15],
    ]
    docs = make_df_with_conflicting_columns(
        spark, [(n, " ".join(doc_words)) for n, doc_words in enumerate(word_lists)]
    )
    model = train_ngram_model(docs.limit(0), table(spark, [], LABELS_SCHEMA))
    assert set(rows(drop_failing_documents(docs, model).select("doc_id"))) == {
        (1,),
        (2,),
    }
    assert drop_failing_documents(
        docs, model, QualityThresholds(min_chance=0.6)
    ).isEmpty()
    assert apply_quality_rules(docs.limit(0), model).isEmpty()
