"""Tests for the rule ensemble's sparsity, accuracy, and compilation to a Spark expression."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import struct

from shelfmate.llm import queries
from shelfmate.llm.quality import drop_low_quality, quality_score, train_quality_model
from shelfmate.llm.rule_ensemble import (
    RuleEnsemble,
    fit_rule_ensemble,
    fit_lasso_logistic,
)
from shelfmate.llm.text_statistics import measure
from tests.helpers import table
from tests.llm.helpers import (
    made_up_prose,
    make_edge_case_records,
    get_executed_plan,
    sample,
    make_df_with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_labelled_records():
    """Return synthetic documents and their labels, with every third text corrupted."""
    texts = {n: made_up_prose(n) for n in range(100, 250)}
    corrupted = {
        n: text.upper().replace(" ", "$$ ") for n, text in texts.items() if n % 3 == 0
    }
    records = list((texts | corrupted).items())
    return records, [(n, int(n % 3 > 0)) for n in texts]


def test_text_statistics_match_expected_values():
    actual = measure("Go go go!\n\n 12 ## \nGo go go!")._asdict()
    assert actual == pytest.approx(
        {
            "n_words": 8,
            "n_lines": 3,
            "mean_word_length": 18 / 8,
            "longest_word": 3,
            "words_per_line": 8 / 3,
            "letter_share": 12 / 18,
            "upper_share": 2 / 18,
            "digit_share": 2 / 18,
            "mark_share": 2 / 18,
            "symbol_share": 2 / 18,
            "short_word_share": 1,
            "distinct_word_share": 5 / 8,
            "top_word_share": 2 / 8,
            "doubled_word_share": 0,
            "repeated_line_share": 1 / 3,
            "ended_line_share": 2 / 3,
        }
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design = np.vstack([np.ones(2000, bool), rng.random((40, 2000)) < 0.4])
    labels = (rng.random(2000) < 0.15 + 0.5 * design[1] + 0.3 * design[2]).astype(float)
    weights = fit_lasso_logistic(design, labels, cost=15)
    gradient = design @ (labels - 1 / (1 + np.exp(-weights @ design)))
    active_set = np.flatnonzero(weights[1:]) + 1
    assert {1, 2} <= set(active_set) and len(active_set) < 12
    assert gradient[0] == pytest.approx(0, abs=0.5)
    assert gradient[active_set] == pytest.approx(
        15 * np.sign(weights[active_set]), abs=0.5
    )
    assert np.abs(gradient).max() < 15.5


def test_learns_conjunction_and_compiles_to_equivalent_expression(spark):
    x, y, noise = np.random.default_rng(0).random((3, 1500))
    features = {"x": x, "y": y, "noise": noise}
    labels = (x > 0.4) & (y <= 0.7)
    model = fit_rule_ensemble(features, labels.astype(float))
    assert len(model.weights) <= 15 and "x > 0.4" in model.describe()[0].replace(
        "0.39", "0.4"
    )
    assert RuleEnsemble.from_json(model.to_json()) == model

    margins = model.intercept + sum(
        weight * np.all([condition.holds(features) for condition in rule], axis=0)
        for rule, weight in model.weights.items()
    )
    points = table(spark, list(zip(x, y, noise)), "x double, y double, noise double")
    scores = np.array(
        [row[0] for row in points.select(model.probability(struct("*"))).collect()]
    )
    assert scores == pytest.approx(1 / (1 + np.exp(-margins)))
    assert np.mean((scores > 0.5) == labels) > 0.995


def test_training_ignores_held_out_labels_duplicates_and_invalid_labels(spark):
    records, labels = make_labelled_records()
    model = train_quality_model(
        make_df_with_conflicting_columns(spark, records),
        table(spark, labels, LABELS_SCHEMA),
    )
    noisy_labels = [(n, 1 - label if is_held_out(n) else label) for n, label in labels]
    noisy_labels += [*noisy_labels[:20], (None, 1), (101, None), (102, 7), (9999, 0)]
    docs = make_df_with_conflicting_columns(spark, [*records[::-1], *records[:30]])
    assert train_quality_model(docs, table(spark, noisy_labels, LABELS_SCHEMA)) == model

    docs = make_df_with_conflicting_columns(spark, records + make_edge_case_records())
    scores = [row[0] for row in docs.select(quality_score("text", model)).collect()]
    assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores)
    filtered_df = drop_low_quality(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and get_executed_plan(filtered_df).count("each_value") == 1
    )
    ids = {
        row.doc_id for row in filtered_df.filter("doc_id BETWEEN 100 AND 249").collect()
    }
    assert ids == {n for n, label in labels if label}


def test_unmatched_labels_do_not_count_toward_max_examples(spark):
    records, labels = make_labelled_records()
    docs = make_df_with_conflicting_columns(spark, records)
    labels_df = table(spark, labels, LABELS_SCHEMA)
    unmatched_df = spark.range(1000, 500_000).selectExpr("id", "int(id % 2)")
    model = train_quality_model(docs, labels_df, max_examples=100)
    assert (
        model.weights
        and train_quality_model(docs, labels_df.union(unmatched_df), 100) == model
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1)], 0.75)])
def test_score_falls_back_to_prior_without_both_classes(spark, labels, score):
    docs = make_df_with_conflicting_columns(spark, make_edge_case_records())
    model = train_quality_model(docs, table(spark, labels, LABELS_SCHEMA))
    scores = docs.select(quality_score("text", model)).collect()
    assert all(math.isclose(row[0], score) for row in scores)


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    scored = queries.score_quality(spark, f"{data_root}/sf0.1").collect()
    labels = dict(sample(data_root, "labels", "doc_id", "quality", scale="sf0.1"))
    assert len(scored) == len(sample(data_root, "documents", "doc_id", scale="sf0.1"))
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored)
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        held_out_rows = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall
