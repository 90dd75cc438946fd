"""Tests that a saved n-gram model reloads with identical scores, or fails to load if incomplete."""

import numpy as np
import pytest

from shelfmate.llm.ngrams import HashedNgrams
from shelfmate.llm.quality_rules import NgramModel, apply_quality_rules
from shelfmate.sources.folders import Folder
from tests.helpers import rows, table

# Synthetic weights, not from a trained model.
WEIGHTS = np.random.default_rng(0).normal(size=256).astype(np.float32)
MODEL = NgramModel(
    HashedNgrams((1, 3), (2,), bits=8), WEIGHTS, 0.1, slope=1.7, offset=-0.3
)


def test_loaded_model_predicts_same_probabilities(spark, tmp_path):
    path = str(tmp_path / "model")
    MODEL.save(spark, path)
    loaded = NgramModel.load(spark, path)
    texts = [None, "", "größer als", " ".join(f"word{n}" for n in range(80))]
    docs = table(spark, enumerate(texts), "doc_id bigint, text string")
    assert loaded.ngrams == MODEL.ngrams
    assert rows(apply_quality_rules(docs, loaded)) == rows(
        apply_quality_rules(docs, MODEL)
    )
    with pytest.raises(FileExistsError):
        MODEL.save(spark, path)


def test_load_rejects_partially_written_model(spark, tmp_path, monkeypatch):
    def crash(*args, **kwargs):
        raise ConnectionError("made-up crash")

    monkeypatch.setattr(Folder, "finish", crash)
    with pytest.raises(ConnectionError):
        MODEL.save(spark, str(tmp_path / "model"))
    with pytest.raises(FileNotFoundError):
        NgramModel.load(spark, str(tmp_path / "model"))
