"""Quality rules: fixed thresholds on text counts and on a calibrated n-gram model's probability.

The model is a logistic regression over hashed word and character n-grams, which MLlib fits on the
executors. Its margins are converted to probabilities by Platt scaling on a held-out calibration
set. Scoring is one pass over Arrow batches, without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfmate.functions.keys import hash_bucket
from shelfmate.llm.examples import sample_labelled_examples
from shelfmate.llm.ngrams import HashedNgrams, Words, compute_base_counts
from shelfmate.llm.workers import (
    chunk_slices,
    lengths_to_offsets,
    map_chunks,
    prepare_workers,
    sanitize_text,
)
from shelfmate.sources.folders import Folder, writer_without_success_marker
from shelfmate.sources.scratch import materialize_with_metrics

# Maximum number of labelled examples. Only the calibration fold's margins (a fifth of the examples)
# are collected to the driver.
MAX_EXAMPLES = 10_000
CALIBRATION_FOLDS = 5
# L2 penalty, relative to the summed loss over all examples.
REG_PARAM = 0.03
MAX_ITERATIONS = 40
# Each task sends a full gradient per iteration, so target this many examples to amortize the cost.
EXAMPLES_PER_TASK = 1500
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for word count, word repetition and predicted quality probability (``chance``)."""

    min_words: int = 50
    max_repeated_percent: int = 50
    min_chance: float = 0.5


@dataclass(frozen=True, eq=False)
class NgramModel:
    """A linear model with one weight per n-gram hash bucket, and its Platt scaling parameters."""

    ngrams: HashedNgrams
    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    offset: float = 0.0

    def log_odds(self, texts: pa.Array, words: Words) -> np.ndarray:
        row_indices, feature_indices, values = self.ngrams.vectors(texts, words)
        margins = self.intercept + np.bincount(
            row_indices, self.weights[feature_indices] * values, len(texts)
        )
        return self.slope * margins + self.offset

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new folder, so that all shards of a corpus are scored consistently."""
        folder = Folder(spark, path)
        folder.refuse_existing()
        weights = pa.table(
            {"bucket": np.arange(len(self.weights)), "weight": self.weights}
        )
        writer_without_success_marker(spark.createDataFrame(weights)).parquet(path)
        params = {
            "intercept": self.intercept,
            "slope": self.slope,
            "offset": self.offset,
        }
        folder.finish(ngrams=astuple(self.ngrams), **params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        """Load a model written by ``save``, raising an error if the write was incomplete."""
        metadata = Folder(spark, path).facts()
        word_lengths, character_lengths, bits = metadata.pop("ngrams")
        ngrams = HashedNgrams(tuple(word_lengths), tuple(character_lengths), bits)
        weights = (
            spark.read.parquet(path).toArrow().sort_by("bucket")["weight"].to_numpy()
        )
        if len(weights) != 2**bits:
            raise OSError(f"{path} has {len(weights)} weights instead of {2**bits}")
        return cls(ngrams, weights, **metadata)


def train_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    ngrams: HashedNgrams = HashedNgrams(),
) -> NgramModel:
    """Train a ``labels.quality`` classifier on the full text of at most ``max_examples`` documents.

    Labels other than 0 and 1, or without a matching document, are ignored, and a duplicate id
    counts once per label. Identical texts always land in the same split, training or calibration.
    If the training split lacks either class, the model predicts the smoothed positive rate for
    every text, which is 0.5 when there are no examples.
    """
    grouped_examples = sample_labelled_examples(docs, labels, max_examples).groupBy(
        "doc_id", "quality"
    )
    examples, counts = materialize_with_metrics(
        grouped_examples.agg(F.min(sanitize_text("text")).alias("text")).select(
            "text",
            col("quality").cast("double").alias("label"),
            (hash_bucket(CALIBRATION_FOLDS, "text") > 0).alias("fitted"),
        ),
        {
            "n_good": "count_if(label = 1)",
            "n_bad": "count_if(label = 0)",
            "n_fitted": "count_if(fitted)",
            "n_good_fitted": "count_if(fitted AND label = 1)",
        },
    )
    if counts["n_good_fitted"] in (0, counts["n_fitted"]):
        prior = math.log((counts["n_good"] + 1) / (counts["n_bad"] + 1))
        return NgramModel(ngrams, np.zeros(2**ngrams.bits, np.float32), prior)

    estimator = LogisticRegression(
        regParam=REG_PARAM / counts["n_fitted"],
        maxIter=MAX_ITERATIONS,
        standardization=False,
    )
    train_df = examples.where("fitted").coalesce(
        math.ceil(counts["n_fitted"] / EXAMPLES_PER_TASK)
    )
    lr_model = estimator.fit(_build_training_vectors(train_df, ngrams))
    model = NgramModel(
        ngrams, lr_model.coefficients.toArray().astype(np.float32), lr_model.intercept
    )

    margin = _compute_quality_metrics("text", model)["log_odds"].alias("margin")
    calibration_set = (
        examples.where("NOT fitted").select(margin, "label").toArrow().sort_by("margin")
    )
    slope, offset = fit_platt_scaling(
        calibration_set["margin"].to_numpy(), calibration_set["label"].to_numpy()
    )
    return replace(model, slope=slope, offset=offset)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset that map margins to log odds (Platt, 1999), using Newton's method.

    A weak prior regularizes them towards 1 and 0, so a small sample barely changes the margins.
    """
    design = np.column_stack([margins, np.ones(len(margins))])
    prior_mean = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> float:
        logits = design @ params
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + np.sum((params - prior_mean) ** 2) / 2
        )

    params = prior_mean
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design @ params))
        hessian = design.T * (probs * (1 - probs)) @ design + np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (probs - labels) + params - prior_mean
        )
        while loss(params - step) > loss(params):
            step /= 2
        params = params - step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(params.tolist())


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return every row's ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``chance``.

    A text is kept if it passes the base rules and meets the probability threshold; all thresholds
    are inclusive. Texts are never truncated. A null or empty text has no words and fails. Rows are
    evaluated independently, including null and duplicate ids, and empty input yields no rows.
    """
    return _apply_thresholds(
        docs.select(
            "doc_id", _compute_quality_metrics("text", model).alias("measured")
        ),
        thresholds,
    )


def drop_failing_documents(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Filter to rows that pass ``apply_quality_rules``, leaving all columns unchanged."""
    metrics_df = docs.select(
        struct("*").alias("row"),
        _compute_quality_metrics("text", model).alias("measured"),
    )
    return _apply_thresholds(metrics_df, thresholds).where("kept").select("row.*")


def _apply_thresholds(
    metrics_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    n_words = col("measured.n_words")
    n_repeated = col("measured.n_repeat_words")
    is_repetitive = 100 * n_repeated > thresholds.max_repeated_percent * n_words
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    probability = 1 / (1 + exp(-col("measured.log_odds")))
    return metrics_df.select(
        metrics_df.columns[0],
        *(f"measured.{name}" for name in COUNT_COLUMNS),
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= thresholds.min_chance)).alias("kept"),
        probability.alias("chance"),
    )


def _compute_quality_metrics(text_col: str, model: NgramModel) -> Column:
    """Return a struct of ``COUNT_COLUMNS`` and ``log_odds``, splitting into words only once."""

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        metrics = compute_base_counts(texts, words) | {
            "log_odds": model.log_odds(texts, words)
        }
        return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))

    count_fields = ", ".join(f"{name}: bigint" for name in COUNT_COLUMNS)
    return map_chunks(
        compute_metrics,
        f"struct<{count_fields}, log_odds: double>",
        sanitize_text(text_col),
    )


def _build_training_vectors(examples: DataFrame, ngrams: HashedNgrams) -> DataFrame:
    """Return ``label`` and sparse ``features``, built directly as MLlib's ``VectorUDT`` structs."""
    fields = list(to_arrow_type(VectorUDT.sqlType()))

    def vectorize(texts: pa.Array) -> pa.Array:
        row_indices, feature_indices, values = ngrams.vectors(texts, Words.of(texts))
        offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
        type_tags = np.zeros(len(texts), np.int8)
        sizes = np.full(len(texts), 2**ngrams.bits, np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, array)
            for array in (feature_indices, values)
        )
        return pa.StructArray.from_arrays(
            [type_tags, sizes, *list_arrays], [field.name for field in fields]
        )

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"]):
                features = vectorize(batch["text"][row_slice]).cast(pa.struct(fields))
                yield pa.record_batch(
                    {"label": batch["label"][row_slice], "features": features}
                )

    prepare_workers()
    schema = StructType().add("label", "double").add("features", VectorUDT())
    return examples.select("text", "label").mapInArrow(vectorize_batches, schema)
