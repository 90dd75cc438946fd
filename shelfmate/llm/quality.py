"""Document quality classifier: a sparse rule ensemble trained on text statistics."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

from shelfmate.llm.examples import sample_labelled_examples
from shelfmate.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from shelfmate.llm.text_statistics import TextStatistics, text_statistics

# Maximum number of labelled documents used for training; their statistics take 7 MB.
MAX_EXAMPLES = 50_000
# Minimum score (inclusive) for a document to be kept.
MIN_SCORE = 0.3
N_FOLDS = 5


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether an id is in the held-out evaluation fold. A null id is never held out."""
    return pmod(crc32(col(id_col).cast("string")), lit(N_FOLDS)).eqNullSafe(0)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> RuleEnsemble:
    """Train a model to predict ``labels.quality`` from text alone, excluding the held-out fold.

    At most ``max_examples`` labels are used, sampled by a hash of ``doc_id``. Labels other than 0
    and 1, or without a matching document, are ignored. Rows are deduplicated, and an id with both
    labels contributes to both classes. With no training examples, every document scores 0.5.
    """
    examples = (
        sample_labelled_examples(docs, labels.filter(~held_out()), max_examples)
        .select("doc_id", "quality", text_statistics("text").alias("statistics"))
        .distinct()
        .orderBy(xxhash64("doc_id"), "quality", "statistics")
        .limit(max_examples)
        .select("quality", "statistics.*")
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in TextStatistics._fields}
    return fit_rule_ensemble(features, np.asarray(examples["quality"], float))


def quality_score(text: Column | str, model: RuleEnsemble) -> Column:
    """Return the probability that the full text is high quality. Null is scored as empty text."""
    return model.probability(text_statistics(text))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows that score at least ``min_score``, leaving all columns unchanged.

    Rows are scored independently, including duplicates. Empty input yields no rows.
    """
    return docs.filter(quality_score("text", model) >= min_score)
