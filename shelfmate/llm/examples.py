"""Sample labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from shelfmate.operators.joins import semi_join
from shelfmate.operators.windows import hash_sample
from shelfmate.sources.scratch import materialize


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``quality`` for at most ``max_examples`` distinct label rows.

    Labels are sampled by a hash of ``doc_id``. Only those with a ``quality`` of 0 or 1 and a
    matching document are eligible, so labels for other parts of the corpus do not count towards
    the limit. Duplicate rows in ``docs`` are preserved.
    """
    valid_labels = labels.select("doc_id", "quality").filter(col("quality").isin(0, 1))
    matched_labels = materialize(semi_join(valid_labels, docs.select("doc_id")))
    sampled_labels = hash_sample(matched_labels, "doc_id", max_examples)
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
