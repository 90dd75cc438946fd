"""The recommendation pipeline as five stages connected by persisted tables.

Each stage can run independently. ``StagedRecommendation`` runs them all, and skips completed stages
on restart. Vectors and profiles are bucketed and sorted by key, so the count vectors, by far the
largest table, are shuffled only when they are built.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators import vectors
from shelfmate.operators.cooccurrence import cooccurrence_counts
from shelfmate.operators.scoring import LIST_LENGTH, top_k_items, ranked_lists
from shelfmate.plans.recommendation import read_rating_files, write_recommendations
from shelfmate.session import HOT_KEY_ROWS
from shelfmate.sources.folders import Folder
from shelfmate.sources.scratch import scratch_scope
from shelfmate.sources.stages import (
    Buckets,
    buckets_of,
    is_complete,
    persist_stage,
    read_stage,
)
from shelfmate.sources.text import digest_file_metadata

log = logging.getLogger(__name__)


def _run_stage(
    spark: SparkSession,
    output_path: str,
    build: Callable[[], DataFrame],
    buckets: Buckets | None = None,
) -> DataFrame:
    Folder(spark, output_path).refuse_existing()
    with scratch_scope(spark):
        return persist_stage(build(), output_path, buckets)


def store_user_vectors(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    strict: bool = True,
    piece_size: int | None = None,
) -> DataFrame:
    """Build and persist sparse per-user rating vectors from rating files."""
    buckets = Buckets.per_task(spark, vectors.row_key("user_id", piece_size))

    def build() -> DataFrame:
        ratings = read_rating_files(spark, input_path, strict)
        return vectors.user_vectors(ratings, piece_size, buckets.number)

    return _run_stage(spark, output_path, build, buckets)


def store_count_vectors(
    spark: SparkSession,
    user_vectors_path: str,
    output_path: str,
    piece_size: int | None = None,
) -> DataFrame:
    """Build and persist per-item co-occurrence vectors from stored user vectors."""
    buckets = Buckets.per_task(spark, vectors.row_key("item_id", piece_size))

    def build() -> DataFrame:
        ratings = vectors.transpose_ratings(read_stage(spark, user_vectors_path))
        counts = cooccurrence_counts(ratings)
        return vectors.cooccurrence_vectors(counts, piece_size, buckets.number)

    return _run_stage(spark, output_path, build, buckets)


def store_item_ratings(
    spark: SparkSession, user_vectors_path: str, output_path: str
) -> DataFrame:
    """Transpose stored user vectors into ratings keyed by item, and persist them."""
    ratings = vectors.transpose_ratings(read_stage(spark, user_vectors_path))
    return persist_stage(ratings, output_path)


def store_item_profiles(
    spark: SparkSession,
    count_vectors_path: str,
    item_ratings_path: str,
    output_path: str,
    piece_size: int | None = None,
) -> DataFrame:
    """Build and persist item profiles from stored count vectors and item ratings.

    The profiles inherit the bucketing of the vectors, which are read and written bucket by bucket.
    """
    buckets = buckets_of(spark, count_vectors_path)

    def build() -> DataFrame:
        ratings, counts = (
            read_stage(spark, p) for p in (item_ratings_path, count_vectors_path)
        )
        return vectors.item_profiles(
            ratings, counts, piece_size, buckets and buckets.number
        )

    return _run_stage(spark, output_path, build, buckets)


def store_lists(
    spark: SparkSession, profiles_path: str, output_path: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Score items using only the stored item profiles, and persist each user's top ``k``."""

    def build() -> DataFrame:
        return top_k_items(
            *vectors.unpack_profiles(read_stage(spark, profiles_path)), k
        )

    return _run_stage(spark, output_path, build)


class StagedRecommendation:
    """Runs the five stages under one scratch directory, reusing those that are already complete.

    ``report`` maps each stage reached to its status: ``ran``, ``reused`` or ``failed``. Stage
    outputs are keyed by the settings and a digest of the input file metadata, so new input triggers
    a full run. Long vectors are stored in chunks, so no user or item has to fit in one task.
    """

    # The stages in execution order, each mapped to its input tables.
    STAGES = {
        "user_vectors": ["input"],
        "count_vectors": ["user_vectors"],
        "item_ratings": ["user_vectors"],
        "item_profiles": ["count_vectors", "item_ratings"],
        "lists": ["item_profiles"],
    }

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        scratch_path: str,
        strict: bool = True,
        k: int = LIST_LENGTH,
    ):
        self.spark = spark
        self.input_path = input_path
        mode = "strict" if strict else "lenient"
        self.folder = (
            Folder(spark, scratch_path)
            / f"{digest_file_metadata(spark, input_path)}-{mode}-{k}"
        )
        self.report: dict[str, str] = {}
        piece_size = HOT_KEY_ROWS.get(spark)
        self._jobs = {
            "user_vectors": partial(
                store_user_vectors, strict=strict, piece_size=piece_size
            ),
            "count_vectors": partial(store_count_vectors, piece_size=piece_size),
            "item_ratings": store_item_ratings,
            "item_profiles": partial(store_item_profiles, piece_size=piece_size),
            "lists": partial(store_lists, k=k),
        }

    def run(self, until: str = "lists") -> DataFrame:
        """Run or reuse the stages up to and including ``until``, and return that stage's table."""
        stages = list(self.STAGES)
        paths = {"input": self.input_path}
        self.report = {}
        with scratch_scope(self.spark, self.folder.path):
            for stage in stages[: stages.index(until) + 1]:
                try:
                    paths[stage] = self._complete(stage, paths)
                finally:
                    log.info(
                        "stage %s: %s", stage, self.report.setdefault(stage, "failed")
                    )
        return read_stage(self.spark, paths[until])

    def write(self, output_path: str) -> None:
        """Run or reuse all stages, and write the recommendations as text to a new directory."""
        Folder(self.spark, output_path).refuse_existing()
        recommendations = self.run()
        with scratch_scope(self.spark, self.folder.path):
            write_recommendations(ranked_lists(recommendations), output_path)

    def _complete(self, stage: str, paths: dict[str, str]) -> str:
        """Return the path of a completed attempt, running the stage if needed.

        Partially written attempts are left in place and never read.
        """
        folder = self.folder / stage
        attempts = [f"{folder.path}/{name}" for name in folder.names("attempt-")]
        if attempts and is_complete(self.spark, attempts[-1]):
            self.report[stage] = "reused"
            return attempts[-1]
        attempt_number = int(attempts[-1].rpartition("-")[2]) + 1 if attempts else 1
        path = f"{folder.path}/attempt-{attempt_number:04d}"
        self._jobs[stage](
            self.spark, *(paths[name] for name in self.STAGES[stage]), path
        )
        self.report[stage] = "ran"
        return path
