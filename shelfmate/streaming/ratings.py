"""Streaming jobs that ingest rating lines and serve recommendation requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce
from pyspark.sql.streaming import DataStreamWriter

from shelfmate.operators.ingest import find_invalid_rating_lines, ingest_ratings
from shelfmate.operators.joins import lookup_join
from shelfmate.operators.scoring import LIST_LENGTH, ranked_lists
from shelfmate.plans.incremental import StoredModel
from shelfmate.plans.store import Change, IncrementalTables
from shelfmate.sources.scratch import materialize
from shelfmate.streaming.sink import maintain


class RatingIngestor(IncrementalTables):
    """Appends each ``(seq, line)`` row to either ``ratings`` or ``quarantine``."""

    def changes(self, batch: DataFrame) -> dict[str, Change]:
        lines = batch.select("seq", "line")
        return {
            "ratings": Change(appended=ingest_ratings(lines, strict=False)),
            "quarantine": Change(appended=find_invalid_rating_lines(lines)),
        }

    def outcomes(self) -> DataFrame:
        """Return each line's ``target`` table with its parsed values or its raw ``bad_line``."""
        ratings = self.store.read("ratings").selectExpr(
            "seq", "'ratings' AS target", "user_id", "item_id", "rating"
        )
        quarantine = self.store.read("quarantine").selectExpr(
            "seq", "'quarantine' AS target", "line AS bad_line"
        )
        return ratings.unionByName(quarantine, allowMissingColumns=True)


class RequestLog(IncrementalTables):
    """Appends a response for each request, scored by the ``StoredModel`` at ``model_path``."""

    def __init__(
        self, spark: SparkSession, path: str, model_path: str, k: int = LIST_LENGTH
    ):
        super().__init__(spark, path)
        self.model = StoredModel(spark, model_path)
        self.k = k

    def changes(self, batch: DataFrame) -> dict[str, Change]:
        recommendations = ranked_lists(self.model.score(batch, self.k))
        responses = lookup_join(
            batch, materialize(recommendations), "user_id", "left"
        ).select(
            "request_id",
            "user_id",
            *(coalesce(name, array()).alias(name) for name in ("item_ids", "scores")),
        )
        return {"answers": Change(appended=responses)}

    def answers(self) -> DataFrame:
        """Return ``(request_id, user_id, item_ids, scores)``; unknown users have empty lists."""
        return self.store.read("answers")


def serve_requests(
    requests: DataFrame, log: RequestLog, remember_for: timedelta | None = None
) -> DataStreamWriter:
    """Return a writer that serves each request exactly once, deduplicating on ``request_id``.

    Setting ``remember_for`` bounds the state, but only guarantees deduplication within that period.
    """
    return maintain(requests, log, once_per="request_id", remember_for=remember_for)
