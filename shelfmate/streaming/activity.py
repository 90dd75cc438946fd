"""Event-time streaming jobs over ratings: trending items and user sessionization.

Events can arrive weeks late and must all be counted, so there is no event-time watermark. Streaming
state holds only the ``seq`` values used for deduplication. Windows and sessions are stored in
tables, where late events can update them.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    floor,
    lit,
    sequence,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from shelfmate.functions.keys import to_utc_date
from shelfmate.operators.joins import lookup_join, repartition_by_size
from shelfmate.operators.ratings import filter_timestamped_events
from shelfmate.operators.windows import top_k
from shelfmate.plans.store import Change, IncrementalTables
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import union_by_position, project, aggregate_by_keys
from shelfmate.streaming.sink import maintain


def track_events(
    events: DataFrame, tables: IncrementalTables, remember_for: timedelta | None = None
) -> DataStreamWriter:
    """Deduplicate timestamped rating events by ``seq`` and apply them to ``tables``.

    If the source redelivers events only within a known period, pass it as ``remember_for`` to keep
    the state bounded.
    """
    return maintain(
        filter_timestamped_events(events),
        tables,
        once_per="seq",
        remember_for=remember_for,
    )


class TrendingItems(IncrementalTables):
    """Maintains the ``k`` most rated items in each sliding window of ``n_days`` full UTC days.

    Events are counted per day and item, and each batch re-ranks only the windows it affects.
    """

    def __init__(self, spark: SparkSession, path: str, n_days: int = 7, k: int = 10):
        super().__init__(spark, path)
        self.n_days, self.k = n_days, k

    def changes(self, batch: DataFrame) -> dict[str, Change]:
        key = ["day", "item_id"]
        grouped = batch.withColumn("day", to_utc_date("rated_at")).groupBy(*key)
        new_counts = materialize(grouped.agg(count("*").alias("n_events")))
        max_offset = self.n_days - 1
        window_starts = aggregate_by_keys(new_counts, "day").select(
            _explode_date_range("day", max_offset, 0).alias("window_start")
        )
        window_days = materialize(
            window_starts.distinct().withColumn(
                "day", _explode_date_range("window_start", 0, max_offset)
            )
        )
        stored_counts = self.store.read(
            "daily", matching=project(window_days, "day"), like=new_counts
        )
        # Counts are small on disk, so without repartitioning one task would read and fan out most.
        daily_counts = lookup_join(
            repartition_by_size(
                union_by_position(stored_counts, new_counts), "item_id"
            ),
            window_days,
            "day",
        )
        window_totals = aggregate_by_keys(
            daily_counts, "window_start", "item_id", n_events="sum(n_events)"
        )
        top_items = top_k(
            window_totals, "window_start", [desc("n_events"), asc("item_id")], self.k
        )
        return {
            "daily": Change(key, increments=new_counts),
            "charts": Change(["window_start"], upserted=top_items),
        }

    def charts(self) -> DataFrame:
        return self.store.read("charts").select(
            "window_start", "rank", "item_id", "n_events"
        )


def _explode_date_range(day: str, days_before: int, days_after: int) -> Column:
    return explode(
        array(*(date_add(day, n) for n in range(-days_before, days_after + 1)))
    )


class RatingSessions(IncrementalTables):
    """Maintains each user's sessions: sequences of events at most ``gap_minutes`` apart.

    Time is divided into slots the length of the session gap. A user's events in one slot always
    belong to the same session, so they are pre-aggregated. This leaves one row per slot to sort,
    even for the most active user.
    """

    KEY = ["user_id", "started_at"]

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30):
        super().__init__(spark, path)
        self.gap_seconds = 60 * gap_minutes

    def changes(self, batch: DataFrame) -> dict[str, Change]:
        events = batch.withColumn("slot", self._slot("rated_at"))
        aggregates = {
            "started_at": "min(rated_at)",
            "ended_at": "max(rated_at)",
            "n_events": "count(*)",
        }
        new_intervals = aggregate_by_keys(events, "user_id", "slot", **aggregates).drop(
            "slot"
        )
        users = project(batch, "user_id")
        stored_sessions = self.store.read(
            "sessions", matching=users, like=new_intervals
        )
        intervals = new_intervals.selectExpr("*", "true AS is_new")
        intervals = intervals.union(
            stored_sessions.selectExpr(*new_intervals.columns, "false")
        )
        intervals = materialize(self._with_session_start(intervals))
        superseded_keys = intervals.filter(
            "NOT is_new AND started_at != session_start"
        ).select(*self.KEY)

        new_items = events.select("user_id", "slot", "item_id")
        all_items = self.store.read("items", matching=users, like=new_items).union(
            new_items
        )
        changed_sessions = self._with_n_items(
            materialize(self._changed_sessions(intervals)), all_items
        )
        return {
            "items": Change(["user_id"], appended=new_items.distinct()),
            "sessions": Change(
                self.KEY, upserted=changed_sessions, removed=superseded_keys
            ),
        }

    def sessions(self) -> DataFrame:
        """Return ``(user_id, started_at, ended_at, n_events, n_items)``."""
        return self.store.read("sessions")

    def _slot(self, timestamp: str) -> Column:
        return floor(unix_seconds(timestamp) / self.gap_seconds)

    def _with_session_start(self, intervals: DataFrame) -> DataFrame:
        """Sessionize possibly overlapping intervals by adding a ``session_start`` column."""
        user_window = Window.partitionBy("user_id").orderBy("started_at")
        preceding_rows = user_window.rowsBetween(Window.unboundedPreceding, -1)
        gap_micros = unix_micros("started_at") - unix_micros(
            F.max("ended_at").over(preceding_rows)
        )
        is_session_start = coalesce(
            gap_micros > self.gap_seconds * 1_000_000, lit(True)
        )
        marked_df = intervals.withColumn(
            "session_start", when(is_session_start, col("started_at"))
        )
        return marked_df.withColumn(
            "session_start", F.max("session_start").over(user_window)
        )

    @staticmethod
    def _changed_sessions(intervals: DataFrame) -> DataFrame:
        """Merge intervals into sessions and return those that contain a new interval."""
        aggregates = {"ended_at": "max(ended_at)", "n_events": "sum(n_events)"}
        sessions = aggregate_by_keys(
            intervals,
            "user_id",
            "session_start",
            **aggregates,
            is_new="bool_or(is_new)",
        )
        changed_sessions = sessions.filter("is_new")
        return changed_sessions.selectExpr(
            "user_id", "session_start AS started_at", *aggregates
        )

    def _with_n_items(self, sessions: DataFrame, items: DataFrame) -> DataFrame:
        """Count the distinct items in the slots that each session covers."""
        slot = explode(sequence(self._slot("started_at"), self._slot("ended_at")))
        session_items = lookup_join(
            items, sessions.withColumn("slot", slot), ["user_id", "slot"]
        )
        return session_items.groupBy(*sessions.columns).agg(
            count_distinct("item_id").alias("n_items")
        )
