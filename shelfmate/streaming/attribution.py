"""Measure recommendation conversion by attributing new ratings to preceding requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, struct, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from shelfmate.operators.joins import lookup_join
from shelfmate.operators.ratings import USER_ITEM_KEY, filter_valid_events
from shelfmate.operators.windows import with_preceding_aggregate
from shelfmate.plans.store import Change, IncrementalTables
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import project, aggregate_by_keys
from shelfmate.streaming.sink import maintain

RATING_KEY = ["user_id", "seq"]
REQUEST_KEY = ["user_id", "request_id"]


class RatingAttributions(IncrementalTables):
    """Maintains the ``requests`` and ``ratings`` tables, attributing each rating to a request.

    A rating is attributed to the user's latest request at most ``max_hours`` before it, with ties
    broken by the highest id. Either stream may be arbitrarily late, so each batch recomputes the
    attributions of its users and upserts those that changed. Redelivered rows have no effect.
    """

    def __init__(
        self, spark: SparkSession, path: str, lists: DataFrame, max_hours: int = 24
    ):
        super().__init__(spark, path)
        self.places = project(lists, *USER_ITEM_KEY, "rank")
        self.max_micros = max_hours * 3600 * 1_000_000

    def changes(self, batch: DataFrame) -> dict[str, Change]:
        users = materialize(aggregate_by_keys(batch, "user_id"))
        new_requests = (
            batch.filter("request_id IS NOT NULL")
            .select(*REQUEST_KEY, "moment")
            .distinct()
        )
        requests = self.store.read("requests", users, like=new_requests).unionByName(
            new_requests
        )
        new_ratings = batch.dropna(subset="seq").select(
            *RATING_KEY, "item_id", "moment", "request_id"
        )
        stored_ratings = self.store.read("ratings", users, like=new_ratings).select(
            *new_ratings.columns
        )
        ratings = aggregate_by_keys(
            stored_ratings.selectExpr("*", "true AS stored").union(
                new_ratings.selectExpr("*", "false")
            ),
            *new_ratings.drop("request_id").columns,
            stored="bool_or(stored)",
            credited="max(request_id)",
        )
        attributed = self._credit(materialize(ratings), requests)
        changed = attributed.filter("NOT (stored AND credited <=> request_id)")
        ranked = lookup_join(
            materialize(changed), self.places, USER_ITEM_KEY, "left"
        ).selectExpr(*new_ratings.columns, "if(request_id IS NULL, NULL, rank) AS rank")
        return {
            "requests": Change(REQUEST_KEY, new_requests),
            "ratings": Change(RATING_KEY, ranked),
        }

    def ratings(self) -> DataFrame:
        """Return each rating's ``request_id`` and its item's ``rank`` in the served list."""
        return self.store.read("ratings").select(
            "seq", *USER_ITEM_KEY, "request_id", "rank"
        )

    def _credit(self, ratings: DataFrame, requests: DataFrame) -> DataFrame:
        """As-of join ratings to requests on a per-user timeline, avoiding a many-to-many join."""
        combined = requests.unionByName(
            ratings["user_id", "moment"].dropna(), allowMissingColumns=True
        )
        timestamps = materialize(
            aggregate_by_keys(
                combined, "user_id", "moment", request_id="max(request_id)"
            )
        )
        request = when(isnotnull("request_id"), struct("moment", "request_id"))
        timeline = with_preceding_aggregate(
            timestamps, "user_id", "moment", "max", request, "earlier"
        )
        latest_request = coalesce(request, "earlier")
        in_window = timeline.filter(
            col("moment") - latest_request["moment"] <= self.max_micros
        )
        attributions = in_window.select(
            "user_id", "moment", latest_request["request_id"].alias("request_id")
        )
        return lookup_join(
            ratings, materialize(attributions), ["user_id", "moment"], "left"
        )


def attribute_ratings(
    requests: DataFrame, events: DataFrame, tables: RatingAttributions
) -> DataStreamWriter:
    """Return a writer that updates attributions from streams of requests and rating events."""
    valid_requests = requests.select(
        *REQUEST_KEY, unix_micros("requested_at").alias("moment")
    ).dropna()
    event_time = unix_micros("rated_at").alias("moment")
    valid_ratings = filter_valid_events(events).select(
        *RATING_KEY, "item_id", event_time
    )
    return maintain(
        valid_requests.unionByName(valid_ratings, allowMissingColumns=True),
        tables,
        costly=True,
    )
