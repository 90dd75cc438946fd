"""Streaming jobs handle late and duplicate input, and recover from crashes around a commit."""

from collections import Counter
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from shelfmate.plans.incremental import StoredModel, StoredRecommendations
from shelfmate.plans.order_book import OrderEnrichmentStore
from shelfmate.plans.store import Change, IncrementalTables
from shelfmate.sources.tables import RATING_EVENTS_SCHEMA, SCHEMAS
from shelfmate.streaming.activity import RatingSessions, TrendingItems, track_events
from shelfmate.streaming.attribution import RatingAttributions, attribute_ratings
from shelfmate.streaming.orders import DailyRevenue, enrich_order_stream
from shelfmate.streaming.ratings import RatingIngestor, RequestLog, serve_requests
from shelfmate.streaming.replay import replay, read_parquet_stream
from shelfmate.streaming.sink import STATE_STORE_PROVIDER_KEY, maintain
from tests.helpers import NEW_YEAR, make_events_df, rows, table

NUMBERED_LINES_SCHEMA = "seq bigint, line string"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the landing path and runs a job until caught up."""

    def run(job, schema, records):
        landing_path = str(tmp_path / "landing")
        table(spark, records, schema).write.mode("append").parquet(landing_path)
        writer = job(read_parquet_stream(spark, landing_path, schema))
        writer.trigger(availableNow=True).start().awaitTermination()

    return run


def make_event(seq, item_id, **time_offset):
    return seq, 1, item_id, 3.0, NEW_YEAR + timedelta(**time_offset)


def crash_once(monkeypatch, tables, when):
    """Make the next batch fail just ``before`` or just ``after`` its commit."""
    original_commit = tables.store.commit

    def failing_commit(*args):
        monkeypatch.undo()
        if when == "after":
            original_commit(*args)
        raise ConnectionError("made-up crash")

    monkeypatch.setattr(tables.store, "commit", failing_commit)


@pytest.mark.parametrize("when", ["before", "after"])
def test_revenue_is_exactly_once_after_crash(
    spark, tmp_path, deliver, monkeypatch, when
):
    products_df = table(spark, [(1, "2.50")], "product_key bigint, price string")
    revenue = DailyRevenue(spark, str(tmp_path / "store"), products_df)
    run = partial(deliver, partial(maintain, tables=revenue), SCHEMAS["order_log"])
    run([("a", "20240301", 1, "2")])
    crash_once(monkeypatch, revenue, when)
    with pytest.raises(StreamingQueryException):
        run([("a", "2024-03-01", 1, "2"), ("b", "19990101", 9, "1")])
    run([("c", "20240301", 1, "-1"), ("d", "unknown", 1, "1")])
    expected = [(date(2024, 3, 1), 3, 3, 7.5), (date(1999, 1, 1), 1, 0, 0)]
    assert rows(revenue.days()) == Counter(expected)


class EventLog(IncrementalTables):
    def changes(self, batch):
        return {"events": Change(appended=batch)}


@pytest.mark.parametrize(
    "period, n_counted", [(timedelta(days=1), 1), (timedelta(milliseconds=1), 2)]
)
def test_dedup_state_expires_by_arrival_time_and_keeps_late_events(
    spark, tmp_path, deliver, period, n_counted
):
    log = EventLog(spark, str(tmp_path / "store"))
    run = partial(
        deliver,
        partial(track_events, tables=log, remember_for=period),
        RATING_EVENTS_SCHEMA,
    )
    run([make_event(1, 8, days=300), make_event(1, 8, days=300)])
    run([make_event(2, 9, days=0)])
    run([make_event(1, 8, days=300)])
    assert rows(log.store.read("events").select("seq", "item_id")) == {
        (1, 8): n_counted,
        (2, 9): 1,
    }


def test_events_in_crashed_batch_are_counted_once(
    spark, tmp_path, deliver, monkeypatch
):
    trending = TrendingItems(spark, str(tmp_path / "store"), n_days=2, k=1)
    run = partial(deliver, partial(track_events, tables=trending), RATING_EVENTS_SCHEMA)
    crash_once(monkeypatch, trending, "after")
    with pytest.raises(StreamingQueryException):
        run([make_event(1, 8, days=5), make_event(2, 8, days=300)])
    run(
        [
            make_event(1, 8, days=5),
            make_event(3, 9, days=4),
            make_event(4, 9, days=4, hours=23),
        ]
    )
    assert set(rows(trending.charts().filter("month(window_start) = 1"))) == {
        (date(2024, 1, 4), 1, 9, 2),
        (date(2024, 1, 5), 1, 9, 2),
        (date(2024, 1, 6), 1, 8, 1),
    }


def test_late_event_merges_adjacent_sessions(spark, tmp_path, deliver):
    session_store = RatingSessions(spark, str(tmp_path / "store"))
    run = partial(
        deliver, partial(track_events, tables=session_store), RATING_EVENTS_SCHEMA
    )

    def collect_sessions():
        minute_exprs = (
            f"(unix_seconds({c}) % 86400) DIV 60" for c in ("started_at", "ended_at")
        )
        return sorted(
            session_store.sessions()
            .selectExpr(*minute_exprs, "n_events", "n_items")
            .collect()
        )

    event_past_gap = make_event(3, 8, minutes=100, microseconds=1)
    run([make_event(1, 8, minutes=10), make_event(2, 8, minutes=70), event_past_gap])
    assert collect_sessions() == [(10, 10, 1, 1), (70, 70, 1, 1), (100, 100, 1, 1)]
    run(
        [
            make_event(4, 9, minutes=40),
            make_event(5, 8, minutes=0),
            make_event(2, 8, minutes=70),
        ]
    )
    assert collect_sessions() == [(0, 70, 4, 2), (100, 100, 1, 1)]


def test_unmatched_orders_are_buffered_then_enriched_and_updated(
    spark, tmp_path, deliver
):
    order_store = OrderEnrichmentStore(spark, str(tmp_path / "store"))
    run = partial(
        deliver, partial(enrich_order_stream, book=order_store), NUMBERED_LINES_SCHEMA
    )
    run([(1, "a day 01 1"), (2, "junk")])
    assert (order_store.enriched().count(), order_store.waiting().count()) == (0, 1)
    run([(5, "1 pen 2")])
    assert rows(order_store.enriched().select("seq", "name")) == {(1, "pen"): 1}
    run([(9, "1 quill 3"), (4, "1 stale 1"), (6, "a day 01 1")])
    assert rows(order_store.enriched().select("seq", "name")) == {
        (1, "quill"): 1,
        (6, "quill"): 1,
    }
    assert order_store.waiting().count() == 0


def test_requests_are_served_once_given_only_the_model_path(
    spark, giant_prone, tmp_path, deliver
):
    events = [(0, 1, 8, 2.0), *((item, 2, item, 1.0) for item in range(1, 31))]
    model = StoredModel(giant_prone, str(tmp_path / "model"))
    model.apply(make_events_df(giant_prone, events))
    assert rows(model.store.read("counts")) == {(8, 8, 1): 1}

    log = RequestLog(spark, str(tmp_path / "store"), str(tmp_path / "model"), k=3)
    run = partial(deliver, partial(serve_requests, log=log), SCHEMAS["score_requests"])
    run([(1, 1), (1, 1), (2, None)])
    run([(1, 1), (3, 99)])
    expected = [(1, 1, (8, 1, 2), (4.0, 2.0, 2.0)), (2, None, (), ()), (3, 99, (), ())]
    assert rows(log.answers()) == Counter(expected)
    assert (
        "RocksDB" in (tmp_path / "store" / "checkpoint" / "offsets" / "0").read_text()
    )
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_deleted_user_stays_absent_when_stream_resumes(spark, tmp_path, deliver):
    old_store = StoredRecommendations(spark, str(tmp_path / "old"))
    deliver(
        partial(maintain, tables=old_store),
        RATING_EVENTS_SCHEMA,
        [(1, 1, 8, 2.0), (2, 2, 8, 3.0)],
    )
    new_store = old_store.without_users(
        table(spark, [(1,)], "user_id bigint"), str(tmp_path / "new")
    )
    deliver(partial(maintain, tables=new_store), RATING_EVENTS_SCHEMA, [(3, 3, 8, 1.0)])
    assert rows(new_store.lists()) == {(2, 1, 8, 6.0): 1, (3, 1, 8, 2.0): 1}


def test_late_request_reattributes_subsequent_ratings(spark, tmp_path):
    recommendations_df = table(
        spark, [(1, 8, 4)], "user_id bigint, item_id bigint, rank int"
    )
    attributions = RatingAttributions(
        spark, str(tmp_path / "store"), recommendations_df
    )

    def run(*batches):
        streams = []
        for name, records in zip(("score_requests", "rating_updates"), batches):
            table(spark, records, SCHEMAS[name]).write.mode("append").parquet(
                str(tmp_path / name)
            )
            streams.append(
                read_parquet_stream(spark, str(tmp_path / name), SCHEMAS[name])
            )
        attribute_ratings(*streams, attributions).trigger(
            availableNow=True
        ).start().awaitTermination()
        return sorted(
            attributions.ratings().select("seq", "request_id", "rank").collect()
        )

    event_past_window = make_event(3, 8, hours=24, microseconds=1)
    null_time_event = (4, 1, 8, 1.0, None)
    events = [
        make_event(1, 8),
        make_event(2, 9, hours=24),
        event_past_window,
        null_time_event,
    ]
    first = run(
        [(5, 1, NEW_YEAR), (6, 1, NEW_YEAR), (7, 1, None), (8, 2, NEW_YEAR)], events
    )
    assert first == [(1, 6, 4), (2, 6, None), (3, None, None), (4, None, None)]
    second = run([(2, 1, NEW_YEAR + timedelta(hours=1)), (6, 1, NEW_YEAR)], events[:2])
    assert second == [(1, 6, 4), (2, 2, None), (3, 2, 4), (4, None, None)]


def test_replaying_empty_input_produces_empty_tables(spark, tmp_path):
    ingestor = RatingIngestor(spark, str(tmp_path))
    replay(table(spark, [], NUMBERED_LINES_SCHEMA), partial(maintain, tables=ingestor))
    assert ingestor.outcomes().count() == 0


def test_streaming_into_tables_with_missing_checkpoint_raises(spark, tmp_path):
    ingestor = RatingIngestor(spark, str(tmp_path / "store"))
    ingestor.apply(table(spark, [(1, "1,2,3")], NUMBERED_LINES_SCHEMA), batch_id=0)
    with pytest.raises(FileNotFoundError):
        maintain(
            read_parquet_stream(spark, str(tmp_path), NUMBERED_LINES_SCHEMA), ingestor
        )
