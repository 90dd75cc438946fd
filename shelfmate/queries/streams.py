"""Queries that replay a table through a streaming job and return the job's persisted output.

Each replay runs several micro-batches, stopping and restarting the job between them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators.orders import ENRICHED_FIELDS
from shelfmate.operators.scoring import recommend
from shelfmate.plans.incremental import (
    StoredCooccurrence,
    StoredModel,
    StoredRecommendations,
    StoredUserVectors,
)
from shelfmate.plans.order_book import OrderEnrichmentStore
from shelfmate.queries.common import (
    RATING_LINES_CTE,
    RATINGS_CTE,
    SHOP_LINES_CTE,
    VALID_EVENT_PREDICATE,
    current_products,
    current_ratings,
    read_numbered_lines,
    scoring_cte,
)
from shelfmate.queries.sales import SALES_CTE
from shelfmate.queries.updates import MERGED_RATINGS_CTE
from shelfmate.sources.scratch import scratch_path
from shelfmate.sources.stages import persist_stage
from shelfmate.sources.tables import read_table
from shelfmate.streaming.activity import RatingSessions, TrendingItems, track_events
from shelfmate.streaming.attribution import RatingAttributions, attribute_ratings
from shelfmate.streaming.orders import DailyRevenue, enrich_order_stream
from shelfmate.streaming.ratings import RatingIngestor, RequestLog, serve_requests
from shelfmate.streaming.replay import replay
from shelfmate.streaming.sink import maintain

EVENTS_CTE = f"""
events AS (SELECT DISTINCT * FROM rating_log WHERE {VALID_EVENT_PREDICATE} AND rated_at IS NOT NULL)"""


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each rating line exactly once to either the ratings table or the quarantine table."""
    ingestor = RatingIngestor(spark, scratch_path(spark, "inbox"))
    replay(
        read_numbered_lines(spark, data_dir, "rating_lines"),
        partial(maintain, tables=ingestor),
    )
    return ingestor.outcomes()


LINE_OUTCOMES_SQL = f"""
WITH {RATING_LINES_CTE}
SELECT seq, 'ratings' AS target, user_id, item_id, rating FROM parsed WHERE valid
UNION ALL BY NAME
SELECT seq, 'quarantine' AS target, line AS bad_line FROM parsed WHERE NOT valid"""


def stream_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders from a mixed stream in which a product may arrive or change after its orders."""
    store = OrderEnrichmentStore(spark, scratch_path(spark, "order_book"))
    replay(
        read_numbered_lines(spark, data_dir, "shop_lines"),
        partial(enrich_order_stream, book=store),
    )
    return store.enriched().select("seq", *ENRICHED_FIELDS)


ENRICHED_FIELDS_SQL = f"""
WITH {SHOP_LINES_CTE}
SELECT seq, order_id, order_date, product_id, name, price, quantity FROM enriched"""


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price streaming orders against the persisted catalogue and maintain daily revenue totals."""
    products = persist_stage(
        current_products(spark, data_dir), scratch_path(spark, "catalogue")
    )
    revenue = DailyRevenue(spark, scratch_path(spark, "revenue"), products)
    replay(read_table(spark, data_dir, "order_log"), partial(maintain, tables=revenue))
    return revenue.days()


DAILY_REVENUE_SQL = f"""
WITH {SALES_CTE}
SELECT order_day, count(*) AS n_rows, count(amount) AS n_priced, coalesce(sum(amount), 0) AS revenue
FROM sales WHERE order_day IS NOT NULL GROUP BY order_day"""


def stream_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's rating vector, handling late and duplicate events."""
    store = StoredUserVectors(spark, scratch_path(spark, "user_vectors"))
    replay(read_table(spark, data_dir, "rating_log"), partial(maintain, tables=store))
    return store.vectors()


USER_VECTORS_SQL = f"""
WITH {RATINGS_CTE}
SELECT user_id, list(item_id ORDER BY item_id) AS item_ids,
       list(rating ORDER BY item_id) AS ratings, max(seq) AS last_seq
FROM ratings GROUP BY user_id"""


def stream_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the co-occurrence counts as rating events arrive."""
    matrix = StoredCooccurrence(spark, scratch_path(spark, "cooccurrence"))
    replay(read_table(spark, data_dir, "rating_log"), partial(maintain, tables=matrix))
    return matrix.counts()


UPPER_TRIANGLE_COUNTS_SQL = f"""
WITH {RATINGS_CTE}, {scoring_cte()} FROM counts WHERE item_id <= other_item_id"""


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap from ``rating_log``, then incrementally refresh each user's top ten as updates arrive."""
    store = StoredRecommendations(spark, scratch_path(spark, "lists"))
    store.apply(read_table(spark, data_dir, "rating_log"))
    replay(
        read_table(spark, data_dir, "rating_updates"), partial(maintain, tables=store)
    )
    return store.lists()


UPDATED_LISTS_SQL = f"WITH {MERGED_RATINGS_CTE}, {scoring_cte('merged')} FROM lists"


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of requests with recommendations scored from persisted ratings and counts."""
    model_path = scratch_path(spark, "model")
    StoredModel(spark, model_path).apply(read_table(spark, data_dir, "rating_log"))
    request_log = RequestLog(spark, scratch_path(spark, "answers"), model_path)
    replay(
        read_table(spark, data_dir, "score_requests"),
        partial(serve_requests, log=request_log),
    )
    return request_log.answers()


RESPONSES_SQL = f"""
WITH {RATINGS_CTE}, {scoring_cte()}
SELECT DISTINCT request_id, user_id, coalesce(item_ids, []) AS item_ids,
       coalesce(ranked.scores, []) AS scores
FROM score_requests LEFT JOIN ranked USING (user_id)"""


def stream_attribute_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each new rating to the user's latest request in the prior 24 hours, with the item's rank."""
    recommendations = persist_stage(
        recommend(current_ratings(spark, data_dir)), scratch_path(spark, "lists")
    )
    attributions = RatingAttributions(
        spark, scratch_path(spark, "attributions"), recommendations
    )
    source_tables = [
        read_table(spark, data_dir, name)
        for name in ("score_requests", "rating_updates")
    ]
    replay(source_tables, partial(attribute_ratings, tables=attributions))
    return attributions.ratings()


ATTRIBUTED_RATINGS_SQL = f"""
WITH {RATINGS_CTE}, {scoring_cte()},
credited AS (
    SELECT seq, u.user_id, item_id, request_id
    FROM (FROM rating_updates WHERE {VALID_EVENT_PREDICATE}) u LEFT JOIN score_requests r
    ON r.user_id = u.user_id
       AND epoch_us(rated_at) - epoch_us(requested_at) BETWEEN 0 AND 86400000000
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT seq, user_id, item_id, request_id, if(request_id IS NULL, NULL, rank) AS rank
FROM credited LEFT JOIN lists USING (user_id, item_id)"""


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the ten most rated items over a seven-day sliding event-time window."""
    trending = TrendingItems(spark, scratch_path(spark, "trending"))
    replay(
        read_table(spark, data_dir, "rating_log"),
        partial(track_events, tables=trending),
    )
    return trending.charts()


WEEKLY_CHARTS_SQL = f"""
WITH {EVENTS_CTE},
windowed AS (
    SELECT item_id, make_timestamp(epoch_us(rated_at))::DATE - unnest(range(7))::INT AS window_start
    FROM events)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, item_id)::INT AS rank,
       item_id, count(*) AS n_events
FROM windowed GROUP BY window_start, item_id QUALIFY rank <= 10"""


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings, merging sessions when a late event bridges the gap between them."""
    sessions = RatingSessions(spark, scratch_path(spark, "sessions"))
    replay(
        read_table(spark, data_dir, "rating_log"),
        partial(track_events, tables=sessions),
    )
    return sessions.sessions()


SESSIONS_SQL = f"""
WITH {EVENTS_CTE},
paused AS (
    SELECT *, epoch_us(rated_at) - lag(epoch_us(rated_at)) OVER in_order > 1800 * 1000000 AS opens
    FROM events WINDOW in_order AS (PARTITION BY user_id ORDER BY rated_at)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
    FROM paused)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_events,
       count(DISTINCT item_id) AS n_items
FROM numbered GROUP BY user_id, sitting"""
