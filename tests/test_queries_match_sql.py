"""Every query with reference SQL returns the same result as DuckDB on the same tables."""

import math
import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

from shelfmate.queries import (
    items,
    lists,
    purchases,
    rating_files,
    sales,
    shop_files,
    streams,
    updates,
)
from shelfmate.sources.tables import SCHEMAS
from tests.helpers import NEW_YEAR, make_arrow_table, generate_events

SQL_BY_QUERY = {
    shop_files.enrich_orders: shop_files.ENRICHED_LINES_SQL,
    shop_files.format_enriched_orders: shop_files.ENRICHED_LINES_SQL,
    shop_files.write_enriched_orders: shop_files.ENRICHED_LINES_SQL,
    shop_files.scan_text_lines: shop_files.NAMED_LINES_SQL,
    shop_files.validate_shop_files: shop_files.SHOP_FILE_REPORT_SQL,
    shop_files.classify_records: shop_files.CLASSIFIED_LINES_SQL,
    shop_files.drop_unknown_records: shop_files.KNOWN_LINES_SQL,
    shop_files.derive_join_key: shop_files.KEYED_LINES_SQL,
    shop_files.ingest_products: shop_files.PRODUCT_LINES_SQL,
    shop_files.ingest_orders: shop_files.ORDER_LINES_SQL,
    shop_files.order_by_key: shop_files.ORDER_LINES_SQL,
    shop_files.enrich_orders_as_of: shop_files.ORDERS_AS_OF_SQL,
    shop_files.repricing_error: shop_files.REPRICING_ERROR_SQL,
    shop_files.repeated_orders: shop_files.DUPLICATE_ORDERS_SQL,
    rating_files.recommend: rating_files.RECOMMENDATION_LINES_SQL,
    rating_files.format_recommendations: rating_files.RECOMMENDATION_LINES_SQL,
    rating_files.write_recommendations: rating_files.RECOMMENDATION_LINES_SQL,
    rating_files.validate_rating_files: rating_files.RATING_FILE_REPORT_SQL,
    rating_files.ingest_ratings: rating_files.VALID_RATING_LINES_SQL,
    rating_files.user_vectors: rating_files.USER_VECTORS_SQL,
    rating_files.persist_stage: rating_files.USER_VECTOR_CHUNKS_SQL,
    rating_files.cooccurrence_vectors: rating_files.COUNT_VECTORS_SQL,
    rating_files.transpose_ratings: rating_files.ITEM_RATINGS_SQL,
    rating_files.union_item_records: rating_files.ITEM_RECORDS_SQL,
    rating_files.item_profiles: rating_files.ITEM_PROFILES_SQL,
    rating_files.recommend_from_profiles: rating_files.TOP_LISTS_SQL,
    rating_files.recommend_resume: rating_files.RANKED_LISTS_SQL,
    sales.latest_products: sales.CATALOGUE_SQL,
    sales.product_history: sales.PRODUCT_HISTORY_SQL,
    sales.join_orders_products: sales.ENRICHED_ORDERS_SQL,
    sales.find_orphan_orders: sales.ORPHAN_ORDERS_SQL,
    sales.product_revenue: sales.PRODUCT_REVENUE_SQL,
    sales.monthly_top_products: sales.MONTHLY_TOP_PRODUCTS_SQL,
    sales.order_totals: sales.ORDER_TOTALS_SQL,
    purchases.bought_together: purchases.BOUGHT_TOGETHER_SQL,
    purchases.basket_suggestions: purchases.BASKET_SUGGESTIONS_SQL,
    purchases.frequent_bundles: purchases.FREQUENT_BUNDLES_SQL,
    purchases.recommend_from_purchases: purchases.PURCHASE_LISTS_SQL,
    items.latest_ratings: items.CURRENT_RATINGS_SQL,
    items.item_rating_stats: items.ITEM_STATS_SQL,
    items.cooccurrence_counts: items.COOCCURRENCE_SQL,
    items.related_items: items.RELATED_ITEMS_SQL,
    items.similar_items_cosine: items.COSINE_NEIGHBOURS_SQL,
    items.item_association_rules: items.ASSOCIATION_RULES_SQL,
    items.significant_partners: items.SIGNIFICANT_PARTNERS_SQL,
    items.user_scoring_load: items.SCORING_LOAD_SQL,
    items.approx_frequent_pairs: items.FREQUENT_PAIRS_SQL,
    lists.partial_scores: lists.SCORE_TERMS_SQL,
    lists.requested_partial_scores: lists.REQUESTED_TERMS_SQL,
    lists.sum_scores: lists.ALL_SCORES_SQL,
    lists.top_k_per_user: lists.TOP_LISTS_SQL,
    lists.ranked_lists: lists.RANKED_LISTS_SQL,
    lists.recommend_for_users: lists.REQUESTED_LISTS_SQL,
    lists.recommend_unseen: lists.UNRATED_LISTS_SQL,
    lists.recommend_with_fallback: lists.FILLED_LISTS_SQL,
    lists.recommend_from_neighbours: lists.NEIGHBOUR_LISTS_SQL,
    lists.recommend_random_walk: lists.WALK_LISTS_SQL,
    lists.explain_recommendations: lists.EXPLANATIONS_SQL,
    lists.item_audiences: lists.AUDIENCES_SQL,
    lists.recommendation_exposure: lists.EXPOSURE_SQL,
    lists.evaluate_recommendations: lists.LIST_ACCURACY_SQL,
    lists.predict_ratings_weighted: lists.WEIGHTED_PREDICTIONS_SQL,
    updates.upsert_ratings: updates.MERGED_RATINGS_SQL,
    updates.upsert_products: updates.MERGED_PRODUCTS_SQL,
    updates.update_cooccurrence: updates.UPDATED_COOCCURRENCE_SQL,
    updates.refresh_recommendations: updates.RANK_CHANGES_SQL,
    updates.erase_users: updates.LISTS_AFTER_ERASURE_SQL,
    updates.reenrich_orders: updates.CORRECTED_ORDERS_SQL,
    streams.stream_ingest_ratings: streams.LINE_OUTCOMES_SQL,
    streams.stream_enrich_orders: streams.ENRICHED_FIELDS_SQL,
    streams.stream_daily_revenue: streams.DAILY_REVENUE_SQL,
    streams.stream_user_vectors: streams.USER_VECTORS_SQL,
    streams.stream_cooccurrence: streams.UPPER_TRIANGLE_COUNTS_SQL,
    streams.stream_recommendations: streams.UPDATED_LISTS_SQL,
    streams.stream_serve_requests: streams.RESPONSES_SQL,
    streams.stream_attribute_ratings: streams.ATTRIBUTED_RATINGS_SQL,
    streams.stream_trending_items: streams.WEEKLY_CHARTS_SQL,
    streams.stream_rating_sessions: streams.SESSIONS_SQL,
}


def generate_tables():
    """Generate small, skewed tables that include synthetic malformed values."""
    rng = random.Random(1)

    def add_noise(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    def random_product_id():
        return 17 if rng.random() < 0.35 else rng.randrange(-1, 12)

    def random_raw_product_id():
        return add_noise(
            random_product_id(),
            "0017",
            "+3",
            "P17",
            "17.0",
            "",
            "2147483648",
            "\t17",
            "４",
            "99",
        )

    def random_price():
        return add_noise(
            f"{rng.randrange(9)}.50", "4", "n/a", "1.999", "-1.00", "", "999999999.99"
        )

    def random_date():
        valid_date = rng.choice(["20240105", "2024-01-05", "20240229", "2024-03-31"])
        return add_noise(
            valid_date,
            "20240230",
            "2024-1-5",
            "",
            "2024-0105",
            "00000101",
            "20240105\n",
        )

    def make_shop_line():
        if rng.random() < 0.2:
            return f"{random_raw_product_id()} {add_noise('pen', 'red pen', '茶杯', '')} {random_price()}"
        order = (
            f"{rng.randrange(9)} 20240105 {random_raw_product_id()} {rng.randrange(2)}"
        )
        return add_noise(
            order, f"{order}  ", f" {order}", "", "  ", "junk", " 20240105 17 3"
        )

    def make_rating_line(user, item, rating):
        fields = [
            add_noise(user, "007", " 7", "", "9" * 20),
            add_noise(item, "+0", "1.0", "2147483648"),
        ]
        fields.append(
            add_noise(rating, ".5", "5.", " 4.5e0\t", "1e999", "4f", "0x1p2", "3,x,,")
        )
        return add_noise(",".join(map(str, fields)), "", "1,2", "user,item,rating")

    def make_line_records(lines):
        file_names = ["", "_week 1+a%.txt", "week/2", "週3.txt"]
        return [(3 * n, file_names[n // 110], line) for n, line in enumerate(lines)]

    def make_product_records(first_seq, count):
        records = [
            (
                seq,
                add_noise(random_product_id(), None, 40),
                add_noise("pen", "Pen", None, ""),
                add_noise("2", random_price(), None),
            )
            for seq in range(first_seq, first_seq + count)
        ]
        return records + records[:5]

    def make_order_record():
        order_id = add_noise(
            str(rng.randrange(25)), None, "", "giant", "giant", "giant"
        )
        product_id = add_noise(
            min(random_product_id(), 3) or 17, None, random_product_id()
        )
        if order_id == "giant":
            product_id = rng.randrange(45)
        quantity = add_noise(
            str(rng.randrange(-1, 5)), None, " 2", "02", "two", "1" * 11, "999999999"
        )
        return order_id, add_noise(random_date(), None), product_id, quantity

    events = generate_events()
    requests = [
        (n, add_noise(rng.randrange(5, 45), None, 7, 90, 91), NEW_YEAR)
        for n in range(60)
    ]
    rating_lines = [make_rating_line(*event[1:4]) for event in events]
    return {
        "shop_lines": make_line_records([make_shop_line() for _ in range(300)]),
        "rating_lines": make_line_records(
            [*rating_lines, "800,800,10000000", "801,801,0.0001"]
        ),
        "rating_log": events,
        "rating_updates": generate_events(seed=4, n_events=80, first_seq=330),
        "product_log": make_product_records(0, 50),
        "product_updates": make_product_records(40, 30),
        "order_log": [make_order_record() for _ in range(600)],
        "score_requests": requests + requests[:20],
        "orders": [(key, add_noise(rng.randrange(8), None, 7)) for key in range(30)],
        "lineitem": [
            (rng.randrange(33), add_noise(random_product_id(), None))
            for _ in range(150)
        ],
    }


@pytest.fixture(scope="module", params=["sample", "odd"])
def runs(request, spark, cramped, data_root, tmp_path_factory):
    """Submit the selected queries to a thread pool and register the same tables in DuckDB.

    The "sample" tables exercise the small-data plans, and the "odd" (edge-case) tables
    exercise the large-data plans.
    """
    session, data_dir = spark, f"{data_root}/sf0.001"
    if request.param == "odd":
        session, data_dir = cramped, str(tmp_path_factory.mktemp("odd"))
        for name, records in generate_tables().items():
            pq.write_table(
                make_arrow_table(records, SCHEMAS[name]), f"{data_dir}/{name}.parquet"
            )
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["runs"] == request.param
    ]

    def run_query(query):
        return query(session, data_dir).toArrow()

    with duckdb.connect() as conn, ThreadPoolExecutor(6) as pool:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield conn, {query: pool.submit(run_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


def in_order(relation):
    """Fetch rows sorted by non-DOUBLE columns first, so rounding errors cannot reorder them."""
    types = dict(zip(relation.columns, map(str, relation.types)))
    columns = sorted(types, key=lambda name: types[name] == "DOUBLE")
    return relation.order(", ".join(f'"{name}"' for name in columns)).fetchall()


def same(got, expected):
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-12, abs_tol=1e-12)
    return got == expected


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(runs, query):
    conn, futures = runs
    got, expected = conn.from_arrow(futures[query].result()), conn.sql(
        SQL_BY_QUERY[query]
    )
    assert (got.columns, got.types) == (expected.columns, expected.types)
    got, expected = in_order(got), in_order(expected)
    assert len(got) == len(expected) > 0
    assert [pair for pair in zip(got, expected) if not all(map(same, *pair))] == []
