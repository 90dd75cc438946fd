"""Test that incremental updates match a full recompute and are idempotent."""

import shutil
import sys
from collections import Counter

import pytest

from shelfmate.operators.scoring import partial_scores
from shelfmate.plans.incremental import (
    StoredCooccurrence,
    StoredModel,
    StoredRecommendations,
    StoredUserVectors,
)
from shelfmate.plans.order_book import OrderEnrichmentStore, build_shop_feed
from shelfmate.plans.upserts import CurrentProducts, CurrentRatings
from shelfmate.sources.folders import Folder
from shelfmate.sources.tables import PRODUCT_RECORDS_SCHEMA
from tests.helpers import (
    top_k_per_group,
    count_cooccurrences,
    get_latest_ratings,
    make_events_df,
    generate_events,
    rows,
    compute_expected_scores,
    snapshot_mtimes,
    table,
)
from tests.test_store import session_with_bucket_size

LOG_EVENTS = generate_events()
UPDATE_EVENTS = generate_events(seed=5, n_events=60, first_seq=340)


def apply_and_assert_idempotent(tables, batch_df):
    tables.apply(batch_df)
    mtimes_before = snapshot_mtimes(tables.store.folder.path)
    tables.apply(batch_df)
    assert snapshot_mtimes(tables.store.folder.path) == mtimes_before


def test_rating_upsert_overwrites_only_with_higher_seq(spark, tmp_path):
    ratings = CurrentRatings(spark, str(tmp_path))
    initial_commit = ratings.apply(
        make_events_df(spark, [(10 + item, 1, item, 3.0) for item in range(4)])
    )
    updates = [
        (10, 1, 0, 5.0),
        (1, 1, 1, 5.0),
        (20, 1, 2, 3.0),
        (21, 1, 3, None),
        (2, 1, 4, 5.0),
    ]
    apply_and_assert_idempotent(ratings, make_events_df(spark, updates))
    assert set(rows(ratings.rows_with_action(initial_commit))) == {
        (1, 0, 3.0, 10, "kept"),
        (1, 1, 3.0, 11, "kept"),
        (1, 2, 3.0, 20, "updated"),
        (1, 3, 3.0, 13, "kept"),
        (1, 4, 5.0, 2, "inserted"),
    }


def test_product_upsert_replaces_entire_row(spark, tmp_path):
    products = CurrentProducts(spark, str(tmp_path))
    products.apply(table(spark, [(1, 0, "pen", "2.50")], PRODUCT_RECORDS_SCHEMA))
    apply_and_assert_idempotent(
        products,
        table(
            spark, [(2, 0, None, "3"), (3, None, "ink", "1")], PRODUCT_RECORDS_SCHEMA
        ),
    )
    assert rows(products.rows()) == {(0, 2, None, "3"): 1}


def test_only_changed_vectors_are_written(spark, tmp_path):
    user_vectors = StoredUserVectors(spark, str(tmp_path))
    initial_commit = user_vectors.apply(
        make_events_df(spark, [(5, 1, 8, 1.0), (6, 2, 8, 2.0)])
    )
    apply_and_assert_idempotent(
        user_vectors, make_events_df(spark, [(1, 1, 8, 9.0), (2, 2, 7, 3.0)])
    )
    assert set(rows(user_vectors.vectors())) == {
        (1, (8,), (1.0,), 5),
        (2, (7, 8), (3.0, 2.0), 6),
    }
    assert [
        row.user_id
        for row in user_vectors.store.written_since("vectors", initial_commit).collect()
    ] == [2]


def test_update_rewrites_one_bounded_chunk_of_long_vector(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(StoredUserVectors, "PIECE_SPAN", 10)
    user_vectors = StoredUserVectors(spark, str(tmp_path))
    items = range(-25, 100)
    initial_commit = user_vectors.apply(
        make_events_df(spark, [(100 + item, 1, item, 1.0) for item in items])
    )
    user_vectors.apply(make_events_df(spark, [(500, 1, 99, 2.0)]))
    assert rows(user_vectors.vectors()) == {
        (1, tuple(items), (*[1.0] * 124, 2.0), 500): 1
    }
    assert (
        max(len(row.item_ids) for row in user_vectors.store.read("vectors").collect())
        == 10
    )
    assert user_vectors.store.written_since("vectors", initial_commit).count() == 1


def test_cooccurrence_counts_increase_only_by_new_pairs(spark, tmp_path):
    matrix = StoredCooccurrence(spark, str(tmp_path))
    initial_commit = matrix.apply(make_events_df(spark, LOG_EVENTS))
    apply_and_assert_idempotent(matrix, make_events_df(spark, UPDATE_EVENTS))
    old, new = (
        count_cooccurrences(get_latest_ratings(events))
        for events in (LOG_EVENTS, LOG_EVENTS + UPDATE_EVENTS)
    )
    expected = Counter((*pair, n, n - old[pair]) for pair, n in new.items())
    assert rows(matrix.counts_with_growth(initial_commit)) == expected


def test_recommendations_match_full_recompute_and_skip_unaffected_users(
    spark, tmp_path
):
    recs = StoredRecommendations(spark, str(tmp_path))
    recs.apply(make_events_df(spark, LOG_EVENTS))
    apply_and_assert_idempotent(recs, make_events_df(spark, UPDATE_EVENTS))
    previous_commit = recs.store.last_commit()
    rating_updates = [(9999, 91, 101, 5.0, None)]
    recs.apply(make_events_df(spark, rating_updates))
    ratings = get_latest_ratings(LOG_EVENTS + UPDATE_EVENTS + rating_updates)
    assert rows(recs.lists()) == top_k_per_group(compute_expected_scores(ratings))
    assert {
        row.user_id
        for row in recs.store.written_since("lists", previous_commit).collect()
    } == {91}


def test_user_who_becomes_heavy_is_removed_from_stored_counts(giant_prone, tmp_path):
    regular_events = [(n, n // 2, n % 7, 1.0 + n % 3, None) for n in range(20)]
    heavy_events = [(100 + item, 99, item, 0.5, None) for item in range(40)]
    recs, events = StoredRecommendations(giant_prone, str(tmp_path), k=50), []
    rating_updates = [(200, 0, 39, 2.0, None), (201, 99, 5, 4.0, None)]
    for batch in (
        regular_events + heavy_events[:4],
        heavy_events[4:39],
        heavy_events[39:],
        rating_updates,
    ):
        recs.apply(make_events_df(giant_prone, batch))
        events += batch
        assert rows(recs.lists()) == top_k_per_group(
            compute_expected_scores(get_latest_ratings(events)), 50
        )
    regular_counts = count_cooccurrences(
        get_latest_ratings([event for event in events if event[1] != 99])
    )
    assert rows(recs.store.read("counts")) == Counter(
        (*pair, n) for pair, n in regular_counts.items()
    )


def test_erased_users_are_absent_from_new_store(spark, tmp_path):
    recs = StoredRecommendations(spark, str(tmp_path / "old"))
    recs.apply(make_events_df(spark, LOG_EVENTS))
    users_df = table(spark, [(7,), (7,), (91,), (12345,), (None,)], "user_id bigint")
    purged_recs = recs.without_users(users_df, str(tmp_path / "new"))
    ratings = {
        pair: r
        for pair, r in get_latest_ratings(LOG_EVENTS).items()
        if pair[0] not in (7, 91)
    }
    assert rows(purged_recs.lists()) == top_k_per_group(
        compute_expected_scores(ratings)
    )
    counts = purged_recs.store.read("counts").collect()
    assert {row[:2]: row.n_users for row in counts} == count_cooccurrences(ratings)
    reader = spark.read.schema("user_id bigint")
    raw_df = reader.parquet(str(tmp_path / "new"), recursiveFileLookup=True)
    assert raw_df.filter("user_id IN (7, 91)").isEmpty()

    mtimes_before = snapshot_mtimes(tmp_path)
    assert purged_recs.without_users(users_df, str(tmp_path / "newer")) is purged_recs
    recs.without_users(users_df, str(tmp_path / "new"))
    assert snapshot_mtimes(tmp_path) == mtimes_before


def read_user_ids(spark, directory):
    files = [str(file) for file in directory.rglob("part-*.parquet")]
    return {
        user
        for (user,) in rows(spark.read.schema("user_id long").parquet(*files).dropna())
    }


def test_erasure_can_be_retried_after_interruption_at_either_step(
    spark, tmp_path, monkeypatch
):
    old_dir = tmp_path / "old"
    new_dir = tmp_path / "new"
    users_df = table(spark, [(1,)], "user_id bigint")
    recs = StoredRecommendations(spark, str(old_dir))
    recs.apply(make_events_df(spark, [(1, 1, 8, 2.0), (2, 2, 8, 3.0)]))
    recs.apply(make_events_df(spark, [(3, 1, 9, 4.0)]))

    def erase_users():
        return StoredRecommendations(spark, str(old_dir)).without_users(
            users_df, str(new_dir)
        )

    with monkeypatch.context() as patched, pytest.raises(SystemExit):
        patched.setattr(Folder, "write_note", lambda *_: sys.exit())
        erase_users()
    erase_users()
    assert (read_user_ids(spark, old_dir), read_user_ids(spark, new_dir)) == (
        {1, 2},
        {2},
    )
    # Simulate the caller crashing partway through deleting the old directory, then retrying.
    shutil.rmtree(max(old_dir.glob("commit-*")))
    erase_users()
    shutil.rmtree(old_dir)
    assert rows(erase_users().lists()) == {(2, 1, 8, 3.0): 1} and read_user_ids(
        spark, tmp_path
    ) == {2}


def test_terms_for_requested_users_match_hand_computed_values(giant_prone, tmp_path):
    # Including heavy user 9, the counts are C(8, 8) = 3, C(8, 5) = 2 and 1 for its other items.
    events = [(1, 1, 8, 2.0), (2, 2, 8, 0.5), (3, 2, 5, 1.0), (4, 3, 99, 4.0)]
    events += [(10 + item, 9, item, 1.0) for item in range(20)]
    model = StoredModel(giant_prone, str(tmp_path))
    model.apply(make_events_df(giant_prone, events))
    result_df = model.terms(
        table(giant_prone, [(1,), (1,), (3,), (77,), (None,)], "user_id bigint")
    )
    expected = [(1, 8, item, {8: 6.0, 5: 4.0}.get(item, 2.0)) for item in range(20)]
    assert model.store.has("giants") and rows(result_df) == Counter(
        [*expected, (3, 99, 99, 4.0)]
    )


def test_terms_read_only_count_buckets_for_requested_items(
    spark, tmp_path, monkeypatch
):
    spark = session_with_bucket_size(spark, 5000)
    scanned_files = []
    event_exprs = (
        "id AS seq",
        "id DIV 3 AS user_id",
        "xxhash64(id) AS item_id",
        "2D AS rating",
    )
    model = StoredModel(spark, str(tmp_path))
    model.apply(spark.range(9000).selectExpr(*event_exprs))

    def spy(ratings, counts, heavy_users):
        scanned_files.extend(uri for uri in counts.inputFiles() if "/counts" in uri)
        return partial_scores(ratings, counts, heavy_users)

    monkeypatch.setattr("shelfmate.plans.incremental.partial_scores", spy)
    assert model.terms(table(spark, [(5,)], "user_id bigint")).count() == 9
    assert (
        0 < len(scanned_files) <= 3
        and len(model.store.read("counts").inputFiles()) > 30
    )


def test_product_updates_correct_enriched_orders_and_match_pending_orders(
    spark, tmp_path
):
    order_store = OrderEnrichmentStore(spark, str(tmp_path))
    orders = [("a", 1), ("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", None), ("f", 5)]
    products = [(1, 1, "pen", "2.5"), (2, 2, None, "1"), (9, 5, "pad", "4")]
    initial_commit = order_store.apply(
        build_shop_feed(
            table(spark, orders, "order_id string, product_key bigint"),
            table(spark, products, PRODUCT_RECORDS_SCHEMA),
        )
    )
    product_updates = [
        (5, 1, "pen", "2.50"),
        (6, 2, None, "1"),
        (7, 3, None, None),
        (8, 5, "old", "0"),
    ]
    order_store.revise_products(table(spark, product_updates, PRODUCT_RECORDS_SCHEMA))
    mtimes_before = snapshot_mtimes(tmp_path)
    order_store.revise_products(table(spark, product_updates, PRODUCT_RECORDS_SCHEMA))

    assert snapshot_mtimes(tmp_path) == mtimes_before
    changed_row = (1, "a", "pen", "2.50")
    added_row = (3, "c", None, None)
    unchanged_rows = [(2, "b", None, "1"), (5, "f", "pad", "4")]
    assert rows(order_store.enriched()) == Counter(
        [changed_row, changed_row, added_row, *unchanged_rows]
    )
    assert rows(order_store.waiting()) == Counter([(4, "d"), (None, "e")])
    assert rows(order_store.corrections(initial_commit)) == {
        (*changed_row, "changed"): 2,
        (*added_row, "added"): 1,
    }
