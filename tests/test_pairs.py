"""Pair and itemset counts are exact, even when large groups are never expanded into pairs."""

import random
from collections import Counter
from itertools import combinations

import pytest

from shelfmate.operators.cooccurrence import (
    cooccurrence_delta,
    incremental_pairs,
    cooccurrence_counts,
    counts_and_large_groups,
    nearest_neighbours,
    similar_items_cosine,
)
from shelfmate.operators.joins import fan_out_partitions
from shelfmate.operators.pairs import (
    count_partners,
    deduplicate_sets,
    frequent_itemsets,
    item_pairs,
    symmetrize,
    pairs_from_lists,
    split_large_groups,
    top_partners,
    weighted_pairs,
)
from tests.helpers import (
    top_k_per_group,
    count_cooccurrences,
    group_by_first,
    make_ratings_df,
    rows,
    table,
)


def generate_group_members(n_large):
    rng = random.Random(n_large)
    small = [rng.sample(range(-2, 10), rng.randint(1, 5)) for _ in range(40)]
    large = [rng.sample(range(-2, 24), rng.randint(10, 20)) for _ in range(n_large)]
    return [(f"g{n}", item) for n, group in enumerate(small + large) for item in group]


def make_members_df(session, members):
    return table(session, members, "group_id string, item_id bigint")


def test_symmetrize_returns_all_ordered_pairs_per_group(session):
    members = generate_group_members(2)
    expected = [
        (i, j, g)
        for g, items in group_by_first(members).items()
        for i in items
        for j in items
    ]
    assert rows(symmetrize(item_pairs(make_members_df(session, members)))) == Counter(
        expected
    )


@pytest.mark.parametrize("n_items", [20, 600])
def test_duplicate_item_sets_generate_pairs_once(spark, n_items):
    duplicates = spark.range(10_000 * n_items).selectExpr("id % 10000", "id DIV 10000")
    ratings = duplicates.union(spark.range(2).selectExpr("-1", "id")).toDF(
        "user_id", "item_id"
    )
    distinct, _ = deduplicate_sets(
        ratings.toDF("group_id", "item_id"), spare_giants=True
    )
    assert item_pairs(distinct).count() == n_items * (n_items + 1) // 2 + 3
    items = range(n_items)
    expected = Counter((i, j, 10_000 + (max(i, j) < 2)) for i in items for j in items)
    assert rows(cooccurrence_counts(ratings)) == expected


def test_deduplicate_sets_merges_only_identical_sets(session):
    sets = [items for size in range(1, 8) for items in combinations(range(-3, 4), size)]
    members = [
        (f"g{n}", item) for n, items in enumerate(sets + sets[::3]) for item in items
    ]
    distinct, _ = deduplicate_sets(make_members_df(session, members))
    weights = {row.group_id: row.weight for row in distinct.collect()}
    assert Counter(weights.values()) == {
        1: len(sets) - len(sets[::3]),
        2: len(sets[::3]),
    }


def test_duplicate_baskets_are_paired_once_per_task_without_extra_shuffle(spark):
    duplicates = spark.range(200_000).selectExpr(
        "id % 10000 AS group_id", "id DIV 10000 AS item_id"
    )
    pairs = pairs_from_lists(duplicates)
    assert pairs._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    totals = pairs.groupBy("item_id", "other_item_id").agg(
        {"weight": "sum", "*": "count"}
    )
    actual = totals.select("item_id", "other_item_id", "sum(weight)", "count(1)")
    n_tasks = fan_out_partitions(duplicates)
    assert rows(actual) == Counter(
        (i, j, 10_000, n_tasks) for i, j in combinations(range(20), 2)
    )


def test_identical_updates_generate_pairs_once(spark):
    duplicates = spark.range(200_000).selectExpr(
        "id % 10000 AS user_id", "id DIV 10000 AS item_id"
    )
    new_pairs = incremental_pairs(
        duplicates.filter("item_id < 18"), duplicates.filter("item_id >= 18")
    )
    assert rows(new_pairs) == Counter(
        (i, j, 10_000) for j in (18, 19) for i in range(j + 1)
    )


def test_duplicate_groups_count_toward_partners_itemsets_and_filtered_counts(session):
    sets = [(1, 2, 3, 4)] * 9 + [(2, 3, 5)] * 4 + [(1, 5), (4, 5, 6), (7,), (7,)]
    members = [(f"g{n}", item) for n, items in enumerate(sets) for item in items]
    df = make_members_df(session, members)
    counts = count_cooccurrences(members)
    partners = top_partners(df, 2).select(
        "item_id", "rank", "other_item_id", "n_groups"
    )
    assert rows(partners) == top_k_per_group(
        {p: n for p, n in counts.items() if p[0] != p[1]}, 2
    )

    itemsets = Counter(
        s for items in sets for n in (2, 3) for s in combinations(items, n)
    )
    assert rows(frequent_itemsets(df, 4, 3)) == Counter(
        x for x in itemsets.items() if x[1] >= 4
    )

    selected_items = table(session, [(2,), (7,)], "item_id bigint")
    actual, _ = counts_and_large_groups(df.toDF("user_id", "item_id"), selected_items)
    assert rows(actual) == Counter(
        (i, j, n) for (i, j), n in counts.items() if i in (2, 7)
    )


def test_delta_counts_only_new_pairs_when_item_sets_become_identical(session):
    combined = [(user, item) for user in range(12) for item in range(4)]
    existing = [(user, item) for user, item in combined if item < user % 3]
    added = [pair for pair in combined if pair not in existing]
    delta = count_cooccurrences(combined) - count_cooccurrences(existing)
    batches = (
        table(session, batch, "user_id bigint, item_id bigint")
        for batch in (existing, added)
    )
    expected = Counter((i, j, n) for (i, j), n in delta.items() if i <= j)
    assert rows(cooccurrence_delta(*batches)) == expected


def test_users_with_same_items_are_deduplicated_only_if_ratings_match(spark):
    user_vectors = [(1.0, 2.0)] * 6 + [(2.0, 1.0)] * 3 + [(2.0, -1.0)]
    ratings = {
        (user, item): r
        for user, vector in enumerate(user_vectors)
        for item, r in enumerate(vector)
    }
    df = make_ratings_df(spark, ratings)
    pairs = weighted_pairs(df.withColumnRenamed("user_id", "group_id"))
    off_diagonal = pairs.filter("item_id < other_item_id").select(
        "rating", "other_rating", "weight"
    )
    assert rows(off_diagonal) == Counter([(1.0, 2.0, 6), (2.0, 1.0, 3), (2.0, -1.0, 1)])
    # The dot product is 12 + 6 - 2, and the squared norms are 6 + 12 + 4 and 24 + 3 + 1.
    actual = similar_items_cosine(df).select("n_users", "cosine").collect()
    assert actual == [(10, pytest.approx(16 / (22 * 28) ** 0.5))] * 2


@pytest.mark.parametrize("n_large", [1, 3, 70])
def test_top_partners_with_large_groups(cramped, n_large):
    members = generate_group_members(n_large)
    counts = {(i, j): n for (i, j), n in count_cooccurrences(members).items() if i != j}
    actual = top_partners(make_members_df(cramped, members), 2)
    actual = actual.select("item_id", "rank", "other_item_id", "n_groups")
    assert rows(actual) == top_k_per_group(counts, 2)


def test_partners_are_counted_once_across_overlapping_large_groups(cramped):
    members = generate_group_members(3)
    expected = {
        item: len(others)
        for item, others in group_by_first(count_cooccurrences(members)).items()
    }
    assert dict(count_partners(make_members_df(cramped, members)).collect()) == expected


def test_nearest_neighbours_with_large_groups(cramped):
    members = generate_group_members(2)
    counts = count_cooccurrences(members)
    weights = {
        (i, j): n / (counts[i, i] * counts[j, j]) ** 0.5 for (i, j), n in counts.items()
    }
    top_k = top_k_per_group(
        {(i, j): round(w, 9) for (i, j), w in weights.items() if i != j}, 2
    )
    actual = nearest_neighbours(
        make_members_df(cramped, members).toDF("user_id", "item_id"), 2
    )
    assert rows(actual.drop("weight")) == Counter(
        (item, other) for item, _, other, _ in top_k
    )


def test_top_partners_are_exact_with_more_than_64_large_groups(giant_prone):
    large = [(f"big{g}", 40 * (g % 35) + n) for g in range(70) for n in range(40)]
    members = generate_group_members(0) + large
    df = make_members_df(giant_prone, members)
    assert split_large_groups(df, few_kinds=True)[1].members.count() == 70 * 40
    counts = {(i, j): n for (i, j), n in count_cooccurrences(members).items() if i != j}
    actual = top_partners(df.union(df), 2).select(
        "item_id", "rank", "other_item_id", "n_groups"
    )
    assert rows(actual) == top_k_per_group(counts, 2)


def test_cosine_similarity_with_large_groups(giant_prone):
    rng = random.Random(0)
    pairs = [(rng.randrange(60), rng.randrange(110)) for _ in range(150)]
    ratings = {pair: rng.randint(1, 9) / 2 for pair in pairs}
    ratings |= {(-1, item): rng.choice([-1.0, 0.0, 2.0]) for item in range(100)}
    ratings |= {(-2, item): 3.0 for item in range(70, 120)}
    df = make_ratings_df(giant_prone, ratings)
    _, large_groups = split_large_groups(
        df.withColumnRenamed("user_id", "group_id"), few_kinds=True
    )
    assert large_groups.members.count() == 150

    raters = group_by_first((item, user) for user, item in ratings)
    dot_products = {
        (i, j): sum(
            ratings[user, i] * ratings[user, j] for user in raters[i] & raters[j]
        )
        for i, j in count_cooccurrences(ratings)
    }
    cosines = {
        (i, j): round(dot / (dot_products[i, i] * dot_products[j, j]) ** 0.5, 9)
        for (i, j), dot in dot_products.items()
        if i != j and dot_products[i, i] and dot_products[j, j]
    }
    top_k = top_k_per_group(cosines, 3)
    expected = ((i, rank, j, len(raters[i] & raters[j])) for i, rank, j, _ in top_k)
    assert rows(similar_items_cosine(df, 3).drop("cosine")) == Counter(expected)


@pytest.mark.parametrize("n_large, min_groups", [(2, 3), (5, 3), (1, 1)])
def test_frequent_itemsets_with_large_groups(cramped, n_large, min_groups):
    members = generate_group_members(n_large)
    groups = [sorted(items) for items in group_by_first(members).values()]
    counts = Counter(
        s for items in groups for n in (2, 3, 4) for s in combinations(items, n)
    )
    actual = frequent_itemsets(
        make_members_df(cramped, members), min_groups, max_size=4
    )
    assert rows(actual) == Counter((s, n) for s, n in counts.items() if n >= min_groups)
