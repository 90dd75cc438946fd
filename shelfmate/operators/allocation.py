"""Allocation of recommendations to users, subject to a capacity on each item's exposure.

A sequential greedy algorithm accepts pairs by descending score while capacity remains. To run it in
parallel, users are hash-partitioned into blocks, and each block allocates its quota of every item's
capacity greedily. Blocks are statistically similar, so they exhaust an item at about the same score,
as a single greedy pass would. Leftover capacity is redistributed until no feasible pair remains.

Pairing every user with every popular item yields too many candidates to store. A trial run on a
sample of users estimates the cutoff score at which each popular item is exhausted. All users are
then scored in full, but the matrix tiles emit only each user's top candidates that meet the cutoffs.
This repeats for the users and items with remaining capacity. The final round considers all
remaining pairs, so sampling error cannot cause a feasible pair to be missed.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from shelfmate.functions.keys import hash_bucket, hash_fraction
from shelfmate.operators.cooccurrence import counts_and_large_groups
from shelfmate.operators.joins import join_one_to_one, semi_join, lookup_join
from shelfmate.operators.matrix import Factors, rank_cells
from shelfmate.operators.ratings import USER_ITEM_KEY
from shelfmate.operators.scoring import (
    LIST_LENGTH,
    all_scores,
    filter_ratings_by_users,
    score_columns,
    score_factors,
    score_targets,
    top_k_per_user,
)
from shelfmate.operators.threshold import measure_rows, compute_product_stats
from shelfmate.sources.scratch import LoopCheckpointer, materialize
from shelfmate.sources.sizes import (
    union_by_position,
    filter_rows,
    project,
    get_size,
    aggregate_by_keys,
)

CANDIDATES_PER_BLOCK = 300_000
# Up to this many score terms in total, all pairs are candidates. Also the target size of a sample.
MAX_SAMPLE_TERMS = 40_000_000
# Candidates shortlisted per user and round, as a multiple of the list length.
SHORTLIST_FACTOR = 3
# At most this many items get a cutoff, those with the most capacity. The others are not pruned.
MAX_CUTOFFS = 100_000
# A cutoff that is too high reduces the total score, while one that is too low only adds work. Each
# is therefore lowered by this fraction, divided by the square root of its number of sampled users.
CUTOFF_MARGIN = 0.7


def allocate_recommendations(
    ratings: DataFrame, k: int = LIST_LENGTH, trial_terms: int = MAX_SAMPLE_TERMS
) -> DataFrame:
    """Recommend up to ``k`` unrated items per user, capping each item at its number of raters.

    Every candidate with a positive score is eligible. The result is maximal: no further candidate
    can be added without exceeding a capacity.
    """
    ratings = materialize(project(ratings, *USER_ITEM_KEY, "rating"))
    counts, large_groups = counts_and_large_groups(ratings)
    counts = all_counts = materialize(counts)
    shortlist_size = SHORTLIST_FACTOR * k
    users = materialize(aggregate_by_keys(ratings, "user_id", user_room=f"max({k})"))
    items = materialize(aggregate_by_keys(ratings, "item_id", item_room="count(*)"))
    allocations = [project(filter_rows(ratings, "false"), *USER_ITEM_KEY, score="0D")]
    while True:
        factors = score_factors(ratings, counts, large_groups, unrated_only=True)
        stats = compute_product_stats(factors)
        if stats.n_terms <= max(trial_terms, SHORTLIST_FACTOR * stats.n_factors):
            break
        factors = _exclude_unavailable(factors, items, union_by_position(*allocations))
        cutoffs = _estimate_cutoffs(
            factors,
            users,
            items,
            min(0.5, trial_terms / stats.n_terms),
            len(allocations),
        )
        candidates = materialize(
            _build_shortlists(factors, cutoffs, shortlist_size).select(
                *score_columns(ratings)
            )
        )
        if not stats.plain:
            inexact_users = project(
                filter_rows(measure_rows(factors).rows, "NOT plain"), user_id="row"
            )
            rescored = score_targets(
                semi_join(candidates, inexact_users)[USER_ITEM_KEY],
                ratings,
                all_counts,
                large_groups,
            )
            exact_candidates = lookup_join(
                candidates, inexact_users, "user_id", "left_anti"
            )
            candidates = materialize(
                exact_candidates.union(rescored.filter("score > 0"))
            )
        accepted = _fill(
            _with_capacities(candidates, users, items), CANDIDATES_PER_BLOCK
        )
        if not accepted:
            break
        allocations += accepted
        users = materialize(
            _decrement_capacity(
                users, union_by_position(*accepted), "user_id", "user_room"
            )
        )
        items = materialize(
            _decrement_capacity(
                items, union_by_position(*accepted), "item_id", "item_room"
            )
        )
        ratings = filter_ratings_by_users(ratings, users)
        counts = materialize(semi_join(counts, project(items, other_item_id="item_id")))
    remaining = materialize(
        all_scores(ratings, counts, True, large_groups).filter("score > 0")
    )
    remaining = join_one_to_one(
        remaining,
        project(union_by_position(*allocations), *USER_ITEM_KEY),
        USER_ITEM_KEY,
        "left_anti",
    )
    allocations += _fill(
        _with_capacities(remaining, users, items), CANDIDATES_PER_BLOCK
    )
    return top_k_per_user(union_by_position(*allocations), k)


def allocate(
    candidates: DataFrame,
    items: DataFrame,
    k: int,
    block_offers: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Allocate distinct ``(user_id, item_id, score)`` candidates until no feasible one remains.

    A user gets at most ``k`` items, and an item at most ``capacity`` users. Ties are broken by the
    lower user id, then the lower item id. Returns each user's list, and is deterministic.
    """
    capacities = filter_rows(
        project(items, "item_id", item_room="capacity"), "item_room > 0"
    )
    pairs = lookup_join(
        candidates.select(*USER_ITEM_KEY, "score", lit(k).alias("user_room")),
        capacities,
        "item_id",
    )
    empty_df = candidates.select(*USER_ITEM_KEY, "score").limit(0)
    return top_k_per_user(union_by_position(empty_df, *_fill(pairs, block_offers)), k)


def _exclude_unavailable(
    factors: Factors, items: DataFrame, allocated: DataFrame
) -> Factors:
    """Exclude allocated pairs, and restrict the matrix columns to the ``items`` with capacity left."""
    if not get_size(allocated).rows:
        return factors
    columns = project(items, column="bigint(item_id)")
    cells = project(allocated, row="bigint(user_id)", column="bigint(item_id)")
    excluded = materialize(
        semi_join(union_by_position(factors.excluded, cells), columns)
    )
    right = materialize(semi_join(factors.right, columns))
    return replace(factors, right=right, excluded=excluded)


def _estimate_cutoffs(
    factors: Factors, users: DataFrame, items: DataFrame, fraction: float, seed: int
) -> pa.Table:
    """Estimate the score at which each item's capacity is exhausted.

    Runs the allocation on a ``fraction`` of the users, with item capacities scaled to match.
    """
    sampled_users = filter_rows(users, hash_fraction(lit(seed), "user_id") < fraction)
    cells = (
        factors.of_rows(project(sampled_users, row="user_id"))
        .cells()
        .filter("value > 0")
    )
    capacities = project(
        items,
        "item_id",
        item_room=f"greatest(1, bigint(item_room * {fraction}D + 0.5))",
    )
    pairs = materialize(
        _with_capacities(
            materialize(cells.toDF(*USER_ITEM_KEY, "score")), sampled_users, capacities
        )
    )
    allocated = _allocate_in_blocks(project(pairs, "*", block="0"), 1)
    cutoff = f"min(score) * (1 - {CUTOFF_MARGIN}D / sqrt(count(*)))"
    item_cutoffs = aggregate_by_keys(
        allocated, "item_id", n="count(*)", cutoff=cutoff
    ).join(items, "item_id")
    exhausted = item_cutoffs.filter(f"item_room * {fraction}D BETWEEN 1 AND n + 0.5")
    largest = exhausted.orderBy(desc("item_room"), "item_id").limit(MAX_CUTOFFS)
    return largest.select("item_id", "cutoff").toArrow()


def _build_shortlists(
    factors: Factors, cutoffs: pa.Table, shortlist_size: int
) -> DataFrame:
    """Return each row's top ``shortlist_size`` positive cells among those that meet their cutoff."""

    def filter_by_cutoff(cells: pa.RecordBatch) -> pa.RecordBatch:
        indices = pc.index_in(cells["column"], cutoffs["item_id"].combine_chunks())
        min_scores = (
            cutoffs["cutoff"].combine_chunks().take(indices).fill_null(0).to_numpy()
        )
        values = cells["value"].to_numpy()
        return cells.filter((values > 0) & (values >= min_scores))

    return rank_cells(
        factors.cells(best=shortlist_size, keep=filter_by_cutoff), shortlist_size
    )


def _with_capacities(
    candidates: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    return lookup_join(lookup_join(candidates, items, "item_id"), users, "user_id")


def _fill(pairs: DataFrame, block_offers: int) -> list[DataFrame]:
    """Allocate in rounds until no feasible pair remains, and return each round's allocations.

    ``pairs`` must include the capacity columns ``user_room`` and ``item_room``.
    """
    checkpointer = LoopCheckpointer(pairs.sparkSession)
    allocations = []
    while True:
        pairs, _ = checkpointer.advance(pairs, {})
        n_blocks = math.ceil(get_size(pairs).rows / block_offers)
        if not n_blocks:
            return allocations
        bucketed = pairs.withColumn(
            "block", hash_bucket(n_blocks, "user_id", lit(len(allocations) + 1))
        )
        allocations.append(materialize(_allocate_in_blocks(bucketed, n_blocks)))
        pairs = _filter_feasible_pairs(pairs, allocations[-1])


def _allocate_in_blocks(pairs: DataFrame, n_blocks: int) -> DataFrame:
    """Split each item's capacity across blocks by candidate count, and allocate each greedily.

    The integer part of a block's quota is guaranteed (``sure``). For the fractional part, a block
    may select one more user tentatively; the top-scoring of those get the item's leftover capacity.
    """

    def select_greedily(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items_per_user = Counter()
        users_per_item = Counter()
        for batch in batches:
            selected_rows, is_guaranteed = [], []
            columns = (
                batch[name].to_numpy().tolist()
                for name in (*USER_ITEM_KEY, "user_room", "share")
            )
            for row, (user, item, user_capacity, quota) in enumerate(zip(*columns)):
                if (
                    items_per_user.get(user, 0) < user_capacity
                    and users_per_item.get(item, 0) < quota
                ):
                    items_per_user[user] += 1
                    users_per_item[item] += 1
                    selected_rows.append(row)
                    is_guaranteed.append(users_per_item[item] <= quota)
            if selected_rows:
                yield batch.take(selected_rows).append_column(
                    "sure", pa.array(is_guaranteed)
                )

    quotas = aggregate_by_keys(
        pairs, "item_id", "item_room", "block", n="double(count(*))"
    ).selectExpr(
        "item_id",
        "block",
        "item_room * n / sum(n) OVER (PARTITION BY item_id) AS share",
    )
    with_quotas = lookup_join(pairs, materialize(quotas), ["item_id", "block"])
    blocks = with_quotas.repartitionById(n_blocks, "block").sortWithinPartitions(
        desc("score"), *USER_ITEM_KEY
    )
    selected = materialize(
        blocks.mapInArrow(
            select_greedily, with_quotas.selectExpr("*", "true AS sure").schema
        )
    )

    guaranteed = filter_rows(selected, "sure")
    guaranteed_counts = aggregate_by_keys(guaranteed, "item_id", n_sure="count(*)")
    tentative = lookup_join(
        selected.filter("NOT sure"), guaranteed_counts, "item_id", "left"
    )
    rank = expr("row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)")
    confirmed = tentative.withColumn("place", rank).filter(
        "place + coalesce(n_sure, 0) <= item_room"
    )
    return guaranteed.select(*USER_ITEM_KEY, "score").union(
        confirmed.select(*USER_ITEM_KEY, "score")
    )


def _filter_feasible_pairs(pairs: DataFrame, allocated: DataFrame) -> DataFrame:
    """Deduct the allocated pairs from the capacities, and keep the other pairs that are feasible."""
    for key, capacity_col in (("user_id", "user_room"), ("item_id", "item_room")):
        pairs = _decrement_capacity(pairs, allocated, key, capacity_col)
    return join_one_to_one(
        pairs, project(allocated, *USER_ITEM_KEY), USER_ITEM_KEY, "left_anti"
    )


def _decrement_capacity(
    df: DataFrame, allocated: DataFrame, key: str, capacity_col: str
) -> DataFrame:
    """Subtract each ``key``'s allocation count from ``capacity_col``, and drop exhausted rows."""
    with_usage = lookup_join(
        df, aggregate_by_keys(allocated, key, n_used="count(*)"), key, "left"
    )
    decremented = with_usage.withColumn(
        capacity_col, expr(f"{capacity_col} - coalesce(n_used, 0)")
    )
    return decremented.filter(f"{capacity_col} > 0").drop("n_used")
