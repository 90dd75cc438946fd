"""Counting the items that occur together in a group, be it a user's ratings or an order.

``members`` is always a table of distinct ``(group_id, item_id)`` rows. Pairs become rows only in
the task that counts them; they are never stored or shuffled singly. Jobs that need only the best
or the frequent results set giant groups aside, and do not pair those up at all. Groups with the
same items, such as copies of an account, are paired once for all of them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    lit,
    sort_array,
)

from shelfmate.functions.keys import hash_bucket
from shelfmate.operators.joins import (
    anti_join,
    fan_out_partitions,
    fits_broadcast,
    find_hot_keys,
    semi_join,
    known_broadcastable,
    find_keys_above_threshold,
    lookup_join,
    many_to_many_join,
    repartition_by_size,
)
from shelfmate.operators.vectors import pack_vectors
from shelfmate.operators.windows import top_k
from shelfmate.session import HOT_KEY_ROWS, PAIR_TILE_SIDE
from shelfmate.sources.scratch import materialize, materialize_with_metrics
from shelfmate.sources.sizes import (
    union_by_position,
    filter_rows,
    get_max_row_count,
    inherit_size_bound,
    project,
    get_size,
    aggregate_by_keys,
)

ITEM_PAIR = ["item_id", "other_item_id"]
# From this many members on, pairs are counted from lists and not behind a join.
MIN_LISTED_MEMBERS = 1_000_000
# The aggregates that identify a set of members, given the columns that describe one.
SET_FINGERPRINT_AGGS = {
    "n": "count(*)",
    "first_hash": "bit_xor(xxhash64({}))",
    "second_hash": "sum(hash({}))",
    "third_hash": "sum(shiftright(xxhash64(0, {}), 32))",
}


@dataclass(frozen=True)
class LargeGroups:
    """The groups that are too large to pair up, as ``(giant, item_id)`` and any carried columns."""

    members: DataFrame

    @cached_property
    def holders(self) -> DataFrame:
        """List for each item the ``giants`` that hold it, ascending, and their carried values.

        Items with equal lists are of one kind: the giants cannot tell them apart.
        """
        carried = {
            name: name
            for name in self.members.columns
            if name not in ("giant", "item_id")
        }
        return materialize(
            pack_vectors(self.members, "item_id", {"giant": "giants", **carried})
        )

    def add_to(self, pairs: DataFrame, count: str) -> DataFrame:
        """Raise each pair's ``count`` of ordinary groups, null for none, by the giants it is in."""
        shared = "array_size(array_intersect(giants, other_giants))"
        described = join_item_attributes(
            pairs, project(self.holders, "item_id", "giants"), "left"
        )
        total = expr(f"coalesce({count}, 0) + coalesce({shared}, 0)")
        return described.withColumn(count, total).select(*pairs.columns)

    def pairs_with(self, front: DataFrame) -> DataFrame:
        """Pair the members of each giant with the items of ``front`` in it. Pairs may repeat."""
        leading = semi_join(self.members, materialize(front.select("item_id")))
        partners = materialize(leading.selectExpr("giant", "item_id AS other_item_id"))
        return many_to_many_join(self.members, partners, "giant", "item_id").select(
            *ITEM_PAIR
        )

    def reach(self) -> DataFrame:
        """Count as ``n`` the items that each shares a giant with, working on their kinds."""
        kinds = aggregate_by_keys(
            self.holders, "giants", item_id="min(item_id)", n="count(*)"
        )
        placed = materialize(lookup_join(self.members, kinds, "item_id"))
        others = project(placed, "giant", "n", other_giants="giants")
        meeting = many_to_many_join(
            project(placed, "giant", "giants"), others, "giant", "giants"
        )
        totals = aggregate_by_keys(
            meeting.drop("giant").distinct(), "giants", n="sum(n)"
        )
        return lookup_join(self.holders, materialize(totals), "giants").select(
            "item_id", "n"
        )


def find_large_groups(
    members: DataFrame, sharing: Callable[[DataFrame], DataFrame] | None = None
) -> LargeGroups | None:
    """Find the groups that exceed a tile and cost more to pair up than to keep aside.

    A group that is kept aside meets the other groups once for each item that they share with it.
    Each group is judged by its own two costs, so there can be any number of giants. If ``members``
    are only some of the groups, ``sharing`` fetches all memberships of the items it is given.
    """
    large = _filter_oversized(aggregate_by_keys(members, "group_id", n="count(*)"))
    return None if large.isEmpty() else _select_costly_groups(large, members, sharing)


def _filter_oversized(sizes: DataFrame) -> DataFrame:
    return filter_rows(sizes, col("n") > PAIR_TILE_SIDE.get(sizes.sparkSession))


def _select_costly_groups(
    large: DataFrame,
    members: DataFrame,
    sharing: Callable[[DataFrame], DataFrame] | None = None,
) -> LargeGroups | None:
    inside = lookup_join(members, materialize(large), "group_id", "left_semi")
    inside = materialize(inside.withColumnRenamed("group_id", "giant"))
    everybody = sharing(project(inside, "item_id")) if sharing else members
    reach = materialize(aggregate_by_keys(everybody, "item_id", n_groups="count(*)"))
    spread = lookup_join(inside, reach, "item_id")
    costs = aggregate_by_keys(
        spread, "giant", n_pairs="pow(count(*), 2)", n_meetings="sum(n_groups)"
    )
    return _collect_large_groups(inside, filter_rows(costs, "n_pairs > n_meetings"))


def split_large_groups(
    members: DataFrame, few_kinds: bool = False, most: int | None = None
) -> tuple[DataFrame, LargeGroups | None]:
    """Split members into those of ordinary groups and those of giants, if there are any.

    Jobs that pair a giant's items kind by kind ask for ``few_kinds``. They gain nothing from a
    giant whose items nearly all differ in kind, so it stays among the ordinary groups. ``most``
    limits the giants to the largest.
    """
    members = materialize(members)
    giants = find_large_groups(members)
    if giants and few_kinds:
        lists = ", ".join(giants.holders.drop("item_id").columns)
        kinds = project(giants.holders, "item_id", kind=f"xxhash64({lists})")
        few = "pow(count(DISTINCT kind), 2) <= count(*)"
        variety = aggregate_by_keys(
            lookup_join(giants.members, kinds, "item_id"), "giant", few=few
        )
        giants = _collect_large_groups(giants.members, filter_rows(variety, "few"))
    if giants and most is not None:
        sizes = aggregate_by_keys(giants.members, "giant", n="count(*)")
        giants = _collect_large_groups(
            giants.members, sizes.orderBy(desc("n"), "giant").limit(most)
        )
    if not giants:
        return members, None
    groups = project(aggregate_by_keys(giants.members, "giant"), group_id="giant")
    return materialize(lookup_join(members, groups, "group_id", "left_anti")), giants


def _collect_large_groups(members: DataFrame, chosen: DataFrame) -> LargeGroups | None:
    kept = materialize(
        lookup_join(members, project(chosen, "giant"), "giant", "left_semi")
    )
    return LargeGroups(kept) if get_size(kept).rows else None


def item_pairs(members: DataFrame) -> DataFrame:
    """Match each member with itself and every greater item of its group.

    The partner's columns are prefixed with ``other_``. Aggregate the result straight away.
    """
    renamed = {f"other_{name}": name for name in members.columns if name != "group_id"}
    pairs = many_to_many_join(
        members, project(members, "group_id", **renamed), "group_id", "item_id"
    )
    return pairs.filter("item_id <= other_item_id")


def weighted_pairs(members: DataFrame) -> DataFrame:
    """Return the ``item_pairs`` of each distinct set, with its number of groups as ``weight``."""
    return item_pairs(deduplicate_sets(members)[0])


def count_pairs(
    members: DataFrame, spare_giants: bool = False
) -> tuple[DataFrame, LargeGroups | None]:
    """Count the ``n_groups`` behind each pair of items, the smaller first or both the same.

    With ``spare_giants``, the counts leave out the giant groups, which are returned beside them.
    Tasks that each join a few of very many groups would each shuffle most pairs, so in a large
    table the items are sent lists of their partners instead.
    """
    distinct, giants = deduplicate_sets(members, spare_giants)
    if get_max_row_count(distinct) >= MIN_LISTED_MEMBERS:
        complete = filter_rows(distinct, "group_id IS NOT NULL AND item_id IS NOT NULL")
        return _count_from_lists(complete), giants
    return (
        aggregate_by_keys(item_pairs(distinct), *ITEM_PAIR, n_groups="sum(weight)"),
        giants,
    )


def count_repeated_pairs(members: DataFrame) -> tuple[DataFrame, LargeGroups | None]:
    """Count the pairs that several ordinary groups hold, in either order. Also returns the giants.

    Where most pairs occur once, counting before the shuffle saves nothing. Each item is sent lists
    of its smaller partners instead, so such a pair never becomes a row. The pairs of hot items and
    of large groups are joined as usual, since those would overload a task.
    """
    names = [*ITEM_PAIR, "n_groups"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = []
        repeated = pc.field("n_groups") > 1
        for items, others, weights in (
            batch.columns for batch in batches if len(batch)
        ):
            owners = others.value_parent_indices()
            pairs = pa.table(
                [items.take(owners), others.flatten(), weights.take(owners)], names
            )
            grouped = pa.concat_tables([*unfinished, pairs]).group_by(
                ITEM_PAIR, use_threads=False
            )
            counts = grouped.aggregate([("n_groups", "sum")]).rename_columns(names)
            last = pc.field("item_id") == items[-1]
            unfinished = [counts.filter(last)]
            yield from counts.filter(~last & repeated).combine_chunks().to_batches()
        for counts in unfinished:
            yield from counts.filter(repeated).to_batches()

    (distinct, giants), found = deduplicate_sets(members, spare_giants=True), []
    hot = project(find_hot_keys(distinct, "item_id"), "item_id", hot="true")
    if get_size(hot).rows:
        marked = materialize(lookup_join(distinct, hot, "item_id", "left"))
        hits = materialize(
            marked.filter("hot").selectExpr("group_id", "item_id AS other_item_id")
        )
        pairs = many_to_many_join(marked, hits, "group_id", ["group_id", "item_id"])
        pairs = pairs.filter("hot IS NULL OR item_id <= other_item_id")
        found.append(
            aggregate_by_keys(pairs, *ITEM_PAIR, n_groups="sum(weight)").filter(
                "n_groups > 1"
            )
        )
        distinct = project(filter_rows(marked, "hot IS NULL"), *distinct.columns)

    partners = _build_partner_lists(distinct).drop("salt")
    by_item = repartition_by_size(
        partners, "item_id", sized_like=distinct
    ).sortWithinPartitions("item_id")
    kind = dict(members.dtypes)["item_id"]
    counted = by_item.mapInArrow(
        count, f"item_id {kind}, other_item_id {kind}, n_groups bigint"
    )
    return union_by_position(counted, *found), giants


def _build_partner_lists(distinct: DataFrame) -> DataFrame:
    """Give each item lists of the ``others`` up to itself that ``weight`` groups hold with it."""
    large = find_keys_above_threshold(
        distinct, "group_id", PAIR_TILE_SIDE.get(distinct.sparkSession)
    )
    small = repartition_by_size(
        anti_join(distinct, large), "group_id", sized_like=distinct
    )
    gathered = sort_array(collect_list("item_id")).alias("items")
    lists = small.groupBy("group_id", "weight").agg(gathered)
    partners = lists.selectExpr(
        "*", "posexplode(items) AS (place, item_id)"
    ).selectExpr(
        "item_id",
        "slice(items, 1, place + 1) AS others",
        "weight",
        "hash(group_id) AS salt",
    )
    if get_size(large).rows:
        pairs = item_pairs(materialize(semi_join(distinct, large)))
        joined = aggregate_by_keys(pairs, *ITEM_PAIR, weight="sum(weight)")
        singles = joined.selectExpr(
            "other_item_id", "array(item_id)", "weight", "hash(item_id)"
        )
        partners = partners.union(singles)
    return partners


def _count_from_lists(distinct: DataFrame) -> DataFrame:
    """Count each pair in the task of its greater item. A hot item is shared by several tasks."""
    n_parts = ceil(coalesce("n_rows", lit(1)) / HOT_KEY_ROWS.get(distinct.sparkSession))
    partners = lookup_join(
        _build_partner_lists(distinct),
        find_hot_keys(distinct, "item_id"),
        "item_id",
        "left",
    )
    parts = partners.withColumn("part", hash_bucket(n_parts, "salt"))
    placed = repartition_by_size(parts, ["item_id", "part"], sized_like=distinct)
    pairs = placed.selectExpr("item_id", "part", "weight", "explode(others) AS smaller")
    counts = aggregate_by_keys(pairs, "item_id", "part", "smaller", n="sum(weight)")
    ordered = counts.selectExpr("smaller AS item_id", "item_id AS other_item_id", "n")
    return aggregate_by_keys(ordered, *ITEM_PAIR, n_groups="sum(n)")


def deduplicate_sets(
    members: DataFrame, spare_giants: bool = False
) -> tuple[DataFrame, LargeGroups | None]:
    """Keep one group for each set of items, with the number of such groups as its ``weight``.

    Sets are compared by their size and an order-free hash of 128 bits. Both add up before the
    shuffle, so neither a huge group nor a huge class of copies meets in one task. If the copies
    have too few pairs to be worth a join, they all stay, with a weight of one.

    Further columns, such as a rating, are kept. Groups are copies only if they agree in those too.
    """
    members, giants = materialize(members), None
    member = ", ".join(name for name in members.columns if name != "group_id")
    digest = {name: sql.format(member) for name, sql in SET_FINGERPRINT_AGGS.items()}
    groups = aggregate_by_keys(members, "group_id", **digest)
    classes = aggregate_by_keys(
        groups, *SET_FINGERPRINT_AGGS, group_id="min(group_id)", weight="count(*)"
    )
    totals = {"largest": "max(n)", "n_copied_pairs": "sum(pow(n, 2) * (weight - 1))"}
    classes, seen = materialize_with_metrics(classes["group_id", "weight", "n"], totals)
    if spare_giants and (seen["largest"] or 0) > PAIR_TILE_SIDE.get(
        members.sparkSession
    ):
        giants = _select_costly_groups(
            _filter_oversized(project(groups, "group_id", "n")), members
        )
    if giants:
        # Equal sets have equal costs, so a class is set aside as a whole.
        classes = materialize(
            anti_join(classes, project(giants.members, group_id="giant"))
        )
    elif (seen["n_copied_pairs"] or 0) <= get_size(members).rows:
        return project(members, "*", weight="1L"), None
    kept = lookup_join(members, project(classes, "group_id", "weight"), "group_id")
    return (
        inherit_size_bound(members, kept)
        if known_broadcastable(classes)
        else materialize(kept)
    ), giants


def symmetrize(pairs: DataFrame) -> DataFrame:
    """Turn a table with one row per unordered item pair into one with a row per direction."""
    return (
        pairs.selectExpr("*", "explode(array(false, true)) AS _flipped")
        .filter("NOT _flipped OR item_id != other_item_id")
        .selectExpr(
            "if(_flipped, other_item_id, item_id) AS item_id",
            "if(_flipped, item_id, other_item_id) AS other_item_id",
            *(name for name in pairs.columns if name not in ITEM_PAIR),
        )
    )


def join_item_attributes(
    pairs: DataFrame, items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the columns of ``items`` for both items of a pair, the second's prefixed ``other_``."""
    items = materialize(items)
    if not fits_broadcast(items):
        pairs = materialize(pairs)
    others = project(items, **{f"other_{name}": name for name in items.columns})
    return lookup_join(
        lookup_join(pairs, items, "item_id", how), others, "other_item_id", how
    )


def count_candidate_pairs(
    members: DataFrame,
    front_of: Callable[[DataFrame], DataFrame],
    counted: DataFrame | None = None,
) -> DataFrame:
    """Count ``n_groups`` for the ordered pairs of different items that could make a top list.

    Those are all pairs within ordinary groups. Items that lie in the same giants gain the same
    from them, so a giant's members are paired only with the front runners among such items, which
    ``front_of`` picks from the holders. ``counted`` are the weighted pairs of further groups.
    """
    ordinary, giants = split_large_groups(members, few_kinds=True)
    pairs = weighted_pairs(ordinary).select(*ITEM_PAIR, "weight")
    counts = _count_symmetric_pairs(pairs if counted is None else pairs.union(counted))
    if giants:
        extra = giants.pairs_with(front_of(giants.holders)).selectExpr("*", "0")
        counts = aggregate_by_keys(
            counts.union(extra), *ITEM_PAIR, n_groups="sum(n_groups)"
        )
        counts = giants.add_to(counts, "n_groups")
    return counts.filter("item_id != other_item_id")


def top_partners(members: DataFrame, k: int) -> DataFrame:
    """Rank for each item the ``k`` others that share the most groups, ties to the smaller id.

    Here members may repeat. A group of about a tile's side at most is gathered into a list in one
    shuffle and paired from that; only larger ones are stored and joined.
    """
    large = find_keys_above_threshold(
        members, "group_id", PAIR_TILE_SIDE.get(members.sparkSession)
    )
    if get_size(large).rows:
        listed = pairs_from_lists(lookup_join(members, large, "group_id", "left_anti"))
        joined = lookup_join(members, large, "group_id", "left_semi").distinct()
        smallest = partial(top_k, by="giants", order=[asc("item_id")], k=k + 1)
        pairs = count_candidate_pairs(joined, smallest, listed)
    else:
        pairs = _count_symmetric_pairs(pairs_from_lists(members))
    return top_k(pairs, "item_id", [desc("n_groups"), asc("other_item_id")], k)


def _count_symmetric_pairs(pairs: DataFrame) -> DataFrame:
    return symmetrize(aggregate_by_keys(pairs, *ITEM_PAIR, n_groups="sum(weight)"))


def pairs_from_lists(members: DataFrame) -> DataFrame:
    """Match each item with every greater item of its group. Aggregate the result straight away.

    Every group must be small enough for a list. A task pairs equal lists once, with their number as
    the ``weight``. Shuffling the lists to merge them across tasks would cost more than it saves.
    """
    tasks = fan_out_partitions(members)
    placed = members.withColumn("task", hash_bucket(tasks, "group_id"))
    gathered = placed.repartitionById(tasks, "task").groupBy("task", "group_id")
    lists = gathered.agg(sort_array(collect_set("item_id")).alias("items"))
    distinct = aggregate_by_keys(
        lists.filter("array_size(items) > 1"), "task", "items", weight="count(*)"
    )
    return distinct.selectExpr(
        "*", "posexplode(items) AS (place, other_item_id)"
    ).selectExpr(
        "explode(slice(items, 1, place)) AS item_id", "other_item_id", "weight"
    )


def count_partners(members: DataFrame) -> DataFrame:
    """Count as ``n_partners`` the items that each shares a group with, itself included."""
    ordinary, giants = split_large_groups(members, few_kinds=True)
    partners = symmetrize(
        aggregate_by_keys(weighted_pairs(ordinary), *ITEM_PAIR)
    ).withColumn("n", lit(1))
    if giants:
        partners = giants.add_to(partners, "n").filter("n = 1")
        partners = partners.select("item_id", "n").union(giants.reach())
    return aggregate_by_keys(partners, "item_id", n_partners="sum(n)")


def frequent_itemsets(members: DataFrame, min_groups: int, max_size: int) -> DataFrame:
    """Find the sets of two to ``max_size`` items that at least ``min_groups`` groups hold.

    Returns ``(item_ids, n_groups)`` with ascending ids. A set is only counted in groups that hold
    two frequent sets which it extends. Fewer giant groups than ``min_groups`` are set aside, so
    every frequent set still shows up in an ordinary group, and has its giants added afterwards.
    """
    if min_groups < 1 or max_size < 2:
        raise ValueError("min_groups must be at least 1 and max_size at least 2")
    members = _drop_infrequent_items(materialize(members), min_groups)
    ordinary, giants = split_large_groups(members, most=min_groups - 1)
    distinct, _ = deduplicate_sets(ordinary)
    if giants:
        held = lookup_join(distinct, giants.holders, "item_id", "left")
        held = held.selectExpr("group_id", "weight", "item_id AS item_1", "giants")
    else:
        held = project(distinct, "group_id", "weight", item_1="item_id")
    n_groups = (
        "sum(weight) + coalesce(max(array_size(giants)), 0)"
        if giants
        else "sum(weight)"
    )

    found = []
    for size in range(2, max_size + 1):
        items = [f"item_{position}" for position in range(1, size + 1)]
        extended = _extend_itemsets(materialize(held), items)
        counts = aggregate_by_keys(extended, *items, n_groups=n_groups)
        frequent = materialize(counts.filter(col("n_groups") >= min_groups))
        found.append(frequent.select(array(*items).alias("item_ids"), "n_groups"))
        if size < max_size:
            held = lookup_join(extended, frequent, items, "left_semi")
    return union_by_position(*found)


def _drop_infrequent_items(members: DataFrame, min_groups: int) -> DataFrame:
    """Filter by the list of rare items or by that of common ones, whichever is shorter."""
    items = aggregate_by_keys(members, "item_id", rare=f"count(*) < {min_groups}")
    items, seen = materialize_with_metrics(items, {"n_rare": "count_if(rare)"})
    if not seen["n_rare"]:
        return members
    if 2 * seen["n_rare"] < get_size(items).rows:
        return lookup_join(members, filter_rows(items, "rare"), "item_id", "left_anti")
    return lookup_join(members, filter_rows(items, "NOT rare"), "item_id", "left_semi")


def _extend_itemsets(held: DataFrame, items: list[str]) -> DataFrame:
    """Merge the sets of one group that differ only in their last item."""
    *prefix, last, added = items
    giants = {"other_giants": "giants"} if "giants" in held.columns else {}
    shared = ["array_intersect(giants, other_giants) AS giants"] if giants else []
    others = project(held, "group_id", *prefix, **giants, **{added: last})
    return (
        many_to_many_join(held, others, ["group_id", *prefix], [*prefix, last])
        .filter(f"{last} < {added}")
        .selectExpr("group_id", "weight", *items, *shared)
    )
