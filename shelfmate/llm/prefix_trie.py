"""Build a prefix trie of conversation turns and measure the savings from prefix deduplication.

A node id is 128 bits: the XOR of the hashes of (depth, role, text) for every turn in its prefix.
XOR can be accumulated segment by segment and inverted to get the parent id, so parent edges do not
need one pass per level. To build the trie, texts are hashed locally within their partitions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, octet_length

from shelfmate.llm.centroids import MAX_TASK_LOAD, compute_subtree_totals
from shelfmate.llm.turns import ORDER, SEGMENT_KEY_COLUMNS, Stretches, turn_digest
from shelfmate.operators.joins import lookup_join
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import project, aggregate_by_keys

ROOT_ID_SQL = f"X'{'00' * 16}'"
SUBTREE_TOTAL_COLUMNS = ["n_leaves", "saved_tokens"]


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, and its ``members``: one row per ``conv_id`` and node on its path.

    A node is a distinct prefix of ``depth`` turns, compared by role and text. Its columns are the
    ``node`` and ``parent`` ids; the minimum member id of the node (``conv_id``) and of its parent
    (``parent_conv_id``); the member count ``n_convs``; ``n_children``; and the ``n_tokens`` of its
    last turn. ``n_leaves`` and ``saved_tokens`` (the savings from storing each turn only once) are
    totals over its subtree, including the node itself.

    A member row has ``depth``, ``node``, the conversation's original ``turn`` number, and whether
    the conversation ``ends`` at that node. Use ``deduplicate_turns`` to get the node texts.
    """

    nodes: DataFrame
    members: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    n_tokens: Column | None = None,
    max_task_load: int = MAX_TASK_LOAD,
) -> PrefixTrie:
    """Merge the common prefixes of all conversations into a trie whose root has no text.

    ``conversations`` may list additional ``conv_id`` values that have no turns and end at the root.
    ``n_tokens`` computes a turn's size from its ``role`` and ``text``, and defaults to the text's
    UTF-8 byte length. Texts and conversations are never truncated. If there are no conversations,
    there is no root. See the ``turns`` module for row ordering and null and duplicate handling.
    """
    turn_nodes = materialize(
        _assign_trie_nodes(
            turns, octet_length("text") if n_tokens is None else n_tokens
        )
    )
    lengths = turn_nodes.filter("depth = 1").select("conv_id", "length")
    if conversations:
        lengths = lengths.union(conversations.select("conv_id", lit(0)).dropna())
    root_members = aggregate_by_keys(lengths, "conv_id", length="max(length)")
    root_members = root_members.selectExpr(
        "*", "0L AS depth", f"{ROOT_ID_SQL} AS node", "0L AS n_tokens"
    )
    members = turn_nodes.unionByName(root_members, allowMissingColumns=True)

    nodes = materialize(
        aggregate_by_keys(
            members,
            "node",
            "parent",
            "depth",
            conv_id="min(conv_id)",
            component=ROOT_ID_SQL,
            n_convs="count(*)",
            n_tokens="max(n_tokens)",
            n_leaves="bigint(max(length) = depth)",
            saved_tokens="(count(*) - 1) * max(n_tokens)",
            # Number of member rows at or below this node, i.e. the subtree total of n_convs.
            load="sum(length - depth + 1)",
        )
    )
    forest = project(nodes, "*", path="conv_id")
    paths = project(turn_nodes, "node", "parent", path="conv_id")
    subtree_totals = compute_subtree_totals(
        forest, paths, SUBTREE_TOTAL_COLUMNS, max_task_load
    )

    parents = project(nodes, parent="node", parent_conv_id="conv_id")
    child_counts = aggregate_by_keys(nodes, "parent", n_children="count(*)").toDF(
        "node", "n_children"
    )
    enriched_nodes = (
        lookup_join(
            nodes.drop("component", "load", *SUBTREE_TOTAL_COLUMNS),
            parents,
            "parent",
            "left",
        )
        .join(subtree_totals.hint("merge"), "node")
        .join(child_counts.hint("merge"), "node", "left")
        .fillna({"n_children": 0})
    )
    is_terminal = expr("depth = length AS ends")
    return PrefixTrie(
        enriched_nodes, members.select("conv_id", "depth", "node", "turn", is_terminal)
    )


def deduplicate_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Return the ``parent``, ``depth``, ``role`` and ``text`` of each non-root ``node``.

    ``turns`` must be the input the trie was built from. A shared turn is returned once, looked up
    by position in the member with the lowest ``conv_id``, so turn numbers may be duplicated or
    null. A null role or text becomes empty, texts are never truncated, and an empty trie yields no
    rows.
    """
    stretches = Stretches.of(turns)
    turns_with_depth = stretches.accumulate(stretches.rows, "sum", depth="1L")
    node_turns = turns_with_depth.join(trie.nodes.hint("merge"), ["conv_id", "depth"])
    return node_turns.select("node", "parent", "depth", "role", "text")


def restore_conversations(
    members: DataFrame, deduplicated_turns: DataFrame
) -> DataFrame:
    """Invert ``deduplicate_turns``, returning ``conv_id``, ``turn``, ``role`` and ``text``.

    Filter ``members`` to restore only some conversations, or only their prefixes. Duplicate input
    rows are all restored, and a conversation without turns yields no rows.
    """
    texts = materialize(project(deduplicated_turns, "node", "role", "text"))
    restored = lookup_join(
        members.filter("depth > 0").select("conv_id", "turn", "node"), texts, "node"
    )
    return restored.select("conv_id", "turn", "role", "text")


def _assign_trie_nodes(turns: DataFrame, n_tokens: Column) -> DataFrame:
    """Compute each turn's ``depth``, ``node`` and ``parent``, and its conversation's ``length``."""
    stretches = Stretches.of(turns)
    token_count = coalesce(n_tokens.cast("bigint"), lit(0)).alias("n_tokens")
    df = stretches.rows.select(
        *SEGMENT_KEY_COLUMNS, *ORDER, turn_digest().alias("digest"), token_count
    )
    df = stretches.accumulate(df, "sum", depth="1L")
    df = stretches.accumulate(df, "sum", whole=True, length="1L")
    hash_exprs = (
        f"xxhash64(depth, substring(digest, {start}, 16))" for start in (1, 17)
    )
    df = df.withColumns(dict(zip(("own_high", "own_low"), map(expr, hash_exprs))))
    df = stretches.accumulate(df, "bit_xor", high="own_high", low="own_low")
    node_sql = _node_id_sql("high", "low")
    parent_sql = _node_id_sql("high ^ own_high", "low ^ own_low")
    id_exprs = f"{node_sql} AS node", f"{parent_sql} AS parent"
    return df.selectExpr("conv_id", "turn", "depth", "length", "n_tokens", *id_exprs)


def _node_id_sql(high: str, low: str) -> str:
    return f"unhex(lpad(hex({high}), 16, '0') || lpad(hex({low}), 16, '0'))"
