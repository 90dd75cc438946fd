"""Repair conversation structure with minimum-cost edits.

Spark orders the rows, detects faults and encodes each conversation segment (``stretch``) as one
symbol per row. Only those symbols are passed to the parser. The chart cells of a conversation's
segments are merged, and the resulting edit script (``audit``) is split back into one part per
segment, which Spark applies to the texts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lag,
    left,
    length,
    lit,
    max_by,
    min_by,
    regexp_extract_all,
    right,
    row_number,
    rtrim,
    sort_array,
    struct,
    when,
)

from shelfmate.functions.parsing import evaluate_once
from shelfmate.llm import repair_grammar as grammar
from shelfmate.llm.repair_grammar import EditCosts
from shelfmate.llm.turns import ORDER, SEGMENT_KEY_COLUMNS, Stretches, turn_digest
from shelfmate.llm.workers import map_values
from shelfmate.operators.joins import lookup_join
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import aggregate_by_keys

FAULT_TYPES = ["blank", "duplicate", "truncated"]
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
CELL_SCHEMA = "map<string, struct<cost: bigint, audit: string>>"
PARSE_SCHEMA = """struct<
    cost: bigint, n_turns: bigint, parts: array<struct<stretch: int, audit: string, start: bigint>>
>"""


class RepairResult(NamedTuple):
    """The per-conversation fault report and the repaired turns.

    ``report`` has ``conv_id``; the number of missing turn numbers (``gaps``); counts of rows that
    are ``blank``, a ``duplicate`` of an earlier role and text, or ``truncated`` (not ending in
    ``.``, ``!`` or ``?``), in that order of precedence; the number of ``illegal`` role transitions;
    and the ``cost`` and ``audit`` of the repair. The audit lists the edits in order, one letter
    each: K (keep), R (reassign role), D (delete) or I (insert).

    ``turns`` has ``conv_id``, the new zero-based ``turn``, ``role``, ``text``, the ``edit`` that
    produced the row, and its ``source_turn``. An inserted turn has empty text and a null source.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Edit each conversation into an optional system turn followed by user/assistant pairs.

    Roles are matched by their first letter. Blank and duplicate rows are always deleted, which also
    covers null texts and repeated rows, so a conversation may lose all its rows. Ties in cost are
    broken by the lexicographically smallest audit. Null turn numbers do not count as gaps. Texts
    and conversations are never truncated, and empty input yields empty results. See the ``turns``
    module for row ordering and the handling of other nulls.
    """
    stretches = Stretches.of(turns)
    parsed_df = materialize(
        _parse_segments(
            _summarise_segments(_detect_faults(stretches), stretches), costs
        )
    )
    audit = array_join("parts.audit", "").alias("audit")
    report = parsed_df.select("conv_id", "gaps", *FAULT_TYPES, "illegal", "cost", audit)
    return RepairResult(report, _apply_edits(stretches, parsed_df))


def _detect_faults(stretches: Stretches) -> DataFrame:
    """Replace each row's text with its first matching ``fault``, and add the role's ``initial``."""
    digest = turn_digest().alias("digest")
    last_char = right(rtrim("text", lit(WHITESPACE_CHARS)), lit(1)).alias("ending")
    df = stretches.rows.select(*SEGMENT_KEY_COLUMNS, *ORDER, digest, last_char)
    dedup_window = Window.partitionBy(*stretches.keys, "digest").orderBy(*ORDER)
    is_duplicate = row_number().over(dedup_window) > 1
    if stretches.long:
        long_conv_digests = stretches.long.select(*SEGMENT_KEY_COLUMNS, digest)
        first_occurrences = materialize(
            aggregate_by_keys(
                long_conv_digests, "conv_id", "digest", first_stretch="min(stretch)"
            )
        )
        df = lookup_join(df, first_occurrences, ["conv_id", "digest"], "left")
        is_duplicate |= col("first_stretch") < col("stretch")
    fault = (
        when(col("ending") == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~col("ending").isin(*".!?"), "truncated")
    )
    partitioned_df = df.repartition(*stretches.keys)
    return partitioned_df.withColumns({"fault": fault, "initial": left("role", lit(1))})


def _summarise_segments(df: DataFrame, stretches: Stretches) -> DataFrame:
    """Aggregate each segment into its ``symbols``, fault counts, and ``first`` and ``last`` row."""
    # Among identical rows, the original must sort before those flagged as duplicates.
    segment_window = Window.partitionBy(*stretches.keys).orderBy(
        *ORDER, expr("fault <=> 'duplicate'")
    )
    role_sql = f"if(initial IN ('s', 'u', 'a'), initial, '{grammar.OTHER_ROLE}')"
    symbol_sql = f"""CASE WHEN fault IS NULL THEN {role_sql} WHEN fault = 'truncated' THEN upper({role_sql})
                      ELSE '{grammar.UNUSABLE}' END"""
    df = df.withColumn("row", struct("turn", "initial"))
    df = df.withColumns(
        {
            "index": row_number().over(segment_window),
            "previous": lag("row").over(segment_window),
        }
    )
    sorted_symbols = sort_array(
        collect_list(struct("index", expr(symbol_sql).alias("symbol")))
    )
    return df.groupBy(*SEGMENT_KEY_COLUMNS).agg(
        array_join(sorted_symbols["symbol"], "").alias("symbols"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULT_TYPES),
        *(
            F.sum(count).alias(name)
            for name, count in _count_adjacent_faults("previous", "row").items()
        ),
        min_by("row", "index").alias("first"),
        max_by("row", "index").alias("last"),
    )


def _count_adjacent_faults(prev_col: str, curr_col: str) -> dict[str, Column]:
    """Count missing turns and illegal role transitions between two adjacent rows.

    Turn numbers may be 2**64 apart, so they are subtracted as decimals to avoid overflow.
    """
    gap_sql = f"cast({curr_col}.turn AS decimal(20, 0)) - {prev_col}.turn - 1"
    illegal_sql = (
        f"{prev_col}.initial || {curr_col}.initial NOT IN {grammar.VALID_TRANSITIONS}"
    )
    return {
        "gaps": expr(f"greatest({gap_sql}, 0)"),
        "illegal": expr(f"if({illegal_sql}, 1L, 0L)"),
    }


def _parse_segments(summaries: DataFrame, costs: EditCosts) -> DataFrame:
    """Parse each segment in its partition, then merge the few chart cells of each conversation."""
    cell = map_values(
        lambda symbols: grammar.shared_chart(costs).parse(symbols),
        CELL_SCHEMA,
        "symbols",
    )
    prev_last_row = lag("last").over(Window.partitionBy("conv_id").orderBy("stretch"))
    segments_df = summaries.withColumn("cell", cell).withColumn(
        "previous", prev_last_row
    )
    segment_struct = struct("stretch", length("symbols").alias("n_rows"), "cell")
    boundary_faults = _count_adjacent_faults("previous", "first")
    conversations = segments_df.groupBy("conv_id").agg(
        *(F.sum(fault).alias(fault) for fault in FAULT_TYPES),
        *(
            F.sum(col(name) + count).try_cast("bigint").alias(name)
            for name, count in boundary_faults.items()
        ),
        collect_list(segment_struct).alias("stretches"),
    )
    parsed_df = conversations.withColumn(
        "parse", map_values(choose_edits, PARSE_SCHEMA, "stretches")
    )
    return parsed_df.select("conv_id", *boundary_faults, *FAULT_TYPES, "parse.*")


def choose_edits(stretches: list[dict]) -> tuple[int, int, list[tuple[int, str, int]]]:
    """Return the repair cost, the new turn count, and each segment's audit and first new turn."""
    stretches = sorted(stretches, key=lambda segment: segment["stretch"])
    cells = [
        {name: tuple(best.values()) for name, best in segment["cell"]}
        for segment in stretches
    ]
    cost, audit = grammar.min_cost_repair(grammar.merge_cells(cells))
    parts, n_turns = [], 0
    for segment, part in zip(
        stretches, _split_audit(audit, [segment["n_rows"] for segment in stretches])
    ):
        parts.append((segment["stretch"], part, n_turns))
        n_turns += len(part) - part.count("D")
    return cost, n_turns, parts


def _split_audit(audit: str, row_counts: list[int]) -> Iterator[str]:
    """Split an audit into parts that cover the given numbers of source rows."""
    split_points = []
    if len(row_counts) > 1:
        row_edit_indices = np.flatnonzero(
            np.frombuffer(audit.encode(), np.uint8) != ord("I")
        )
        split_points = row_edit_indices[np.cumsum(row_counts[:-1])].tolist()
    return (
        audit[start:end]
        for start, end in zip([0, *split_points], [*split_points, None])
    )


def _apply_edits(stretches: Stretches, parsed_df: DataFrame) -> DataFrame:
    """Apply each row's edit, along with any insertions before it or at the end of the audit."""
    steps = evaluate_once(regexp_extract_all("audit", lit("I*[DKR](?:I+$)?"), 0)).alias(
        "steps"
    )
    edit_plans = parsed_df.select("conv_id", "n_turns", inline("parts"))
    edit_plans = edit_plans.select(*stretches.keys, "n_turns", "start", steps)
    indexed_df = stretches.rows.withColumn("index", row_number().over(stretches.so_far))
    edited_df = (
        indexed_df.join(edit_plans.hint("merge"), stretches.keys)
        .withColumn("step", expr("replace(element_at(steps, index), 'D', '')"))
        .drop("steps")
        .filter("step != ''")
        .withColumn("end", col("start") + F.sum(length("step")).over(stretches.so_far))
        .selectExpr("*", "posexplode(split(step, '')) AS (place, edit)")
        .withColumn("position", expr("end - length(step) + place"))
    )
    expected_role_sql = "if((n_turns - position) % 2 = 0, 'user', 'assistant')"
    return edited_df.selectExpr(
        "conv_id",
        "position AS turn",
        f"if(edit = 'K', role, {expected_role_sql}) AS role",
        "if(edit = 'I', '', text) AS text",
        "edit",
        "if(edit = 'I', NULL, turn) AS source_turn",
    )
