"""Skew-tolerant ordering of conversation turns.

``turns`` is a DataFrame with ``conv_id``, ``turn``, ``role`` and ``text``. Rows with a null
``conv_id`` are dropped, a null role or text is treated as empty, and other columns may have any
names. Rows are sorted by ``turn`` (nulls first), then by role and text; texts with the same first
64 characters are sorted by hash. Duplicate rows are retained.
"""

import math
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    unhex,
)

from shelfmate.operators.joins import find_keys_above_threshold, lookup_join
from shelfmate.session import HOT_KEY_ROWS
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import get_size

# Sort key within a conversation. It is kept compact so that sorts need not include the full text.
ORDER = ["turn", "role", "tiebreak"]
SEGMENT_KEY_COLUMNS = ["conv_id", "stretch"]


def turn_digest() -> Column:
    """Return the 32-byte SHA-256 digest used to compare rows by role and full text."""
    return unhex(sha2(concat_ws(":", octet_length("role"), "role", "text"), 256))


@dataclass(frozen=True)
class Stretches:
    """Conversation ``rows``, split into numbered segments that each fit in one task.

    The ``stretch`` column holds the segment number. A regular conversation is a single segment,
    numbered 0. Rows of hot-key conversations are also materialized as ``long``, with segment
    numbers that ascend from 1 in turn order.
    """

    rows: DataFrame
    long: DataFrame | None = None

    @classmethod
    def of(cls, turns: DataFrame) -> "Stretches":
        rows = turns.filter("conv_id IS NOT NULL").selectExpr(
            "conv_id",
            "turn",
            "coalesce(role, '') AS role",
            "coalesce(text, '') AS text",
        )
        rows = rows.withColumn(
            "tiebreak", expr("struct(left(text, 64), xxhash64(text))")
        )
        threshold = HOT_KEY_ROWS.get(turns.sparkSession)
        hot_keys = find_keys_above_threshold(
            rows.select("conv_id"), "conv_id", threshold
        )
        if not get_size(hot_keys).rows:
            return cls(rows.withColumn("stretch", lit(0)))

        # Materialized row ids allow a range partition boundary to fall between duplicate rows.
        hot_rows = lookup_join(rows, hot_keys, "conv_id", "left_semi")
        hot_rows = materialize(
            hot_rows.withColumn("copy", monotonically_increasing_id())
        )
        n_partitions = math.ceil(get_size(hot_rows).rows / threshold)
        partitioned = hot_rows.repartitionByRange(
            n_partitions, "conv_id", *ORDER, "copy"
        ).drop("copy")
        hot_rows = materialize(
            partitioned.withColumn("stretch", spark_partition_id() + 1)
        )
        regular_rows = lookup_join(rows, hot_keys, "conv_id", "left_anti").withColumn(
            "stretch", lit(0)
        )
        return cls(regular_rows.unionByName(hot_rows), hot_rows)

    @property
    def keys(self) -> list[str]:
        """The minimal partition key for a segment, so that operations can reuse a shuffle."""
        return SEGMENT_KEY_COLUMNS if self.long else ["conv_id"]

    @property
    def so_far(self) -> WindowSpec:
        """A cumulative window from the start of the segment through the current row."""
        window = Window.partitionBy(*self.keys).orderBy(*ORDER)
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def accumulate(
        self,
        df: DataFrame,
        agg_func: Literal["sum", "bit_xor"],
        whole: bool = False,
        **exprs: str,
    ) -> DataFrame:
        """Add per-conversation running totals of SQL ``exprs``, or overall totals if ``whole``.

        ``df`` must derive one-to-one from ``self.rows``. Each segment is aggregated in its own
        window partition, then combined with the totals of the other segments.
        """
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        window = self.so_far.rowsBetween(start, end) if whole else self.so_far
        totals = {name: expr(f"{agg_func}({sql})") for name, sql in exprs.items()}
        partial_df = df.withColumns(
            {name: total.over(window) for name, total in totals.items()}
        )
        if not self.long:
            return partial_df

        conv_window = Window.partitionBy("conv_id").orderBy("stretch")
        conv_window = conv_window.rowsBetween(start, end if whole else -1)
        segments = df.filter("stretch > 0").groupBy(*SEGMENT_KEY_COLUMNS)
        carry_df = segments.agg(
            *(total.alias(name) for name, total in totals.items())
        ).select(
            *SEGMENT_KEY_COLUMNS,
            *(
                expr(f"{agg_func}({name})").over(conv_window).alias(f"_{name}")
                for name in exprs
            ),
        )
        merge_template = (
            "_{0}" if whole else "_{0} + {0}" if agg_func == "sum" else "_{0} ^ {0}"
        )
        merged = {
            name: coalesce(expr(merge_template.format(name)), name) for name in exprs
        }
        return (
            partial_df.join(carry_df, SEGMENT_KEY_COLUMNS, "left")
            .withColumns(merged)
            .select(*partial_df.columns)
        )
