"""Top-k cells per row of a matrix product whose long right rows rank the columns differently.

Ten popular items can rank their raters in ten unrelated orders, so the users with the highest total
lead none of them and the passes in the ``threshold`` module would have to scan very deep. This pass
instead truncates all long rows to the same set of columns:

1. A column's mass is the sum of its positive entries in the long rows. The columns with the highest
   mass are the top columns (leaders), and their cells are computed in full.
2. The other cells with the highest partial sums from short rows are completed by a join with the
   long rows.
3. The long rows' contribution to any remaining cell is bounded by a slack: the row's largest factor
   for a long row, times the mass of the first column after the top columns.
4. A row is resolved if ``k`` of its cells exceed that upper bound, with ties broken by column.

The bound is tight when a row's factors for the long rows are similar, such as an item's counts with
items that nearly every user rated. Other rows stay unresolved, so correctness is unaffected.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr

from shelfmate.operators.joins import lookup_join
from shelfmate.operators.matrix import CELL_KEY, INNER_KEY, Factors, rank_cells
from shelfmate.operators.threshold import (
    Workload,
    find_long_rows,
    merit,
    split_resolved_rows,
)
from shelfmate.operators.windows import top_k
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import filter_rows, project, aggregate_by_keys


def leader_pass(
    factors: Factors, work: Workload, k: int, depth: int
) -> tuple[DataFrame, Workload]:
    """Return the top ``k`` cells of rows resolved by ``depth`` top columns, and the remaining work.

    All left entries must be positive, and all sums exact. Right entries may have any sign.
    """
    factors = factors.of_rows(work.rows)
    long_row_keys = materialize(find_long_rows(factors, depth))
    long_rows = materialize(
        lookup_join(factors.right, long_row_keys, INNER_KEY, "left_semi")
    )
    long_row_factors = materialize(
        lookup_join(factors.left, long_row_keys, INNER_KEY, "left_semi")
    )
    top_columns, slacks = _top_columns_and_slack(long_rows, long_row_factors, depth)

    short_rows = lookup_join(factors.right, long_row_keys, INNER_KEY, "left_anti")
    residual_factors = replace(
        factors,
        right=materialize(lookup_join(short_rows, top_columns, "column", "left_anti")),
    )
    partial_cells = materialize(
        rank_cells(residual_factors.cells(best=depth + 1), depth + 1)
    )
    completed_cells = _complete(
        filter_rows(partial_cells, f"rank <= {depth}"), long_row_factors, long_rows
    )
    top_column_entries = materialize(
        lookup_join(factors.right, top_columns, "column", "left_semi")
    )
    candidate_cells = (
        replace(factors, right=top_column_entries).cells(best=k).union(completed_cells)
    )
    top_cells = materialize(rank_cells(candidate_cells, k))

    runners_up = partial_cells.filter(f"rank > {depth}").select(*CELL_KEY, "value")
    kth_cells = top_cells.filter(f"rank = {k}").selectExpr(
        "row", f"{merit('value')} AS last_listed"
    )
    runner_up_bound = f"if(value IS NULL, NULL, {merit('value + coalesce(slack, 0)')})"
    resolved_rows = (
        work.rows.join(slacks, "row", "left")
        .join(runners_up, "row", "left")
        .join(kth_cells, "row", "left")
        .withColumn("bar", expr(f"greatest(unseen, {runner_up_bound})"))
        .filter("bar IS NULL OR last_listed > bar")
    )
    return split_resolved_rows(
        project(top_cells, *CELL_KEY, "value", plain="true"), resolved_rows, work
    )


def _top_columns_and_slack(
    long_rows: DataFrame, long_row_factors: DataFrame, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return the top columns, and the ``slack`` of each row that has a factor for a long row.

    ``unseen`` is an upper bound on cells that only long rows contribute to. To reach the full
    slack, a column needs the same mass as the first one after the top columns, so it cannot sort
    before that column.
    """
    column_masses = aggregate_by_keys(
        long_rows, "column", mass="sum(greatest(weight, 0D))", chart="0"
    )
    ranked_columns = materialize(
        top_k(column_masses, "chart", [desc("mass"), asc("column")], depth + 1)
    )
    next_column = ranked_columns.filter(f"rank > {depth}")
    slacks = (
        aggregate_by_keys(long_row_factors, "row", peak="max(factor)")
        .withColumns(
            {name: next_column.select(name).scalar() for name in ("mass", "column")}
        )
        .selectExpr("row", "peak * mass AS slack", f"{merit('peak * mass')} AS unseen")
    )
    return project(filter_rows(ranked_columns, f"rank <= {depth}"), "column"), slacks


def _complete(
    cells: DataFrame, long_row_factors: DataFrame, long_rows: DataFrame
) -> DataFrame:
    """Add the long rows' terms to cells that hold partial sums from the short rows."""
    terms = lookup_join(
        lookup_join(long_row_factors, project(cells, *CELL_KEY), "row"),
        long_rows,
        [*INNER_KEY, "column"],
    )
    all_terms = cells.select(*CELL_KEY, "value").union(
        terms.selectExpr(*CELL_KEY, "factor * weight")
    )
    return aggregate_by_keys(all_terms, *CELL_KEY, value="sum(value)")
