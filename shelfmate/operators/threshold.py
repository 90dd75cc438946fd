"""Top-k cells per row of a matrix product, computed without expanding long right-matrix rows.

An item rated by every user co-occurs with the whole catalogue, so the full product with its counts
costs users times items. This module implements the threshold algorithm of Fagin, Lotem and Naor
(2003), run for all rows at once in a few passes:

1. Truncate each long right row to its head. The first entry after the head bounds its tail.
2. Multiply by the heads to get an upper bound for each cell they contribute to. The cells with
   the highest bounds are the row's candidates.
3. Join the candidates to the tails to get their exact values.
4. A row is resolved if ``k`` of its cells exceed the bound on all non-candidates, with ties broken
   by column. Only unresolved rows enter the next pass, with deeper heads and more candidates.

Once a pass would cost more than the full product of the remaining rows, that product is computed
instead. The depths therefore affect only the cost, never the result.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_distinct, expr

from shelfmate.functions.kernels import MIN_PANEL_DENSITY, PANEL_LENGTH, PANEL_SPEEDUP
from shelfmate.operators.digits import FRACTION_BITS
from shelfmate.operators.joins import join_one_to_one, lookup_join
from shelfmate.operators.matrix import (
    CELL_KEY,
    LEFT_COLUMNS,
    INNER_KEY,
    RIGHT_COLUMNS,
    Factors,
    entries_per_block,
    rank_cells,
)
from shelfmate.operators.windows import top_k
from shelfmate.session import MATRIX_TILE_ENTRIES
from shelfmate.sources.scratch import materialize, materialize_with_metrics
from shelfmate.sources.sizes import (
    union_by_position,
    filter_rows,
    project,
    get_size,
    aggregate_by_keys,
)

# Depth (head length and candidate count) starts at this multiple of k and grows geometrically.
INITIAL_DEPTH_FACTOR = 4
DEEPENING = 4
# A right row is long if its length exceeds this multiple of the depth.
LONG_ROW = 8
# Cost of one row in a Spark join or aggregation, relative to summing one term in a tile.
ROW_COST = 10
# A factor's sign selects which end of a right row is the head. Zero selects the first columns.
SIGNED_INNER_KEY = [*INNER_KEY, "sign"]

# Per-row factor statistics, used to bound the magnitude and rounding error of the row's sums.
ROW_STATS_AGGS = {
    "n_factors": "count(*)",
    "mass": "sum(abs(factor))",
    "coarse": f"bool_and(factor * {2**FRACTION_BITS} = rint(factor * {2**FRACTION_BITS}))",
}
# Upper bound on any sum, even if some factors are themselves sums of the row's other factors.
MAGNITUDE_EXPR = "mass * (peak + n_factors)"
# Sums of fixed-point values are exact as long as they fit in a double's mantissa.
IS_EXACT_EXPR = f"coarse AND {MAGNITUDE_EXPR} < {2.0 ** (51 - FRACTION_BITS)}D"


class ProductStats(NamedTuple):
    """A product's term and left-entry counts, and whether all rows are known to be ``plain``."""

    n_terms: float
    n_factors: int
    plain: bool


class Workload(NamedTuple):
    """Per-row statistics of a product (``n_factors``, ``n_terms``, ``noise``) and their totals.

    ``noise`` bounds the rounding error of a row's sums. A row is ``plain`` if it has no rounding
    error and fits in one block, so its cells can be ranked within a tile. A row with a nonzero
    error bound is ``positive`` if all its factors exceed that bound.
    """

    rows: DataFrame
    n_plain: int
    n_others: int
    n_factors: int
    cost: float

    @classmethod
    def of(cls, rows: DataFrame) -> "Workload":
        metric_exprs = {
            "n_plain": "count_if(plain)",
            "n_others": "count_if(NOT plain)",
            "n_factors": "coalesce(sum(if(fits, n_factors, 0)), 0)",
            "cost": f"coalesce(sum(if(fits, n_terms, 0) * if(plain, 1D, {ROW_COST}D)), 0)",
        }
        materialized, metrics = materialize_with_metrics(rows, metric_exprs)
        return cls(materialized, **metrics)


class TopKCandidates(NamedTuple):
    """Candidates for the top-k cells of each row. Optional fields may be ``None`` when empty.

    ``cells`` holds exact values for ``plain`` rows. For other rows, the caller must compute precise
    sums for the ``shortlisted`` cells and for every cell of the ``unsettled`` rows.
    """

    cells: DataFrame
    shortlisted: DataFrame | None
    unsettled: DataFrame | None


# Given ``k`` and a depth, a pass returns the cells of resolved rows and the remaining workload.
PruningPass = Callable[[Factors, Workload, int, int], tuple[DataFrame, Workload]]


def compute_product_stats(factors: Factors) -> ProductStats:
    """Compute statistics for the whole product in one job, without joining its matrices."""
    left_entries = factors.left.selectExpr(
        *INNER_KEY, "1D AS n_uses", "0 AS length", "0D AS peak"
    )
    all_entries = left_entries.union(
        factors.right.selectExpr(*INNER_KEY, "0D", "1", "abs(weight)")
    )
    key_stats = aggregate_by_keys(
        all_entries, *INNER_KEY, n_terms="sum(n_uses) * sum(length)", peak="max(peak)"
    )
    row_stats = aggregate_by_keys(factors.left, "row", **ROW_STATS_AGGS)
    summary = key_stats.unionByName(row_stats, allowMissingColumns=True).selectExpr(
        "coalesce(sum(n_terms), 0) AS n_terms",
        "coalesce(sum(n_factors), 0) AS n_entries",
        "bool_and(coarse) AS coarse",
        *(f"max({name}) AS {name}" for name in ("mass", "peak", "n_factors")),
    )
    is_plain_expr = f"({IS_EXACT_EXPR} AND n_factors <= {entries_per_block(row_stats)}) IS NOT FALSE"
    return ProductStats(
        *summary.selectExpr("n_terms", "n_entries", is_plain_expr).collect()[0]
    )


def measure_rows(factors: Factors, exact: bool = False) -> Workload:
    """Compute per-row statistics. If sums are known to be ``exact``, mark all rows ``plain``."""
    right_stats = aggregate_by_keys(
        factors.right, *INNER_KEY, length="count(*)", peak="max(abs(weight))"
    )
    row_stats = aggregate_by_keys(
        lookup_join(factors.left, right_stats, INNER_KEY, "left"),
        "row",
        **ROW_STATS_AGGS,
        n_terms="coalesce(sum(length), 0)",
        peak="coalesce(max(peak), 0)",
        least="min(factor)",
    )
    error_bound_expr = f"{MAGNITUDE_EXPR} * (n_factors + 4) * {2.0**-50}D + 1e-300D"
    return Workload.of(
        row_stats.selectExpr(
            "row",
            "n_factors",
            "n_terms",
            f"if({exact} OR {IS_EXACT_EXPR}, 0D, {error_bound_expr}) AS noise",
            "noise > 0 AND least > noise AS positive",
            f"{exact} OR n_factors <= {entries_per_block(row_stats)} AS fits",
            "fits AND noise = 0 AS plain",
        )
    )


def find_row_candidates(factors: Factors, k: int) -> TopKCandidates:
    """Prune each row of a product to a superset of its ``k`` largest cells.

    Ties go to the smaller column. Entries of the right matrix must be non-negative whole
    numbers.
    """
    stats = compute_product_stats(factors)
    if stats.plain and not _should_prune(factors, stats, k):
        return TopKCandidates(factors.cells(best=k), None, None)
    work = measure_rows(factors)
    has_non_plain_rows = work.n_others > 0
    resolved_dfs, work = _run_passes(factors, work, k, [threshold_pass])

    cell_dfs = [df.filter("plain").drop("plain") for df in resolved_dfs]
    if work.n_plain or not cell_dfs:
        cell_dfs.append(factors.of_rows(filter_rows(work.rows, "plain")).cells(best=k))
    candidate_dfs = [
        df.filter("NOT plain").select(*CELL_KEY)
        for df in resolved_dfs
        if has_non_plain_rows
    ]
    return TopKCandidates(
        union_by_position(*cell_dfs),
        union_by_position(*candidate_dfs) if candidate_dfs else None,
        filter_rows(work.rows, "NOT plain") if work.n_others else None,
    )


def find_column_candidates(
    factors: Factors, k: int, other_passes: Sequence[PruningPass] = ()
) -> DataFrame:
    """Return a superset of the ``k`` largest cells of each column. All sums must be exact.

    Ties go to the smaller row. Passes run on the transposed product; at each depth,
    ``other_passes`` apply their bounds to the rows the threshold pass left unresolved. The
    remainder is multiplied in the original orientation, blocked by left rows, because every block
    of the transposed product would need its own copy of the long left columns.
    """
    if not _should_prune(factors, compute_product_stats(factors), k):
        return factors.cells(best=k, per="column")
    transposed = factors.transposed()
    work = measure_rows(transposed, exact=True)
    resolved_dfs, work = _run_passes(
        transposed, work, k, [threshold_pass, *other_passes]
    )
    cell_dfs = [
        df.selectExpr("column AS row", "row AS column", "value") for df in resolved_dfs
    ]
    if work.n_plain or not cell_dfs:
        cell_dfs.append(
            transposed.of_rows(work.rows).transposed().cells(best=k, per="column")
        )
    return union_by_position(*cell_dfs)


def threshold_pass(
    factors: Factors, work: Workload, k: int, depth: int
) -> tuple[DataFrame, Workload]:
    """Return the candidate cells of rows resolved at this depth, and the remaining workload.

    A row's ``slack`` is the maximum total contribution of its tails to any cell. Cells are compared
    by their ``gain`` over that slack, which is exactly zero for the many that tie with the tails.
    """
    eligible_rows = filter_rows(work.rows, "fits")
    factors = factors.of_rows(eligible_rows)
    heads, long_rows, left_entries = _truncate_long_rows(factors, depth)
    ranked = materialize(rank_cells(heads.cells(best=depth + 1), depth + 1))

    runners_up = ranked.filter(f"rank > {depth}").selectExpr(
        "row", f"{merit('value')} runner_up"
    )
    thresholds = materialize(
        eligible_rows.join(_compute_tail_bounds(left_entries), "row", "left").join(
            runners_up, "row", "left"
        )
    )
    candidates = filter_rows(ranked, f"rank <= {depth}")
    scored = _tighten_bounds(candidates, left_entries, long_rows).join(
        thresholds, "row"
    )
    # If no term is negative, rounding cannot make a sum negative or reduce it to zero.
    lower_bound = (
        "if(positive AND shortfall = 0, greatest(gain - noise, 0D), gain - noise)"
    )
    exceeds_threshold = (
        f"({merit(lower_bound)} > greatest(runner_up, unseen)) IS NOT FALSE"
    )
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    gain_window = f"OVER (PARTITION BY row ORDER BY gain DESC {unbounded_frame})"
    pruned_candidates = materialize(
        scored.selectExpr(
            *CELL_KEY,
            "gain + coalesce(slack, 0) AS value",
            "plain",
            f"count_if({exceeds_threshold}) {gain_window} AS n_certain",
            f"(gain + noise < nth_value(gain, {k}) {gain_window}) IS TRUE AS outclassed",
        ).filter("NOT outclassed")
    )

    confirmed_counts = aggregate_by_keys(
        pruned_candidates, "row", n_certain="max(n_certain)"
    )
    all_cells_seen = "runner_up IS NULL AND unseen IS NULL"
    row_status = thresholds.join(confirmed_counts, "row", "left")
    resolved_rows = row_status.filter(
        f"noise < double('inf') AND (n_certain >= {k} OR {all_cells_seen})"
    )
    return split_resolved_rows(pruned_candidates, resolved_rows, work)


def split_resolved_rows(
    cells: DataFrame, resolved_rows: DataFrame, work: Workload
) -> tuple[DataFrame, Workload]:
    """Return the cells of ``resolved_rows``, and the workload with those rows removed."""
    resolved_rows = materialize(resolved_rows.select("row"))
    resolved_cells = lookup_join(cells, resolved_rows, "row", "left_semi").select(
        *CELL_KEY, "value", "plain"
    )
    return resolved_cells, Workload.of(
        join_one_to_one(work.rows, resolved_rows, "row", "left_anti")
    )


def find_long_rows(factors: Factors, depth: int) -> DataFrame:
    """Return the right rows long enough to truncate at this depth, with their ``length``."""
    lengths = aggregate_by_keys(factors.right, *INNER_KEY, length="count(*)")
    return lengths.filter(col("length") > LONG_ROW * depth)


def _initial_depth(k: int) -> int:
    if k < 1:
        raise ValueError("k must be at least 1")
    return INITIAL_DEPTH_FACTOR * k


def _estimate_pass_cost(factors: Factors, depth: int, n_factors: int) -> int:
    return max(
        MATRIX_TILE_ENTRIES.get(factors.left.sparkSession), ROW_COST * depth * n_factors
    )


def _should_prune(factors: Factors, whole: ProductStats, k: int) -> bool:
    """Return whether the first pruning pass is cheaper than computing the full product."""
    cost = _estimate_pass_cost(factors, _initial_depth(k), whole.n_factors)
    return (
        whole.n_terms > cost and whole.n_terms - _estimate_panel_savings(factors) > cost
    )


def _run_passes(
    factors: Factors, work: Workload, k: int, passes: Sequence[PruningPass]
) -> tuple[list[DataFrame], Workload]:
    """Run deeper passes while cost-effective; return resolved cells and the remaining workload."""
    depth, resolved_dfs = _initial_depth(k), []
    while work.cost > _estimate_pass_cost(factors, depth, work.n_factors):
        for pruning_pass in passes:
            if work.cost > _estimate_pass_cost(factors, depth, work.n_factors):
                resolved_cells, work = pruning_pass(factors, work, k, depth)
                resolved_dfs.append(resolved_cells)
        depth *= DEEPENING
    return resolved_dfs, work


def _estimate_panel_savings(factors: Factors) -> float:
    """Estimate the cost, in terms, that tiles save by summing long rows as dense vectors."""
    right_stats = aggregate_by_keys(
        factors.right, *INNER_KEY, length="count(*)", panel="min(column)"
    )
    long_rows = materialize(right_stats.filter(col("length") >= PANEL_LENGTH))
    if not get_size(long_rows).rows:
        return 0
    entries = lookup_join(factors.right, long_rows, INNER_KEY)
    column_key = ["panel", "column"]
    heights = filter_rows(
        aggregate_by_keys(long_rows, "panel", height="count(*)"), "height > 1"
    )
    columns = lookup_join(
        aggregate_by_keys(entries, *column_key, n="count(*)"), heights, "panel"
    )
    columns = materialize(
        columns.filter(f"n >= {MIN_PANEL_DENSITY} * height").select(*column_key)
    )
    widths = aggregate_by_keys(columns, "panel", width="count(*)")
    dense_rows = aggregate_by_keys(
        lookup_join(entries, columns, column_key),
        *INNER_KEY,
        "panel",
        length="count(*)",
    )
    dense_rows = materialize(
        dense_rows.join(
            widths.filter(f"width >= {MIN_PANEL_DENSITY * PANEL_LENGTH}"), "panel"
        )
    )
    savings_expr = f"greatest(sum(length - length / {PANEL_SPEEDUP}) - max(width), 0)"
    savings = aggregate_by_keys(
        lookup_join(factors.left, dense_rows, INNER_KEY),
        "row",
        "panel",
        saved=savings_expr,
    )
    return savings.agg(F.sum("saved")).first()[0] or 0


def _truncate_long_rows(
    factors: Factors, depth: int
) -> tuple[Factors, DataFrame, DataFrame]:
    """Return the truncated product, the long right rows, and the left entries that join to them.

    Each left entry carries the first entry after its head (``next_weight``, ``next_column``) and
    ``base``: the weight that bounds every column outside the head, including columns missing from
    the row. Head weights are stored relative to that base.
    """
    n_columns = factors.right.select(count_distinct("column")).scalar()
    long_keys = find_long_rows(factors, depth)
    long_keys = materialize(
        long_keys.select(*INNER_KEY, (col("length") == n_columns).alias("full"))
    )
    long_rows = materialize(
        lookup_join(factors.right, long_keys, INNER_KEY, "left_semi")
    )
    left_entries = lookup_join(factors.left, long_keys, INNER_KEY).withColumn(
        "sign", expr("int(signum(factor))")
    )

    signed_rows = lookup_join(
        long_rows,
        materialize(aggregate_by_keys(left_entries, *SIGNED_INNER_KEY, "full")),
        INNER_KEY,
    )
    sort_order = [expr("sign * weight").desc(), asc("column")]
    top_entries = materialize(
        top_k(signed_rows, SIGNED_INNER_KEY, sort_order, depth + 1)
    )
    tails = project(
        filter_rows(top_entries, f"rank > {depth}"),
        *SIGNED_INNER_KEY,
        next_weight="weight",
        next_column="column",
        binding="full OR sign * weight > 0",
        base="if(full OR sign * weight > 0, weight, 0D)",
    )

    # The heads for each sign get their own product id, separate from that of the short rows.
    short_id_expr = "4 * product AS product"
    head_id_expr = "4 * product + 2 + sign AS product"
    left = lookup_join(factors.left, long_keys, INNER_KEY, "left_anti").selectExpr(
        "inner", short_id_expr, *LEFT_COLUMNS[2:]
    )
    left = left.union(left_entries.selectExpr("inner", head_id_expr, *LEFT_COLUMNS[2:]))
    right = lookup_join(factors.right, long_keys, INNER_KEY, "left_anti").selectExpr(
        "inner", short_id_expr, *RIGHT_COLUMNS[2:]
    )
    head_entries = lookup_join(
        filter_rows(top_entries, f"rank <= {depth}"), tails, SIGNED_INNER_KEY
    )
    right = right.union(
        head_entries.selectExpr("inner", head_id_expr, "column", "weight - base")
    )
    heads = Factors(materialize(left), materialize(right), factors.excluded)
    return (
        heads,
        long_rows,
        materialize(lookup_join(left_entries, tails, SIGNED_INNER_KEY)),
    )


def _compute_tail_bounds(left_entries: DataFrame) -> DataFrame:
    """Compute each row's ``slack``, and ``unseen``: a bound on cells found only in the tails.

    Such a cell attains the slack only if it ties with the next entry of every binding tail, and so
    sorts after all of them. If no tail is binding, it is bounded by the best next entry.
    """
    next_sort_key = merit("factor * (next_weight - base) + 0D", "next_column")
    unseen_expr = (
        f"coalesce(min(if(binding, {next_sort_key}, NULL)), max({next_sort_key}))"
    )
    slack_expr = "sum(factor * base)"
    return left_entries.groupBy("row").agg(
        expr(f"{slack_expr} AS slack"), expr(f"{unseen_expr} AS unseen")
    )


def _tighten_bounds(
    candidates: DataFrame, left_entries: DataFrame, long_rows: DataFrame
) -> DataFrame:
    """Compute each candidate's ``gain``: its upper bound minus its tail entries' ``shortfall``."""
    lookups = lookup_join(left_entries, project(candidates, *CELL_KEY), "row")
    terms = lookup_join(lookups, long_rows, [*INNER_KEY, "column"], "left")
    in_head = f"{merit('sign * weight')} > {merit('sign * next_weight', 'next_column')}"
    shortfall_expr = f"if(weight IS NOT NULL AND {in_head}, 0D, factor * (base - coalesce(weight, 0)))"
    bounds = candidates.selectExpr(*CELL_KEY, "value", "0D AS lacking")
    combined = bounds.union(terms.selectExpr(*CELL_KEY, "0D", shortfall_expr))
    return aggregate_by_keys(
        combined, *CELL_KEY, gain="sum(value) - sum(lacking)", shortfall="sum(lacking)"
    )


def merit(value: str, column: str = "column") -> str:
    """Return a SQL struct sort key that ranks cells by value, with ties to the smaller column."""
    return f"struct({value} AS value, ~{column} AS precedence)"
