"""Minimum-cost repair of a role sequence using weighted CYK parsing.

A valid conversation is empty, or an optional system turn followed by user/assistant pairs. Each
nonterminal represents a valid run of turns and is named by the initials of its first and last
roles; ``""`` represents a span whose rows are all deleted. The grammar is in Chomsky normal form:

    xz -> xy y'z   if y' may follow y       xx -> a row that is kept or reassigned to role x
    N  -> "" N | N ""                       "" -> a row that is deleted

An inserted turn consumes no input row, so every cell is closed under insertions at both ends.

A cell stores the minimum ``(cost, edit_script)`` per nonterminal. Equal-cost edit scripts for the
same span are never prefixes of each other, so optimal subspans always combine into an optimal span.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import product

VALID_TRANSITIONS = ("su", "ua", "au")
NONTERMINALS = ("", "ss", "su", "sa", "uu", "ua", "au", "aa")
START_SYMBOLS = ("", "ua", "sa")
# Binary production rules as (parent, left child, right child).
PRODUCTION_RULES = [
    ((left + right)[:1] + (left + right)[-1:], left, right)
    for left, right in product(NONTERMINALS, repeat=2)
    if not left or not right or left[-1] + right[0] in VALID_TRANSITIONS
]
# Each row is encoded as its role's initial or one of these symbols, in uppercase if truncated.
OTHER_ROLE, UNUSABLE = "o", "x"
# Rows per chunk. The full CYK chart (all spans and splits) is computed within each chunk.
CHART_ROWS = 10
# Limits the per-worker cell cache to about 40 MB.
MAX_CACHED_CELLS = 30_000

ChartCell = dict[str, tuple[int, str]]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation, plus the penalty for a ``truncated`` row that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "inserting must cost something, and no cost may be negative"
            )


class ParseChart:
    """CYK chart memoized by span symbols, so identical spans are reused across conversations."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._insertions: ChartCell = dict.fromkeys(("uu", "aa"), (costs.insert, "I"))
        self._cells: dict[str, ChartCell] = {}

    def parse(self, symbols: str) -> ChartCell:
        """Return the chart cell that spans the whole symbol sequence."""
        starts = range(0, len(symbols), CHART_ROWS)
        return merge_cells(
            [self._fill(symbols[start : start + CHART_ROWS]) for start in starts]
        )

    def _fill(self, symbols: str) -> ChartCell:
        cells = self._cells
        if symbols not in cells:
            if len(cells) > MAX_CACHED_CELLS:
                cells.clear()
            for length in range(1, len(symbols) + 1):
                for start in range(len(symbols) - length + 1):
                    if (span := symbols[start : start + length]) not in cells:
                        cell = self._leaf(span) if length == 1 else {}
                        for split in range(1, length):
                            _apply_rules(cells[span[:split]], cells[span[split:]], cell)
                        cells[span] = self._close(cell)
        return cells[symbols]

    def _leaf(self, symbol: str) -> ChartCell:
        cell = {"": (self._costs.delete, "D")}
        if symbol != UNUSABLE:
            penalty = self._costs.truncated if symbol.isupper() else 0
            cell |= dict.fromkeys(("uu", "aa"), (self._costs.rerole + penalty, "R"))
            if symbol.lower() != OTHER_ROLE:
                cell[2 * symbol.lower()] = (penalty, "K")
        return cell

    def _close(self, cell: ChartCell) -> ChartCell:
        """Apply insertions at both ends until the cell reaches a fixed point."""
        while True:
            updated = dict(cell)
            _apply_rules(self._insertions, cell, updated)
            _apply_rules(cell, self._insertions, updated)
            if updated == cell:
                return cell
            cell = updated


@cache
def shared_chart(costs: EditCosts) -> ParseChart:
    """Return the worker's cached chart, which is reused across tasks."""
    return ParseChart(costs)


def merge_cells(cells: Sequence[ChartCell]) -> ChartCell:
    """Merge the cells of consecutive spans bottom-up, doubling the span length at each level.

    Any repair can be split at any row boundary into two valid runs, so every split point yields the
    same cell. One split per long span is enough, which keeps the work linear and the result exact.
    """
    while len(cells) > 1:
        merged = [
            _apply_rules(left, right, {})
            for left, right in zip(cells[::2], cells[1::2])
        ]
        cells = [*merged, *cells[2 * len(merged) :]]
    return cells[0] if cells else {"": (0, "")}


def min_cost_repair(cell: ChartCell) -> tuple[int, str]:
    """Return the minimum cost and edit script that turn a span into a valid conversation."""
    return min(
        cell[start_symbol] for start_symbol in START_SYMBOLS if start_symbol in cell
    )


def _apply_rules(left: ChartCell, right: ChartCell, cell: ChartCell) -> ChartCell:
    for parent, left_child, right_child in PRODUCTION_RULES:
        if left_child in left and right_child in right:
            (left_cost, left_edits), (right_cost, right_edits) = (
                left[left_child],
                right[right_child],
            )
            candidate = (left_cost + right_cost, left_edits + right_edits)
            if parent not in cell or candidate < cell[parent]:
                cell[parent] = candidate
    return cell
