"""Per-tile matrix multiplication and top-k kernels. Spark partitions, shuffles and merges tiles."""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TERMS_PER_BATCH = 100_000
# Right-matrix rows with at least PANEL_LENGTH entries and the same first column form a panel.
# Columns present in at least MIN_PANEL_DENSITY of those rows are summed as dense vectors, which
# is about PANEL_SPEEDUP times faster.
PANEL_LENGTH = 256
MIN_PANEL_DENSITY = 0.5
PANEL_SPEEDUP = 5
# Flush a tile's per-column top-k buffer once it holds more than this many cells.
MOST_LEADERS = 500_000

# Takes the sums of a block of rows and their column ids, and returns a mask of candidate cells.
CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


class _DensePanel(NamedTuple):
    """Right-matrix rows stored densely over ``columns``, as a presence mask and weight matrices."""

    columns: np.ndarray
    present: np.ndarray
    weights: list[np.ndarray]


def multiply_tile(
    records: pa.Table | Iterable[pa.RecordBatch],
    order: Sequence[str] = (),
    sieve: CandidateFilter | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's product as sorted ``(row, column, value)`` cells, in batches of complete rows.

    Each record pairs a left-matrix column (``rows``, ``factors``) with the matching right-matrix
    row (``columns``, ``weights``). Terms are summed as if the records were sorted by ``order``,
    with panel terms last. Optional ``twin_factors`` and ``twin_weights`` produce a second product,
    ``twin_value``. A sum whose terms all come from one panel is emitted only if it passes the
    ``sieve`` prefilter.
    """
    tile = _unpack_batches(
        records.to_batches() if isinstance(records, pa.Table) else records, order
    )
    if not tile:
        return
    column_ids = tile["column_ids"]
    columns = tile["columns"]
    lengths = tile["n_columns"]
    prefixes = [prefix for prefix in ("", "twin_") if f"{prefix}factors" in tile]
    weights = [tile[f"{prefix}weights"] for prefix in prefixes]
    starts = lengths.cumsum() - lengths
    panels, record_panels, record_slots, n_sparse = _build_panels(
        columns, weights, starts, lengths
    )
    in_panel = np.zeros(len(column_ids), bool)
    for panel in panels:
        in_panel[panel.columns] = True

    record_order = np.lexsort(
        [*(tile.pop(name) for name in reversed(order)), record_panels]
    )
    widths = np.array([*(len(panel.columns) for panel in panels), 0])
    costs = 1 + n_sparse + widths[record_panels] // PANEL_SPEEDUP
    row_nnz, row_costs, entry_records, *values = _group_entries_by_row(
        tile, prefixes, record_order, costs
    )
    offsets = np.append(0, row_nnz.cumsum())
    # A panel's dense sums use memory regardless of how few terms they have.
    row_costs += widths[record_panels[entry_records[offsets[1:] - 1]]]

    for chunk in _batch_slices(row_costs):
        entries = slice(offsets[chunk.start], offsets[chunk.stop])
        record_idx, factors = entry_records[entries], [
            v[entries].astype(float) for v in values
        ]
        row, panel = (
            np.arange(chunk.stop - chunk.start).repeat(row_nnz[chunk]),
            record_panels[record_idx],
        )
        with np.errstate(over="ignore", invalid="ignore"):
            parts = [
                _compute_sparse_terms(
                    row,
                    starts[record_idx],
                    n_sparse[record_idx],
                    factors,
                    columns,
                    weights,
                )
            ]
            panel_ids = np.unique(panel[panel >= 0])
            if sieve and len(panel_ids):
                overlap = np.flatnonzero(in_panel.take(parts[0][1]))
                sparse_coords = [axis[overlap] for axis in parts[0][:2]]
                panel_changes = (
                    (np.diff(row) == 0) & (np.diff(panel) != 0) & (panel[:-1] >= 0)
                )
                single_panel = (
                    np.bincount(row[1:][panel_changes], minlength=row[-1] + 1) == 0
                )
            for panel_id in panel_ids:
                entry_mask, col_idx = panel == panel_id, panels[panel_id].columns
                panel_args = (
                    row[entry_mask],
                    record_slots[record_idx[entry_mask]],
                    [f[entry_mask] for f in factors],
                )
                row_idx, cell_mask, *sums = _multiply_panel(
                    panels[panel_id], *panel_args
                )
                if sieve:
                    complete = (
                        cell_mask
                        & single_panel[row_idx, None]
                        & ~_grid_membership_mask(row_idx, col_idx, *sparse_coords)
                    )
                    scores = np.where(complete & ~np.isnan(sums[0]), sums[0], -np.inf)
                    cell_mask &= ~complete | sieve(scores, column_ids[col_idx])
                cells = np.divmod(np.flatnonzero(cell_mask), len(col_idx))
                parts.append(
                    [
                        row_idx[cells[0]],
                        col_idx[cells[1]],
                        *(total[cells] for total in sums),
                    ]
                )
        row_idx, col_idx, *products = map(np.concatenate, zip(*parts))
        if not len(row_idx):
            continue
        # Reindex to the columns in use so that cell keys stay dense however wide the tile is.
        used_cols, col_codes = _unique_with_inverse(col_idx.astype(np.intp))
        keys, cell_idx = _unique_with_inverse(row_idx * len(used_cols) + col_codes)
        row_idx = keys // len(used_cols)
        ids = [
            tile["row_ids"][chunk][row_idx],
            column_ids[used_cols][keys - row_idx * len(used_cols)],
        ]
        totals = [np.bincount(cell_idx, terms) for terms in products]
        yield pa.record_batch(
            ids + totals, ["row", "column", *(f"{p}value" for p in prefixes)]
        )


def make_row_prefilter(k: int, decimals: int | None = None) -> CandidateFilter:
    """Return a candidate filter that passes every cell ``top_k_per_row`` could keep."""

    def prefilter(sums: np.ndarray, _: np.ndarray) -> np.ndarray:
        scores = sums if decimals is None else sums.round(decimals)
        kth = -min(k, sums.shape[1])
        thresholds = np.partition(scores, kth)[:, kth, None]
        mask = scores >= thresholds
        if np.count_nonzero(mask) > 2 * k * len(mask):
            # Fewer than k sums exceed the threshold, so the first k ties are in the first 2k candidates.
            mask &= (
                (scores > thresholds)
                | (mask.cumsum(axis=1) <= 2 * k)
                | np.isneginf(thresholds)
            )
        return mask

    return prefilter


def top_k_per_row(
    cells: pa.RecordBatch, k: int, decimals: int | None = None
) -> pa.RecordBatch:
    """Keep each row's ``k`` largest cells, breaking ties by input order and ranking NaN last."""
    rows = cells["row"].to_numpy()
    values = cells["value"].to_numpy()
    scores = np.fmax(values if decimals is None else values.round(decimals), -np.inf)
    row_starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    lengths = np.diff(row_starts, append=len(rows))
    candidates = np.arange(len(rows))
    if len(rows) > k * len(row_starts):
        # Split each row into k segments: the smallest segment maximum is a lower bound for its top k.
        segment_starts = row_starts[:, None] + lengths[:, None] * np.arange(k) // k
        thresholds = (
            np.maximum.reduceat(scores, segment_starts.ravel())
            .reshape(-1, k)
            .min(axis=1)
        )
        candidates = np.flatnonzero(scores >= thresholds.repeat(lengths))
    order = candidates[
        np.lexsort(
            (np.isnan(values[candidates]), -scores[candidates], rows[candidates])
        )
    ]
    return cells.take(
        order[np.arange(len(order)) - rows[order].searchsorted(rows[order]) < k]
    )


class ColumnTopK:
    """Finds each column's ``k`` largest cells in a tile, as ``top_k_per_row`` does for rows."""

    def __init__(self, k: int, decimals: int | None = None):
        self._k, self._decimals = k, decimals
        # Columns that already have ``k`` cells, and their thresholds (the k-th largest score).
        self._columns = np.empty(0, np.int64)
        self._bars = np.empty(0)

    def sieve(self, sums: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return a mask of the sums that meet their column's current top-k threshold, if any."""
        if not len(self._columns):
            return np.ones(sums.shape, bool)
        positions = self._columns[:-1].searchsorted(columns)
        return (self._merit(sums) >= self._bars[positions]) | (
            self._columns[positions] != columns
        )

    def pick(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a superset of each column's top-k cells, which is exact unless flushed early."""
        buffered, n_new, n_retained = [], 0, 0
        for cells in batches:
            mask = self.sieve(cells["value"].to_numpy(), cells["column"].to_numpy())
            buffered.append(cells.filter(mask))
            n_new += len(buffered[-1])
            if n_new > max(TERMS_PER_BATCH, n_retained // 2):
                buffered, n_new = [self._best(buffered)], 0
                if (n_retained := len(buffered[0])) > MOST_LEADERS:
                    yield buffered.pop()
                    n_retained = 0
        if any(map(len, buffered)):
            yield self._best(buffered)

    def _best(self, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        cells = pa.concat_batches(held)
        held.clear()
        columns = cells["column"].to_numpy()
        values = cells["value"].to_numpy()
        # The sort is stable, and tied cells within a column are buffered in row order.
        order = np.lexsort((np.isnan(values), -self._merit(values), columns))
        ranks = np.arange(len(order)) - columns[order].searchsorted(columns[order])
        kth_idx = order[ranks == self._k - 1]
        self._columns, self._bars = columns[kth_idx], self._merit(values[kth_idx])
        return cells.take(order[ranks < self._k])

    def _merit(self, values: np.ndarray) -> np.ndarray:
        return np.fmax(
            values if self._decimals is None else values.round(self._decimals), -np.inf
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _build_panels(
    columns: np.ndarray,
    weights: list[np.ndarray],
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[list[_DensePanel], np.ndarray, np.ndarray, np.ndarray]:
    """Return the dense panels, and each right-matrix row's panel index (-1 if none) and slot.

    Entries outside a row's panel are moved to the front of the row in place. The last array
    returned holds the number of these sparse entries per row.
    """
    panels, n_sparse, (record_panels, record_slots) = (
        [],
        lengths.copy(),
        np.full((2, len(lengths)), -1),
    )
    by_first_column = defaultdict(list)
    # Skip weights that need float64 precision: reordering their terms would change the rounding.
    for record_idx in np.flatnonzero(
        (lengths >= PANEL_LENGTH) & (weights[0].dtype == np.float32)
    ):
        entries = slice(starts[record_idx], starts[record_idx] + lengths[record_idx])
        by_first_column[columns[entries].min()].append((record_idx, entries))
    for members in (
        members for members in by_first_column.values() if len(members) > 1
    ):
        column_counts = pa.chunked_array(
            [columns[entries] for _, entries in members]
        ).value_counts()
        distinct_cols, counts = (field.to_numpy() for field in column_counts.flatten())
        dense_cols = np.sort(distinct_cols[counts >= MIN_PANEL_DENSITY * len(members)])
        if len(dense_cols) < MIN_PANEL_DENSITY * PANEL_LENGTH:
            continue
        shape = len(members), len(dense_cols)
        panel = _DensePanel(
            dense_cols,
            np.zeros(shape, bool),
            [np.zeros(shape, w.dtype) for w in weights],
        )
        for slot, (record_idx, entries) in enumerate(members):
            positions = dense_cols.searchsorted(columns[entries]).clip(
                max=len(dense_cols) - 1
            )
            in_panel = dense_cols[positions] == columns[entries]
            panel.present[slot, positions[in_panel]] = True
            # A row with duplicate column indices cannot be stored as a dense vector.
            if panel.present[slot].sum() == in_panel.sum():
                (
                    record_panels[record_idx],
                    record_slots[record_idx],
                    n_sparse[record_idx],
                ) = (len(panels), slot, (~in_panel).sum())
                for matrix, values in zip(panel.weights, weights):
                    matrix[slot, positions[in_panel]] = values[entries][in_panel]
                for values in (columns, *weights):
                    values[entries][: n_sparse[record_idx]] = values[entries][~in_panel]
        panels.append(panel)
    return panels, record_panels, record_slots, n_sparse


def _multiply_panel(
    panel: _DensePanel, row: np.ndarray, slots: np.ndarray, factors: list[np.ndarray]
) -> list[np.ndarray]:
    """Return the left-matrix rows that use a panel, a mask of their populated cells, and the sums."""
    row_starts = np.flatnonzero(np.diff(row, prepend=-1))
    shape = len(row_starts), len(panel.columns)
    cell_mask = np.zeros(shape, bool)
    sums = [np.zeros(shape) for _ in factors]
    all_finite = np.isfinite(factors).all()
    step = max(1, TERMS_PER_BATCH // shape[1])
    for i, (row_start, row_end) in enumerate(
        pairwise([*row_starts.tolist(), len(row)])
    ):
        for start in range(row_start, row_end, step):
            chunk = slice(start, min(start + step, row_end))
            present = panel.present.take(slots[chunk], axis=0)
            cell_mask[i] |= present.any(axis=0)
            for total, matrix, factor in zip(sums, panel.weights, factors):
                terms = matrix.take(slots[chunk], axis=0).astype(float, copy=False)
                terms *= factor[chunk, None]
                if not all_finite:
                    terms[~present] = 0
                if start > row_start:
                    terms[0] += total[i]
                terms.sum(axis=0, out=total[i])
    return [row[row_starts], cell_mask, *sums]


def _compute_sparse_terms(
    row: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    factors: list[np.ndarray],
    columns: np.ndarray,
    weights: list[np.ndarray],
) -> list[np.ndarray]:
    """Return the rows, columns and values of the terms outside panels.

    A row with more than ``TERMS_PER_BATCH`` terms is passed in alone and aggregated in batches.
    """

    def expand_terms(chunk: slice) -> list[np.ndarray]:
        term_idx = concat_ranges(starts[chunk], counts[chunk])
        products = (
            f[chunk].repeat(counts[chunk]) * w[term_idx]
            for f, w in zip(factors, weights)
        )
        return [columns[term_idx], *products]

    if row[-1] or counts.sum() <= TERMS_PER_BATCH:
        return [row.repeat(counts), *expand_terms(slice(None))]
    width = int(columns.max()) + 1
    cell_mask = np.zeros(width, bool)
    sums = np.zeros((len(factors), width))
    for col_idx, *products in map(expand_terms, _batch_slices(counts)):
        cell_mask[col_idx] = True
        for total, terms in zip(sums, products):
            np.add.at(total, col_idx, terms)
    col_idx = np.flatnonzero(cell_mask)
    return [np.zeros_like(col_idx), col_idx, *sums[:, col_idx]]


def _grid_membership_mask(
    grid_rows: np.ndarray,
    grid_columns: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Return a mask over the grid of two sorted axes, set at the given ``(rows, columns)`` cells."""
    i = grid_rows[:-1].searchsorted(rows)
    j = grid_columns[:-1].searchsorted(columns)
    in_grid = (grid_rows[i] == rows) & (grid_columns[j] == columns)
    mask = np.zeros((len(grid_rows), len(grid_columns)), bool)
    mask[i[in_grid], j[in_grid]] = True
    return mask


def _batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Split items into slices totalling about ``TERMS_PER_BATCH``. Oversized items get their own."""
    batch_ids = (sizes.cumsum() - sizes) // TERMS_PER_BATCH
    batch_starts = np.flatnonzero(
        (np.diff(batch_ids, prepend=-1) > 0) | (sizes > TERMS_PER_BATCH)
    )
    return (slice(*bounds) for bounds in pairwise([*batch_starts.tolist(), len(sizes)]))


def _group_entries_by_row(
    tile: dict[str, np.ndarray],
    prefixes: list[str],
    record_order: np.ndarray,
    costs: np.ndarray,
) -> list[np.ndarray]:
    """Pop the left-matrix entries from a tile and group them by row with a batched counting sort.

    Returns each row's entry count and the sum of its records' ``costs``, then each entry's record
    index and factors. Within a row, entries follow ``record_order``.
    """
    rows = tile.pop("rows")
    counts = tile.pop("n_rows")
    factors = [tile.pop(f"{prefix}factors") for prefix in prefixes]
    row_nnz, row_costs = np.zeros((2, len(tile["row_ids"])), np.int64)
    for start in range(0, len(rows), TERMS_PER_BATCH):
        np.add.at(row_nnz, rows[start : start + TERMS_PER_BATCH], 1)
    write_offsets = row_nnz.cumsum() - row_nnz
    starts = counts.cumsum() - counts
    entry_records = np.empty(len(rows), _index_dtype(len(counts)))
    grouped_factors = list(map(np.empty_like, factors))
    for chunk in _batch_slices(counts[record_order]):
        record_idx = record_order[chunk]
        entries = concat_ranges(starts[record_idx], counts[record_idx])
        by_row = np.argsort(rows[entries], kind="stable")
        record_idx = record_idx.repeat(counts[record_idx])[by_row]
        entries = entries[by_row]
        row, row_starts, n_entries = np.unique(
            rows[entries], return_index=True, return_counts=True
        )
        positions = concat_ranges(write_offsets[row], n_entries)
        write_offsets[row] += n_entries
        row_costs[row] += np.add.reduceat(costs[record_idx], row_starts)
        entry_records[positions] = record_idx
        for target, source in zip(grouped_factors, factors):
            target[positions] = source[entries]
    return [row_nnz, row_costs, entry_records, *grouped_factors]


def _unpack_batches(
    batches: Iterable[pa.RecordBatch], scalars: Sequence[str]
) -> dict[str, np.ndarray]:
    """Stream records into flat, downcast arrays, so that no batch has to stay in memory.

    ``rows`` and ``columns`` are encoded as indices into the sorted ``row_ids`` and ``column_ids``.
    """
    parts = defaultdict(list)
    for arrays in map(partial(_copy_in_chunks, scalars=scalars), batches):
        for name, array in arrays:
            parts[name].append(array)
        arrays.clear()
    if not parts:
        return {}
    tile = {}
    for axis in ("row", "column"):
        chunk_ids = parts.pop(f"{axis}_ids")
        codes = parts[f"{axis}s"]
        tile[f"{axis}_ids"] = ids = reduce(_merged, chunk_ids)
        for i in reversed(range(len(codes))):
            codes[i] = ids.searchsorted(chunk_ids.pop()).astype(_index_dtype(len(ids)))[
                codes[i]
            ]
    return tile | {name: np.concatenate(parts.pop(name)) for name in list(parts)}


def _copy_in_chunks(
    batch: pa.RecordBatch, scalars: Sequence[str]
) -> list[tuple[str, np.ndarray]]:
    """Copy a batch in small chunks, since a few thousand records may hold most of a tile."""
    if not len(batch):
        return []
    arrays = [(name, batch[name].to_numpy().copy()) for name in scalars]
    sizes = [
        np.diff(batch[name].offsets).astype(np.int64) for name in ("rows", "columns")
    ]
    arrays += zip(("n_rows", "n_columns"), sizes)
    for chunk in _batch_slices(sum(sizes)):
        for name in batch.schema.names:
            if name.endswith(("factors", "weights")):
                arrays.append(
                    (
                        name,
                        _downcast_if_lossless(batch[name][chunk].flatten().to_numpy()),
                    )
                )
        for axis in ("row", "column"):
            encoded = batch[f"{axis}s"][chunk].flatten().dictionary_encode()
            ids, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
            codes = inverse.astype(_index_dtype(len(ids))).take(
                encoded.indices.to_numpy()
            )
            arrays += [(f"{axis}_ids", ids), (f"{axis}s", codes)]
    return arrays


def _merged(ids: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Return the sorted union of two sorted arrays of distinct ids."""
    positions = ids.searchsorted(more)
    is_new = positions == ids.searchsorted(more, "right")
    return np.insert(ids, positions[is_new], more[is_new])


def _index_dtype(n: int) -> type:
    return np.uint16 if n <= 2**16 else np.int32


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Copy a float64 array, downcasting to float32 if no precision is lost."""
    with np.errstate(over="ignore"):
        downcast = values.astype(np.float32)
    return (
        downcast if ((downcast == values) | np.isnan(values)).all() else values.copy()
    )


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices, avoiding a sort for dense keys."""
    size = keys.max(initial=0) + 1
    if size > 16 * len(keys):
        return np.unique(keys, return_inverse=True)
    present = np.zeros(size, bool)
    positions = np.empty(size, np.intp)
    present[keys] = True
    distinct = np.flatnonzero(present)
    positions[distinct] = np.arange(len(distinct))
    return distinct, positions[keys]
