"""Tiled multiplication of large sparse matrices.

A join followed by a sum gives the same result, but creates a Spark row for every partial product
and, unless one matrix can be broadcast, shuffles them all. Scoring has hundreds of partial products
per rating. Here the left rows are hash-partitioned into blocks and the right columns into stripes.
A tile receives one block, plus one copy of the stripe's slice of each right row that the block
references. Partial products are summed within the tile, in ordinary floating point, and are never
shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, collect_list, isnan

from shelfmate.functions import kernels
from shelfmate.functions.keys import hash_bucket
from shelfmate.operators.joins import (
    fits_broadcast,
    semi_join,
    lookup_join,
    many_to_many_join,
)
from shelfmate.operators.locality import assign_neighbourhoods
from shelfmate.operators.windows import top_k
from shelfmate.session import MATRIX_TILE_ENTRIES, run_concurrently
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import (
    union_by_position,
    filter_rows,
    get_max_row_count,
    project,
    union_with_source,
    aggregate_by_keys,
)

# A left and a right matrix, each a DataFrame of row id, column id and value.
MatrixProduct = tuple[DataFrame, DataFrame]
# Takes a tile's cells, in batches of complete rows, and its row and column attribute tables.
TileReducer = Callable[
    [Iterator[pa.RecordBatch], pa.Table, pa.Table], Iterator[pa.RecordBatch]
]

# Join key between left columns and right rows.
INNER_KEY = ["inner", "product"]
LEFT_COLUMNS = [*INNER_KEY, "row", "factor"]
RIGHT_COLUMNS = [*INNER_KEY, "column", "weight"]
CELL_KEY = ["row", "column"]
# Each block is replicated to every stripe, so blocks are kept smaller than stripes.
STRIPE_TO_BLOCK_RATIO = 4
# Number of blocks to which one task replicates the slices of a hot right row.
SLICES_PER_TASK = 16
# Minimum number of left entries at which it pays to build blocks that reference few right rows.
MIN_ENTRIES_FOR_LOCALITY = 4_000_000


@dataclass(frozen=True)
class Factors:
    """A sum of matrix products, stored as a ``LEFT_COLUMNS`` table and a ``RIGHT_COLUMNS`` table.

    Additional integer columns on the left are labels. Entries with different labels are multiplied
    separately, and the output cells carry their labels. The ``(row, column)`` cells listed in
    ``excluded`` are omitted from every result.
    """

    left: DataFrame
    right: DataFrame
    excluded: DataFrame | None = None

    @classmethod
    def of(cls, *products: MatrixProduct, unseen_only: bool = False) -> "Factors":
        """Materialize the matrices. ``unseen_only`` excludes the cells in the first left matrix."""
        write_tasks = [
            partial(materialize, matrix) for product in products for matrix in product
        ]
        matrices = run_concurrently(products[0][0].sparkSession, write_tasks)
        lefts = [
            _entries(m, i, "row", "inner", "factor")
            for i, m in enumerate(matrices[::2])
        ]
        rights = [
            _entries(m, i, "inner", "column", "weight")
            for i, m in enumerate(matrices[1::2])
        ]
        excluded = project(lefts[0], "row", column="inner") if unseen_only else None
        return cls(union_by_position(*lefts), union_by_position(*rights), excluded)

    def transposed(self) -> "Factors":
        return Factors(
            project(self.right, *INNER_KEY, row="column", factor="weight"),
            project(self.left, *INNER_KEY, column="row", weight="factor"),
            self.excluded and project(self.excluded, row="column", column="row"),
        )

    def of_rows(self, rows: DataFrame) -> "Factors":
        """Filter the factors to the entries needed to compute the given result rows."""
        row_ids = project(rows, "row")
        left = materialize(lookup_join(self.left, row_ids, "row", "left_semi"))
        return Factors(
            left,
            materialize(semi_join(self.right, project(left, *INNER_KEY))),
            self.excluded
            and materialize(lookup_join(self.excluded, row_ids, "row", "left_semi")),
        )

    def cells(
        self,
        best: int | None = None,
        decimals: int | None = None,
        keep: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
        per: Literal["row", "column"] = "row",
    ) -> DataFrame:
        """Return ``(row, column, value)`` for every cell with a partial product, even a zero sum.

        With ``best``, each tile emits only that many cells per row: the largest after rounding to
        ``decimals``, with ties broken by the smaller column. A row may span tiles, so rank the
        output afterwards. With ``per="column"``, each tile emits at least the top cells of each
        column, with ties broken by the smaller row. ``keep`` filters cells within their tile,
        before the top-k selection.
        """
        labels = [name for name in self.left.columns if name not in LEFT_COLUMNS]

        def compute_tile_cells(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            column_top_k = (
                kernels.ColumnTopK(best, decimals) if best and per == "column" else None
            )
            prefilter = (
                column_top_k.sieve
                if column_top_k
                else kernels.make_row_prefilter(best, decimals)
            )
            results = kernels.multiply_tile(
                batches, INNER_KEY, prefilter if best and not keep else None
            )
            results = filter(len, map(keep, results)) if keep else results
            if column_top_k:
                results = column_top_k.pick(results)
            elif best:
                results = (
                    kernels.top_k_per_row(cells, best, decimals) for cells in results
                )
            for cells in results:
                for name, label in zip(labels, key[1:]):
                    cells = cells.append_column(name, pa.repeat(label, len(cells)))
                yield cells

        left, right = self._spoilt(
            project(self.left, *labels, *LEFT_COLUMNS),
            project(self.right, *RIGHT_COLUMNS),
        )
        schema = "row bigint, column bigint, value double" + "".join(
            f", {n} int" for n in labels
        )
        blocked, *grid = _plan_tile_grid(left, right, labels)
        tiles = _tiles(blocked, right, *grid).groupBy("tile", *labels)
        cells = tiles.applyInArrow(compute_tile_cells, schema)
        return cells.filter("NOT isnan(value)") if self.excluded else cells

    def tiled(self) -> "Tiles":
        """Partition an unlabelled product into tiles that support repeated passes over its cells.

        Entries may have a ``twin_factor`` and a ``twin_weight``: the values of a second product
        with the same sparsity pattern.
        """
        left, right = self._spoilt(self.left, self.right)
        blocked, *grid = _plan_tile_grid(left, right, [])
        records = _tiles(blocked, right, *grid, gather=False)
        sides = records.selectExpr(
            "tile", "posexplode(array(rows, columns)) AS (side, ids)"
        )
        tile_index = materialize(
            sides.selectExpr("tile", "side", "explode(ids) AS id").distinct()
        )
        return Tiles(records, tile_index, math.prod(grid))

    def _spoilt(self, left: DataFrame, right: DataFrame) -> MatrixProduct:
        """Append a product that masks the excluded cells with NaN, so top-k selection skips them."""
        if not self.excluded:
            return left, right
        join_key = {"inner": "column", "product": "-1"}
        factors = {
            name: "double('NaN')" for name in left.columns if name.endswith("factor")
        }
        weights = {name: "1D" for name in right.columns if name.endswith("weight")}
        nan_mask = project(self.excluded, **join_key, row="row", **factors)
        identity = project(
            aggregate_by_keys(self.excluded, "column"),
            **join_key,
            column="column",
            **weights,
        )
        return union_by_position(left, nan_mask), union_by_position(right, identity)


@dataclass(frozen=True)
class Tiles:
    """A tiled product too large to materialize. Each pass recomputes and reduces its cells.

    ``places`` maps each ``id`` to every ``tile`` it occurs in; ``side`` is 0 for a row id and 1 for
    a column id.
    """

    records: DataFrame
    places: DataFrame
    n_tiles: int

    def digest(
        self,
        reducer: TileReducer,
        schema: str,
        rows: DataFrame | None = None,
        columns: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``reducer`` to the non-NaN cells of each tile and return its output.

        ``rows`` and ``columns`` are attribute tables keyed by their first column. Each tile
        receives the attributes of its own ids, sorted by that key, which is renamed to ``id``.
        """
        sides = []
        for side, attributes in enumerate([rows, columns]):
            side_df = filter_rows(
                self.places, f"side = {side}" if attributes else "false"
            )
            if attributes:
                key, *attribute_cols = attributes.columns
                side_df = lookup_join(
                    side_df, project(attributes, *attribute_cols, id=key), "id"
                )
            sides.append(side_df)
        source_columns = [table.columns for table in (*sides, self.records)]

        def reduce_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            attribute_buffers = [], []

            def iter_records() -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    source = batch["source"].to_numpy()
                    parts = [
                        batch.select(cols).filter(source == i)
                        for i, cols in enumerate(source_columns)
                    ]
                    for buffer, part in zip(attribute_buffers, parts):
                        buffer.append(part)
                    yield parts[-1]

            cells = kernels.multiply_tile(iter_records(), INNER_KEY)
            if (first := next(cells, None)) is not None:
                cells = chain([first], cells)
                valid_cells = (
                    batch.filter(pc.invert(pc.is_nan(batch["value"])))
                    for batch in cells
                )
                tables = [
                    pa.Table.from_batches(buffer).sort_by("id")
                    for buffer in attribute_buffers
                ]
                for buffer in attribute_buffers:
                    buffer.clear()
                yield from reducer(filter(len, valid_cells), *tables)

        tiles = (
            union_with_source(*sides, self.records)
            .repartitionById(self.n_tiles, "tile")
            .groupBy("tile")
        )
        return tiles.applyInArrow(reduce_tile, schema)


def multiply(*products: MatrixProduct, unseen_only: bool = False) -> DataFrame:
    """Multiply each pair of matrices and return the sum as ``(row, column, value)``."""
    return Factors.of(*products, unseen_only=unseen_only).cells()


def multiply_top_k(
    *products: MatrixProduct,
    k: int,
    per: Literal["row", "column"] = "row",
    decimals: int | None = None,
    unseen_only: bool = False,
) -> DataFrame:
    """Like ``multiply``, but keep the ``k`` largest cells of each row or column, with a ``rank``.

    Values are compared after rounding to ``decimals``, if given. Ties are broken by the smaller id,
    and NaN sorts last. Cells outside a tile's top ``k`` are dropped before the shuffle.
    """
    factors = Factors.of(*products, unseen_only=unseen_only)
    if per == "row":
        return rank_cells(factors.cells(k, decimals), k, decimals)
    ranked = rank_cells(factors.transposed().cells(k, decimals), k, decimals)
    return ranked.selectExpr("column AS row", "row AS column", "value", "rank")


def rank_cells(cells: DataFrame, k: int, decimals: int | None = None) -> DataFrame:
    """Merge the per-tile candidates into the overall top ``k`` cells of each row."""
    value = col("value") if decimals is None else F.round("value", decimals)
    return top_k(cells, "row", [isnan(value), value.desc(), asc("column")], k)


def entries_per_block(table: DataFrame) -> int:
    """Return the approximate number of left entries per tile."""
    return max(1, MATRIX_TILE_ENTRIES.get(table.sparkSession) // STRIPE_TO_BLOCK_RATIO)


def _entries(matrix: DataFrame, product_index: int, *names: str) -> DataFrame:
    row, column, value, *labels = matrix.columns
    cast_exprs = [f"bigint(`{row}`)", f"bigint(`{column}`)", f"double(`{value}`)"]
    columns = dict(zip(names, cast_exprs)) | {name: f"int({name})" for name in labels}
    return project(matrix, product=str(product_index), **columns)


def _tiles(
    blocked: DataFrame,
    right: DataFrame,
    n_blocks: int,
    n_stripes: int,
    gather: bool = True,
) -> DataFrame:
    """Join left and right slices into tiles. ``gather`` puts each ``tile`` in its own partition."""
    striped = right.withColumn("stripe", hash_bucket(n_stripes, "column"))
    stripes = _pack_slices(striped, "column", "weight")
    if n_stripes == 1 and fits_broadcast(right):
        blocks = blocked.withColumnRenamed("block", "tile").repartitionById(
            n_blocks, "tile"
        )
        return _pack_slices(blocks, "row", "factor").join(broadcast(stripes), INNER_KEY)
    write_tasks = [
        partial(materialize, side)
        for side in (_pack_slices(blocked, "row", "factor"), stripes)
    ]
    blocks, stripes = run_concurrently(right.sparkSession, write_tasks)
    tiles = many_to_many_join(
        blocks, stripes, INNER_KEY, ["inner", "block"], SLICES_PER_TASK
    ).selectExpr("*", f"block * {n_stripes} + stripe AS tile")
    return tiles.repartitionById(n_blocks * n_stripes, "tile") if gather else tiles


def _pack_slices(entries: DataFrame, index_col: str, value: str) -> DataFrame:
    """Pack entries into parallel arrays, which are far cheaper to copy and transfer than rows."""
    array_cols = [
        name for name in (index_col, value, f"twin_{value}") if name in entries.columns
    ]
    # collect_list skips nulls, which would misalign the arrays.
    non_null = entries.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in array_cols)
    )
    aggs = (collect_list(name).alias(f"{name}s") for name in array_cols)
    return non_null.groupBy(
        *(name for name in entries.columns if name not in array_cols)
    ).agg(*aggs)


def _plan_tile_grid(
    left: DataFrame, right: DataFrame, labels: list[str]
) -> tuple[DataFrame, int, int]:
    """Choose block and stripe counts so that every tile fits in a task and every core has a tile.

    Returns the left entries with their ``block``, the block count and the stripe count. Striping
    fragments short right rows into tiny slices, so a large product first tries clustering similar
    rows into blocks, and then smaller blocks.
    """
    spark, left_cols, partition_key = left.sparkSession, left.columns, "row"
    capacity = MATRIX_TILE_ENTRIES.get(spark)
    n_blocks = max(1, math.ceil(get_max_row_count(left) / entries_per_block(left)))
    max_load = get_max_row_count(right)
    if n_blocks > 1 and max_load > capacity:
        row_lengths = materialize(aggregate_by_keys(right, *INNER_KEY, n="count(*)"))
        if is_large := get_max_row_count(left) >= MIN_ENTRIES_FOR_LOCALITY:
            rows = assign_neighbourhoods(left, "row", "inner", entries_per_block(left))
            partition_key = "neighbourhood"
            left = materialize(
                lookup_join(left, project(rows, "row", partition_key), "row")
            )

        def measure_max_load(n: int) -> int:
            block_keys = left.select(
                *INNER_KEY, hash_bucket(n, partition_key, *labels).alias("block")
            ).distinct()
            loads = aggregate_by_keys(
                lookup_join(block_keys, row_lengths, INNER_KEY), "block", load="sum(n)"
            )
            return loads.agg(F.max("load")).first()[0] or 0

        max_load = measure_max_load(n_blocks)
        n_finer_blocks = 2 * n_blocks * math.ceil(max_load / capacity)
        if (
            is_large
            and max_load > capacity
            and (finer_load := measure_max_load(n_finer_blocks)) <= capacity
        ):
            n_blocks, max_load = n_finer_blocks, finer_load
    n_stripes = max(1, math.ceil(max_load / capacity))
    cores = spark.sparkContext.defaultParallelism
    if n_stripes > n_blocks:
        n_stripes = max(n_stripes, math.ceil(cores / n_blocks))
    else:
        # Using a multiple of the block count subdivides the measured blocks, so no tile can grow.
        n_blocks *= math.ceil(cores / (n_blocks * n_stripes))
    block = hash_bucket(n_blocks, partition_key, *labels).alias("block")
    return left.select(*left_cols, block), n_blocks, n_stripes
