"""Cached DataFrame size and materialization status, available without running a job.

Broadcast decisions never rely on Spark's estimates, which count compressed bytes and ignore the
growth from ``explode``. Sizes are measured instead, and the transformations below propagate those
measurements so that derived tables do not have to be measured again.
"""

from functools import reduce
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

WORD_BYTES = 8


class TableSize(NamedTuple):
    """A table's row count and approximate uncompressed size in memory."""

    rows: int
    bytes: int


class SizeEstimate(NamedTuple):
    """An upper bound on a table's size, whether it is exact, and whether the table is stored."""

    ceiling: TableSize | None = None
    exact: bool = False
    stored: bool = False


_size_cache: WeakKeyDictionary[DataFrame, SizeEstimate] = WeakKeyDictionary()


def known(table: DataFrame) -> SizeEstimate:
    return _size_cache.get(table, SizeEstimate())


def cache_size_estimate(table: DataFrame, estimate: SizeEstimate) -> DataFrame:
    _size_cache[table] = estimate
    return table


def size_aggregates(table: DataFrame) -> list[Column]:
    """Return the ``_rows`` and ``_bytes`` aggregates used to build a ``TableSize``."""
    variable_terms = [
        term
        for f in table.schema
        for term in _variable_size_terms(_quote_field_name(f), f.dataType)
    ]
    fixed_term = f"count(*) * {WORD_BYTES * (len(table.schema) + 1)}"
    size_sql = " + ".join(
        [fixed_term, *(f"coalesce(sum({term}), 0)" for term in variable_terms)]
    )
    return [F.expr("count(*) AS _rows"), F.expr(f"{size_sql} AS _bytes")]


def get_size(table: DataFrame) -> TableSize:
    """Return a table's size, running one job to measure it unless the exact size is cached."""
    if not known(table).exact:
        measured_size = TableSize(*table.agg(*size_aggregates(table)).first())
        cache_size_estimate(
            table, known(table)._replace(ceiling=measured_size, exact=True)
        )
    return known(table).ceiling


def get_max_row_count(table: DataFrame) -> int:
    """Return an upper bound on the row count, measuring the table only if no bound is cached."""
    return (known(table).ceiling or get_size(table)).rows


def project(table: DataFrame, /, *columns: str, **named: str) -> DataFrame:
    """Select columns and aliased SQL expressions, which must be cheap and not grow any value."""
    projected = table.selectExpr(
        *columns, *(f"{sql} AS `{name}`" for name, sql in named.items())
    )
    return cache_size_estimate(
        projected, known(table)._replace(ceiling=_derive_size_bound(table, projected))
    )


def aggregate_by_keys(table: DataFrame, /, *keys: str, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute aliased SQL aggregates, which must have fixed-width types."""
    columns = [F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
    aggregated = (
        table.groupBy(*keys).agg(*columns)
        if columns
        else table.select(*keys).distinct()
    )
    return inherit_size_bound(table, aggregated)


def inherit_size_bound(source: DataFrame, derived: DataFrame) -> DataFrame:
    """Propagate the size bound of ``source`` to a table with no more rows and no larger values."""
    return cache_size_estimate(
        derived, SizeEstimate(_derive_size_bound(source, derived))
    )


def filter_rows(table: DataFrame, condition: str | Column) -> DataFrame:
    """Filter rows by ``condition``, keeping the input size as an upper bound."""
    return cache_size_estimate(
        table.filter(condition), known(table)._replace(exact=False)
    )


def union_by_position(*tables: DataFrame) -> DataFrame:
    """Union tables by column position and sum their size bounds."""
    bounds, exact, stored = zip(*map(known, tables))
    total = TableSize(*map(sum, zip(*bounds))) if all(bounds) else None
    return cache_size_estimate(
        reduce(DataFrame.union, tables), SizeEstimate(total, all(exact), all(stored))
    )


def union_with_source(*tables: DataFrame) -> DataFrame:
    """Union tables with different schemas, adding each table's index as a ``source`` column.

    Missing array columns default to empty, since Spark takes quadratic time to transfer null
    arrays to Python.
    """
    defaults = {
        f.name: (array() if isinstance(f.dataType, ArrayType) else lit(None)).cast(
            f.dataType
        )
        for table in tables
        for f in table.schema
    }
    aligned = (
        df.withColumns(
            {c: default for c, default in defaults.items() if c not in df.columns}
        )
        for df in tables
    )
    return union_by_position(
        *(df.select(*defaults, lit(i).alias("source")) for i, df in enumerate(aligned))
    )


def _derive_size_bound(source: DataFrame, derived: DataFrame) -> TableSize | None:
    """Return a size bound for a table with no more rows and no larger values than ``source``."""
    size = known(source).ceiling
    if size is None:
        return None
    added_columns = len(derived.columns) - len(source.columns)
    return TableSize(size.rows, size.bytes + size.rows * WORD_BYTES * added_columns)


def _quote_field_name(field: StructField) -> str:
    return f"`{field.name.replace('`', '``')}`"


def _variable_size_terms(expr: str, data_type: DataType) -> list[str]:
    """Return SQL terms for the bytes a value uses beyond its fixed-width slot in a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return [f"octet_length({expr})"]
    if isinstance(data_type, StructType):
        field_terms = [
            _variable_size_terms(f"{expr}.{_quote_field_name(field)}", field.dataType)
            for field in data_type
        ]
        return sum(field_terms, [str(WORD_BYTES * (len(data_type) + 1))])
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return [f"(array_size({expr}) + 2L) * {WORD_BYTES}"]
    if isinstance(data_type, (ArrayType, MapType)):
        return [f"octet_length(to_json({expr})) * {WORD_BYTES}L"]
    return []
