"""Jobs that load text lines into a typed table and quarantine the invalid lines."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfmate.operators import ingest
from shelfmate.sources.scratch import read_materialized
from shelfmate.sources.stages import persist_tables


class LoadResult(NamedTuple):
    """The outputs of a load, persisted in the ``table`` and ``quarantine`` subdirectories."""

    table: DataFrame
    quarantine: DataFrame


def load_products(lines: DataFrame, path: str, strict: bool = True) -> LoadResult:
    """Load the product lines of a mixed feed. If ``strict``, an invalid key fails the load."""
    rejected = ingest.find_invalid_key_lines(lines, "product")
    return _write_load_result(
        ingest.ingest_products(lines, strict), rejected, path, strict
    )


def load_orders(lines: DataFrame, path: str, strict: bool = True) -> LoadResult:
    """Load the order lines of a mixed feed. If ``strict``, an invalid key fails the load."""
    rejected = ingest.find_invalid_key_lines(lines, "order")
    return _write_load_result(
        ingest.ingest_orders(lines, strict), rejected, path, strict
    )


def load_ratings(lines: DataFrame, path: str, strict: bool = True) -> LoadResult:
    """Load the lines of a rating feed. If ``strict``, an invalid line fails the load."""
    rejected = ingest.find_invalid_rating_lines(lines)
    return _write_load_result(
        ingest.ingest_ratings(lines, strict), rejected, path, strict
    )


def _write_load_result(
    accepted: DataFrame, rejected: DataFrame, path: str, strict: bool
) -> LoadResult:
    # A successful strict load has no rejected rows, so skip the second scan of the input.
    tables = LoadResult(accepted, rejected.limit(0) if strict else rejected)._asdict()
    persist_tables(tables, path)
    spark = accepted.sparkSession
    return LoadResult(
        *(
            read_materialized(spark, f"{path}/{name}", df.schema)
            for name, df in tables.items()
        )
    )
