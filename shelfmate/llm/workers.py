"""Helpers for running this package's text functions on Arrow batches in Python workers."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfmate.sources.folders import Folder
from shelfmate.sources.scratch import get_run_folder

# Vectorized functions process about this many bytes or ids at a time, to bound their memory usage.
CHUNK_LENGTH = 1 << 18
# Sending a batch to a worker creates several off-heap copies of it. At Spark's default batch size,
# those copies of long texts would use more memory than the processing itself.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 * 1024 * 1024


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    func: Callable[[str], Any], return_type: str, text: Column | str
) -> Column:
    """Apply a function to the full, sanitized text of each row."""
    return map_values(func, return_type, sanitize_text(text))


def map_values(
    func: Callable[[Any], Any], return_type: str, values: Column | str
) -> Column:
    """Apply a function to each value of a column, converted to a Python object."""
    prepare_workers()
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply_to_values(batch: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in batch], arrow_type)

    return apply_to_values(values)


def map_chunks(
    func: Callable[[pa.Array], pa.Array], return_type: str, values: Column
) -> Column:
    """Apply a vectorized function to a string or array column, in chunks of complete rows."""
    prepare_workers()

    @arrow_udf(return_type)
    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in chunk_slices(batch):
                yield func(batch[row_slice])

    return apply_to_chunks(values)


def chunk_slices(values: pa.Array) -> list[slice]:
    """Split strings or lists into row slices that exceed ``CHUNK_LENGTH`` by less than one row."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    row_offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(np.diff(row_offsets // CHUNK_LENGTH, prepend=-1))
    return [
        slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(values)])
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: each start offset, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and the offsets of the value boundaries."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View an array's bytes as an Arrow binary array, split at the byte ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def prepare_workers() -> None:
    """Ship this package to the active session's workers, and set the Arrow batch size if unset."""
    spark = SparkSession.active()
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)
    _distribute_package(spark.sparkContext)


@cache
def _distribute_package(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # The package was imported from an archive, which spark-submit has already distributed.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, get_run_folder(spark))
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(zip_name, zip_buffer.getvalue())
    context.addPyFile((folder / zip_name).uri())
