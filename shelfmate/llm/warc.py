"""Read WARC files and parse their records into columns with built-in functions."""

import io
import re
from collections.abc import Iterator
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    coalesce,
    col,
    decode,
    encode,
    get,
    instr,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from shelfmate.functions.parsing import evaluate_once
from shelfmate.llm.workers import CHUNK_LENGTH, prepare_workers
from shelfmate.operators.joins import fits_broadcast
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import get_size

# Marks the start of every record except the first in a file. It may also occur inside a payload.
RECORD_DELIMITER = b"\nWARC/"
CONTENT_LENGTH_PATTERN = re.compile(
    rb"content-length:\s*([0-9]{1,18})\s*", re.IGNORECASE
)
# A header block ends with the first blank line. Many servers use bare LF line endings.
HEADER_BLOCK_PATTERN = r"(?s)\A.*?(?:\n\r?\n|\z)"
# Matches a bare CR, or a line without a colon in an unterminated header block.
MALFORMED_HEADER_PATTERN = r"\r(?!\n)|(?s:\A(?!.*\n\r?\n\z).*\n[^:\r\n]+\r?(?:\n|\z))"
# Number of leading bytes to scan for headers before falling back to the full record.
TYPICAL_HEADER_BYTES = 1024


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read uncompressed and gzipped (``.gz``) WARC files into the ``parse_records`` schema.

    Files are streamed, so they may be of any size. Uncompressed files are split across tasks at
    the record delimiter. A first pass finds those with a split boundary inside a record; each such
    file is streamed through a single task. A corrupt file fails the job.
    """
    prepare_workers()
    fragments = spark.read.text(path, lineSep=RECORD_DELIMITER.decode()).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "binary(value) AS piece",
    )
    uncompressed = fragments.filter(~col("file").endswith(".gz"))
    misaligned_files = materialize(
        uncompressed.mapInArrow(_find_misaligned_files, "file string").distinct()
    )
    if get_size(misaligned_files).rows == 0:
        return _parse_fragments(fragments)
    if not fits_broadcast(misaligned_files):
        return _parse_fragments(_merge_file_splits(fragments))
    aligned, misaligned = (
        fragments.join(broadcast(misaligned_files), "file", how)
        for how in ("anti", "semi")
    )
    return _parse_fragments(aligned).union(
        _parse_fragments(_merge_file_splits(misaligned))
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary column ``record``, one WARC record per row.

    Returns ``record_id``, ``type``, ``url``, ``date`` and ``profile`` from the WARC header, and
    ``status``, ``headers`` (names and values, in order) and ``payload`` from the HTTP response.
    A content block that is not an HTTP response is returned as the payload. Missing or unparseable
    fields, including malformed headers, are null. Both CRLF and LF line endings are accepted.
    """
    warc_df = records.select(
        "record", evaluate_once(_extract_header_block(col("record"))).alias("head")
    )
    warc_df = warc_df.withColumn(
        "warc", evaluate_once(_decode_header_block(col("head")))
    )
    content_length = coalesce(
        _warc_field("content-length").try_cast("int"), length("record")
    )
    block = substring("record", length("head") + 1, content_length)
    block_df = warc_df.select("warc", evaluate_once(block).alias("block"))
    is_http = substring("block", 1, 5) == lit(b"HTTP/")
    block_df = block_df.withColumn(
        "head", evaluate_once(when(is_http, _extract_header_block(col("block"))))
    )
    block_df = block_df.withColumn(
        "http", evaluate_once(_decode_header_block(col("head")))
    )
    body_start = coalesce(length("head") + 1, lit(1))
    return block_df.select(
        _warc_field("warc-record-id").alias("record_id"),
        lower(_warc_field("warc-type")).alias("type"),
        btrim(_warc_field("warc-target-uri"), lit("<>")).alias("url"),
        _warc_field("warc-date").try_cast("timestamp").alias("date"),
        _warc_field("warc-profile").alias("profile"),
        regexp_extract("http", r"^\S+ +([0-9]{3})", 1).try_cast("int").alias("status"),
        when(~col("http").rlike(MALFORMED_HEADER_PATTERN), _fields(col("http"))).alias(
            "headers"
        ),
        substring("block", body_start, length("block")).alias("payload"),
    )


def header_values(headers: Column | str, name: str) -> Column:
    """Return the values of all headers matching the lowercase ``name``, ignoring header case."""
    return F.filter(headers, lambda field: lower(field["name"]) == name)["value"]


def header(headers: Column | str, name: str) -> Column:
    """Return the value of the first header matching the lowercase ``name``, or null."""
    return get(header_values(headers, name), 0)


def _extract_header_block(message: Column) -> Column:
    """Return a message through its first blank line, decoded as Latin-1 (one character per byte)."""
    prefix = decode(substring(message, 1, TYPICAL_HEADER_BYTES), "ISO-8859-1")
    has_terminator = prefix.contains("\n\r\n") | prefix.contains("\n\n")
    search_text = when(has_terminator, prefix).otherwise(decode(message, "ISO-8859-1"))
    return regexp_extract(search_text, HEADER_BLOCK_PATTERN, 0)


def _decode_header_block(header_block: Column) -> Column:
    """Decode a header block's bytes as UTF-8 and unfold continuation lines."""
    text = make_valid_utf8(encode(header_block, "ISO-8859-1").cast("string"))
    return regexp_replace(text, r"\r?\n[ \t]+", " ")


def _warc_field(name: str) -> Column:
    value = get(regexp_extract_all("warc", lit(rf"\n(?i:{name}):([^\r\n]*)")), 0)
    return btrim(value, lit(" \t"))


def _fields(header_block: Column) -> Column:
    """Parse the ``name: value`` lines of a header block into structs, skipping the status line."""
    lines = F.split(header_block, r"\r?\n")

    def parse_field(line: Column) -> Column:
        value = substring(line, instr(line, ":") + 1, length(line))
        name = substring_index(line, ":", 1)
        return struct(name.alias("name"), btrim(value, lit(" \t")).alias("value"))

    return transform(
        F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), parse_field
    )


def _merge_file_splits(fragments: DataFrame) -> DataFrame:
    """Repartition and sort the fragments so that each file forms a single ordered split."""
    numbered = fragments.withColumn("row", monotonically_increasing_id())
    ordered = numbered.repartition("file").sortWithinPartitions("file", "split", "row")
    return ordered.selectExpr("file", "0L AS split", "piece")


def _parse_fragments(fragments: DataFrame) -> DataFrame:
    return parse_records(fragments.mapInArrow(_reassemble_records, "record binary"))


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, n_bytes = [], 0
    for _, stream in _iter_splits(batches):
        for record in _iter_records(stream):
            records.append(record)
            n_bytes += len(record)
            if n_bytes >= CHUNK_LENGTH:
                yield pa.record_batch({"record": records})
                records, n_bytes = [], 0
    yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _find_misaligned_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the file path of each split that does not parse as a sequence of complete records."""
    for file, stream in _iter_splits(batches):
        try:
            for _ in _iter_records(stream):
                pass
        except ValueError:
            yield pa.record_batch({"file": [file]})


def _iter_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, BinaryIO]]:
    """Yield the file path and byte stream of each split, with record delimiters restored."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (file, split), fragments in groupby(rows, lambda row: row[:2]):
        parts = (
            RECORD_DELIMITER + row[2] if split or i else row[2]
            for i, row in enumerate(fragments)
        )
        yield file, io.BufferedReader(_ChainedStream(parts))


class _ChainedStream(io.RawIOBase):
    """Reads a sequence of byte strings as a single stream."""

    def __init__(self, parts: Iterator[bytes]):
        self._parts = filter(None, parts)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._parts, b""))
        n_bytes = min(len(buffer), len(remaining))
        buffer[:n_bytes], self._rest = remaining[:n_bytes], remaining[n_bytes:]
        return n_bytes


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    while first_line := stream.readline():
        if not first_line.strip():
            continue
        parts = [first_line]
        while parts[-1].strip():
            parts.append(stream.readline())
        content_lengths = [
            int(match[1])
            for match in map(CONTENT_LENGTH_PATTERN.fullmatch, parts)
            if match
        ]
        if not first_line.startswith(b"WARC/") or not content_lengths:
            raise ValueError(f"not the start of a WARC record: {first_line[:80]!r}")
        remaining_bytes = content_lengths[0]
        # A corrupt Content-Length may be huge, so read the block in chunks.
        while remaining_bytes and (
            chunk := stream.read(min(remaining_bytes, CHUNK_LENGTH))
        ):
            parts.append(chunk)
            remaining_bytes -= len(chunk)
        if remaining_bytes:
            raise ValueError("a WARC file ends inside a record")
        yield b"".join(parts)
