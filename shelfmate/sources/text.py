"""Readers and writers for directories of headerless text files with one record per line."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    spark_partition_id,
    struct,
    substring_index,
    url_decode,
    when,
)

from shelfmate.functions.keys import hash_fraction
from shelfmate.operators.joins import lookup_join
from shelfmate.operators.windows import ROW_NUMBER_BITS
from shelfmate.session import parallelism
from shelfmate.sources.folders import (
    SUCCESS_MARKER,
    Folder,
    writer_without_success_marker,
)
from shelfmate.sources.scratch import materialize, materialize_with_metrics
from shelfmate.sources.sizes import aggregate_by_keys

# Part file numbers have five digits, so names beyond this limit would sort out of order.
MAX_PARTS = 100_000
# Minimum number of sampled rows per output file for predictable file sizes.
SAMPLES_PER_FILE = 20
BYTE_ORDER_MARK = "\ufeff"


def _percent_decode(text: Column) -> Column:
    """Decode the percent-encoding that Spark applies to paths and partition directory names."""
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as ``(seq, line)``.

    ``seq`` sorts by file name and then by position in the file. It is a struct of the file's
    ``path``, the offset of the input ``split``, and a ``row`` number that is consecutive within
    the split. This lets large files be read in parallel without an extra pass to number the lines.
    """
    relative_path = replace(
        "_metadata.file_path", lit(f"{Folder(spark, path).uri()}/"), lit("/")
    )
    seq = struct(
        _percent_decode(relative_path).alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
    )
    raw_df = spark.read.text(path, recursiveFileLookup=True)
    return raw_df.select(seq.alias("seq"), col("value").alias("line"))


def extract_file_name(path: Column) -> Column:
    """Extract the file name from ``seq.path``. Restored part files map to the original name."""
    encoded_name = regexp_extract(path, r"/restored=name-([^/]*)/[^/]+\z", 1)
    restored_name = when(
        path.contains("/restored=name-"), url_decode(_percent_decode(encoded_name))
    )
    return coalesce(restored_name, substring_index(path, "/", -1))


def digest_file_metadata(spark: SparkSession, path: str) -> str:
    """Hash file paths, sizes and modification times without reading the file contents."""
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    digest_sql = "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return files.selectExpr(digest_sql).first()[0].lower()


def order_by_key(df: DataFrame, key: str, *tiebreakers: str) -> DataFrame:
    """Sort globally, breaking ties by source partition so equal rows can be split across tasks."""
    tagged_df = df.withColumn("_source", spark_partition_id())
    sort_columns = [key, *tiebreakers, "_source"]
    if parallelism(df.sparkSession) <= MAX_PARTS:
        return tagged_df.orderBy(*sort_columns).drop("_source")
    return (
        tagged_df.repartitionByRange(MAX_PARTS, *sort_columns)
        .sortWithinPartitions(sort_columns)
        .drop("_source")
    )


def salted_key_position(key: str, *salt: str) -> Column:
    """Add a salt of up to 0.5 to an integer key, so a range boundary can split that key's rows."""
    return col(key) + hash_fraction(*salt, spark_partition_id()) / 2


def materialize_with_bounds(
    df: DataFrame, position_sql: str
) -> tuple[DataFrame, list[float]]:
    """Materialize a table and compute range bounds that split a sample evenly across output files.

    ``position_sql`` must evaluate to the key position for sampled rows and to null for all others.
    """
    n_files = min(parallelism(df.sparkSession), MAX_PARTS)
    percentages = ", ".join(f"{(i + 1) / n_files}D" for i in range(n_files))
    quantiles_sql = (
        f"percentile_approx({position_sql}, array({percentages}), {10 * n_files})"
    )
    materialized_df, metrics = materialize_with_metrics(
        df, {"n_samples": f"count({position_sql})", "ends": quantiles_sql}
    )
    step = math.ceil(n_files * SAMPLES_PER_FILE / max(metrics["n_samples"], 1))
    return materialized_df, sorted(set((metrics["ends"] or [])[step - 1 : -1 : step]))


def write_sorted_lines(
    df: DataFrame, key: str, path: str, bounds: Sequence[float] = ()
) -> None:
    """Write the ``line`` column to a new directory, globally sorted by ascending ``key``.

    ``bounds`` are the ascending ``salted_key_position`` values at which a new file starts. Without
    them, Spark evaluates the input an extra time to sample its own range bounds.

    Files are written in place, since object stores cannot rename a directory. All rows are computed
    and shuffled before the directory is created, so invalid input leaves nothing behind. The output
    is complete once the success marker exists, which records its file count and total size.
    """
    folder = Folder(df.sparkSession, path)
    folder.refuse_existing()
    if bounds:
        bucketizer = Bucketizer(
            splits=[-math.inf, *bounds, math.inf], inputCol="at", outputCol="part"
        )
        bucketed_df = bucketizer.transform(
            df.select(key, "line", salted_key_position(key, "line").alias("at"))
        )
        partitioned_df = bucketed_df.drop("at").repartitionById(
            len(bounds) + 1, col("part").cast("int")
        )
        sorted_df = partitioned_df.sortWithinPartitions(key, "line")
    else:
        sorted_df = order_by_key(df, key, "line")
    writer_without_success_marker(sorted_df.select("line")).text(path)
    folder.finish(parts=folder.usage())


def read_committed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``line`` column written by ``write_sorted_lines``.

    Raises if the write did not complete, or if the file count or total size has changed since.
    """
    folder = Folder(spark, path)
    expected = folder.facts().get("parts")
    actual = [
        total - marker
        for total, marker in zip(folder.usage(), (folder / SUCCESS_MARKER).usage())
    ]
    if expected not in (None, actual):
        raise OSError(
            f"{path} was finished with {expected} files and bytes, but has {actual}"
        )
    return spark.read.text(path).toDF("line")


def restore_line_files(archive: DataFrame, path: str, keep_names: bool = False) -> None:
    """Restore archived ``(seq, file_name, line)`` rows to text files, in ``seq`` order.

    With ``keep_names``, each file becomes a directory of part files named after it, so no single
    task has to write a very large file. Readers strip a byte order mark (BOM) from the start of
    each part file, so a first line that begins with a BOM is prefixed with an extra one.
    """
    is_first_line = (
        monotonically_increasing_id().bitwiseAND((1 << ROW_NUMBER_BITS) - 1) == 0
    )
    if keep_names:
        first_seqs = materialize(
            aggregate_by_keys(archive, "file_name", first="min(seq)")
        )
        joined_df = lookup_join(archive, first_seqs, "file_name")
        joined_df = joined_df.withColumn(
            "restored", expr("'name-' || url_encode(file_name)")
        )
        sorted_df = order_by_key(joined_df, "restored", "seq")
        partition_columns = ["restored"]
        is_first_line |= col("seq") == col("first")
    else:
        sorted_df = order_by_key(archive, "seq")
        partition_columns = []
    extra_bom = when(
        is_first_line & col("line").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    lines = sorted_df.select(
        *partition_columns, concat_ws("", extra_bom, "line").alias("line")
    )
    with Folder(archive.sparkSession, path).publishing() as temp_dir:
        lines.write.partitionBy(*partition_columns).option("maxRecordsPerFile", 0).text(
            temp_dir.path
        )
