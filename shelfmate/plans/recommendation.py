"""The end-to-end recommendation job, which reads and writes directories of text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from shelfmate.operators.ingest import ingest_ratings
from shelfmate.operators.ratings import latest_ratings
from shelfmate.operators.scoring import (
    LIST_LENGTH,
    format_recommendations,
    ranked_lists,
    recommend,
)
from shelfmate.sources.folders import Folder
from shelfmate.sources.scratch import materialize, scratch_scope
from shelfmate.sources.text import (
    materialize_with_bounds,
    read_committed_lines,
    scan_text_lines,
    write_sorted_lines,
)

# Sample one in this many ratings to estimate the range partition bounds of the output files.
RATINGS_PER_SAMPLE = 200


def recommend_from_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    scratch_path: str | None = None,
    strict: bool = True,
    k: int = LIST_LENGTH,
) -> None:
    """Write each user's ``k`` best items by co-occurrence, from ``user,item,rating`` files.

    The output folder must not exist, and is finished only if the job succeeds. Intermediate tables
    go to a folder of their own under ``scratch_path``. If ``strict``, an invalid line fails it.
    """
    Folder(spark, output_path).refuse_existing()
    with scratch_scope(spark, scratch_path):
        ratings = read_rating_files(spark, input_path, strict)
        sample_expr = f"if(hash(user_id, item_id) % {RATINGS_PER_SAMPLE} = 0, double(user_id), NULL)"
        ratings, bounds = materialize_with_bounds(ratings, sample_expr)
        write_recommendations(ranked_lists(recommend(ratings, k)), output_path, bounds)


def read_rating_files(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read rating files as ``(user_id, item_id, rating)``, keeping each user-item's last line."""
    return latest_ratings(ingest_ratings(scan_text_lines(spark, path), strict))


def write_recommendations(
    ranked: DataFrame, path: str, bounds: Sequence[float] = ()
) -> None:
    """Write one ``user<TAB>item:score item:score ...`` line per user, globally sorted by user."""
    line = concat_ws("\t", "user_id", "recommendations").alias("line")
    lines = format_recommendations(ranked).select("user_id", line)
    # Without bounds, the sort runs a sampling pass first, so materialize to avoid recomputation.
    write_sorted_lines(lines if bounds else materialize(lines), "user_id", path, bounds)


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Read the job's output as ``(user_id, recommendations)``. Fails if it is uncommitted."""
    return read_committed_lines(spark, path).selectExpr(
        r"bigint(substring_index(line, '\t', 1)) AS user_id",
        r"substring_index(line, '\t', -1) AS recommendations",
    )
