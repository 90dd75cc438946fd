"""Queries on ``rating_lines``, the archive of ``user,item,rating`` text files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators import ingest, scoring, validation, vectors
from shelfmate.operators.ratings import latest_ratings
from shelfmate.plans import loading, recommendation, staged
from shelfmate.queries.common import (
    RATING_LINES_CTE,
    read_numbered_lines,
    scoring_cte,
    restore_text_files,
)
from shelfmate.session import HOT_KEY_ROWS, run_concurrently
from shelfmate.sources import stages
from shelfmate.sources.scratch import scratch_path
from shelfmate.sources.text import scan_text_lines

SCORING_CTE = f"{RATING_LINES_CTE}, {scoring_cte()}"


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_numbered_lines(spark, data_dir, "rating_lines")
    return latest_ratings(ingest.ingest_ratings(lines, strict=False))


def _ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.ranked_lists(scoring.recommend(_read_ratings(spark, data_dir)))


def _write_user_vectors(spark: SparkSession, data_dir: str, whole: bool = False) -> str:
    """Write the user vectors, in size-limited chunks unless ``whole`` is set, and return their path."""
    input_path = restore_text_files(spark, data_dir, "rating_lines")
    output_path = scratch_path(spark, "user_vectors")
    chunk_size = None if whole else HOT_KEY_ROWS.get(spark)
    staged.store_user_vectors(
        spark, input_path, output_path, strict=False, piece_size=chunk_size
    )
    return output_path


def _write_counts_and_ratings(
    spark: SparkSession, data_dir: str, piece_size: int | None = None
) -> tuple[str, str]:
    vectors_path = _write_user_vectors(spark, data_dir)
    counts_path = scratch_path(spark, "count_vectors")
    ratings_path = scratch_path(spark, "item_ratings")
    jobs = [
        partial(
            staged.store_count_vectors, spark, vectors_path, counts_path, piece_size
        ),
        partial(staged.store_item_ratings, spark, vectors_path, ratings_path),
    ]
    run_concurrently(spark, jobs)
    return counts_path, ratings_path


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommendation job on text files in non-strict mode and read back its text output."""
    input_path = restore_text_files(spark, data_dir, "rating_lines")
    output_path = scratch_path(spark, "recommendations")
    scratch_dir = scratch_path(spark, "stages")
    recommendation.recommend_from_files(
        spark, input_path, output_path, scratch_dir, strict=False
    )
    return recommendation.read_recommendations(spark, output_path)


def format_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each user's recommendations as ``item:score`` entries, without any text file I/O."""
    return scoring.format_recommendations(_ranked_lists(spark, data_dir))


def write_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recommendations computed from the archive to sorted text files and read them back."""
    output_path = scratch_path(spark, "recommendations")
    recommendation.write_recommendations(_ranked_lists(spark, data_dir), output_path)
    return recommendation.read_recommendations(spark, output_path)


RECOMMENDATION_LINES_SQL = rf"""
WITH {SCORING_CTE},
printed AS (
    SELECT *, score::FLOAT::TEXT AS plain,
           string_split(printf('%.9e', plain::DOUBLE), 'e') AS parts,
           CASE WHEN score = 0 OR abs(plain::DOUBLE) >= 1e-3 AND abs(plain::DOUBLE) < 1e7 THEN plain
                ELSE regexp_replace(parts[1], '(\d)0+$', '\1') || 'E' || parts[2]::INT END AS shown
    FROM lists)
SELECT user_id, string_agg(item_id || ':' || shown, ' ' ORDER BY rank) AS recommendations
FROM printed GROUP BY user_id"""


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per file, the invalid lines that would fail the recommendation job in strict mode."""
    input_path = restore_text_files(spark, data_dir, "rating_lines", keep_names=True)
    return validation.validate_rating_files(scan_text_lines(spark, input_path))


RATING_FILE_REPORT_SQL = f"""
WITH {RATING_LINES_CTE}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (valid) AS n_valid,
       count(*) FILTER (user_id IS NULL) AS n_bad_user,
       count(user_id) FILTER (item_id IS NULL) AS n_bad_item,
       count(user_id) FILTER (item_id IS NOT NULL AND rating IS NULL) AS n_bad_rating,
       min(number) FILTER (NOT valid) AS first_bad_line, bool_and(valid) AS passes
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY seq) AS number FROM parsed)
GROUP BY file_name"""


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating lines into a typed table, quarantining invalid lines."""
    lines = read_numbered_lines(spark, data_dir, "rating_lines")
    return loading.load_ratings(
        lines, scratch_path(spark, "ratings"), strict=False
    ).table


VALID_RATING_LINES_SQL = f"""
WITH {RATING_LINES_CTE} SELECT seq, user_id, item_id, rating FROM parsed WHERE valid"""


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1: read the text files and persist one rating vector per user."""
    return stages.read_stage(spark, _write_user_vectors(spark, data_dir, whole=True))


USER_VECTORS_SQL = f"""
WITH {RATING_LINES_CTE}
SELECT user_id, list(item_id ORDER BY item_id) AS item_ids, list(rating ORDER BY item_id) AS ratings
FROM ratings GROUP BY user_id"""


def persist_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user vectors built from the archive to sorted buckets and read them back.

    Each row is one chunk of a user's vector: ``piece`` is its zero-based index and ``n_pieces``
    is the vector's chunk count.
    """
    path = scratch_path(spark, "user_vectors")
    chunk_size = vectors.VECTOR_CHUNK_SIZE
    buckets = stages.Buckets.per_task(spark, vectors.row_key("user_id", chunk_size))
    chunks = vectors.user_vectors(
        _read_ratings(spark, data_dir), chunk_size, buckets.number
    )
    return stages.persist_stage(chunks, path, buckets)


def _vector_chunks_sql(relation: str, key: str, order: str) -> str:
    chunk_size = vectors.VECTOR_CHUNK_SIZE
    partition_clause = f"PARTITION BY {key}"
    return f"""
    SELECT *, ((row_number() OVER ({partition_clause} ORDER BY {order}) - 1) // {chunk_size})::INT AS piece,
           ceil(count(*) OVER ({partition_clause}) / {chunk_size})::INT AS n_pieces
    FROM {relation}"""


USER_VECTOR_CHUNKS_SQL = f"""
WITH {RATING_LINES_CTE}
SELECT user_id, piece, n_pieces, list(item_id ORDER BY item_id) AS item_ids,
       list(rating ORDER BY item_id) AS ratings
FROM ({_vector_chunks_sql("ratings", "user_id", "item_id")}) GROUP BY ALL"""


def cooccurrence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 2: read the user vectors and persist one co-occurrence count vector per item."""
    vectors_path = _write_user_vectors(spark, data_dir)
    return staged.store_count_vectors(
        spark, vectors_path, scratch_path(spark, "count_vectors")
    )


COUNT_VECTORS_SQL = f"""
WITH {SCORING_CTE}
SELECT item_id, list(other_item_id ORDER BY other_item_id) AS other_item_ids,
       list(n_users ORDER BY other_item_id) AS n_users
FROM counts GROUP BY item_id"""


def transpose_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 3: read the user vectors and persist the ratings keyed by item."""
    vectors_path = _write_user_vectors(spark, data_dir)
    return staged.store_item_ratings(
        spark, vectors_path, scratch_path(spark, "item_ratings")
    )


ITEM_RATINGS_SQL = (
    f"WITH {RATING_LINES_CTE} SELECT item_id, user_id, rating FROM ratings"
)


def union_item_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the persisted count vectors and item ratings, tagging each row with its source.

    Each counts row is one chunk of a vector: ``piece`` is its zero-based index and ``n_pieces``
    is the vector's chunk count.
    """
    paths = _write_counts_and_ratings(spark, data_dir, vectors.VECTOR_CHUNK_SIZE)
    return vectors.union_item_records(
        *(stages.read_stage(spark, path) for path in paths)
    )


ITEM_RECORDS_SQL = f"""
SELECT item_id, 'rating' AS kind, user_id, rating FROM ({ITEM_RATINGS_SQL})
UNION ALL BY NAME (
    WITH {SCORING_CTE}
    SELECT item_id, 'counts' AS kind, piece, n_pieces,
           list(other_item_id ORDER BY other_item_id) AS other_item_ids,
           list(n_users ORDER BY other_item_id) AS n_users
    FROM ({_vector_chunks_sql("counts", "item_id", "other_item_id")}) GROUP BY ALL)"""


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 4: read the count vectors and item ratings and persist the item profiles."""
    counts_path, ratings_path = _write_counts_and_ratings(spark, data_dir)
    return staged.store_item_profiles(
        spark, counts_path, ratings_path, scratch_path(spark, "item_profiles")
    )


ITEM_PROFILES_SQL = f"""
FROM (SELECT item_id, list(user_id ORDER BY user_id) AS user_ids,
             list(rating ORDER BY user_id) AS ratings
      FROM ({ITEM_RATINGS_SQL}) GROUP BY item_id)
JOIN ({COUNT_VECTORS_SQL}) USING (item_id)"""


def recommend_from_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five stages; the final stage computes scores from the persisted item profiles only."""
    input_path = restore_text_files(spark, data_dir, "rating_lines")
    scratch_dir = scratch_path(spark, "stages")
    return staged.StagedRecommendation(
        spark, input_path, scratch_dir, strict=False
    ).run()


TOP_LISTS_SQL = f"WITH {SCORING_CTE} FROM lists"


def recommend_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the staged pipeline after it persists the count vectors, then resume it in a second run."""
    input_path = restore_text_files(spark, data_dir, "rating_lines")
    scratch_dir = scratch_path(spark, "stages")
    staged.StagedRecommendation(spark, input_path, scratch_dir, strict=False).run(
        until="count_vectors"
    )
    resumed_job = staged.StagedRecommendation(
        spark, input_path, scratch_dir, strict=False
    )
    return scoring.ranked_lists(resumed_job.run())


RANKED_LISTS_SQL = f"WITH {SCORING_CTE} FROM ranked"
