"""Predefined queries over the corpus tables, and reports that summarise results with checksums.

Queries take ``(spark, data_dir)``; reports take the DataFrame they summarise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    shiftright,
    sort_array,
    to_json,
)

from shelfmate.llm import exact_dedup, packing, quality, quality_rules, simhash
from shelfmate.llm.byte_bpe import bpe_round_trip
from shelfmate.llm.digests import EMPTY_SHA256, ordered_sha256_by_key
from shelfmate.llm.html_text import main_text
from shelfmate.llm.prefix_trie import build_prefix_trie
from shelfmate.llm.repair import FAULT_TYPES, repair_conversations
from shelfmate.llm.tables import read_documents, read_labels, read_pages
from shelfmate.llm.token_files import read_token_files, write_token_files
from shelfmate.llm.tokens import ids_crc32, get_vocabulary_path
from shelfmate.sources.scratch import scratch_path

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# End-of-document token ids for packed sequences and for token files, respectively.
PACKED_END_ID = 0
STORED_END_ID = 2


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's position and checksum."""
    docs = read_documents(spark, data_dir)
    pieces = packing.pack_documents(
        docs, get_vocabulary_path(WORD_VOCABULARY_FILE), PACKED_END_ID
    )
    return with_checksums(pieces).drop("token_ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so that readers can verify the token ids."""
    checksum = ids_crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out fold."""
    docs = read_documents(spark, data_dir)
    model = quality.train_quality_model(docs, read_labels(spark, data_dir))
    score = quality.quality_score("text", model).alias("score")
    scored_df = docs.select("doc_id", quality.held_out().alias("held_out"), score)
    return scored_df.withColumn(
        "predicted", (col("score") >= quality.MIN_SCORE).cast("int")
    )


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token files, read them back, and return their offsets and checksums."""
    docs = read_documents(spark, data_dir)
    path = scratch_path(spark, "tokens")
    write_token_files(
        docs, path, get_vocabulary_path(WORD_VOCABULARY_FILE), STORED_END_ID
    )
    stored_df = read_token_files(spark, path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", ids_crc32("token_ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    round_trip = bpe_round_trip("text", get_vocabulary_path(BYTE_RANKS_FILE)).alias(
        "trip"
    )
    round_trip_df = read_documents(spark, data_dir).select("doc_id", round_trip)
    return round_trip_df.select(
        "doc_id",
        array_size("trip.ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("trip.ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main article text and its length in code points."""
    texts = read_pages(spark, data_dir).select(
        "page_id", "url", main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document is kept."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir))


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept,
       text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and n-gram model."""
    docs = read_documents(spark, data_dir)
    model = quality_rules.train_ngram_model(docs, read_labels(spark, data_dir))
    return quality_rules.apply_quality_rules(docs, model)


def build_repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Report the faults and repair edits for each ``conv_id`` in ``conversations``.

    ``repaired_sha256`` hashes one ``role:text`` line per repaired turn. A conversation without rows
    has zero faults, zero cost, an empty audit and the hash of the empty string.
    """
    repair_result = repair_conversations(turns)
    turn_line = concat_ws(":", "role", "text")
    digests = ordered_sha256_by_key(
        repair_result.turns, "conv_id", "turn", turn_line, "\n"
    )
    report = (
        conversations.select("conv_id")
        .dropna()
        .distinct()
        .join(repair_result.report.hint("merge"), "conv_id", "left")
        .join(
            digests.toDF("conv_id", "repaired_sha256").hint("merge"), "conv_id", "left"
        )
    )
    defaults = dict.fromkeys([*FAULT_TYPES, "illegal", "cost"], 0) | {
        "repaired_sha256": EMPTY_SHA256
    }
    report_with_gaps = report.withColumn("gaps", expr("if(audit IS NULL, 0, gaps)"))
    return report_with_gaps.fillna(defaults | {"audit": ""})


def build_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Report statistics for each prefix trie node, keyed by its minimum ``conv_id`` and depth.

    ``ends_sha256`` hashes the sorted, comma-separated ids of the conversations ending at the node.
    """
    trie = build_prefix_trie(turns, conversations)
    # Concatenate ids in bounded buckets first, so that a skewed node is spread across many tasks.
    buckets = trie.members.filter("ends").groupBy(
        "node", shiftright("conv_id", 12).alias("run")
    )
    sorted_ids = sort_array(collect_list("conv_id")).cast("array<string>")
    id_lists = buckets.agg(array_join(sorted_ids, ",").alias("ids"))
    digests = ordered_sha256_by_key(id_lists, "node", "run", col("ids"), ",")
    return trie.nodes.join(digests.hint("merge"), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        coalesce("sha256", lit(EMPTY_SHA256)).alias("ends_sha256"),
    )
