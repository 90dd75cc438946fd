"""End-to-end pipeline from raw documents to packed training sequences.

Quality filtering runs first, so that deduplication cannot keep a low-quality copy. Exact and
near-duplicate removal follow, and the remaining documents are packed. Each stage takes
``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All stages but
the last return a subset of their input rows with all columns unchanged.

Null text is treated as empty, null ids sort last, duplicate rows are reduced to one, and empty
input produces empty output. Very long texts are scored and compared in full, and are split into
chunks only for packing.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfmate.llm.exact_dedup import drop_exact_duplicates
from shelfmate.llm.packing import pack_documents
from shelfmate.llm.quality import drop_low_quality, train_quality_model
from shelfmate.llm.queries import PACKED_END_ID, WORD_VOCABULARY_FILE, with_checksums
from shelfmate.llm.simhash import drop_near_duplicates
from shelfmate.llm.tables import read_documents, read_labels
from shelfmate.llm.tokens import get_vocabulary_path
from shelfmate.session import build_session
from shelfmate.sources.folders import Folder
from shelfmate.sources.scratch import materialize
from shelfmate.sources.stages import persist_stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents, and drop those that it rejects."""
    return drop_low_quality(docs, train_quality_model(docs, read_labels(spark, sf_dir)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash Hamming distance <= 3)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids, their checksum, and its position in a 2048-token sequence."""
    return with_checksums(
        pack_documents(docs, get_vocabulary_path(WORD_VOCABULARY_FILE), PACKED_END_ID)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack documents."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the packed pieces, which must not exist"
    )
    args, spark = parser.parse_args(), build_session()
    Folder(spark, args.output).refuse_existing()
    persist_stage(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
