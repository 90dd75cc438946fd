"""Readers for the corpus tables, each stored as ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: ``doc_id`` and ``quality`` (1 for high quality, 0 for low quality)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet").select(
        "page_id", "url", "html"
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, one row per turn: ``conv_id``, ``turn``, ``role``, ``text``."""
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    return turns.select("conv_id", "turn", "role", "text")
