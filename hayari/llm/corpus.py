"""Corpus table readers, document deduplication and tokenization patterns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, max_by, struct

from hayari.sources.tables import repartition_if_small, table_path
from hayari.workspace import materialize_lookup_table

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if small to parallelize text processing."""
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, "documents")), data_dir, "documents"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table: `doc_id` and `quality` (1 for good, 0 for bad)."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, one of `num_folds` deterministic folds."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, preserving all columns.

    Rows with a null id are dropped. Rows that share an id are treated as versions of one document,
    and the one whose text sorts last is kept. Text is shuffled only for duplicated ids.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = materialize_lookup_table(duplicate_ids)
    deduplicated = (
        docs.select("doc_id", "text", struct("*").alias("row"))
        .join(duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(max_by("row", struct("text", col("row").cast("string"))).alias("row"))
    )
    return exclude_documents(docs, duplicate_ids).union(deduplicated.select("row.*"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded` on `doc_id`, preserving column order."""
    excluded_ids = excluded.select(col("doc_id").alias("unwanted_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["unwanted_id"], "anti"
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))
