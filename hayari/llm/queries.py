"""Report queries that run each operator on the full `documents` table of a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, sha2

from hayari.llm.corpus import in_fold, read_documents, read_labels
from hayari.llm.exact_dedup import find_exact_duplicates, longest_first, without_spaces
from hayari.llm.inverted_index import build_index
from hayari.llm.language import fit_language
from hayari.llm.licenses import scan_licenses
from hayari.llm.line_dedup import drop_repeated_lines
from hayari.llm.mixing import plan_mix, weights_round_robin
from hayari.llm.near_dedup import find_near_duplicates
from hayari.llm.packing import tokenize_and_split, pack_pieces
from hayari.llm.quality import QualityModel, fit_quality
from hayari.llm.search import search
from hayari.llm.substring_dedup import remove_repeats

SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.5
# The split held out from each model's training data, as (fold, number of folds).
QUALITY_HOLDOUT = (1, 3)
LANGUAGE_HOLDOUT = (2, 4)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and select the longest in each group to keep."""
    groups = find_exact_duplicates(
        read_documents(spark, data_dir), without_spaces, longest_first
    )
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document with source weights 1, 2 and 3 assigned round-robin."""
    plan = plan_mix(
        read_documents(spark, data_dir), weights_round_robin(SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when lines in 3 or more documents are kept only in the last."""
    cleaned = drop_repeated_lines(
        read_documents(spark, data_dir), min_documents=3, keep_last=True
    )
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share 75% of their five-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir))


def related_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` BM25 matches, using every twentieth document's full text as a query."""
    docs = read_documents(spark, data_dir)
    queries = docs.filter(col("doc_id") % 20 == 0).selectExpr(
        "doc_id as query_id", "text"
    )
    return search(build_index(docs), queries, k)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the `labels` table, excluding the held-out third."""
    labels = read_labels(spark, data_dir).filter(~in_fold(*QUALITY_HOLDOUT))
    return fit_quality(read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = quality_model(spark, data_dir).score(col("text"))
    return (
        read_documents(spark, data_dir)
        .select(
            "doc_id", in_fold(*QUALITY_HOLDOUT).alias("held_out"), score.alias("score")
        )
        .withColumn("predicted", (col("score") >= QUALITY_THRESHOLD).cast("int"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    prediction = fit_language(docs.filter(~held_out)).identify(col("text"))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("answer")
    ).selectExpr("doc_id", "held_out", "answer.language as lang_pred", "answer.score")


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's packed position, with a checksum in place of its token ids."""
    return pack_pieces(
        tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens, returning one row per piece."""
    return build_packing_manifest(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when all repeated substrings of 400+ bytes are dropped."""
    return remove_repeats(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) as n_removed",
        "bigint(size(spans)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and their positions."""
    return scan_licenses(read_documents(spark, data_dir))
