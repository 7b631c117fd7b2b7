"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, regardless of their names. Every stage supports empty
input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hayari.llm.corpus import read_documents, deduplicate_by_doc_id, exclude_documents
from hayari.llm.exact_dedup import find_exact_duplicates, longest_first, without_spaces
from hayari.llm.mixing import apply_mix, plan_mix, weights_round_robin
from hayari.llm.near_dedup import find_near_duplicates
from hayari.llm.queries import (
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    build_packing_manifest,
    quality_model,
)
from hayari.sinks.tables import write_staged
from hayari.workspace import resolve_job_folder, materialize_lookup_table, scratch_scope


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out low-quality rows using a classifier trained on the labels in `data_dir`.

    Rows are scored on their text only. Null text is treated as an empty string.
    """
    return docs.filter(
        quality_model(spark, data_dir).score(col("text")) >= QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, then the smallest ID.

    Null and blank texts are duplicates of each other. Repeated rows are collapsed, and rows with a
    null ID are dropped.
    """
    return _filter_kept_documents(
        docs, find_exact_duplicates(docs, without_spaces, longest_first)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Texts without words are not clustered and are retained. Repeated rows are collapsed, and rows
    with a null ID are dropped.
    """
    return _filter_kept_documents(docs, find_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target weight.

    A document is emitted up to three times with its original ID, regardless of how often it occurs
    in the input. Rows with a null ID are dropped.
    """
    return apply_mix(docs, plan_mix(docs, weights_round_robin(SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Build the packing manifest for all chunks of all rows, including upsampled copies.

    Null or empty text yields a single end token.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output as Parquet.

    Each output is stored in the work directory under the stage name and becomes visible only when
    fully written. Rerunning with the same `work_dir` resumes after the last completed stage.
    """
    job_dir = resolve_job_folder(spark, work_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = job_dir / name
        if not stage_dir.exists():
            with scratch_scope():
                write_staged(stage(spark, docs, sf_dir), job_dir).move_to(stage_dir)
        docs = spark.read.parquet(stage_dir.path)
    return docs


def _filter_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    dropped_ids = materialize_lookup_table(
        dedup_results.filter(~col("kept")).select("doc_id")
    )
    return exclude_documents(deduplicate_by_doc_id(docs), dropped_ids)
