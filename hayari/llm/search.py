"""Exact top-k BM25 search. Shards are searched independently using corpus-wide statistics."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    greatest,
    lit,
    log1p,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from hayari.llm.batches import release_memory, run_starts
from hayari.llm.block_max_wand import Bm25, TopK
from hayari.llm.corpus import select_texts, deduplicate_by_doc_id
from hayari.llm.inverted_index import (
    MAX_SHARD_DOCUMENTS,
    SHARD_BYTES,
    InvertedIndex,
    Shard,
    to_shards,
)
from hayari.llm.query_batch import QueryBatch
from hayari.workspace import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)

# Query shards processed per pass over the index, which bounds the broadcast size.
SHARDS_PER_PASS = 4
# Every pass scans the full index, so query shards are larger than document shards.
QUERY_SHARD_BYTES = 3 * SHARD_BYTES
# Each task starts without pruning thresholds and emits a list per query, so use few, large tasks.
DOCUMENTS_PER_TASK = 2**18
# A query's top-k lists are merged in two stages: within groups of this many tasks, then overall.
MERGED_TASKS = 1024
BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
RESULT_SCHEMA = "query_id long, rank int, doc_id long, score double"


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    shard_bytes: int = QUERY_SHARD_BYTES,
) -> DataFrame:
    """Return the top `k` documents for each `query_id` and its full `text`, with a 1-based `rank`.

    Each word of a query adds `idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean))` to a
    document's `score`, with `idf = ln(1 + (N - df + 0.5) / (df + 0.5))`. Scores have six decimals,
    and ties go to the smaller `doc_id`. Only documents that share a word with the query are ranked,
    so null and empty queries return no rows. Queries are deduplicated, those without an id are
    dropped and other columns are ignored.

    Queries are indexed like documents and broadcast a few shards at a time. During the search, the
    session's Arrow batch size is set to one row.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError("need k >= 1, k1 >= 0 and 0 <= b <= 1")
    spark = queries.sparkSession
    scoring = Bm25(max(index.words, 1) / max(index.documents, 1), k1, b)
    query_shards, num_passes = _build_weighted_query_shards(index, queries, shard_bytes)
    folder = create_scratch_folder(spark)
    cores = spark.sparkContext.defaultParallelism
    index_shards = index.shards.coalesce(
        cores * (index.documents // (cores * DOCUMENTS_PER_TASK) + 1)
    )
    for pass_id in range(num_passes):
        query_broadcast = spark.sparkContext.broadcast(
            tuple(_collect_query_batch(query_shards, pass_id))
        )
        release_memory()
        local_best = index_shards.mapInArrow(
            partial(_search_shards, query_broadcast, scoring, k),
            "query_id long, best array<struct<negated_score double, doc_id long>>",
        )
        with _single_row_arrow_batches(spark):
            _merge_lists(local_best, k).write.parquet(f"{folder.path}/{pass_id}")
        query_broadcast.destroy()
    return (
        spark.read.schema(RESULT_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(folder.path)
    )


@contextmanager
def _single_row_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to one row, since each shard row takes megabytes."""
    original_batch_size = spark.conf.get(BATCH_ROWS_SETTING)
    spark.conf.set(BATCH_ROWS_SETTING, 1)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS_SETTING, original_batch_size)


def _build_weighted_query_shards(
    index: InvertedIndex, queries: DataFrame, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return the query shards with their per-term `idf` and `pass`, and the number of passes.

    Large shards are indexed in chunks, so that a task needs no more memory than for documents.
    """
    chunk_bytes = min(shard_bytes, SHARD_BYTES)
    chunks_per_pass = SHARDS_PER_PASS * shard_bytes // chunk_bytes
    texts, metrics = materialize_with_metrics(
        select_texts(
            deduplicate_by_doc_id(queries.selectExpr("query_id as doc_id", "text"))
        ),
        size=F.sum(
            greatest(octet_length("text"), lit(chunk_bytes // MAX_SHARD_DOCUMENTS))
        ),
    )
    # Leave headroom so that a slightly oversized partition is not split into two half-full shards.
    num_partitions = int((metrics["size"] or 0) / (0.9 * chunk_bytes)) + 1
    shards = materialize(
        to_shards(texts.repartition(num_partitions), chunk_bytes).withColumn(
            "shard", monotonically_increasing_id()
        )
    )
    doc_freq = coalesce("holders", lit(0))
    idf = log1p((index.documents - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = (
        shards.select("shard", posexplode("terms").alias("place", "term"))
        .join(index.frequencies, "term", "left")
        .groupBy("shard")
        .agg(
            sort_array(collect_list(struct("place", idf.alias("idf")))).idf.alias("idf")
        )
    )
    shard_index = row_number().over(Window.orderBy("shard")) - 1
    passes = shards.select("shard", floor(shard_index / chunks_per_pass).alias("pass"))
    query_shards = materialize(
        shards.join(weights, "shard").join(passes, "shard"), ["pass"]
    )
    return query_shards, query_shards.select("pass").distinct().count()


def _collect_query_batch(query_shards: DataFrame, pass_id: int) -> QueryBatch:
    table = query_shards.filter(col("pass") == pass_id).toArrow()
    shards = [Shard.of_row(table, row) for row in range(len(table))]
    return QueryBatch.of(shards, table["idf"].combine_chunks().flatten().to_numpy())


def _search_shards(
    sent: Broadcast, scoring: Bm25, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` documents for each broadcast query across one task's shards."""
    top_k = TopK(QueryBatch(*sent.value), scoring, k)
    for batch in batches:
        for row in range(len(batch)):
            top_k.search(Shard.of_row(batch, row))
    release_memory()
    query_indices, doc_ids, scores = top_k.results()
    starts = run_starts(query_indices)
    hits = pa.StructArray.from_arrays([-scores, doc_ids], ["negated_score", "doc_id"])
    top_hits = pa.ListArray.from_arrays(
        np.append(starts, len(query_indices)).astype(np.int32), hits
    )
    yield pa.record_batch(
        {"query_id": top_k.queries.query_ids[query_indices[starts]], "best": top_hits}
    )


def _merge_lists(local_best: DataFrame, k: int) -> DataFrame:
    top_hits = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    score_expr = "abs(hit.negated_score) as score"
    return (
        local_best.withColumn("tasks", floor(spark_partition_id() / MERGED_TASKS))
        .repartition("query_id")
        .groupBy("query_id", "tasks")
        .agg(top_hits)
        .groupBy("query_id")
        .agg(top_hits)
        .select("query_id", posexplode("best").alias("place", "hit"))
        .selectExpr("query_id", "place + 1 as rank", "hit.doc_id", score_expr)
    )
