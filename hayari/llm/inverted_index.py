"""An inverted index stored as size-bounded shards, with corpus-wide statistics."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline

from hayari.llm.batches import (
    as_strings,
    chunk_bounds,
    flatten_to_bytes,
    release_memory,
    run_starts,
)
from hayari.llm.corpus import select_texts, deduplicate_by_doc_id
from hayari.llm.punctuation import blank_punctuation
from hayari.sinks.tables import write_table
from hayari.workspace import Folder, create_scratch_folder

SHARD_BYTES = 8 * 2**20
MAX_SHARD_DOCUMENTS = 8192
# Number of terms used as clustering features, chosen by highest document frequency.
CLUSTERING_TERMS = 512
# Two sets of texts form one cluster if their term counts have at least this cosine similarity.
SAME_CLUSTER_THRESHOLD = 0.7
MAX_SPLITS = 8
SHARD_SCHEMA = (
    "documents long, words long, terms array<string>, list_sizes array<int>,"
    " doc_ids binary, lengths binary, postings binary, counts binary"
)


@dataclass(frozen=True)
class Shard:
    """Concatenated posting lists, one per term. A posting is a shard-local document index."""

    terms: pa.Array
    list_sizes: np.ndarray
    doc_ids: np.ndarray
    lengths: np.ndarray
    postings: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_row(cls, batch: pa.RecordBatch | pa.Table, row_index: int) -> "Shard":
        def read_array(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(batch[name][row_index].as_buffer(), dtype)

        return cls(
            batch["terms"][row_index].values,
            batch["list_sizes"][row_index].values.to_numpy(),
            read_array("doc_ids", np.int64),
            read_array("lengths", np.int64),
            read_array("postings", np.uint16),
            read_array("counts", np.int32),
        )

    def term_numbers(self) -> np.ndarray:
        """Return the term id of each posting."""
        return np.repeat(np.arange(len(self.terms), dtype=np.int32), self.list_sizes)


@dataclass(frozen=True)
class InvertedIndex:
    """Stored `shards`, document frequency (`holders`) per `term`, and document and word totals."""

    shards: DataFrame
    frequencies: DataFrame
    documents: int
    words: int

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "InvertedIndex":
        """Load an index written by `build_index`. Fails if the build did not complete."""
        shards, frequencies = (
            spark.read.parquet(f"{path}/{name}") for name in ("shards", "terms")
        )
        num_docs, num_words = shards.agg(F.sum("documents"), F.sum("words")).first()
        return cls(shards, frequencies, num_docs or 0, num_words or 0)


def build_index(
    docs: DataFrame, shard_bytes: int = SHARD_BYTES, path: str | None = None
) -> InvertedIndex:
    """Index every word of every document, lowercased and stripped of punctuation.

    Shards are built within each input partition, so only term counts are shuffled. Null and empty
    texts count as documents with no words. Input rows are deduplicated by `doc_id`, null ids are
    dropped and other columns are ignored.

    Pass a new directory as `path` to persist the index for later sessions.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path) if path else create_scratch_folder(spark)
    texts = select_texts(deduplicate_by_doc_id(docs))
    shards = write_table(to_shards(texts, shard_bytes), folder / "shards")
    list_sizes = shards.select(
        inline(arrays_zip("terms", "list_sizes")).alias("term", "size")
    )
    write_table(
        list_sizes.groupBy("term").agg(F.sum("size").alias("holders")), folder / "terms"
    )
    return InvertedIndex.read(spark, folder.path)


def to_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Build one shard row for roughly every `shard_bytes` of text."""
    return texts.mapInArrow(partial(_invert_batches, shard_bytes), SHARD_SCHEMA)


def _invert_batches(
    shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        sizes = np.maximum(sizes, shard_bytes // MAX_SHARD_DOCUMENTS + 1)
        target_size = sizes.sum() // (sizes.sum() // shard_bytes + 1) + 1
        for start, end in chunk_bounds(sizes, target_size):
            yield build_shard(
                batch["doc_id"][start:end].to_numpy(), batch["text"][start:end]
            )
    release_memory()


def build_shard(doc_ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
    """Build one shard as a single-row record batch.

    Documents are ordered by cluster and then by length. This puts similar documents in the same
    blocks, which keeps the block maxima low for unrelated queries.
    """
    terms, term_ids, doc_indices = _words(texts)
    lengths = np.bincount(doc_indices, minlength=len(texts))
    pairs = np.sort(term_ids.astype(np.int64) << 16 | doc_indices)
    starts = run_starts(pairs)
    counts = np.diff(starts, append=len(pairs))
    term_ids = pairs[starts] >> 16
    doc_indices = pairs[starts] & 0xFFFF
    list_sizes = np.bincount(term_ids, minlength=len(terms))

    has_term = np.zeros((len(texts), CLUSTERING_TERMS + 1), bool)
    has_term[
        doc_indices, index_largest_values(list_sizes, CLUSTERING_TERMS)[term_ids]
    ] = True
    doc_order = order_by_cluster(has_term[:, :-1], lengths)
    postings = np.argsort(doc_order)[doc_indices]
    posting_order = np.argsort(term_ids << 16 | postings)
    return pa.record_batch(
        {
            "documents": [len(texts)],
            "words": [lengths.sum()],
            "terms": pa.ListArray.from_arrays([0, len(terms)], terms.cast(pa.string())),
            "list_sizes": pa.ListArray.from_arrays(
                [0, len(terms)], list_sizes.astype(np.int32)
            ),
            "doc_ids": [doc_ids[doc_order].tobytes()],
            "lengths": [lengths[doc_order].tobytes()],
            "postings": [postings[posting_order].astype(np.uint16).tobytes()],
            "counts": [counts[posting_order].astype(np.int32).tobytes()],
        }
    )


def index_largest_values(values: np.ndarray, count: int) -> np.ndarray:
    """Index the `count` largest values from 0 in input order, and map all others to `count`."""
    largest = np.sort(np.argsort(-values, kind="stable")[:count])
    indices = np.full(len(values), count, np.int32)
    indices[largest] = np.arange(len(largest))
    return indices


def order_by_cluster(
    has_term: np.ndarray, lengths: np.ndarray, depth: int = MAX_SPLITS
) -> np.ndarray:
    """Return the indices that sort documents by cluster (such as language), then by length.

    The document-term matrix `has_term` is recursively bisected along its first principal component
    until the two sides are similar, to at most `depth` levels.
    """
    if depth and len(has_term) > 16:
        is_left = _split_by_principal_component(has_term)
        left, right = (
            has_term[mask].sum(axis=0, dtype=np.float64) for mask in (is_left, ~is_left)
        )
        if left @ right < SAME_CLUSTER_THRESHOLD * np.linalg.norm(
            left
        ) * np.linalg.norm(right):
            clusters = (np.flatnonzero(mask) for mask in (is_left, ~is_left))
            return np.concatenate(
                [
                    idx[order_by_cluster(has_term[idx], lengths[idx], depth - 1)]
                    for idx in clusters
                ]
            )
    return np.argsort(lengths, kind="stable")


def _split_by_principal_component(has_term: np.ndarray) -> np.ndarray:
    terms_per_doc = has_term.sum(axis=1)
    vectors = (
        has_term / np.sqrt(np.maximum(terms_per_doc, 1), dtype=np.float32)[:, None]
    )
    vectors -= vectors.mean(axis=0)
    component = vectors[terms_per_doc.argmax()]
    for _ in range(4):
        component = (vectors @ component) @ vectors / len(vectors)
    return vectors @ component > 0


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize the texts and return the vocabulary and each token's term id and document index."""
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    token_lists = pc.ascii_split_whitespace(
        as_strings(blank_punctuation(data), offsets)
    )
    is_nonempty = pc.greater(pc.binary_length(token_lists.values), 0)
    tokens = token_lists.values.filter(is_nonempty).dictionary_encode()
    doc_indices = pc.list_parent_indices(token_lists).filter(is_nonempty)
    return tokens.dictionary, tokens.indices.to_numpy(), doc_indices.to_numpy()
