"""Cross-document line deduplication using a pair of Bloom filters (seen once and seen twice).

These are blocked Bloom filters: all bits for a key fall in one 64-bit word. A filter can therefore
be stored as a table of its non-zero words, sized to any corpus, merged in parallel and probed with
a join.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    split,
    transform,
)

from hayari.llm.batches import as_bytes, iter_document_chunks, run_starts
from hayari.llm.corpus import select_texts, deduplicate_by_doc_id
from hayari.session import get_partition_count
from hayari.workspace import (
    materialize_lookup_table,
    materialize,
    materialize_with_metrics,
)

# Each key sets one bit per lane of its word, so it always sets exactly LANES distinct bits.
LANES, LANE_BITS = 4, 16
MAX_SHARD_WORDS = 2**20
KEYS_PER_PARTIAL_FILTER = 2**20


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 2,
    keep_last: bool = False,
    bits_per_line: float = 24,
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first (or last) document by id.

    Returns one row per document with `doc_id`, the remaining `text`, the original `n_lines` and
    `n_dropped`. Lines are split on LF and compared by a normalized key, with ASCII whitespace
    trimmed and A-Z lowercased. A key is deduplicated if it has at least `min_length` code points
    and appears in at least `min_documents` documents. The document that keeps a line keeps all of
    its occurrences.

    A null or empty text counts as one empty line. Duplicate rows count once, rows with a null id
    are dropped and other columns are ignored.

    Only candidate lines flagged by the seen-twice filter are shuffled and compared in full.
    Lowering `bits_per_line` produces more false positives but never changes the result.
    """
    if min_documents < 2:
        raise ValueError("a repeated line stands in at least 2 documents")
    texts = select_texts(deduplicate_by_doc_id(docs))
    candidate_positions = _group_by_document(
        find_candidate_lines(texts, min_length, bits_per_line)
    )
    candidates = materialize(
        texts.join(candidate_positions, "doc_id").mapInArrow(
            _resolve_full_keys, "doc_id long, key binary, places array<int>"
        )
    )
    retained_doc_id = F.max("doc_id") if keep_last else F.min("doc_id")
    duplicate_keys = materialize(
        candidates.groupBy("key")
        .agg(count("*").alias("holders"), retained_doc_id.alias("keeper"))
        .filter(col("holders") >= min_documents)
    )
    dropped_positions = _group_by_document(
        candidates.join(duplicate_keys, "key").filter("doc_id != keeper")
    )
    lines = split("text", "\n").alias("lines")
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return (
        texts.join(dropped_positions, "doc_id", "left")
        .select("doc_id", lines, coalesce(flatten("places"), array()).alias("dropped"))
        .select(
            "doc_id",
            array_join(
                transform(retained_positions, lambda pos: get("lines", pos)), "\n"
            ).alias("text"),
            size("lines").cast("long").alias("n_lines"),
            size("dropped").cast("long").alias("n_dropped"),
        )
    )


def _group_by_document(line_positions: DataFrame) -> DataFrame:
    """Collect line numbers (`places`) per document into a lookup table to join with the texts."""
    grouped = line_positions.groupBy("doc_id").agg(
        collect_list("places").alias("places")
    )
    return materialize_lookup_table(
        grouped, payload_bytes=32 * size(flatten("places")).cast("long")
    )


def find_candidate_lines(
    texts: DataFrame, min_length: int, bits_per_line: float
) -> DataFrame:
    """Return `doc_id` and line numbers (`places`) for keys that may also occur in other documents."""
    line_hashes, metrics = materialize_with_metrics(
        texts.mapInArrow(
            partial(_hash_lines, min_length),
            "doc_id long, hash long, places array<int>",
        ),
        keys=count("*"),
    )
    n_words = int(metrics["keys"] * bits_per_line) // 64 + 1
    lane_masks = [
        expr(
            f"shiftleft(1L, {start} + int(pmod(xxhash64(hash, {start}), {LANE_BITS})))"
        )
        for start in range(0, LANES * LANE_BITS, LANE_BITS)
    ]
    probes = line_hashes.withColumns(
        {
            "word": pmod("hash", lit(n_words)),
            "mask": reduce(lambda a, b: a.bitwiseOR(b), lane_masks),
        }
    )
    shard_words = min(
        MAX_SHARD_WORDS, n_words // get_partition_count(texts.sparkSession) + 1
    )
    seen_twice = materialize_lookup_table(
        probes.select("word", "mask")
        .mapInArrow(
            partial(_build_partial_filters, shard_words), "shard long, filters binary"
        )
        .groupBy("shard")
        .applyInArrow(_merge_shard, "word long, twice long")
    )
    return (
        probes.join(seen_twice, "word")
        .filter("twice & mask = mask")
        .select("doc_id", "places")
    )


def _get_line_keys(text: bytes) -> list[bytes]:
    """Return the normalized key for each line. On bytes, `lower` and `strip` only affect ASCII."""
    return [line.strip() for line in text.lower().split(b"\n")]


def _hash_lines(
    min_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document and distinct line key of at least `min_length` code points."""
    for chunk in iter_document_chunks(batches):
        row_indices, hashes, positions = [], [], []
        for row, text in enumerate(as_bytes(chunk["text"])):
            positions_by_key: dict[bytes, list[int]] = {}
            for line_number, key in enumerate(_get_line_keys(text)):
                if (
                    len(key) >= 4 * min_length
                    or len(key.decode(errors="replace")) >= min_length
                ):
                    positions_by_key.setdefault(key, []).append(line_number)
            row_indices += [row] * len(positions_by_key)
            hashes += map(xxhash.xxh3_64_intdigest, positions_by_key)
            positions += positions_by_key.values()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(pa.array(row_indices, pa.int64())),
                "hash": np.array(hashes, np.uint64).view(np.int64),
                "places": pa.array(positions, pa.list_(pa.int32())),
            }
        )


def _resolve_full_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the full line key for each list of line numbers in a document's `places`."""
    for chunk in iter_document_chunks(batches):
        keys = [_get_line_keys(text) for text in as_bytes(chunk["text"])]
        row_indices = pc.list_parent_indices(chunk["places"])
        positions = chunk["places"].flatten()
        first_occurrences = zip(
            row_indices.to_numpy(), pc.list_element(positions, 0).to_numpy()
        )
        full_keys = [keys[row][line_number] for row, line_number in first_occurrences]
        doc_ids = chunk["doc_id"].take(row_indices)
        yield pa.record_batch(
            {"doc_id": doc_ids, "key": full_keys, "places": positions}
        )


def merge_filters(partial_filters: list[np.ndarray]) -> np.ndarray:
    """Merge Bloom filter pairs, given as (word, once, twice) rows, into one pair sorted by word.

    A bit is set in `twice` if it is set in any input's `twice` or in `once` for any two inputs.
    """
    rows = np.concatenate(partial_filters)
    rows = rows[np.argsort(rows[:, 0])]
    while len(starts := run_starts(rows[:, 0])) < len(rows):
        pos_in_run = np.arange(len(rows)) - np.repeat(
            starts, np.diff(starts, append=len(rows))
        )
        right = np.flatnonzero(pos_in_run % 2)
        rows[right - 1, 2] |= rows[right, 2] | (rows[right - 1, 1] & rows[right, 1])
        rows[right - 1, 1] |= rows[right, 1]
        rows = rows[pos_in_run % 2 == 0]
    return rows


def _build_partial_filters(
    shard_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build partial Bloom filters from a partition's keys and emit them split by shard."""

    def merge_and_shard(partial_filters: list[np.ndarray]) -> pa.RecordBatch:
        filters = merge_filters(partial_filters)
        shards = filters[:, 0] // shard_words
        starts = run_starts(shards)
        serialized = [
            shard_rows.tobytes() for shard_rows in np.split(filters, starts[1:])
        ]
        return pa.record_batch({"shard": shards[starts], "filters": serialized})

    partial_filters, n_keys = [], 0
    for batch in batches:
        word = batch["word"].to_numpy()
        mask = batch["mask"].to_numpy()
        partial_filters.append(np.column_stack([word, mask, np.zeros_like(mask)]))
        n_keys += len(batch)
        if n_keys >= KEYS_PER_PARTIAL_FILTER:
            yield merge_and_shard(partial_filters)
            partial_filters, n_keys = [], 0
    if n_keys:
        yield merge_and_shard(partial_filters)


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a shard's filters and emit the seen-twice words with enough bits set to match a key."""
    merged = np.empty((0, 3), np.int64)
    for batch in batches:
        filter_rows = np.frombuffer(
            b"".join(batch["filters"].to_pylist()), np.int64
        ).reshape(-1, 3)
        merged = merge_filters([merged, filter_rows])
    word, _, twice = merged[
        np.bitwise_count(merged[:, 2].view(np.uint64)) >= LANES
    ].T.copy()
    yield pa.record_batch({"word": word, "twice": twice})
