"""Substring deduplication using a distributed merge sort of suffixes.

1. Sample the corpus to choose suffix range boundaries and to find passages so frequent that their
   entries must be split. Sampling affects only load balancing, not the result.
2. Each task sorts its anchored suffixes (`anchors`) into runs and shuffles the front-coded portion
   of each run to its range.
3. Each range merges its runs with prefix-aware loser trees (`suffix_runs`) and detects duplicates
   from the merged suffixes and their common prefixes. All comparisons are on bytes, not hashes.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from hayari.llm.anchors import MIN_LENGTH, AnchorConfig, EntryDeduplicator, Span
from hayari.llm.batches import as_bytes, iter_document_chunks
from hayari.llm.corpus import select_texts, deduplicate_by_doc_id
from hayari.llm.sampling import sample_by_hash
from hayari.llm.suffix_runs import (
    Entry,
    Run,
    decode_run,
    encode_run,
    merge_runs,
    build_sorted_run,
)
from hayari.session import get_partition_count
from hayari.workspace import (
    materialize_lookup_table,
    materialize,
    materialize_with_metrics,
)

SAMPLE_BLOCK_BYTES = 4096
SAMPLES_PER_RANGE = 32
MAX_RANGES = 1024
MAX_HOT_CORES = 2**17
EXCHANGE_SCHEMA = pa.schema(
    {"part": pa.int32(), "run": pa.binary(), "spans": pa.binary()}
)


@dataclass(frozen=True)
class SortSettings:
    """Tuning parameters for the distributed sort. None of them affects the result.

    Each run and range holds about `run_entries` entries, at roughly 1 KB of memory per entry. A
    core (an entry's partition key) is hot once it has an estimated `hot_entries` distinct entries.
    Each loser tree merges `fan_in` runs.
    """

    run_entries: int = 60_000
    hot_entries: int = 4096
    sample_every: int = 64
    fan_in: int = 256


@dataclass(frozen=True)
class RangePartitioner:
    """Assigns each entry to a shuffle partition by its core.

    A corpus that needs more than `MAX_RANGES` ranges is sorted as several arrays, one per hash
    bucket of cores, so neither the splitter count nor the range size grows with the corpus.
    """

    anchoring: AnchorConfig
    splitters: list[bytes]
    arrays: int

    @property
    def parts(self) -> int:
        return (len(self.splitters) + 1) * self.arrays

    def part_of(self, core: bytes) -> int:
        bucket = xxhash.xxh3_64_intdigest(core) % self.arrays
        return bisect_right(self.splitters, core) * self.arrays + bucket


def remove_repeats(
    docs: DataFrame, min_length: int = 400, settings: SortSettings = SortSettings()
) -> DataFrame:
    """Remove every substring of at least `min_length` UTF-8 bytes that occurs more than once.

    Returns one row per document with `doc_id`, `n_bytes`, the maximal removed `spans` as byte
    offsets, and the `kept` bytes. All occurrences are removed, including overlapping ones and those
    within a single document. A span may end inside a character, so `kept` is binary.

    Null texts are treated as empty, and texts shorter than `min_length` are unchanged. Rows are
    deduplicated first, so duplicate rows do not match each other. Rows without an id are dropped
    and other columns are ignored.
    """
    if min_length < MIN_LENGTH:
        raise ValueError(f"min_length must be at least {MIN_LENGTH}")
    texts = select_texts(deduplicate_by_doc_id(docs)).withColumn(
        "text", col("text").cast("binary")
    )
    partitioner = plan_partitioning(texts, min_length, settings)
    runs = texts.mapInArrow(
        partial(_sort_runs, partitioner, settings), "part int, run binary, spans binary"
    )
    raw_spans = runs.repartitionById(partitioner.parts, "part").mapInArrow(
        partial(_merge_range, AnchorConfig(min_length), settings),
        "doc_id long, start long, end long",
    )
    spans = materialize_lookup_table(
        _merge_document_spans(raw_spans), payload_bytes=32 * size("spans").cast("long")
    )
    return (
        texts.join(spans, "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
        )
    )


def plan_partitioning(
    texts: DataFrame, min_length: int, settings: SortSettings
) -> RangePartitioner:
    block_starts = sequence(lit(0), length("text"), lit(SAMPLE_BLOCK_BYTES))
    block_text = substring(
        "text", col("start") + 1, SAMPLE_BLOCK_BYTES + min_length - 1
    )
    sample_df = materialize(
        texts.withColumn("start", explode(block_starts))
        .filter(pmod(xxhash64("doc_id", "start"), lit(settings.sample_every)) == 0)
        .select("doc_id", block_text.alias("text"))
    )
    anchoring = AnchorConfig(min_length)
    while True:
        cores, metrics = materialize_with_metrics(
            sample_df.mapInArrow(
                partial(_extract_cores, anchoring), "core binary, lot long"
            ).distinct(),
            entries=count("*"),
        )
        hot_cores = (
            cores.filter(length("core") < min_length)
            .groupBy("core")
            .count()
            .filter(col("count") * settings.sample_every >= settings.hot_entries)
            .orderBy(desc("count"))
            .take(MAX_HOT_CORES - len(anchoring.hot_cores))
        )
        if not hot_cores:
            break
        hashes = {xxhash.xxh3_64_intdigest(row.core) for row in hot_cores}
        anchoring = AnchorConfig(min_length, anchoring.hot_cores | hashes)

    min_partitions = (
        metrics["entries"] * settings.sample_every // settings.run_entries + 1
    )
    num_ranges = min(
        MAX_RANGES, max(min_partitions, get_partition_count(texts.sparkSession))
    )
    sampled_rows = sample_by_hash(
        cores, metrics["entries"], num_ranges * SAMPLES_PER_RANGE
    )
    keys = sorted(bytes(row.core) for row in sampled_rows)
    splitters = {
        keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys
    }
    return RangePartitioner(
        anchoring, sorted(splitters), -(-min_partitions // (len(splitters) + 1))
    )


def _entries(
    anchoring: AnchorConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[Entry]:
    for chunk in iter_document_chunks(batches):
        for doc_id, text in zip(chunk["doc_id"].to_pylist(), as_bytes(chunk["text"])):
            yield from anchoring.entries(doc_id, text)


def _extract_cores(
    anchoring: AnchorConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each entry's core and a hash of all the entry's bytes."""
    for chunk in batched(anchoring.with_cores(_entries(anchoring, batches)), 10_000):
        hashes = [
            xxhash.xxh3_64_intdigest(suffix + left) for _, (suffix, left, _, _) in chunk
        ]
        signed_hashes = np.array(hashes, np.uint64).view(np.int64)
        yield pa.record_batch(
            {"core": [core for core, _ in chunk], "lot": signed_hashes}
        )


def _sort_runs(
    routing: RangePartitioner, settings: SortSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield sorted runs per partition. Duplicates within a run are emitted directly as spans."""
    anchoring = routing.anchoring
    for chunk in batched(
        anchoring.with_cores(_entries(anchoring, batches)), settings.run_entries
    ):
        spans: list[Span] = []
        deduplicator, by_partition = EntryDeduplicator(spans), defaultdict(list)
        for core, entry in chunk:
            if deduplicator.is_first(entry):
                by_partition[routing.part_of(core)].append(entry)
        rows = [
            {"part": part, "run": encode_run(build_sorted_run(entries))}
            for part, entries in by_partition.items()
        ]
        if spans:
            encoded_spans = _joined(spans).tobytes()
            rows.append(
                {
                    "part": xxhash.xxh3_64_intdigest(encoded_spans) % routing.parts,
                    "spans": encoded_spans,
                }
            )
        yield pa.RecordBatch.from_pylist(rows, EXCHANGE_SCHEMA)


def _merge_range(
    anchoring: AnchorConfig, settings: SortSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs of one range and yield its duplicate spans.

    Runs are merged in tiers as they arrive, and every merge deduplicates entries. Memory therefore
    scales with the range's distinct entries, regardless of how many tasks emit the same one.
    """
    spans: list[Span] = []

    def merge_and_deduplicate(runs: list[Run]) -> Run:
        deduplicator = EntryDeduplicator(spans)
        return [item for item in merge_runs(runs) if deduplicator.is_first(item[1])]

    def flush_spans() -> pa.RecordBatch:
        columns = _joined(spans).T.copy()
        spans.clear()
        return pa.record_batch(list(columns), ["doc_id", "start", "end"])

    tiers: dict[int, list[Run]] = defaultdict(list)
    for batch in batches:
        for encoded_spans in batch["spans"].drop_null().to_pylist():
            spans += map(
                tuple, np.frombuffer(encoded_spans, np.int64).reshape(-1, 3).tolist()
            )
        for encoded_run in batch["run"].drop_null():
            tiers[tier := 0].append(decode_run(encoded_run.as_py()))
            while len(tiers[tier]) == settings.fan_in:
                tiers[tier + 1].append(merge_and_deduplicate(tiers.pop(tier)))
                tier += 1
        yield flush_spans()
    spans += anchoring.repeats(
        merge_and_deduplicate([run for runs in tiers.values() for run in runs])
    )
    yield flush_spans()


def _joined(spans: list[Span]) -> np.ndarray:
    """Merge overlapping or adjacent spans and return them as (doc_id, start, end) rows."""
    merged: list[list[int]] = []
    for doc_id, start, end in sorted(spans):
        if merged and merged[-1][0] == doc_id and start <= merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([doc_id, start, end])
    return np.array(merged, np.int64).reshape(-1, 3)


def _merge_document_spans(raw_spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted `spans` array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        raw_spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("gaps", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "gaps")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_document_chunks(batches):
        texts, cleaned = as_bytes(chunk["text"]), []
        for text, spans in zip(texts, chunk["spans"].to_pylist()):
            boundaries = [
                0,
                *(span[key] for span in spans for key in ("start", "end")),
                len(text),
            ]
            cleaned.append(
                b"".join(text[start:end] for start, end in batched(boundaries, 2))
            )
        sizes = [len(text) for text in texts]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": sizes,
                "spans": chunk["spans"],
                "kept": cleaned,
            }
        )
