"""Sequence packing for tokenized documents using a grouping genetic algorithm.

Pieces are sorted by length and assigned round-robin to bounded-size pools. Each pool has the same
length distribution as the corpus, so packing pools independently loses little efficiency. Each pool
is optimized with an island model: islands are separate shuffle groups, and their best packings
migrate in a ring topology.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from hayari.llm.batches import iter_document_chunks, sizes_to_offsets, concat_ranges
from hayari.llm.bin_evolution import BinPacking
from hayari.llm.corpus import select_texts
from hayari.llm.prefix_sums import add_prefix_sum
from hayari.llm.token_ids import TOKEN_ID_DTYPE, get_encoder
from hayari.session import get_partition_count
from hayari.workspace import materialize, materialize_with_metrics

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 * 2**20
# Larger tokenization batches have a higher share of repeated words but use more memory.
TOKENIZE_BYTES = 12 * 2**20
ISLAND_SCHEMA = "pool long, island long, lengths array<long>, packings binary"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. An epoch is `generations` offspring per island, then migration."""

    pool_pieces: int = 4096
    islands: int = 3
    population: int = 6
    epochs: int = 2
    generations: int = 25
    seed: int = 0


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    eos_token_id: int = 2,
) -> DataFrame:
    """Tokenize each row, append `eos_token_id` and split into pieces of at most `capacity` tokens.

    Returns one row per piece with `doc_id`, `piece`, its `start` offset in the document, `length`
    and token `ids` as little-endian uint32 values. Only a document's first piece can be shorter than
    `capacity`. The tokenizer defaults to `byte_bpe_50k.json` in the directory given by the
    `TOKENIZER_DIR` environment variable.

    A null or empty text produces only `eos_token_id`. Rows with a null id are processed too, and
    duplicates are preserved because a mix repeats rows intentionally. Other columns are ignored.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be sent to every executor")
    encoder = get_encoder(path.read_text(encoding="utf-8"))

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_document_chunks(batches, TOKENIZE_BYTES):
            chunks = list(iter_document_chunks([batch]))
            encoded = encoder.encode([chunk["text"] for chunk in chunks])
            for chunk, (token_ids, offsets) in zip(chunks, encoded):
                ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id)
                yield _build_piece_batch(
                    chunk["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts(docs).mapInArrow(tokenize, schema)


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // capacity)
    doc_indices = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        sizes[doc_indices] - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    offsets = (sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, aiming to minimize the number of sequences.

    `pieces` must have `doc_id`, `piece` and a `length` between 1 and `capacity`. Other columns are
    preserved, except that existing `sequence_id` and `offset` columns are replaced. The result is
    deterministic up to the order of tied rows. No pool uses more sequences than best-fit
    decreasing would.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = col("length")
    nested = pieces.select(
        "doc_id", "piece", length.cast("long"), struct("*").alias("row")
    )
    keyed_pieces, metrics = materialize_with_metrics(
        nested.withColumn("key", monotonically_increasing_id()),
        short=count_if(length < capacity),
        unfit=count_if(length.isNull() | ~length.between(1, capacity)),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces do not have 1 to {capacity} tokens"
        )
    n_pools = (metrics["short"] or 0) // config.pool_pieces + 1
    ranked = materialize(
        add_prefix_sum(
            keyed_pieces.drop("row"),
            "rank",
            lit(1),
            ["length", "doc_id", "piece", "key"],
        )
    ).select("key", "length", "rank", (col("rank") % n_pools).alias("pool"))

    short_pieces = ranked.filter(length < capacity)
    short_assignments = (
        short_pieces.groupBy("pool")
        .cogroup(_evolve_islands(short_pieces, capacity, config).groupBy("pool"))
        .applyInArrow(
            lambda pool, islands: _assign_sequence_offsets(pool, islands, capacity),
            "key long, sequence_id long, offset long",
        )
    )
    full_assignments = ranked.filter(length == capacity).select("key", "rank", lit(0))
    return keyed_pieces.join(short_assignments.union(full_assignments), "key").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated `ids` bytes and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) as ids",
            "parts.doc_id as doc_ids",
            "parts.offset as offsets",
        )
    )


def _evolve_islands(
    short_pieces: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run all epochs and return the final `packings` for each pool and island."""
    islands = (
        short_pieces.groupBy("pool")
        .agg(sort_array(collect_list("length")).alias("lengths"))
        .selectExpr(
            "pool",
            f"explode(sequence(0L, {config.islands - 1}L)) as island",
            "lengths",
            "binary('') as packings",
        )
    )

    def apply_epoch(islands: DataFrame, epoch: int) -> DataFrame:
        return (
            islands.repartition(
                get_partition_count(short_pieces.sparkSession), "pool", "island"
            )
            .groupBy("pool", "island")
            .applyInArrow(
                lambda rows: _run_epoch(rows, capacity, config, epoch), ISLAND_SCHEMA
            )
        )

    for epoch in range(max(config.epochs, 1)):
        islands = apply_epoch(islands, epoch)
    return islands


def _run_epoch(
    rows: pa.Table, capacity: int, config: EvolutionConfig, epoch: int
) -> pa.Table:
    """Evolve an island's population, including migrants, and copy its best packing to the next island."""
    pool = rows["pool"][0].as_py()
    island = rows["island"][0].as_py()
    problem = BinPacking(rows["lengths"][0].values.to_numpy(), capacity)
    rng = np.random.default_rng([config.seed, pool, island, epoch])
    population = _decode_packings(rows, len(problem.lengths)) or [
        problem.founder(rng, noise=0.1 * (i + island)) for i in range(config.population)
    ]
    population = problem.evolve(population, config.population, config.generations, rng)
    return pa.table(
        {
            "pool": [pool, pool],
            "island": [island, (island + 1) % config.islands],
            "lengths": [problem.lengths, problem.lengths],
            "packings": [np.array(population).tobytes(), population[0].tobytes()],
        }
    )


def _decode_packings(islands: pa.Table, n_pieces: int) -> list[np.ndarray]:
    """Deserialize all packings in a deterministic order, independent of input row order."""
    serialized = b"".join(sorted(islands["packings"].to_pylist()))
    return list(np.frombuffer(serialized, np.int32).reshape(-1, n_pieces))


def _assign_sequence_offsets(
    pool: pa.Table, islands: pa.Table, capacity: int
) -> pa.Table:
    """Apply the fittest packing to a pool. Each sequence's id is the rank of its first piece."""
    pool = pool.sort_by("rank")
    problem = BinPacking(pool["length"].to_numpy(), capacity)
    best_packing = max(_decode_packings(islands, len(pool)), key=problem.fitness)
    order = np.argsort(best_packing, kind="stable")
    sequence_starts = sizes_to_offsets(np.bincount(best_packing))[best_packing[order]]
    token_offsets = sizes_to_offsets(problem.lengths[order])
    return pa.table(
        {
            "key": pool["key"].take(order),
            "sequence_id": pool["rank"].take(order[sequence_starts]),
            "offset": token_offsets[:-1] - token_offsets[sequence_starts],
        }
    )
