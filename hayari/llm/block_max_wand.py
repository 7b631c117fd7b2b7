"""Block-max WAND (Ding and Suel, 2011), vectorized over a batch of queries.

Blocks are aligned on document indices, so the cursors of all posting lists and queries advance
together, one block per step. In each step:

1. The dense terms of a query's group (the expensive ones, see `QueryBatch`) make only a shallow
   move and contribute their block maximum.
2. Where those maxima approach a query's threshold, a float32 matrix product gives a tight
   per-document bound instead.
3. The sparse terms, which have few postings and occur in few queries, accumulate their postings.
4. A document is a pivot for a query if its dense and sparse parts together reach the threshold.
5. Only pivots are fully scored, in float64. Their scores raise the thresholds, which carry over to
   the next block and the next shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hayari.llm.batches import (
    as_binary,
    chunk_bounds,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from hayari.llm.inverted_index import Shard
from hayari.llm.query_batch import QueryBatch

BLOCK_SIZE = 320
MIN_BLOCK_SIZE = 32
ASKERS_AT_ONCE = 2**17
PRODUCTS_PER_BATCH = 2**16
PIVOTS_AT_ONCE = 2**18
# A block is read for a query if its upper bound exceeds this fraction of the threshold.
BLOCK_READ_THRESHOLD = 0.85
# Once this fraction of a group's queries needs a block, reading it for the whole group is faster.
GROUP_READ_THRESHOLD = 0.7
# Round scores so that floating-point summation order does not break ties.
DECIMALS = 6


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring function, using the corpus-wide mean document length."""

    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the impacts for these term frequencies and document lengths, before IDF."""
        length_norm = (
            self.k1 * (1 - self.b) + self.k1 * self.b / self.mean_length * lengths
        )
        return counts * (self.k1 + 1) / (counts + length_norm)


class _QueryGroup(NamedTuple):
    """A range of query slots with their dense terms' batch-wide columns and query term counts."""

    slots: slice
    columns: np.ndarray
    uses: np.ndarray
    rough_uses: np.ndarray


class _Block(NamedTuple):
    """A block of documents and their postings. Impacts are IDF-weighted.

    `terms`, `places` (document offsets in the block) and `impacts` hold the sparse postings, sorted
    by document. `costly` is the impact matrix of shape (document, dense term), and `bounds` is the
    upper bound on the dense score for each query slot.
    """

    doc_ids: np.ndarray
    terms: np.ndarray
    places: np.ndarray
    impacts: np.ndarray
    costly: np.ndarray
    bounds: np.ndarray


class _ScoreMargins(NamedTuple):
    """Dense scores of a block's documents minus each query slot's threshold (`floors`).

    `whole` holds the margins by document and slot for groups that read the block for all their
    queries. `few` holds them for the `scattered` slots that read it individually. Slots that
    skipped the block use the `shallow` margin, computed from the block maxima.
    """

    floors: np.ndarray
    is_read: np.ndarray
    is_whole: np.ndarray
    scattered: np.ndarray
    shallow: np.ndarray
    whole: np.ndarray
    few: np.ndarray

    def rows(self) -> Iterator[np.ndarray]:
        """Yield each document's margins, reusing one buffer so that it stays in the CPU cache."""
        offsets = [*run_starts(self.is_whole).tolist(), None]
        row = np.empty(len(self.floors))
        spans = [
            (slice(start, end), self.is_whole[start])
            for start, end in pairwise(offsets)
        ]
        for group_margins, scattered_margins in zip(self.whole, self.few):
            for span, is_group_read in spans:
                row[span] = group_margins[span] if is_group_read else self.shallow[span]
            row[self.scattered] = scattered_margins
            yield row

    def at(self, places: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the margins for the given (document offset, query slot) pairs."""
        margins = np.where(
            self.is_whole[slots], self.whole[places, slots], self.shallow[slots]
        )
        indices = np.flatnonzero(self.is_read[slots] & ~self.is_whole[slots])
        margins[indices] = self.few[
            places[indices], self.scattered.searchsorted(slots[indices])
        ]
        return margins


def _kth_highest(slots: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return, per pair, its slot's `k`th highest score at float32 precision, or 0 if none."""
    # Positive floats sort in the same order as their bit patterns.
    keys = np.sort(
        slots << 32 | np.maximum(scores.astype(np.float32).view(np.int32), 0)
    )
    sizes = np.bincount(slots)
    bits = keys[np.maximum(sizes.cumsum() - k, 0)].astype(np.int32)
    return np.where(sizes >= k, bits.view(np.float32), 0).astype(np.float64)[slots]


def _compute_block_bounds(lengths: np.ndarray) -> list[int]:
    """Return the block boundaries. A drop in document length marks the start of a new cluster."""
    boundaries = [0]
    for end in [*(np.flatnonzero(np.diff(lengths) < 0) + 1).tolist(), len(lengths)]:
        start, size = boundaries[-1], end - boundaries[-1]
        if size >= MIN_BLOCK_SIZE or end == len(lengths):
            num_blocks = -(-size // BLOCK_SIZE)
            boundaries += [
                start + size * n // num_blocks for n in range(1, num_blocks + 1)
            ]
    return boundaries


class TopK:
    """Tracks the running top `k` documents for each query in a batch."""

    def __init__(self, queries: QueryBatch, scoring: Bm25, k: int):
        self.queries = queries
        self.scoring = scoring
        self.k = k
        self.blocks_read = self.blocks_skipped = self.scores_completed = 0
        self._size = len(queries.query_ids)
        # Each term's query slots as bytes, dictionary-encoded because most rare terms share a list.
        encoded = as_binary(
            queries.askers, sizes_to_offsets(queries.uses)
        ).dictionary_encode()
        self._askers = encoded.dictionary.to_numpy(zero_copy_only=False)[
            encoded.indices
        ]
        # An unpickled array has its own dtype instance, which makes `np.add.at` ten times slower.
        self._idf = queries.idf.astype(np.float64)
        self._slot_type = queries.askers.dtype.type

        dense_terms = np.unique(np.concatenate(queries.columns))
        self._width = len(dense_terms)
        self._column_of = np.full(len(queries.terms), -1, np.int32)
        self._column_of[dense_terms] = np.arange(len(dense_terms))
        spans = pairwise(
            sizes_to_offsets([len(counts) for counts in queries.matrices]).tolist()
        )
        self._groups = [
            _QueryGroup(
                slice(*span), self._column_of[terms], counts, counts.astype(np.float32)
            )
            for span, terms, counts in zip(spans, queries.columns, queries.matrices)
        ]
        # All addends are non-negative, so this factor bounds the rounding error of a float32 sum.
        self._slack = 1 + (max(map(len, queries.columns)) + 8) * 2.0**-23
        self._margins = np.empty((BLOCK_SIZE, self._size), np.float32)

        # The first column holds the threshold; the other columns are unordered.
        self._best_scores = np.zeros((self._size, k))
        self._hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._pending = 0

    def search(self, shard: Shard) -> None:
        for block in self._blocks(shard):
            # A score must be positive, and may tie with the threshold after rounding.
            thresholds = np.maximum(self._best_scores[:, 0] - 10.0**-DECIMALS, 0)
            thresholds = (thresholds / self._slack).astype(np.float32)
            for slots, places, sparse_scores in self._pivots(
                block, self._read(block, thresholds)
            ):
                scores = sparse_scores + self._costly_scores(block, slots, places)
                self.scores_completed += len(scores)
                self._admit(slots, block.doc_ids[places], scores)

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, doc ids and scores, ranked per query by best score, then id."""
        slots, doc_ids, scores = self._best_hits()
        return self.queries.numbers[slots], doc_ids, scores

    def _best_hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slots, doc_ids, scores = (np.concatenate(column) for column in zip(*self._hits))
        hits = np.flatnonzero(scores >= self._best_scores[slots, 0])
        hits = hits[np.lexsort([doc_ids[hits], -scores[hits], slots[hits]])]
        starts = run_starts(slots[hits])
        top_k = hits[
            concat_ranges(starts, np.minimum(np.diff(starts, append=len(hits)), self.k))
        ]
        return slots[top_k], doc_ids[top_k], scores[top_k]

    def _blocks(self, shard: Shard) -> Iterator[_Block]:
        """Yield blocks of postings for the query terms, remapped to the batch's term ids."""
        shard_term_ids = (
            pc.index_in(self.queries.terms, shard.terms).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(shard_term_ids >= 0)
        batch_term_ids = np.full(len(shard.terms), -1, np.int32)
        batch_term_ids[shard_term_ids[matched]] = matched
        terms = np.repeat(batch_term_ids, shard.list_sizes)
        is_queried = terms >= 0
        terms = terms[is_queried]
        doc_indices = shard.postings[is_queried]
        impacts = self.scoring.impacts(
            shard.counts[is_queried], shard.lengths.take(doc_indices)
        )
        impacts *= self._idf.take(terms)
        columns = self._column_of.take(terms)
        is_sparse = self.queries.uses.take(terms) > 0
        boundaries = _compute_block_bounds(shard.lengths)
        block_ids = np.repeat(np.arange(len(boundaries) - 1), np.diff(boundaries)).take(
            doc_indices
        )
        bounds = self._bounds(len(boundaries) - 1, block_ids, columns, impacts)

        doc_order = np.argsort(doc_indices, kind="stable")
        offsets = sizes_to_offsets(np.bincount(block_ids, minlength=len(bounds)))
        # Long documents score high, so processing them first raises the thresholds early.
        for block_id in np.argsort(-np.diff(offsets), kind="stable"):
            start, end = boundaries[block_id : block_id + 2]
            idx = doc_order[offsets[block_id] : offsets[block_id + 1]]
            sparse = idx.compress(is_sparse[idx])
            dense = idx.compress(columns[idx] >= 0)
            doc_ids = shard.doc_ids[start:end]
            matrix = np.zeros((len(doc_ids), self._width))
            matrix[doc_indices[dense] - start, columns[dense]] = impacts[dense]
            places = doc_indices[sparse] - start
            yield _Block(
                doc_ids,
                terms[sparse],
                places,
                impacts[sparse],
                matrix,
                bounds[block_id],
            )

    def _bounds(
        self,
        num_blocks: int,
        block_ids: np.ndarray,
        columns: np.ndarray,
        impacts: np.ndarray,
    ) -> np.ndarray:
        """Return the block-max upper bound on the dense score for each block and query slot."""
        is_dense = columns >= 0
        flat_indices = block_ids[is_dense] * self._width + columns[is_dense]
        maxima = np.zeros(num_blocks * self._width, np.float32)
        np.maximum.at(maxima, flat_indices, impacts[is_dense].astype(np.float32))
        maxima = maxima.reshape(num_blocks, self._width) * self._slack
        return np.hstack(
            [maxima[:, group.columns] @ group.rough_uses.T for group in self._groups]
        )

    def _read(self, block: _Block, cutoffs: np.ndarray) -> _ScoreMargins:
        """Compute per-document dense margins for slots whose upper bound nears their cutoff."""
        is_read = block.bounds > BLOCK_READ_THRESHOLD * cutoffs
        by_group = np.zeros(self._size, bool)
        impacts = np.ascontiguousarray(block.costly.astype(np.float32).T)
        buffer = self._margins[: len(block.doc_ids)]
        parts = [buffer[:, :0]]
        for group in self._groups:
            mask = is_read[group.slots]
            cutoff = cutoffs[group.slots]
            if mask.mean() >= GROUP_READ_THRESHOLD:
                by_group[group.slots] = mask[:] = True
                scores = impacts[group.columns].T @ group.rough_uses.T
                np.subtract(scores, cutoff, out=buffer[:, group.slots])
            elif mask.any():
                parts.append(
                    impacts[group.columns].T @ group.rough_uses[mask].T - cutoff[mask]
                )
        self.blocks_read += is_read.sum()
        self.blocks_skipped += self._size - is_read.sum()
        scattered = np.flatnonzero(is_read & ~by_group)
        shallow = block.bounds - cutoffs
        return _ScoreMargins(
            cutoffs, is_read, by_group, scattered, shallow, buffer, np.hstack(parts)
        )

    def _pivots(
        self, block: _Block, margins: _ScoreMargins
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of pivots as (slots, document offsets, sparse scores), sorted by slot."""
        updates = self._additions(block)
        pivots = []
        num_pending = 0
        update_offset, slots, impacts = next(updates)
        for doc_offset, row in enumerate(margins.rows()):
            while update_offset == doc_offset:
                np.add.at(row, slots, impacts)
                update_offset, slots, impacts = next(updates)
            (hit_slots,) = (row > 0).nonzero()
            if len(hit_slots):
                pivots.append(
                    (hit_slots, np.full(len(hit_slots), doc_offset), row[hit_slots])
                )
                num_pending += len(hit_slots)
            if pivots and (
                num_pending > PIVOTS_AT_ONCE or doc_offset == len(block.doc_ids) - 1
            ):
                yield self._contenders(margins, *map(np.concatenate, zip(*pivots)))
                pivots, num_pending = [], 0

    def _contenders(
        self,
        margins: _ScoreMargins,
        slots: np.ndarray,
        places: np.ndarray,
        totals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune pivots whose total margins show that they cannot reach the top `k`."""
        estimates = totals + margins.floors[slots]
        upper_bounds = estimates * self._slack + 10.0**-DECIMALS
        idx = np.flatnonzero(upper_bounds >= self._best_scores[slots, 0])
        kth_scores = _kth_highest(
            slots[idx], estimates[idx] * margins.is_read[slots[idx]], self.k
        )
        idx = idx[upper_bounds[idx] >= kth_scores / self._slack]
        idx = idx[np.argsort(slots[idx])]
        return (
            slots[idx],
            places[idx],
            totals[idx] - margins.at(places[idx], slots[idx]),
        )

    def _additions(self, block: _Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield sparse updates (document offset, slots, impacts) by offset, then a -1 sentinel."""
        sizes = self.queries.uses.take(block.terms)
        for chunk_start, chunk_end in chunk_bounds(sizes, ASKERS_AT_ONCE):
            chunk = slice(chunk_start, chunk_end)
            places = block.places[chunk]
            impacts = block.impacts[chunk]
            chunk_sizes = sizes[chunk]
            boundaries = np.append(run_starts(places), len(places))
            offsets = sizes_to_offsets(chunk_sizes)[boundaries].tolist()
            slot_lists = self._askers.take(block.terms[chunk]).tolist()
            slots = np.frombuffer(b"".join(slot_lists), self._slot_type)
            for (start, stop), (low, high) in zip(
                pairwise(boundaries.tolist()), pairwise(offsets)
            ):
                increments = impacts[start:stop].repeat(chunk_sizes[start:stop])
                yield int(places[start]), slots[low:high].astype(np.intp), increments
        yield -1, np.empty(0, np.intp), np.empty(0)

    def _costly_scores(
        self, block: _Block, slots: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """Return exact dense scores for (slot, document offset) pairs. `slots` must be sorted."""
        scores = np.empty(len(slots))
        for group in self._groups:
            group_start, group_end = np.searchsorted(
                slots, [group.slots.start, group.slots.stop]
            )
            if group_start == group_end:
                continue
            is_needed = np.bincount(places[group_start:group_end]) > 0
            flat_indices = (
                np.flatnonzero(is_needed)[:, None] * self._width + group.columns
            )
            impacts = block.costly.take(flat_indices)
            row_indices = is_needed.cumsum() - 1
            step = PRODUCTS_PER_BATCH // (len(group.columns) + 1) + 1
            for start in range(group_start, group_end, step):
                chunk = slice(start, min(start + step, group_end))
                term_counts = group.uses[slots[chunk] - group.slots.start].astype(
                    np.float64
                )
                scores[chunk] = np.vecdot(
                    impacts[row_indices[places[chunk]]], term_counts
                )
        return scores

    def _admit(self, slots: np.ndarray, doc_ids: np.ndarray, exact: np.ndarray) -> None:
        """Merge scores that reach their slot's threshold into its top `k`, raising the threshold."""
        scores = exact.round(DECIMALS)
        hits = np.flatnonzero((scores >= self._best_scores[slots, 0]) & (exact > 0))
        hits = hits[np.lexsort([doc_ids[hits], -scores[hits], slots[hits]])]
        starts = run_starts(slots[hits])
        updated = slots[hits[starts]]
        sizes = np.minimum(np.diff(starts, append=len(hits)), self.k)
        hits = hits[concat_ranges(starts, sizes)]
        new_scores = np.zeros((len(updated), self.k))
        new_scores[np.arange(self.k) < sizes[:, None]] = scores[hits]
        merged = np.partition(
            np.hstack([self._best_scores[updated], new_scores]), -self.k, axis=1
        )
        self._best_scores[updated] = merged[:, -self.k :]
        self._hits.append((slots[hits], doc_ids[hits], scores[hits]))
        self._pending += len(hits)
        if self._pending > 4 * self._best_scores.size:
            self._hits, self._pending = [self._best_hits()], 0
