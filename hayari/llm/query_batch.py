"""The queries for one pass over an index, laid out for vectorized scoring.

Similar queries are grouped. Terms that a group is expected to match often in the documents are its
*costly* terms, and their frequencies form the columns of its dense matrix. All other term
occurrences are stored in per-term posting lists.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hayari.llm.batches import sizes_to_offsets, concat_ranges, run_starts
from hayari.llm.inverted_index import (
    CLUSTERING_TERMS,
    Shard,
    order_by_cluster,
    index_largest_values,
)

GROUP = 1024
# The cost of adding one posting to one score, measured in matrix multiplication steps.
STEPS_PER_ADDITION = 160
MAX_COSTLY_TERMS = 2**14
MAX_MATRIX_CELLS = 2**25


class QueryBatch(NamedTuple):
    """Queries assigned to slots, with `GROUP` slots per group.

    `numbers` maps each slot to its index in `query_ids`. `idf` and `uses` are aligned with `terms`.
    `uses` holds the posting list lengths and `askers` the concatenated lists, with one query slot
    per occurrence. For each group, `columns` holds its costly terms and `matrices` their frequency
    in each query.
    """

    query_ids: np.ndarray
    numbers: np.ndarray
    terms: pa.Array
    idf: np.ndarray
    uses: np.ndarray
    askers: np.ndarray
    columns: list[np.ndarray]
    matrices: list[np.ndarray]

    @classmethod
    def of(cls, shards: list[Shard], idf: np.ndarray) -> "QueryBatch":
        """Merge query shards into a batch. `idf` is aligned with their concatenated terms."""
        merged = _MergedShards(shards)
        term_idf = np.empty(len(merged.terms))
        term_idf[merged.term_numbers] = idf
        query_order = merged.order()
        slots = np.argsort(query_order).astype(np.int32)
        column_index, candidate_index, columns = _select_costly_terms(
            merged, slots, np.exp(-term_idf)
        )

        widths = np.repeat([len(group_terms) for group_terms in columns], GROUP)[
            : len(slots)
        ]
        row_offsets = sizes_to_offsets(widths)
        max_count = max(shard.counts.max(initial=0) for shard in shards)
        cells = np.zeros(row_offsets[-1], np.min_scalar_type(max_count))
        shard_postings = []
        for terms, queries, counts in merged.postings():
            query_slots = slots[queries]
            column = column_index[query_slots // GROUP, candidate_index[terms]]
            dense = np.flatnonzero(column >= 0)
            sparse = np.flatnonzero(column < 0)
            cells[row_offsets[query_slots[dense]] + column[dense]] = counts[dense]
            starts = run_starts(terms[sparse])
            postings = np.repeat(
                query_slots[sparse].astype(np.min_scalar_type(len(slots))),
                counts[sparse],
            )
            shard_postings.append(
                (
                    terms[sparse[starts]],
                    np.add.reduceat(counts[sparse], starts),
                    postings,
                )
            )
        matrices = [
            group_cells.reshape(min(GROUP, len(slots) - start), widths[start])
            for start, group_cells in zip(
                range(0, len(slots), GROUP), np.split(cells, row_offsets[GROUP::GROUP])
            )
        ]
        list_sizes, postings = _merge_query_postings(shard_postings, len(term_idf))
        return cls(
            merged.ids,
            query_order,
            merged.terms,
            term_idf,
            list_sizes,
            postings,
            columns,
            matrices,
        )


class _MergedShards:
    """A view of several shards with consecutive query indices and a shared term dictionary."""

    def __init__(self, shards: list[Shard]):
        self.shards = shards
        self.ids = np.concatenate([shard.doc_ids for shard in shards])
        terms = pa.concat_arrays([shard.terms for shard in shards]).dictionary_encode()
        self.terms = terms.dictionary
        self.term_numbers = terms.indices.to_numpy()
        list_sizes = np.concatenate([shard.list_sizes for shard in shards])
        self.holders = np.bincount(self.term_numbers, list_sizes)

    def postings(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the term ids, query indices and term frequencies of each shard."""
        term_offset = query_offset = 0
        for shard in self.shards:
            term_ids = self.term_numbers[term_offset : term_offset + len(shard.terms)]
            queries = shard.postings.astype(np.int32) + query_offset
            yield np.repeat(term_ids, shard.list_sizes), queries, shard.counts
            term_offset = term_offset + len(term_ids)
            query_offset = query_offset + len(shard.doc_ids)

    def order(self) -> np.ndarray:
        term_index = index_largest_values(self.holders, CLUSTERING_TERMS)
        has_term = np.zeros((len(self.ids), CLUSTERING_TERMS + 1), bool)
        for terms, queries, _ in self.postings():
            has_term[queries, term_index[terms]] = True
        return order_by_cluster(
            has_term[:, :-1], np.concatenate([shard.lengths for shard in self.shards])
        )


def _select_costly_terms(
    merged: _MergedShards, slots: np.ndarray, doc_fractions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Select the terms to store in each group's dense matrix.

    Returns the column index (or -1) per group and candidate, the candidate index of each term, and
    the selected terms of each group. `doc_fractions` is the fraction of all documents that contain
    each term. The selection does not affect scores.
    """
    num_candidates = min(MAX_COSTLY_TERMS, len(doc_fractions))
    candidate_index = index_largest_values(
        merged.holders * doc_fractions, num_candidates
    )
    candidates = np.flatnonzero(candidate_index < num_candidates)
    group_sizes = np.bincount(slots // GROUP)
    freqs = np.zeros(len(group_sizes) * (num_candidates + 1))
    for terms, queries, counts in merged.postings():
        flat_indices = (
            slots[queries] // GROUP * (num_candidates + 1) + candidate_index[terms]
        )
        freqs += np.bincount(flat_indices, counts, len(freqs))
    freqs = freqs.reshape(len(group_sizes), -1)[:, :-1] / group_sizes[:, None]
    doc_fractions = doc_fractions[candidates]
    # A group skips most blocks in other languages, so it scans roughly those with its main terms.
    scan_fraction = (freqs**2 @ doc_fractions + 1e-9) / ((freqs**2).sum(axis=1) + 1e-9)
    gains = freqs * doc_fractions / scan_fraction[:, None] * STEPS_PER_ADDITION
    max_columns = MAX_MATRIX_CELLS // GROUP
    selected = (gains >= 1) & (
        index_largest_values(gains.ravel(), max_columns) < max_columns
    ).reshape(gains.shape)
    column_index = np.full((len(group_sizes), num_candidates + 1), -1, np.int32)
    column_index[:, :-1] = selected * selected.cumsum(axis=1) - 1
    return column_index, candidate_index, [candidates[mask] for mask in selected]


def _merge_query_postings(
    shard_postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]], num_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge per-shard (terms, list sizes, query slots) into overall list sizes and postings."""
    list_sizes = np.zeros(num_terms, np.int64)
    for terms, sizes, _ in shard_postings:
        list_sizes[terms] += sizes
    write_offsets = sizes_to_offsets(list_sizes)
    postings = np.empty(write_offsets[-1], shard_postings[0][2].dtype)
    for terms, sizes, query_slots in shard_postings:
        postings[concat_ranges(write_offsets[terms], sizes)] = query_slots
        write_offsets[terms] += sizes
    return list_sizes, postings
