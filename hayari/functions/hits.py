"""Vectorized dictionary matching and segmentation over an Arrow batch of texts.

These helpers run on executors. They never loop over individual texts or hits: each iteration
advances all positions in the batch at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Sentinel appended to each text. It is not a valid code point, so no match can span two texts.
END_OF_TEXT = 0x110000
CODE_POINT_BITS = END_OF_TEXT.bit_length()

# A trie consists of a prefilter and one level per prefix length. The prefilter uses the low bits of
# two characters to rule out start positions. Each level has a hash index from (parent prefix ID,
# code point) to prefix ID, and an array from prefix ID to word ID (-1 if not a complete word).
Trie = tuple[np.ndarray, list[tuple[pd.Index, np.ndarray]]]
PREFILTER_SIZE = 512


class Hits(NamedTuple):
    """Word matches as parallel arrays of batch start offsets, end offsets and word row indices."""

    start: np.ndarray
    end: np.ndarray
    word: np.ndarray

    def take(self, indexer: np.ndarray) -> Hits:
        return Hits(self.start[indexer], self.end[indexer], self.word[indexer])


def merge_hits(*hit_groups: Hits) -> Hits:
    """Concatenate hits and sort by start, longest first, as the functions in this module expect."""
    hits = Hits(*map(np.concatenate, zip(*hit_groups)))
    lengths = hits.end - hits.start
    return hits.take(
        np.argsort(hits.start * lengths.max(initial=0) - lengths, kind="stable")
    )


class TextBatch:
    """Texts concatenated into the code point array `letters`. Text `n` starts at `bounds[n]`."""

    def __init__(self, texts: pa.Array):
        self._is_null = texts.is_null()
        strings = texts.fill_null("").cast(pa.string())
        as_list = pa.ListArray.from_arrays([0, len(strings)], strings)
        self._joined = pc.binary_join(as_list, "\n")[0].as_py() + "\n"
        self.bounds = np.append(0, np.cumsum(pc.utf8_length(strings).to_numpy() + 1))
        self.letters = np.frombuffer(self._joined.encode("utf-32-le"), "<i4").copy()
        self.letters[self.bounds[1:] - 1] = END_OF_TEXT

    def offsets(self, hits: Hits) -> np.ndarray:
        """Return each hit's start offset relative to its own text."""
        return (
            hits.start
            - self.bounds[np.searchsorted(self.bounds, hits.start, "right") - 1]
        )

    def pieces(self, hits: Hits) -> pa.Array:
        """Return the matched substrings. The hits must not overlap."""
        data = self._joined.encode()
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        offsets = np.append(
            0, char_offsets[np.column_stack([hits.start, hits.end])]
        ).astype(np.int32)
        with_gaps = pa.StringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )
        return with_gaps[1::2]

    def lists(self, hits: Hits, values: pa.Array) -> pa.Array:
        """Group `values`, one per hit, into a list per text. Null texts yield null."""
        offsets = np.searchsorted(hits.start, self.bounds)
        return pa.ListArray.from_arrays(offsets, values, mask=self._is_null)

    def joined_lists(self, hits: Hits, value_lists: pa.Array) -> pa.Array:
        """Like `lists`, but take a list of values per hit and concatenate them per text."""
        return self.lists(
            hits.take(value_lists.value_parent_indices().to_numpy()),
            value_lists.flatten(),
        )


def build_trie(words: pa.Array) -> Trie:
    """Build a trie from distinct, non-empty words."""
    batch = TextBatch(words)
    word_ids = np.arange(len(words))
    positions = batch.bounds[:-1]
    low_bits = batch.letters % PREFILTER_SIZE
    prefilter = np.zeros((PREFILTER_SIZE, PREFILTER_SIZE), bool)
    prefilter[low_bits[positions], low_bits[positions + 1]] = True
    prefilter[low_bits[positions][batch.letters[positions + 1] == END_OF_TEXT]] = True
    levels, prefix_ids = [], np.int64(0)
    while word_ids.size:
        prefix_ids, transitions = pd.factorize(
            prefix_ids << CODE_POINT_BITS | batch.letters[positions]
        )
        has_next = batch.letters[positions + 1] != END_OF_TEXT
        word_id_by_prefix = np.full(len(transitions), -1)
        word_id_by_prefix[prefix_ids[~has_next]] = word_ids[~has_next]
        levels.append((pd.Index(transitions), word_id_by_prefix))
        word_ids = word_ids[has_next]
        positions = positions[has_next] + 1
        prefix_ids = prefix_ids[has_next]
    return prefilter, levels


def find_words(trie: Trie, batch: TextBatch) -> Hits:
    """Find all occurrences of the trie's words, including overlapping ones."""
    prefilter, levels = trie
    low_bits = batch.letters & (PREFILTER_SIZE - 1)
    start = np.flatnonzero(
        prefilter.take(low_bits[:-1] * PREFILTER_SIZE + low_bits[1:])
    )
    prefix_ids = np.int64(0)
    hit_groups = [Hits(start[:0], start[:0], start[:0])]
    for depth, (transitions, word_id_by_prefix) in enumerate(levels):
        prefix_ids = transitions.get_indexer(
            prefix_ids << CODE_POINT_BITS | batch.letters[depth:][start]
        )
        active = np.flatnonzero(prefix_ids >= 0)
        start = start[active]
        prefix_ids = prefix_ids[active]
        word_ids = word_id_by_prefix[prefix_ids]
        matched = np.flatnonzero(word_ids >= 0)
        hit_groups.append(
            Hits(start[matched], start[matched] + depth + 1, word_ids[matched])
        )
    return merge_hits(*hit_groups)


def select_leftmost_longest(hits: Hits) -> Hits:
    """Select non-overlapping hits using greedy leftmost-longest matching."""
    # Always select the first hit of an overlap group, then advance past each selected hit.
    is_selected = np.append(_starts_overlap_group(hits), True)
    frontier = np.flatnonzero(is_selected[:-1] & ~is_selected[1:])
    while frontier.size:
        frontier = np.searchsorted(hits.start, hits.end[frontier])
        frontier = frontier[~is_selected[frontier]]
        is_selected[frontier] = True
    return hits.take(np.flatnonzero(is_selected[:-1]))


def segment_min_cost(hits: Hits, costs: np.ndarray) -> Hits:
    """Select the consecutive hits with minimum total cost, preferring longer hits on ties.

    Every position covered by a hit must also be the start of a hit.
    """
    # Overlap groups are independent, so run backward dynamic programming on all of them at once.
    is_group_start = _starts_overlap_group(hits)
    group_end = np.maximum.accumulate(hits.end)[np.roll(is_group_start, -1)][
        np.cumsum(is_group_start) - 1
    ]
    distance_to_end = group_end - hits.start
    min_dtype = np.min_scalar_type(distance_to_end.max(initial=0))
    order = np.argsort(distance_to_end.astype(min_dtype), kind="stable")
    total_costs = costs.astype(np.int64)
    min_costs = np.full(hits.end.max(initial=0) + 1, np.iinfo(np.int64).max)
    for indices in np.split(order, np.flatnonzero(np.diff(distance_to_end[order])) + 1):
        interior = indices[hits.end[indices] < group_end[indices]]
        total_costs[interior] += min_costs[hits.end[interior]]
        np.minimum.at(min_costs, hits.start[indices], total_costs[indices])
    return select_leftmost_longest(
        hits.take(np.flatnonzero(total_costs == min_costs[hits.start]))
    )


def _starts_overlap_group(hits: Hits) -> np.ndarray:
    """Return a mask of the hits that start at or after the end of every preceding hit."""
    return hits.start >= np.append(0, np.maximum.accumulate(hits.end))[:-1]
