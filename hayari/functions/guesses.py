"""Minimum-cost segmentation where any same-script span of 2+ characters may be an unknown word."""

import numpy as np

from hayari.functions.hits import Hits, segment_min_cost, merge_hits

UNKNOWN_WORD_ID = -1
GUESS_COST, LETTER_COST = 10_000, 2000

# Code point ranges allowed in an unknown word: katakana, kanji, or ASCII letters.
SCRIPT_RANGES = (
    ((0x30A1, 0x30FA), (0x30FC, 0x30FC), (0xFF66, 0xFF9F)),
    ((0x4E00, 0x9FFF),),
    ((0x41, 0x5A), (0x61, 0x7A)),
)


def segment_with_unknown_words(
    code_points: np.ndarray, known_hits: Hits, known_costs: np.ndarray
) -> Hits:
    """Segment like `segment_min_cost`, also allowing out-of-vocabulary spans as `UNKNOWN_WORD_ID`.

    A run of n characters has about n * n / 2 candidate spans. To avoid enumerating them, lattice
    positions are doubled: even positions are word boundaries, and odd positions are inside an
    unknown word, which is extended one character at a time. Only candidates no longer than the
    longest known word at the same start are enumerated.
    """
    run_lengths = _same_script_run_lengths(code_points)
    max_known_lengths = np.ones(len(code_points), np.int64)
    np.maximum.at(
        max_known_lengths, known_hits.start, known_hits.end - known_hits.start
    )

    def build_edges(
        start: np.ndarray, end: np.ndarray, cost: np.ndarray | int
    ) -> tuple:
        return (
            start,
            end,
            np.full(len(start), UNKNOWN_WORD_ID),
            np.broadcast_to(cost, len(start)),
        )

    start, length = _find_short_unknown_words(
        known_hits, np.minimum(run_lengths, max_known_lengths)
    )
    entry_start = np.flatnonzero(run_lengths > max_known_lengths)
    entry_length = max_known_lengths[entry_start] + 1
    interior = np.flatnonzero(run_lengths > 1) + 1
    extendable = interior[run_lengths[interior] > 1]
    edge_groups = [
        (2 * known_hits.start, 2 * known_hits.end, known_hits.word, known_costs),
        build_edges(2 * start, 2 * (start + length), GUESS_COST + LETTER_COST * length),
        build_edges(
            2 * entry_start,
            2 * (entry_start + entry_length) - 1,
            GUESS_COST + LETTER_COST * entry_length,
        ),
        build_edges(2 * extendable + 1, 2 * extendable + 3, LETTER_COST),
        build_edges(2 * interior + 1, 2 * interior + 2, 0),
    ]
    starts, ends, word_ids, costs = map(np.concatenate, zip(*edge_groups))
    lattice = merge_hits(Hits(starts, ends, np.arange(len(word_ids))))
    path = segment_min_cost(lattice, costs[lattice.word])
    first_edges = path.take(path.start % 2 == 0)
    return Hits(
        first_edges.start // 2,
        path.end[path.end % 2 == 0] // 2,
        word_ids[first_edges.word],
    )


def _same_script_run_lengths(code_points: np.ndarray) -> np.ndarray:
    """Return the remaining same-script run length at each position, or 0 outside `SCRIPT_RANGES`.

    The last code point must be outside `SCRIPT_RANGES`.
    """
    script_ids = np.zeros(len(code_points), np.int8)
    for script_id, ranges in enumerate(SCRIPT_RANGES, 1):
        for first, last in ranges:
            script_ids[(code_points >= first) & (code_points <= last)] = script_id
    boundaries = np.flatnonzero(np.diff(script_ids, append=-1)) + 1
    run_ends = np.repeat(boundaries, np.diff(boundaries, prepend=0))
    return (run_ends - np.arange(len(code_points))) * (script_ids > 0)


def _find_short_unknown_words(
    known_hits: Hits, max_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of out-of-vocabulary spans of 2 to `max_lengths` characters."""
    counts = np.maximum(max_lengths - 1, 0)
    start = np.repeat(np.arange(len(counts)), counts)
    length = np.arange(len(start)) - (np.cumsum(counts) - counts)[start] + 2
    is_unknown = ~np.isin(
        start << 32 | length,
        known_hits.start << 32 | (known_hits.end - known_hits.start),
        True,
    )
    return start[is_unknown], length[is_unknown]
