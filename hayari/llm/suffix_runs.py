"""Sorted runs of suffixes, each annotated with its longest common prefix (LCP) with the previous.

Based on Bingmann, Sanders and Schimek, "Communication-efficient string sorting" (2020): runs are
prefix-compressed for transfer and merged without comparing the known prefixes again.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import zstandard

# (leading bytes of the suffix, reversed left context, document id, position)
Entry = tuple[bytes, bytes, int, int]
# (LCP length with the previous suffix, entry) pairs in ascending suffix order.
Run = list[tuple[int, Entry]]

_EXHAUSTED, _UNPLAYED = -1, sys.maxsize


def common_prefix_length(left: bytes, right: bytes, start: int = 0) -> int:
    """Return the LCP length, assuming that the first `start` bytes are equal."""
    end = min(len(left), len(right))
    for stop in (min(start + 16, end), end):
        if difference := int.from_bytes(left[start:stop]) ^ int.from_bytes(
            right[start:stop]
        ):
            return stop - (difference.bit_length() + 7) // 8
        start = stop
    return end


def build_sorted_run(entries: Iterable[Entry]) -> Run:
    run, previous = [], b""
    for entry in sorted(entries):
        run.append((common_prefix_length(previous, entry[0]), entry))
        previous = entry[0]
    return run


def encode_run(run: Run) -> bytes:
    """Front-code and compress a non-empty run, storing only the bytes after each suffix's LCP."""
    lcps, entries = zip(*run)
    suffixes, contexts, doc_ids, positions = zip(*entries)
    tails = [suffix[lcp:] for suffix, lcp in zip(suffixes, lcps)]
    header = [
        len(run),
        *lcps,
        *map(len, tails),
        *map(len, contexts),
        *doc_ids,
        *positions,
    ]
    # Restore the contexts to reading order so that they compress well with the tails.
    text = b"".join(tails) + b"".join(contexts)[::-1]
    return zstandard.compress(np.array(header, np.int64).tobytes() + text)


def decode_run(encoded: bytes) -> Run:
    """Decode a run serialized by `encode_run`."""
    data = zstandard.decompress(encoded)
    count = int(np.frombuffer(data, np.int64, 1)[0])
    header = np.frombuffer(data, np.int64, 5 * count, offset=8)
    reversed_data = data[::-1]
    run = []
    suffix = b""
    tail_pos = 8 + header.nbytes
    left_pos = 0
    for lcp, tail_size, left_size, doc_id, position in zip(
        *header.reshape(5, -1).tolist()
    ):
        suffix = suffix[:lcp] + data[tail_pos : tail_pos + tail_size]
        run.append(
            (
                lcp,
                (
                    suffix,
                    reversed_data[left_pos : left_pos + left_size],
                    doc_id,
                    position,
                ),
            )
        )
        tail_pos += tail_size
        left_pos += left_size
    return run


def merge_runs(runs: list[Run]) -> Iterator[tuple[int, Entry]]:
    """Merge sorted runs with a loser tree whose nodes store the LCP of the loser and the winner.

    Both candidates in a comparison carry their LCP with the last emitted suffix. The one with the
    longer LCP sorts first. Bytes are compared only on a tie, starting after the LCP.
    """
    num_runs = len(runs)
    cursors = [iter(run) for run in runs]
    heads: list[Entry | None] = [None] * num_runs
    losers = [0] * num_runs
    loser_lcps = [_UNPLAYED] * num_runs

    def advance(run: int) -> tuple[int, int]:
        """Push a run's next entry up the tree and return the winning run's index and LCP."""
        lcp, heads[run] = next(cursors[run], (_EXHAUSTED, None))
        node = (num_runs + run) >> 1
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > lcp:
                losers[node], run = run, losers[node]
                loser_lcps[node], lcp = lcp, loser_lcp
            elif loser_lcp == lcp and _EXHAUSTED < lcp < _UNPLAYED:
                suffix = heads[run][0]
                loser_suffix = heads[losers[node]][0]
                loser_lcps[node] = offset = common_prefix_length(
                    suffix, loser_suffix, lcp
                )
                if loser_suffix[offset : offset + 1] < suffix[offset : offset + 1]:
                    losers[node], run = run, losers[node]
            node >>= 1
        return run, lcp

    winner, lcp = 0, _EXHAUSTED
    for run in range(num_runs):
        winner, lcp = advance(run)
    while lcp != _EXHAUSTED:
        yield lcp, heads[winner]
        winner, lcp = advance(winner)
