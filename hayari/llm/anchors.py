"""Minimizer-based suffix sampling that still detects every repeated window of a text.

Each window of `length` bytes is anchored at the smallest 8-byte hash among its first `reach`
positions. Equal windows have their anchors at the same offset, so sorting the anchors' suffixes
groups them together. Adjacent windows usually share an anchor, whose entry holds exactly the bytes
of those windows. All of them contain the start of the suffix, the entry's *core*.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import xxhash

from hayari.llm.batches import run_starts
from hayari.llm.shingles import GOLDEN_GAMMA
from hayari.llm.suffix_runs import Entry, common_prefix_length

# A byte range in a document: (doc_id, start, end).
Span = tuple[int, int, int]

MIN_LENGTH = 16
WINDOWS_PER_BATCH = 2**18
SPLIT_WAYS = 16


@dataclass(frozen=True)
class AnchorConfig:
    """The window `length` and the hashes of hot cores, which too many distinct entries share."""

    length: int
    hot_cores: frozenset[int] = frozenset()

    @property
    def reach(self) -> int:
        return 1 << ((2 * self.length // 3).bit_length() - 1)

    def entries(self, doc_id: int, text: bytes) -> Iterator[Entry]:
        """Yield entries that together cover each window of the text exactly once."""
        length, reach = self.length, self.reach
        for batch_start in range(0, len(text) - length + 1, WINDOWS_PER_BATCH):
            num_windows = min(WINDOWS_PER_BATCH, len(text) - length + 1 - batch_start)
            ngrams = np.ndarray(
                num_windows + reach - 1, "<u8", text, batch_start, strides=(1,)
            )
            minimizers = (ngrams * GOLDEN_GAMMA) >> 32 << 32 | np.arange(
                len(ngrams), dtype=np.uint64
            )
            for power in range(reach.bit_length() - 1):
                minimizers = np.minimum(
                    minimizers[: -(1 << power)], minimizers[1 << power :]
                )
            run_offsets = run_starts(minimizers)
            anchors = ((minimizers[run_offsets] & 0xFFFFFFFF) + batch_start).tolist()
            starts = (run_offsets + batch_start).tolist()
            for pos, start, stop in zip(
                anchors, starts, [*starts[1:], batch_start + num_windows]
            ):
                yield text[pos : stop - 1 + length], text[start:pos][::-1], doc_id, pos

    def with_cores(
        self, entries: Iterable[Entry], reach: int = 0
    ) -> Iterator[tuple[bytes, Entry]]:
        """Yield (core, entry) pairs, first splitting entries with a hot core by window offset.

        The parts cover fewer windows and so have longer, more selective cores. At the finest level
        a core is a whole window, and entries that share it are duplicates.
        """
        reach = reach or self.reach
        for entry in entries:
            core = entry[0][: self.length - reach + 1]
            if (
                reach > 1
                and self.hot_cores
                and xxhash.xxh3_64_intdigest(core) in self.hot_cores
            ):
                split_reach = max(1, reach // SPLIT_WAYS)
                yield from self.with_cores(self._split(entry, split_reach), split_reach)
            else:
                yield core, entry

    def _split(self, entry: Entry, reach: int) -> Iterator[Entry]:
        suffix, left_context, doc_id, pos = entry
        for shift in range(0, len(left_context) + 1, reach):
            part_suffix = (left_context[:shift][::-1] + suffix)[: self.length]
            part_context = left_context[shift : shift + reach - 1]
            if len(part_suffix) + len(part_context) >= self.length:
                yield part_suffix, part_context, doc_id, pos - shift

    def repeats(self, run: Iterable[tuple[int, Entry]]) -> list[Span]:
        """Return the spans of all windows shared by two entries of a sorted run.

        This traverses the run's suffix tree bottom-up. Entries merged at a node share a prefix as
        long as its depth and are kept sorted by left context, so each only needs to be compared
        with its two neighbours.
        """
        spans: list[Span] = []
        min_core_length = self.length - self.reach + 1
        node_stack: list[tuple[int, list]] = []
        leaves: list[tuple[bytes, int, int]] = []
        for depth, entry in _append_sentinel(run):
            while node_stack and node_stack[-1][0] >= depth:
                leaves = self._meet(*node_stack.pop(), leaves, spans)
            if depth >= min_core_length:
                node_stack.append((depth, leaves))
            leaves = [entry[1:]]
        return spans

    def _meet(
        self, depth: int, left_leaves: list, right_leaves: list, spans: list[Span]
    ) -> list:
        smaller, larger = sorted((left_leaves, right_leaves), key=len)
        for leaf in smaller:
            index = bisect_left(larger, leaf)
            for neighbour in larger[max(index - 1, 0) : index + 1]:
                left_overlap = common_prefix_length(leaf[0], neighbour[0])
                if left_overlap + depth >= self.length:
                    spans += [
                        (doc_id, pos - left_overlap, pos + depth)
                        for _, doc_id, pos in (leaf, neighbour)
                    ]
            larger.insert(index, leaf)
        return larger


def _append_sentinel(run: Iterable[tuple[int, Entry]]) -> Iterator[tuple[int, Entry]]:
    yield from run
    yield 0, (b"", b"", 0, 0)


class EntryDeduplicator:
    """Deduplicates entries with identical bytes. All their windows repeat, so one copy suffices."""

    def __init__(self, spans: list[Span]):
        self._spans = spans
        self._unreported: dict[tuple[bytes, bytes], Entry | None] = {}

    def is_first(self, entry: Entry) -> bool:
        """Return whether the entry's bytes are new. If not, record its span and the original's."""
        key = entry[:2]
        first = self._unreported.setdefault(key, entry)
        if first is entry:
            return True
        self._unreported[key] = None
        for suffix, left_context, doc_id, pos in (entry, first) if first else (entry,):
            self._spans.append((doc_id, pos - len(left_context), pos + len(suffix)))
        return False
