"""Test the array helpers against brute force on generated texts with many overlapping matches."""

from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hayari.functions.hits import (
    TextBatch,
    build_trie,
    segment_min_cost,
    find_words,
    select_leftmost_longest,
)
from tests.support import plain

# Characters of one to four UTF-8 bytes, a newline, and two that collide in the prefilter.
LETTERS = "aɡあ𠮷\n"
TEXTS = st.lists(st.none() | st.text(LETTERS, max_size=9), max_size=5)
WORDS = st.lists(st.text(LETTERS, min_size=1, max_size=3), unique=True, max_size=25)

property_test_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def search(strings, words):
    batch = TextBatch(pa.array(strings, pa.string()))
    return batch, find_words(build_trie(pa.array(words, pa.string())), batch)


def locate_matches(batch, hits, words):
    offsets = batch.lists(hits, pa.array(batch.offsets(hits))).to_pylist()
    surfaces = batch.lists(
        hits, pa.array(words, pa.string()).take(hits.word)
    ).to_pylist()
    return [
        starts and list(zip(starts, matched))
        for starts, matched in zip(offsets, surfaces)
    ]


def enumerate_segmentations(text):
    for mask in product([False, True], repeat=max(len(text) - 1, 0)):
        delimited = "".join(
            char + "|" * is_split for char, is_split in zip(text, [*mask, False])
        )
        yield delimited.split("|") if text else []


@property_test_settings
@given(TEXTS, WORDS)
def test_finds_all_matches_ordered_by_offset_then_longest_first(strings, words):
    def find_occurrences(text):
        candidates = product(range(len(text)), sorted(words, key=len, reverse=True))
        return [
            (offset, word)
            for offset, word in candidates
            if text.startswith(word, offset)
        ]

    expected = [None if text is None else find_occurrences(text) for text in strings]
    assert locate_matches(*search(strings, words), words) == expected


@property_test_settings
@given(TEXTS, WORDS)
def test_leftmost_longest_matches_reference_scan(strings, words):
    batch, hits = search(strings, words)
    expected = [
        None if text is None else plain.matches(text, words) for text in strings
    ]
    assert locate_matches(batch, select_leftmost_longest(hits), words) == expected


@property_test_settings
@given(TEXTS, WORDS, st.randoms(use_true_random=False))
def test_min_cost_segmentation_matches_brute_force(strings, words, rng):
    costs = {word: rng.randint(-1, 3) for word in sorted({*words, *LETTERS})}

    def segment_brute_force(text):
        candidates = (
            seg for seg in enumerate_segmentations(text) if set(seg) <= costs.keys()
        )
        return min(
            candidates,
            key=lambda seg: (sum(map(costs.get, seg)), [-len(w) for w in seg]),
        )

    batch, hits = search(strings, list(costs))
    segments = segment_min_cost(hits, np.array(list(costs.values()))[hits.word])
    expected = [None if text is None else segment_brute_force(text) for text in strings]
    assert batch.lists(segments, batch.pieces(segments)).to_pylist() == expected


def test_text_batch_respects_offset_of_sliced_large_string_array():
    batch = TextBatch(pa.array(["星空", None, "の星空"], pa.large_string())[1:])
    hits = find_words(build_trie(pa.array(["星空"])), batch)
    assert locate_matches(batch, hits, ["星空"]) == [None, [(1, "星空")]]
