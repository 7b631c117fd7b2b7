"""Keyword filtering: a post matches if it contains all the words of any tracked phrase."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import batched
from operator import and_, or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    coalesce,
    lit,
    lower,
    size,
    split,
    transform,
)

Phrases = Sequence[Sequence[str]]

# Spark scans each text once per word, and its regex engine is no faster. Above this many words it
# is cheaper to use Arrow, whose regex automaton matches a whole word list in a single pass.
MAX_WORDS_ONE_BY_ONE = 4
WORDS_PER_AUTOMATON = 500


def parse_phrases(keywords: Column | str) -> Column:
    """Parse comma-separated keywords into distinct phrases, each an array of lowercase words."""
    raw_phrases = split(lower(coalesce(keywords, lit(""))), ",")
    phrases = transform(
        raw_phrases, lambda phrase: array_remove(split(phrase, " "), "")
    )
    return array_distinct(F.filter(phrases, lambda words: size(words) > 0))


def matches_any(text: Column | str, phrases: Phrases) -> Column:
    """Return whether `text` matches any parsed phrase. Always true if `phrases` is empty."""
    if not phrases:
        return lit(True)
    normalized = normalize_case(text)
    if should_use_batch_matcher(phrases):
        return arrow_udf(build_batch_matcher(phrases), "boolean")(normalized)
    return reduce(
        or_, (reduce(and_, map(normalized.contains, words)) for words in phrases)
    )


def normalize_case(text: Column | str) -> Column:
    """Lowercase `text` for keyword matching, replacing null with an empty string."""
    return coalesce(lower(text), lit(""))


def should_use_batch_matcher(phrases: Phrases) -> bool:
    """Return whether there are enough words for `build_batch_matcher` to beat per-word scans."""
    return sum(map(len, phrases)) > MAX_WORDS_ONE_BY_ONE


def build_batch_matcher(phrases: Phrases) -> Callable[[pa.Array], pa.Array]:
    """Build a vectorized predicate that tests whether each text matches any phrase.

    The texts must already be normalized with `normalize_case`.
    """
    single_words = [words[0] for words in phrases if len(words) == 1]
    multiword_phrases = [
        sorted(words, key=len, reverse=True) for words in phrases if len(words) > 1
    ]

    def match_batch(texts: pa.Array) -> pa.Array:
        matches = _contains_any(texts, single_words)
        # Only check multiword phrases on texts that contain the longest word of at least one.
        candidates = np.flatnonzero(
            _contains_any(texts, (words[0] for words in multiword_phrases)) & ~matches
        )
        for words in multiword_phrases:
            indices = candidates
            for word in words:
                indices = indices[_contains_any(texts.take(indices), [word])]
            matches[indices] = True
        return pa.array(matches)

    return match_batch


def _contains_any(texts: pa.Array, words: Iterable[str]) -> np.ndarray:
    matches = np.zeros(len(texts), bool)
    escaped = ("".join(rf"\x{{{ord(char):x}}}" for char in word) for word in words)
    for patterns in batched(escaped, WORDS_PER_AUTOMATON):
        matches |= pc.match_substring_regex(texts, "|".join(patterns)).to_numpy(
            zero_copy_only=False
        )
    return matches
