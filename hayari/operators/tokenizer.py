"""Tokenize unspaced text using minimum-cost word segmentation.

Spark prepares the vocabulary and finds candidate matches in the texts (see `WordList`). Each batch
then selects among those hits: user dictionary entries take priority, matched leftmost-longest, and
the gaps are filled with the minimum-cost sequence of lexicon words and unknown words.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    length,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from hayari.functions.guesses import UNKNOWN_WORD_ID, segment_with_unknown_words
from hayari.functions.hits import (
    END_OF_TEXT,
    Hits,
    TextBatch,
    segment_min_cost,
    select_leftmost_longest,
    merge_hits,
)
from hayari.functions.keywords import Phrases
from hayari.functions.scripts import OTHER_SCRIPT, SCRIPTS, script_shape
from hayari.functions.text import STANDARD_RULES, TextRules
from hayari.functions.tokens import COMMON, NOUN, TokenPredicate, filter_token_surfaces
from hayari.operators.search import WordList
from hayari.operators.terms import split_segmentation

TOKENS_TYPE = "array<struct<surface string, pos string, entry_id bigint>>"

UNKNOWN_POS = "unknown"

# Costs of an unknown word's first character and of each additional one. Without the latter, one
# unknown word would cost less than the two known words it spans.
UNKNOWN_COST = 10_000
UNKNOWN_EXTRA_CHAR_COST = 1500

# Search mode penalties as (length threshold, cost per extra character), for kanji and other words.
LONG_KANJI_WORD_PENALTY = (2, 3000)
LONG_OTHER_WORD_PENALTY = (7, 1700)


class UnknownWordRule(NamedTuple):
    """Matches unknown words by regex classes for the `first` and subsequent (`further`) characters.

    Matches the entire character run or, if `sizes` is given, any prefix with one of those lengths.
    """

    first: str
    further: str
    pos: str
    sizes: tuple[int, ...] = ()


def select_lowest_cost_entries(lexicon: DataFrame) -> DataFrame:
    """Return the lowest-cost row per non-empty surface, breaking ties by lowest `entry_id`."""
    best = F.min(struct("cost", "entry_id", "pos", "features")).alias("best")
    return (
        lexicon.where("surface != ''")
        .groupBy("surface")
        .agg(best)
        .select("surface", "best.*")
    )


def penalize_long_words(lexicon: DataFrame) -> DataFrame:
    """Apply the search mode length penalty so compounds split into their known components."""

    def length_penalty(threshold: int, cost_per_char: int) -> Column:
        return greatest(length("surface") - threshold, lit(0)) * cost_per_char

    is_kanji = col("surface").rlike(rf"\A[{SCRIPTS['C']}]+\z")
    penalty = when(is_kanji, length_penalty(*LONG_KANJI_WORD_PENALTY)).otherwise(
        length_penalty(*LONG_OTHER_WORD_PENALTY)
    )
    return lexicon.withColumn("cost", col("cost").cast("bigint") + penalty)


def infer_unknown_word_rules(lexicon: DataFrame) -> list[UnknownWordRule]:
    """Build one unknown-word rule per script, using its most frequent POS tag in the lexicon.

    An unknown word is a run of characters in one script. Kanji and hiragana runs cross word
    boundaries, so their matches are limited to short lengths.
    """
    pos_by_script = dict(
        lexicon.groupBy(script_shape("surface").alias("script"), "pos")
        .count()
        .where("length(script) = 1")
        .groupBy("script")
        .agg(max_by("pos", struct("count", "pos")))
        .collect()
    )
    start_chars = {**SCRIPTS, OTHER_SCRIPT: f"^{''.join(SCRIPTS.values())}"}
    continuation_chars = {**start_chars, "L": f"{start_chars['L']}{start_chars['D']}_"}
    sizes = {"C": (1, 2, 3, 4), "H": (1, 2, 3, 4), OTHER_SCRIPT: (1,)}
    return [
        UnknownWordRule(
            chars,
            continuation_chars[script],
            pos_by_script.get(script, UNKNOWN_POS),
            sizes.get(script, ()),
        )
        for script, chars in start_chars.items()
    ]


class Tokenizer:
    """Tokenizes the `text` column of posts using a lexicon and a user dictionary."""

    def __init__(self, lexicon: DataFrame, entries: DataFrame):
        def build_entry_token(segment: Column) -> Column:
            null_id = lit(None).cast("bigint").alias("entry_id")
            null_features = lit(None).cast("array<string>").alias("features")
            return struct(segment.alias("surface"), "pos", null_id, null_features)

        words = select_lowest_cost_entries(lexicon).select(
            "surface",
            "cost",
            array(struct("surface", "pos", "entry_id", "features")).alias("as_word"),
        )
        entry_tokens = transform(
            split_segmentation("segmentation"), build_entry_token
        ).alias("as_entry")
        self._vocabulary = words.join(
            entries.select("surface", entry_tokens), "surface", "full"
        )

    def with_tokens(
        self,
        posts: DataFrame,
        unknown: Sequence[UnknownWordRule] = (),
        rules: TextRules = STANDARD_RULES,
    ) -> DataFrame:
        """Add `tokens` in text order. Only lexicon tokens have an `entry_id`."""

        def drop_features(tokens: Column) -> Column:
            return transform(tokens, lambda token: token.dropFields("features"))

        text = rules.prepare(col("text"))
        extractor = partial(_extract_tokens, unknown)
        return self._word_list(drop_features).search(
            posts, text, extractor, TOKENS_TYPE, "tokens"
        )

    def noun_finder(
        self, keep: TokenPredicate, guess_names: bool = False
    ) -> "NounFinder":
        """Build a finder for tokens satisfying `keep`, which is evaluated once per known word.

        With `guess_names`, an out-of-vocabulary run of one script may form a common noun.
        """
        words = self._word_list(lambda tokens: filter_token_surfaces(tokens, keep))
        return NounFinder(words, keep, guess_names)

    def _word_list(self, transform_tokens: Callable[[Column], Column]) -> WordList:
        # User entries take priority, so a lexicon word with the same surface is never selected.
        words = self._vocabulary.select(
            "surface",
            coalesce("cost", lit(0)).alias("cost"),
            isnotnull("as_entry").alias("is_entry"),
            transform_tokens(coalesce("as_entry", "as_word")).alias("output"),
        )
        return WordList(words)


class NounFinder(NamedTuple):
    """Extracts terms from raw posts for a noun program, analogous to `Dictionary`."""

    words: WordList
    keep: TokenPredicate
    guess_names: bool

    def close(self) -> None:
        """Release the broadcast. Call only when no plan using this finder will run again."""
        self.words.close()

    def with_terms(self, posts: DataFrame, phrases: Phrases = ()) -> DataFrame:
        """Add each post's `terms`. Posts that fail the phrase filter are kept with no terms."""

        def passes_filter(surface: Column) -> Column:
            pos = lit(f"{NOUN},{COMMON}")
            features = lit([NOUN, COMMON])
            token = struct(
                surface.alias("surface"), pos.alias("pos"), features.alias("features")
            )
            return self.keep(token)

        extractor = partial(_extract_terms, self.guess_names)
        return_type = "struct<known array<string>, guessed array<string>>"
        posts_with_terms = self.words.search_tracked(
            posts, phrases, STANDARD_RULES, extractor, return_type
        )
        terms = concat("terms.known", F.filter("terms.guessed", passes_filter))
        return posts_with_terms.withColumn("terms", terms)


def _extract_terms(
    guess_names: bool, texts: TextBatch, hits: Hits, words: pa.RecordBatch
) -> pa.Array:
    segments = _cut(texts, hits, words, unknown=(), guess_names=guess_names)
    known_hits = segments.take(
        (segments.word != UNKNOWN_WORD_ID) & (segments.word < len(words))
    )
    unknown_hits = segments.take(segments.word == UNKNOWN_WORD_ID)
    known_terms = texts.joined_lists(known_hits, words["output"].take(known_hits.word))
    unknown_terms = texts.lists(unknown_hits, texts.pieces(unknown_hits))
    return pa.StructArray.from_arrays(
        [known_terms, unknown_terms], ["known", "guessed"]
    )


def _extract_tokens(
    unknown: Sequence[UnknownWordRule],
    texts: TextBatch,
    hits: Hits,
    words: pa.RecordBatch,
) -> pa.Array:
    unknown_tokens = [
        [{"pos": pos}] for pos in (*(rule.pos for rule in unknown), UNKNOWN_POS)
    ]
    nullable_type = pa.list_(
        pa.struct({"surface": "string", "pos": "string", "entry_id": "int64"})
    )
    outputs = pa.concat_arrays(
        [words["output"].cast(nullable_type), pa.array(unknown_tokens, nullable_type)]
    )
    segments = _cut(texts, hits, words, unknown)
    tokens_per_segment = outputs.take(segments.word)
    segment_indices = tokens_per_segment.value_parent_indices().to_numpy()
    surface, *tags = tokens_per_segment.flatten().flatten()
    surface = pc.coalesce(surface, texts.pieces(segments).take(segment_indices))
    tokens = pa.StructArray.from_arrays([surface, *tags], type=nullable_type.value_type)
    return texts.lists(segments.take(segment_indices), tokens)


def _cut(
    texts: TextBatch,
    hits: Hits,
    words: pa.RecordBatch,
    unknown: Sequence[UnknownWordRule],
    guess_names: bool = False,
) -> Hits:
    """Segment the texts and return all token spans in order.

    Word IDs from `len(words)` onward denote the unknown-word rules, then the one-character fallback.
    """
    is_entry = words["is_entry"].to_numpy(zero_copy_only=False)
    matches = select_leftmost_longest(hits.take(is_entry[hits.word]))
    num_chars = len(texts.letters)
    coverage_deltas = np.bincount(matches.start, minlength=num_chars) - np.bincount(
        matches.end, minlength=num_chars
    )
    is_unmatched = (np.cumsum(coverage_deltas) == 0) & (texts.letters != END_OF_TEXT)
    known_hits = hits.take(hits.end <= _find_run_ends(is_unmatched)[hits.start])

    needs_fallback = is_unmatched.copy()
    needs_fallback[known_hits.start[known_hits.end == known_hits.start + 1]] = False
    fallback_starts = np.flatnonzero(needs_fallback)
    spans = [
        *_find_unknown_spans(texts, is_unmatched, unknown),
        (fallback_starts, fallback_starts + 1),
    ]
    unknown_hits = (
        Hits(*span, np.full(len(span[0]), word_id))
        for word_id, span in enumerate(spans, len(words))
    )
    candidates = merge_hits(known_hits, *unknown_hits)
    word_costs = np.append(words["cost"].to_numpy(), [UNKNOWN_COST] * len(spans))
    extra_chars = np.where(
        candidates.word < len(words), 0, candidates.end - candidates.start - 1
    )
    candidate_costs = (
        word_costs[candidates.word] + extra_chars * UNKNOWN_EXTRA_CHAR_COST
    )
    if guess_names:
        return merge_hits(
            matches,
            segment_with_unknown_words(
                texts.letters * is_unmatched, candidates, candidate_costs
            ),
        )
    return merge_hits(matches, segment_min_cost(candidates, candidate_costs))


def _find_unknown_spans(
    texts: TextBatch, is_unmatched: np.ndarray, unknown: Sequence[UnknownWordRule]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the start and end offsets of each rule's candidate words in the unmatched text."""
    if not unknown:
        return []
    char_indices, alphabet = pd.factorize(np.where(is_unmatched, texts.letters, 0))

    def matches_char_class(char_class: str) -> np.ndarray:
        in_class = [
            bool(re.match(f"[{char_class}]", chr(code_point)))
            for code_point in alphabet
        ]
        return np.array(in_class)[char_indices] & is_unmatched

    spans = []
    for rule in unknown:
        start = np.flatnonzero(matches_char_class(rule.first))
        end = _find_run_ends(matches_char_class(rule.further))[start]
        if rule.sizes:
            start_idx, size_idx = np.nonzero(
                np.greater_equal.outer(end - start, rule.sizes)
            )
            start, end = (
                start[start_idx],
                start[start_idx] + np.array(rule.sizes)[size_idx],
            )
        spans.append((start, end))
    return spans


def _find_run_ends(mask: np.ndarray) -> np.ndarray:
    """Return the index of the first False at or after each position. `mask` must end with False."""
    is_boundary = ~mask
    return np.flatnonzero(is_boundary)[np.cumsum(is_boundary) - is_boundary]
