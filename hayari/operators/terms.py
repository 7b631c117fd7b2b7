"""From posts to term occurrences, by a user dictionary or from an analyzer's tokens."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    col,
    collect_list,
    explode,
    expr,
    posexplode_outer,
    split,
    struct,
    when,
)

from hayari.functions.hits import Hits, TextBatch, select_leftmost_longest, merge_hits
from hayari.functions.keywords import Phrases
from hayari.functions.text import STANDARD_RULES, TextRules
from hayari.functions.tokens import (
    CUSTOM_NOUN,
    TokenPredicate,
    is_long,
    is_noun_term,
    is_title_term,
)
from hayari.operators.search import WordList, read_surfaces


def split_segmentation(segmentation: Column | str) -> Column:
    """The pieces into which a dictionary entry cuts the text that it matches."""
    return array_remove(split(segmentation, " "), "")


class Dictionary:
    """The entries of one user dictionary, ready to be matched against the `text` of posts.

    All entries compete for the text, leftmost and longest first. Only custom nouns yield terms,
    so a stop word hides any term inside it. Posts that fail the script test get null.
    """

    def __init__(self, entries: DataFrame):
        self._words = WordList(entries.select("surface", "pos", _entry_terms()))

    @property
    def is_broadcast(self) -> bool:
        """Whether matching is a row-wise step."""
        return self._words.is_broadcast

    def close(self) -> None:
        """Free the broadcast, once no plan that uses this dictionary will run again."""
        self._words.close()

    def with_terms(
        self, posts: DataFrame, phrases: Phrases = (), rules: TextRules = STANDARD_RULES
    ) -> DataFrame:
        """Add each post's `terms` in text order. Posts that no phrase tracks stay, without any."""
        return self._words.search_tracked(
            posts, phrases, rules, _read_terms, "array<string>"
        )

    def with_terms_of(self, rows: DataFrame, cleaned: Column) -> DataFrame:
        """Add the `terms` of a text that has been cleaned already."""
        return self._words.search(rows, cleaned, _read_terms, "array<string>", "terms")

    def occurrences(self, posts: DataFrame) -> DataFrame:
        """One row per `term` in each post, with the post's other columns."""
        return explode_terms(self.with_terms(posts))

    def with_matches(self, posts: DataFrame) -> DataFrame:
        """Add `matches`: the entries matched in the cleaned text and where they start."""
        returns = "array<struct<char_offset int, surface string, pos string>>"
        text = STANDARD_RULES.prepare(col("text"))
        return self._words.search(posts, text, _extract_matches, returns, "matches")

    def with_usage(self, posts: DataFrame) -> DataFrame:
        """Add `usage`: the surfaces `matched` in the cleaned text and all those `contained`."""
        returns = "struct<matched array<string>, contained array<string>>"
        text = STANDARD_RULES.prepare(col("text"))
        return self._words.search(posts, text, _extract_usage, returns, "usage")


def add_matches_by_dictionary(posts: DataFrame, entries: DataFrame) -> DataFrame:
    """Match several dictionaries in one search, each as if it were the only one.

    Adds `matches`: the `dict` and the `terms` of every match that yields any.
    """
    words = entries.groupBy("surface").agg(
        collect_list(struct("dict", _entry_terms())).alias("entries")
    )
    text = STANDARD_RULES.prepare(col("text"))
    returns = "array<struct<dict string, terms array<string>>>"
    return WordList(words).search(
        posts, text, _extract_matches_by_dictionary, returns, "matches"
    )


def _entry_terms() -> Column:
    pieces = F.filter(split_segmentation("segmentation"), is_long)
    return when(col("pos") == CUSTOM_NOUN, pieces).otherwise(array()).alias("terms")


def _read_terms(texts: TextBatch, hits: Hits, words: pa.RecordBatch) -> pa.Array:
    matches = select_leftmost_longest(hits)
    return texts.joined_lists(matches, words["terms"].take(matches.word))


def _extract_matches(texts: TextBatch, hits: Hits, words: pa.RecordBatch) -> pa.Array:
    matches = select_leftmost_longest(hits)
    offsets = pa.array(texts.offsets(matches), pa.int32())
    entries = words.select(["surface", "pos"]).take(matches.word)
    located = entries.add_column(0, "char_offset", offsets)
    return texts.lists(matches, located.to_struct_array())


def _extract_usage(texts: TextBatch, hits: Hits, words: pa.RecordBatch) -> pa.Array:
    surfaces = [
        read_surfaces(texts, some, words)
        for some in (select_leftmost_longest(hits), hits)
    ]
    return pa.StructArray.from_arrays(surfaces, ["matched", "contained"])


def _extract_matches_by_dictionary(
    texts: TextBatch, hits: Hits, words: pa.RecordBatch
) -> pa.Array:
    per_hit = words["entries"].take(hits.word)
    entries = per_hit.flatten()
    hits = hits.take(per_hit.value_parent_indices().to_numpy())
    # Each dictionary's hits are moved to positions of their own, where no other's can hide them.
    dictionary = entries.field("dict").dictionary_encode().indices.to_numpy()
    shift = dictionary.astype(np.int64) * len(texts.letters)
    apart = merge_hits(
        Hits(hits.start + shift, hits.end + shift, np.arange(len(entries)))
    )
    taken = select_leftmost_longest(apart).word
    taken = taken[entries.field("terms").value_lengths().to_numpy()[taken] > 0]
    matches = merge_hits(Hits(hits.start[taken], hits.end[taken], taken))
    return texts.lists(matches, entries.take(matches.word))


def explode_terms(posts: DataFrame) -> DataFrame:
    """Replace the array `terms` by one row per `term`."""
    return posts.withColumn("term", explode("terms")).drop("terms")


def explode_terms_outer(
    posts: DataFrame, keep: TokenPredicate | None = None
) -> DataFrame:
    """Like `explode_terms`, but the row that `opens_post` is there even if it has no term.

    With `keep`, the terms are the surfaces of the `tokens` that pass it. Tested row by row, they
    stay in generated code, which is twice as fast as filtering the array.
    """
    items = "tokens" if keep else "terms"
    item = col("item")
    term = when(keep(item), item["surface"]) if keep else item
    return (
        posts.select("*", posexplode_outer(items).alias("position", "item"))
        .withColumns({"term": term, "opens_post": expr("nvl(position, 0) = 0")})
        .filter("opens_post or term is not null")
        .drop(items, "position", "item")
    )


def token_occurrences(analyzed_posts: DataFrame, keep: TokenPredicate) -> DataFrame:
    """One row per token that passes `keep`: its surface as `term` and its post's other columns."""
    tokens = analyzed_posts.withColumn("token", explode("tokens"))
    return _tokens_to_terms(tokens.filter(keep(col("token"))))


def noun_occurrences(analyzed_posts: DataFrame) -> DataFrame:
    """One row per noun `term` in each analyzed post, with the post's other columns."""
    return token_occurrences(analyzed_posts, is_noun_term)


def title_occurrences(analyzed_posts: DataFrame) -> DataFrame:
    """One row per user-dictionary `term` in each analyzed post, with the post's other columns."""
    tokens = analyzed_posts.withColumn("token", explode(tokens_without_features()))
    return _tokens_to_terms(tokens.filter(is_title_term(col("token"))))


def tokens_without_features() -> Column:
    """The `tokens` in a form that lets the scan skip their features, most of the table's bytes."""
    return arrays_zip("tokens.surface", "tokens.pos")


def _tokens_to_terms(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("term", col("token.surface")).drop("tokens", "token")
