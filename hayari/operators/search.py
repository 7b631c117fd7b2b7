"""Find all occurrences of the words from a lookup table in a text column."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    length,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
    substring,
    when,
)

from hayari.functions.hits import Hits, TextBatch, build_trie, find_words, merge_hits
from hayari.functions.keywords import (
    Phrases,
    should_use_batch_matcher,
    build_batch_matcher,
    normalize_case,
    matches_any,
)
from hayari.functions.text import TextRules
from hayari.workspace import materialize, materialize_with_metrics

# A word list is broadcast only if it is within both of these limits.
MAX_BROADCAST_WORDS = 1_000_000
MAX_BROADCAST_BYTES = 128 * 2**20

# Computes one value per text from a batch of texts, its hits and the words they refer to.
HitReader = Callable[[TextBatch, Hits, pa.RecordBatch], pa.Array]


class WordList:
    """Words to search for: a unique, non-empty `surface` and any columns that hit readers need.

    A small enough list is broadcast as a trie. Searching then needs no shuffle and is linear in
    the text length, whereas a Java regex slows down with every added word. A larger list is
    joined against the substrings of the texts, with the same result.
    """

    def __init__(self, words: DataFrame):
        self._words = words
        self._shared = _broadcast_if_small(words)

    @property
    def is_broadcast(self) -> bool:
        """Whether the list is broadcast, which makes searching a narrow transformation."""
        return self._shared is not None

    def close(self) -> None:
        """Destroy the broadcast. Call only when no plan that searches this list will run again."""
        if self.is_broadcast:
            self._shared.destroy()

    def search(
        self,
        rows: DataFrame,
        text: Column,
        reader: HitReader,
        return_type: str,
        into: str,
    ) -> DataFrame:
        """Add column `into` of SQL type `return_type` by applying `reader` to each text's hits."""
        if self.is_broadcast:
            return rows.withColumn(
                into, _make_search_udf(self._shared, reader, return_type)(text)
            )
        indexed_rows = materialize(
            rows.withColumns({"_row": monotonically_increasing_id(), "_text": text})
        )
        with_hits = indexed_rows.join(self._joined_hits(indexed_rows), "_row", "left")
        value = _make_hit_reader_udf(reader, return_type)("_text", "_hits")
        return with_hits.withColumn(into, value).drop("_row", "_text", "_hits")

    def search_tracked(
        self,
        posts: DataFrame,
        phrases: Phrases,
        rules: TextRules,
        reader: HitReader,
        return_type: str,
    ) -> DataFrame:
        """Add `terms`, extracted from the cleaned `text`, or null if the post matches no phrase.

        Keyword matching and word search share one Python UDF call, for Japanese texts only.
        """
        raw_text = col("text")
        if self.is_broadcast and should_use_batch_matcher(phrases):
            lowercased = normalize_case(when(rules.accepts(raw_text), raw_text))
            search_udf = _make_tracked_search_udf(
                self._shared, phrases, reader, return_type
            )
            return posts.withColumn(
                "terms", search_udf(rules.prepare(raw_text), lowercased)
            )
        tracked_text = when(matches_any(raw_text, phrases), rules.prepare(raw_text))
        return self.search(posts, tracked_text, reader, return_type, "terms")

    def _joined_hits(self, indexed_rows: DataFrame) -> DataFrame:
        """Find each row's hits by joining candidate substrings to the word list.

        At each position, only the lengths of words that start with that character are tried.
        """
        words, metrics = materialize_with_metrics(
            self._words.select("surface", struct("*").alias("word")),
            longest=F.max(length("surface")),
        )
        word_lengths = words.groupBy(substring("surface", 1, 1).alias("letter")).agg(
            collect_set(length("surface")).alias("sizes")
        )
        lookahead = array_join(
            F.slice("letters", col("start") + 1, metrics["longest"] or 1), ""
        )
        substrings = (
            indexed_rows.select("_row", split("_text", "").alias("letters"))
            .select("*", posexplode("letters").alias("start", "letter"))
            .select("_row", "start", "letter", lookahead.alias("ahead"))
            .join(word_lengths, "letter")
            .withColumn("size", explode("sizes"))
            .filter("size <= length(ahead)")
            .selectExpr(
                "_row", "start", "start + size as end", "left(ahead, size) as surface"
            )
        )
        hits = collect_list(struct("start", "end", "word")).alias("_hits")
        return substrings.join(words, "surface").groupBy("_row").agg(hits)


def add_contained_words(
    rows: DataFrame, text: Column, words: DataFrame, into: str
) -> DataFrame:
    """Add column `into`: the sorted, distinct values of `words.surface` that occur in the text."""
    word_list = WordList(words.select("surface").distinct())
    with_words = word_list.search(rows, text, read_surfaces, "array<string>", into)
    return with_words.withColumn(into, sort_array(array_distinct(into)))


def read_surfaces(texts: TextBatch, hits: Hits, words: pa.RecordBatch) -> pa.Array:
    """Return the surface forms of each text's hits. Implements `HitReader`."""
    return texts.lists(hits, words["surface"].take(hits.word))


def _broadcast_if_small(words: DataFrame) -> Broadcast | None:
    num_words, num_bytes = words.selectExpr(
        "count(*)", "sum(octet_length(to_json(struct(*))))"
    ).first()
    if num_words > MAX_BROADCAST_WORDS or (num_bytes or 0) > MAX_BROADCAST_BYTES:
        return None
    table = words.toArrow()
    batch = pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )
    return words.sparkSession.sparkContext.broadcast(
        (build_trie(batch["surface"]), batch)
    )


def _scan(broadcast: Broadcast, reader: HitReader, strings: pa.Array) -> pa.Array:
    trie, words = broadcast.value
    texts = TextBatch(strings)
    return reader(texts, find_words(trie, texts), words)


def _make_search_udf(
    broadcast: Broadcast, reader: HitReader, return_type: str
) -> Callable:
    def search_texts(strings: pa.Array) -> pa.Array:
        return _scan(broadcast, reader, strings)

    return _make_nondeterministic_udf(search_texts, return_type)


def _make_tracked_search_udf(
    broadcast: Broadcast, phrases: Phrases, reader: HitReader, return_type: str
) -> Callable:
    is_tracked = build_batch_matcher(phrases)

    def search_tracked_texts(strings: pa.Array, lowercased: pa.Array) -> pa.Array:
        return _scan(
            broadcast, reader, pc.if_else(is_tracked(lowercased), strings, None)
        )

    return _make_nondeterministic_udf(search_tracked_texts, return_type)


def _make_hit_reader_udf(reader: HitReader, return_type: str) -> Callable:
    def read_hits(strings: pa.Array, joined_hits: pa.Array) -> pa.Array:
        texts = TextBatch(strings)
        start, end, words = joined_hits.flatten().flatten()
        offsets = texts.bounds[joined_hits.value_parent_indices().to_numpy()]
        hits = Hits(
            offsets + start.to_numpy(), offsets + end.to_numpy(), np.arange(len(words))
        )
        return reader(texts, merge_hits(hits), pa.RecordBatch.from_struct_array(words))

    return _make_nondeterministic_udf(read_hits, return_type)


def _make_nondeterministic_udf(function: Callable, return_type: str) -> Callable:
    """Create an Arrow UDF that the optimizer will not duplicate into filters on its result."""
    return arrow_udf(function, return_type).asNondeterministic()
