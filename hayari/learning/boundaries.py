"""Dictionary-free word segmentation for text without spaces.

Each gap between two characters is classified independently, from the surrounding characters and
their scripts (Neubig, Nakata and Mori, "Pointwise prediction for robust, adaptable Japanese
morphological analysis", 2011). Gaps are rows, so training and inference are DataFrame operations.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_repeat,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    get,
    length,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
)

from hayari.functions.scripts import script_letters
from hayari.learning.classifier import Classifier, clues, build_feature_hasher
from hayari.learning.holdout import HELD_OUT_HOURS, split_holdout
from hayari.session import get_partition_count
from hayari.sources.tables import DELIVERY_KEY, read_table

# Number of context characters on each side of a gap.
CONTEXT_RADIUS = 3


def learn_word_boundaries(
    spark: SparkSession, data_dir: str, held_out_hours: int = HELD_OUT_HOURS
) -> DataFrame:
    """Train on the analyzer's word boundaries and segment the held-out posts from text alone."""
    split = split_holdout(read_table(spark, data_dir, "analyzed_posts"), held_out_hours)
    splitter = WordSplitter(_words(split.training))
    texts = _words(split.held_out).select(
        *DELIVERY_KEY, array_join("words", "").alias("text")
    )
    return splitter.pieces(texts)


def _words(analyzed_posts: DataFrame) -> DataFrame:
    words = F.filter("tokens.surface", lambda surface: surface != "")
    posts = analyzed_posts.select(*DELIVERY_KEY, words.alias("words")).distinct()
    # Each post will explode into one row per character, which adaptive execution cannot anticipate.
    return posts.repartition(get_partition_count(posts.sparkSession), *DELIVERY_KEY)


class WordSplitter:
    """Word segmenter trained on examples that each hold an array of non-empty `words`."""

    def __init__(self, examples: DataFrame):
        def mark_word_start(word: Column) -> Column:
            return array_prepend(array_repeat(lit(False), length(word) - 1), True)

        texts = examples.select(
            array_join("words", "").alias("text"),
            flatten(transform("words", mark_word_start)).alias("starts"),
        )
        labeled_gaps = (
            _extract_char_contexts(texts)
            .filter("position > 0")
            .groupBy("letters", "scripts", get("starts", "position").alias("label"))
            .count()
            .select(
                _build_boundary_features(), "label", (1 + log("count")).alias("weight")
            )
        )
        self._classifier = Classifier(labeled_gaps, build_feature_hasher())

    def pieces(self, texts: DataFrame) -> DataFrame:
        """Split each `text` into numbered segments. The other columns must form a unique key."""
        key_cols = [name for name in texts.columns if name != "text"]
        chars = _extract_char_contexts(texts).select(
            *key_cols, "position", "letter", _build_boundary_features()
        )
        is_boundary = (col("position") > 0) & (col("probability") > 0.5)
        segment_index = count_if(is_boundary).over(
            Window.partitionBy(*key_cols).orderBy("position")
        )
        sorted_chars = sort_array(collect_list(struct("position", "letter")))
        return (
            self._classifier.with_probability(chars)
            .withColumn("piece_no", segment_index.cast("int"))
            .groupBy(*key_cols, "piece_no")
            .agg(array_join(sorted_chars["letter"], "").alias("piece"))
        )


def _extract_char_contexts(texts: DataFrame) -> DataFrame:
    """Return a row per `letter` and `position`, with `letters` and `scripts` around its start."""
    padding = lit("\n" * CONTEXT_RADIUS)
    padded = concat(padding, "text", padding)
    array_cols = {
        "letters": F.split(padded, ""),
        "scripts": F.split(script_letters(padded), ""),
    }
    context_cols = {
        name: array_join(F.slice(name, col("position") + 1, 2 * CONTEXT_RADIUS), "")
        for name in array_cols
    }
    return (
        texts.filter("text != ''")
        .withColumns(array_cols)
        .select("*", posexplode(F.split("text", "")).alias("position", "letter"))
        .withColumns(context_cols)
    )


def _build_boundary_features() -> Column:
    """Build character 1- and 2-grams and script 2- and 4-grams, keyed by offset in the context."""
    ngrams = {
        f"{name[0]}{start}{size}": substring(name, start + 1, size)
        for name, sizes in (("letters", (1, 2)), ("scripts", (2, 4)))
        for size in sizes
        for start in range(2 * CONTEXT_RADIUS - size + 1)
    }
    return clues(**ngrams)
