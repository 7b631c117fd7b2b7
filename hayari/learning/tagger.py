"""Train a tagger for countable nouns, to classify new words without the analyzer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    lit,
    posexplode,
    substring,
    transform,
)

from hayari.functions.scripts import script_shape
from hayari.functions.tokens import is_long, is_noun_term
from hayari.learning.classifier import Classifier, clues, build_feature_hasher
from hayari.learning.holdout import HELD_OUT_HOURS, split_holdout
from hayari.sources.tables import DELIVERY_KEY, read_table


def learn_noun_tagger(
    spark: SparkSession, data_dir: str, held_out_hours: int = HELD_OUT_HOURS
) -> DataFrame:
    """Train on the analyzer's countable-noun labels and tag the held-out posts.

    Each held-out word has the analyzer's label, `is_noun`, and the model's, `predicted`.
    """
    split = split_holdout(read_table(spark, data_dir, "analyzed_posts"), held_out_hours)
    tagger = NounTagger(extract_word_contexts(split.training))
    tagged = tagger.with_prediction(extract_word_contexts(split.held_out))
    return tagged.select(
        *DELIVERY_KEY, "pos_in_post", "surface", "is_noun", "predicted"
    )


def extract_word_contexts(analyzed_posts: DataFrame) -> DataFrame:
    """Return a row per long token: `surface`, the surfaces `before` and `after`, and `is_noun`."""
    noun_labels = transform(
        "tokens", lambda token: coalesce(is_noun_term(token), lit(False))
    )
    posts = analyzed_posts.select(
        *DELIVERY_KEY,
        col("tokens.surface").alias("surfaces"),
        noun_labels.alias("nouns")
    )
    position = col("pos_in_post")
    return (
        posts.distinct()
        .select("*", posexplode("surfaces").alias("pos_in_post", "surface"))
        .filter(is_long(col("surface")))
        .withColumns(
            {
                "before": get("surfaces", position - 1),
                "after": get("surfaces", position + 1),
                "is_noun": get("nouns", position),
            }
        )
        .drop("surfaces", "nouns")
    )


class NounTagger:
    """Identifies countable nouns from a word's script, suffix and neighbouring tokens."""

    def __init__(self, words: DataFrame):
        # Unseen words resemble rare ones, so weight examples by log frequency.
        examples = words.groupBy("before", "surface", "after", "is_noun").count()
        examples = _add_word_features(examples).selectExpr(
            "clues", "is_noun as label", "1 + ln(count) as weight"
        )
        self._classifier = Classifier(examples, build_feature_hasher())

    def with_prediction(self, words: DataFrame) -> DataFrame:
        """Add a `predicted` column to rows with `before`, `surface` and `after`."""
        scored = self._classifier.with_probability(_add_word_features(words))
        return scored.select(
            *words.columns, (col("probability") > 0.5).alias("predicted")
        )


def _add_word_features(words: DataFrame) -> DataFrame:
    last_char = substring("surface", -1, 1)
    word_features = clues(
        word="surface",
        shape="shape",
        size=("shape", length("surface")),
        last=last_char,
        last_two=substring("surface", -2, 2),
        ending=("shape", last_char),
        before=substring("before", -1, 1),
        after=substring("after", 1, 1),
    )
    return words.withColumn("shape", script_shape("surface")).select("*", word_features)
