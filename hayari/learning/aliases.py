"""Entity resolution that links unlisted spellings to titles, trained on the known aliases.

Each spelling has four kinds of *signals* (the `trace` column): its authors, time slots, posts and
character n-grams. Each signal votes for the title of the known name it is most strongly
associated with. Joining on signals avoids a pairwise comparison of spellings and titles. A
classifier learns how to weight each kind of vote from the known aliases mentioned in posts,
with each alias's own entry held out.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    max_by,
    min_by,
    split,
    struct,
)

from hayari.functions.clock import to_epoch_minute
from hayari.functions.text import folded
from hayari.functions.tokens import is_name
from hayari.learning.classifier import Classifier
from hayari.operators.aliases import resolve_alias_links
from hayari.operators.ranking import top_k
from hayari.operators.terms import token_occurrences
from hayari.sources.tables import read_table
from hayari.workspace import materialize

SIGNAL_KINDS = ("authors", "timing", "context", "letters")
FEATURES = (*SIGNAL_KINDS, *(f"{kind}_strength" for kind in SIGNAL_KINDS))
TIME_SLOT_MINUTES = 10
CHAR_NGRAM_SIZES = (3, 4, 5)

# Additive smoothing for post-derived signal counts, so one chance co-occurrence has little weight.
SIGNAL_PSEUDOCOUNT = 10


def suggest_aliases(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Suggest new aliases by predicting the most likely title for each unlisted name.

    Each row includes the `probability` and, per signal kind, the share that votes for the title.
    """
    mentions = token_occurrences(read_table(spark, data_dir, "analyzed_posts"), is_name)
    predictions = predict_titles(mentions, read_table(spark, data_dir, "aliases"))
    return predictions.filter(col("probability") >= min_probability)


def predict_titles(mentions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Predict the most likely `title` for each `spelling` that is not already an alias or title.

    `mentions` must have the columns `term`, `user_id`, `post_id` and `received_at`.
    """
    known_names = materialize(_get_known_names(aliases))
    signals = _extract_signals(mentions, known_names)
    mentioned_terms = signals.filter("kind = 'context'").select("term").distinct()
    votes = _aggregate_votes(_add_signal_weights(signals), mentioned_terms, known_names)
    votes = materialize(
        votes.join(known_names.toDF("term", "listed_title"), "term", "left")
    )
    training_data = votes.filter("listed_title != term").selectExpr(
        *FEATURES, "title = listed_title as label", "1 as weight"
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    classifier = Classifier(training_data, assembler, standardize=True)
    scored = classifier.with_probability(votes.filter("listed_title is null"))
    best_matches = top_k(scored, ["term"], [desc("probability"), asc("title")], 1)
    return best_matches.select(
        col("term").alias("spelling"), "title", "probability", *SIGNAL_KINDS
    )


def _get_known_names(aliases: DataFrame) -> DataFrame:
    """Map each listed `term` to its `title`. Titles that are not aliases map to themselves."""
    titles = aliases.selectExpr("title as term").dropna().distinct()
    names = (
        resolve_alias_links(aliases).toDF("term", "title").join(titles, "term", "full")
    )
    return names.withColumn("title", coalesce("title", "term"))


def _extract_signals(mentions: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return distinct (`term`, `kind`, `trace`) rows. Unmentioned names still get n-gram signals."""
    time_slot = floor(to_epoch_minute("received_at") / TIME_SLOT_MINUTES)
    post_signals = (
        mentions.withColumnsRenamed({"user_id": "authors", "post_id": "context"})
        .withColumn("timing", time_slot)
        .unpivot("term", ["authors", "timing", "context"], "kind", "trace")
        .dropna()
    )
    ngram_signals = (
        mentions.select("term")
        .union(known_names.select("term"))
        .distinct()
        .withColumn("word", explode(split(folded("term"), " ")))
        .withColumn("size", explode(lit(list(CHAR_NGRAM_SIZES))))
        .filter("size <= length(word)")
        .withColumn("start", expr("explode(sequence(1, length(word) - size + 1))"))
        .selectExpr(
            "term",
            "'letters' as kind",
            "xxhash64(substring(word, start, size)) as trace",
        )
    )
    return materialize(post_signals.union(ngram_signals).distinct())


def _add_signal_weights(signals: DataFrame) -> DataFrame:
    """Add each signal's `share` within its term and kind, and a `weight` that also rewards rarity."""
    pseudocount = f"if(kind = 'letters', 0, {SIGNAL_PSEUDOCOUNT})"
    per_term = signals.groupBy("term", "kind").agg(
        expr(f"1 / (count(*) + {pseudocount}) as share")
    )
    per_signal = signals.groupBy("kind", "trace").agg(
        expr("count(*) - 1 as other_terms")
    )
    # Materialize first: Spark's skew join optimization only applies if neither side is an aggregate.
    return materialize(
        signals.join(
            materialize(per_signal.filter("other_terms > 0")), ["kind", "trace"]
        )
        .join(materialize(per_term), ["term", "kind"])
        .selectExpr(
            "term", "kind", "trace", "share", "sqrt(share / other_terms) as weight"
        )
    )


def _aggregate_votes(
    signals: DataFrame, mentioned_terms: DataFrame, known_names: DataFrame
) -> DataFrame:
    """Aggregate vote share and strength by signal kind for each `term` and candidate `title`."""
    signal_keys = ["kind", "trace"]
    # Keep the top two names, so the second is a fallback when the first is a self-match.
    top_names = top_k(
        signals.join(known_names, "term"), signal_keys, [desc("weight"), asc("term")], 2
    )
    name_struct = struct("term", "title", "weight")
    vote_targets = top_names.groupBy(*signal_keys).agg(
        min_by(name_struct, "rank").alias("first"),
        max_by(name_struct, "rank").alias("second"),
    )
    vote_exprs = {"": "share", "_strength": "weight * name.weight"}
    feature_exprs = [
        f"round(sum(if(kind = '{kind}', {vote_expr}, 0)), 6) as {kind}{suffix}"
        for suffix, vote_expr in vote_exprs.items()
        for kind in SIGNAL_KINDS
    ]
    return (
        signals.join(materialize(mentioned_terms), "term", "left_semi")
        .join(materialize(vote_targets), signal_keys)
        .withColumn("name", expr("if(first.term = term, second, first)"))
        .filter("name.term != term")
        .groupBy("term", "name.title")
        .agg(*map(expr, feature_exprs))
    )
