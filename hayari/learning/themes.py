"""Topic modelling from noun co-occurrence, so that trends are not limited to single words.

Each topic is seeded by an anchor: a noun, however rare, whose context is distinctive and unlike the
other anchors'. Posts are short, so each gets one topic from all its nouns (see `AudienceModel`).
Unlike randomly initialized models, this is deterministic and needs no iteration.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from hayari.functions.clock import hour_start
from hayari.functions.tokens import is_noun_term, filter_token_surfaces
from hayari.learning.anchors import choose_anchors, compute_context_vectors
from hayari.learning.audiences import AudienceModel
from hayari.operators.ranking import top_k
from hayari.sinks.tables import create_empty_df
from hayari.sources.tables import read_table
from hayari.workspace import materialize

RESULT_SCHEMA = "hour_start timestamp, rank int, theme string, terms string, posts bigint, share double"

# Minimum log-likelihood ratio: a topic must make a post's nouns at least e times as likely.
MIN_GAIN = 1.0
TERMS_PER_THEME = 5


def discover_topics(spark: SparkSession, data_dir: str, themes: int = 12) -> DataFrame:
    """Learn topics from the nouns of all posts and rank them by post count in each clock hour.

    A topic (`theme`) is named after its anchor and described by its most distinctive `terms`. Its
    `share` is relative to all of the hour's posts with nouns, including those without a topic.
    """
    nouns = sort_array(array_distinct(filter_token_surfaces("tokens", is_noun_term)))
    # Posts with the same nouns count as one member, so reposts and bots do not create topics.
    posts = materialize(
        read_table(spark, data_dir, "analyzed_posts")
        .groupBy(hour_start("received_at").alias("hour_start"), nouns.alias("nouns"))
        .agg(count("*").alias("posts"))
        .withColumn("member", xxhash64("nouns"))
    ).filter("size(nouns) > 0")
    uses = materialize(
        posts.select("member", explode("nouns").alias("term")).distinct()
    )
    anchors = choose_anchors(compute_context_vectors(uses), themes)
    if not anchors:
        return create_empty_df(spark, RESULT_SCHEMA)
    matches = AudienceModel(uses, anchors).best_fits().filter(col("gain") >= MIN_GAIN)
    assignments = materialize(matches.selectExpr("member", "anchor as theme"))
    hour_window = Window.partitionBy("hour_start")
    return (
        posts.join(assignments, "member", "left")
        .groupBy("hour_start", "theme")
        .agg(F.sum("posts").alias("posts"))
        .withColumn("share", col("posts") / F.sum("posts").over(hour_window))
        .join(_get_distinctive_terms(uses.join(assignments, "member", "left")), "theme")
        .withColumn(
            "rank", row_number().over(hour_window.orderBy(desc("posts"), "theme"))
        )
        .select("hour_start", "rank", "theme", "terms", "posts", "share")
    )


def _get_distinctive_terms(topic_terms: DataFrame) -> DataFrame:
    """Return the `terms` that are frequent in each `theme` and rare elsewhere."""
    counts = topic_terms.groupBy("theme", "term").count()
    counts = counts.withColumn("total", F.sum("count").over(Window.partitionBy("term")))
    order = [expr("count / total * count").desc(), asc("term")]
    top_terms = top_k(counts, ["theme"], order, TERMS_PER_THEME)
    sorted_terms = sort_array(collect_list(struct("rank", "term")))
    return top_terms.groupBy("theme").agg(
        array_join(sorted_terms["term"], " ").alias("terms")
    )
