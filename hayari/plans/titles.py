"""Mention counts by canonical title, resolving aliases such as nicknames and tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from hayari.functions.clock import MINUTES_PER_HOUR, window_end
from hayari.operators.aliases import resolve_alias_links, add_title
from hayari.operators.graphs import follow_links
from hayari.operators.terms import title_occurrences
from hayari.operators.windows import SlidingWindows, minute_counts
from hayari.plans.dictionaries import read_occurrences
from hayari.sources.settings import DEFAULT_DICTIONARY, DEFAULT_K
from hayari.sources.tables import read_table
from hayari.workspace import materialize


def title_trends(
    spark: SparkSession,
    data_dir: str,
    dictionary: str = DEFAULT_DICTIONARY,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Rank titles per sliding hour by their total mentions across all spellings."""
    counts = minute_counts(read_occurrences(spark, data_dir, dictionary))
    spellings = (
        SlidingWindows.of_counts(counts, [MINUTES_PER_HOUR])
        .spans()
        .withColumn("spellings", lit(1))
    )
    intervals = add_title(spellings, read_table(spark, data_dir, "aliases"))
    ranked = SlidingWindows(intervals, key="title", measures=["cnt", "spellings"]).top(
        k
    )
    return ranked.select(window_end(), "rank", "title", "cnt", "spellings")


def title_spelling_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spelling's count and its share of the title's mentions."""
    aliases = read_table(spark, data_dir, "aliases")
    spelling_counts = materialize(add_title(_count_terms(spark, data_dir), aliases))
    title_counts = spelling_counts.groupBy("title").agg(F.sum("cnt").alias("title_cnt"))
    return spelling_counts.join(title_counts, "title").selectExpr(
        "term", "title", "cnt", "title_cnt", "cnt / title_cnt as share"
    )


def alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of aliases and renames to the final title, and sum its mentions.

    Aliases that form a cycle all resolve to the cycle's first name in code point order.
    """
    links = resolve_alias_links(read_table(spark, data_dir, "aliases")).toDF(
        "source", "target"
    )
    resolved = follow_links(links).toDF("alias", "final_title", "hops")
    counts = _count_terms(spark, data_dir).toDF("alias", "mentions")
    # The full outer join keeps non-alias terms, since they may be the final title of an alias.
    name_counts = materialize(
        resolved.join(counts, "alias", "full").fillna({"mentions": 0})
    )
    title_counts = name_counts.groupBy(
        coalesce("final_title", "alias").alias("final_title")
    ).agg(F.sum("mentions").alias("title_mentions"))
    return name_counts.join(title_counts, "final_title").selectExpr(
        "alias", "final_title", "int(hops) as hops", "mentions", "title_mentions"
    )


def _count_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    occurrences = title_occurrences(read_table(spark, data_dir, "analyzed_posts"))
    return occurrences.groupBy("term").agg(count("*").alias("cnt"))
