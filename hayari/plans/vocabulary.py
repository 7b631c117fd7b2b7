"""Suggestions for dictionary maintainers: new entries, compounds, stop words and variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    transform,
    when,
)

from hayari.functions.clock import to_epoch_hour
from hayari.functions.text import folded
from hayari.functions.tokens import CUSTOM_NOUN, is_noun
from hayari.operators.ranking import order_by_count_desc, top_k
from hayari.operators.terms import noun_occurrences
from hayari.sources.dictionaries import parse_lines
from hayari.sources.settings import DEFAULT_K
from hayari.sources.tables import read_table
from hayari.workspace import materialize


def dictionary_candidates(
    spark: SparkSession, data_dir: str, min_authors: int = 2
) -> DataFrame:
    """Suggest dictionary lines for out-of-vocabulary nouns used by at least `min_authors` users."""
    dictionary_terms = parse_lines(
        read_table(spark, data_dir, "dictionary_lines")
    ).select("surface")
    known_terms = (
        read_table(spark, data_dir, "lexicon").select("surface").union(dictionary_terms)
    )
    line = concat_ws(",", "term", "term", "term", lit(CUSTOM_NOUN))
    return (
        noun_occurrences(read_table(spark, data_dir, "analyzed_posts"))
        .groupBy("term")
        .agg(
            count_distinct("user_id").alias("authors"),
            count("*").alias("cnt"),
            F.min("received_at").alias("first_seen"),
        )
        .filter(col("authors") >= min_authors)
        .join(known_terms.toDF("term"), "term", "left_anti")
        .withColumn("line", when(~col("term").contains(","), line))
    )


def compound_candidates(
    spark: SparkSession, data_dir: str, min_posts: int = 2
) -> DataFrame:
    """Find noun bigrams that are candidates for compound dictionary entries.

    `cohesion` is Dice's coefficient: 1 if the two words occur only as this pair.
    """
    nouns = transform("tokens", lambda token: when(is_noun(token), token["surface"]))
    # Keep nouns with no following noun (null `second_word`) so the same scan also yields the totals.
    bigram_counts = materialize(
        read_table(spark, data_dir, "analyzed_posts")
        .select("post_id", nouns.alias("nouns"))
        .select("*", posexplode_outer("nouns").alias("position", "first_word"))
        .filter("first_word is not null")
        .withColumn("second_word", get("nouns", col("position") + 1))
        .groupBy("first_word", "second_word")
        .agg(
            count_distinct(when(isnotnull("second_word"), col("post_id"))).alias(
                "posts"
            ),
            count("*").alias("cnt"),
        )
    )
    word_counts = materialize(
        bigram_counts.groupBy("first_word").agg(F.sum("cnt").alias("cnt"))
    )
    return (
        bigram_counts.filter(col("posts") >= min_posts)
        .join(word_counts.toDF("first_word", "first_cnt"), "first_word")
        .join(word_counts.toDF("second_word", "second_cnt"), "second_word")
        .selectExpr(
            *bigram_counts.columns, "2 * cnt / (first_cnt + second_cnt) as cohesion"
        )
    )


def stop_word_candidates(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Report each top noun's hours in the hourly top `k` and its top author's share of the count."""
    counts = materialize(
        noun_occurrences(read_table(spark, data_dir, "analyzed_posts"))
        .withColumn("hour", to_epoch_hour("received_at"))
        .groupingSets(
            [["term", "hour"], ["term", "user_id"]], "term", "hour", "user_id"
        )
        .agg(count("*").alias("cnt"))
    )
    is_hour_group = isnotnull("hour")
    is_author_group = isnotnull("user_id")
    top_terms = (
        top_k(counts.filter(is_hour_group), ["hour"], order_by_count_desc(), k)
        .groupBy("term")
        .agg(count("*").alias("hours_in_top"))
    )
    total_count = F.sum(when(is_hour_group, col("cnt")))
    top_author_count = F.max(when(is_author_group, col("cnt")).otherwise(0))
    term_stats = counts.groupBy("term").agg(
        count("hour").alias("hours_present"),
        total_count.alias("cnt"),
        (top_author_count / total_count).alias("top_author_share"),
    )
    return top_terms.join(term_stats, "term")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nouns whose counts are split across case, width or Unicode composition variants."""
    term_counts = materialize(
        noun_occurrences(read_table(spark, data_dir, "analyzed_posts"))
        .groupBy("term")
        .agg(count("*").alias("cnt"))
        .withColumn("folded", folded("term"))
    )
    variant_groups = term_counts.groupBy("folded").agg(
        count("*").alias("spellings"),
        F.sum("cnt").alias("folded_cnt"),
        expr("min_by(term, (-cnt, term)) as usual_term"),
    )
    variants = term_counts.join(variant_groups.filter("spellings > 1"), "folded")
    return variants.select("term", "folded", "cnt", "folded_cnt", "usual_term")
