"""Preprocessing of raw posts: keyword filtering, script detection and text cleaning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    col,
    count,
    count_if,
    explode,
    get,
    lower,
    size,
    when,
)

from hayari.functions.clock import tick_after, tick_to_timestamp
from hayari.functions.keywords import matches_any, parse_phrases
from hayari.functions.text import AS_CODED_RULES, PER_URL_RULES, STANDARD_RULES
from hayari.operators.search import add_contained_words
from hayari.operators.terms import Dictionary, explode_terms
from hayari.operators.windows import build_tick_grid
from hayari.sources.dictionaries import read_entries
from hayari.sources.settings import (
    DEFAULT_DICTIONARY,
    DEFAULT_JOB,
    validate_settings,
    load_phrases,
)
from hayari.sources.tables import read_posts, read_table


def job_settings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each job's program, top-k size and dictionary before any job starts."""
    settings = read_table(spark, data_dir, "job_settings")
    lines = read_table(spark, data_dir, "dictionary_lines")
    return validate_settings(settings, lines).select("job", "k", "status")


def keyword_filter(
    spark: SparkSession, data_dir: str, job: str = DEFAULT_JOB
) -> DataFrame:
    """Keep posts that contain every word of any of the job's phrases, ignoring case and order."""
    is_tracked = matches_any("text", load_phrases(spark, data_dir, job))
    posts = read_table(spark, data_dir, "posts")
    return posts.filter(is_tracked).select("post_id", "received_at", "text")


def hiragana_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Japanese posts using both the hiragana check and the legacy check."""
    return read_table(spark, data_dir, "posts").select(
        "post_id",
        "received_at",
        "lang",
        STANDARD_RULES.accepts(col("text")).alias("has_hiragana"),
        AS_CODED_RULES.accepts(col("text")).alias("passes_as_coded"),
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip URLs and laughter markers from each post under each of the three text rule sets."""
    return read_table(spark, data_dir, "posts").select(
        "post_id",
        "received_at",
        STANDARD_RULES.clean(col("text")).alias("cleaned"),
        AS_CODED_RULES.clean(col("text")).alias("cleaned_as_coded"),
        PER_URL_RULES.clean(col("text")).alias("cleaned_per_url"),
    )


def batch_funnel(
    spark: SparkSession,
    data_dir: str,
    job: str = DEFAULT_JOB,
    dictionary: str = DEFAULT_DICTIONARY,
) -> DataFrame:
    """Count posts per minute at each funnel stage: received, tracked, Japanese and with terms."""
    is_tracked = matches_any("text", load_phrases(spark, data_dir, job))
    posts = read_posts(spark, data_dir).withColumn("tracked", is_tracked)
    matcher = Dictionary(read_entries(spark, data_dir, dictionary))
    stage_counts = (
        matcher.with_terms_of(
            posts, when(col("tracked"), STANDARD_RULES.prepare(col("text")))
        )
        .groupBy(tick_after("received_at").alias("tick"))
        .agg(
            count("*").alias("received"),
            count_if("tracked").alias("tracked"),
            count("terms").alias("japanese"),
            count_if(array_size("terms") > 0).alias("with_terms"),
            F.sum(array_size("terms")).alias("occurrences"),
        )
    )
    funnel = build_tick_grid(read_table(spark, data_dir, "posts")).join(
        stage_counts, "tick", "left"
    )
    return funnel.fillna(0).select(
        tick_to_timestamp("tick").alias("batch_end"), *stage_counts.columns[1:]
    )


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching posts per job and phrase, and those matched by no other phrase of the job.

    Post texts are scanned once for the words of all jobs. Posts with the same matched words are
    pre-aggregated before the join with the phrases.
    """
    phrases = (
        read_table(spark, data_dir, "job_settings")
        .select("job", explode(parse_phrases("search_keywords")).alias("words"))
        .withColumn("phrase", array_join("words", " "))
    )
    words = phrases.select(explode("words").alias("surface"))
    posts = add_contained_words(
        read_posts(spark, data_dir), lower("text"), words, into="found"
    )
    match_counts = (
        posts.groupBy("found")
        .agg(count("*").alias("posts"))
        .withColumn("word", explode("found"))
        .join(phrases.withColumn("word", get("words", 0)), "word")
        .filter(size(array_except("words", "found")) == 0)
        .withColumn("rivals", count("*").over(Window.partitionBy("found", "job")) - 1)
        .groupBy("job", "phrase")
        .agg(
            F.sum("posts").alias("matched"),
            F.sum(when(col("rivals") == 0, col("posts"))).alias("matched_alone"),
        )
    )
    return phrases.drop("words").join(match_counts, ["job", "phrase"], "left").fillna(0)


def keyword_gaps(
    spark: SparkSession,
    data_dir: str,
    job: str = DEFAULT_JOB,
    dictionary: str = DEFAULT_DICTIONARY,
) -> DataFrame:
    """Count each dictionary term's mentions in posts that match none of the job's keywords.

    Keywords and dictionaries are maintained manually and separately. A term with a high
    `missed_share` ranks too low until a keyword is added for it.
    """
    is_tracked = matches_any("text", load_phrases(spark, data_dir, job))
    posts = read_posts(spark, data_dir).withColumn("tracked", is_tracked)
    return (
        Dictionary(read_entries(spark, data_dir, dictionary))
        .occurrences(posts)
        .groupBy("term")
        .agg(count("*").alias("cnt"), count_if(~col("tracked")).alias("missed"))
        .withColumn("missed_share", col("missed") / col("cnt"))
    )


def url_strip_loss(
    spark: SparkSession, data_dir: str, dictionary: str = DEFAULT_DICTIONARY
) -> DataFrame:
    """Count mentions per term lost to greedy URL stripping (first URL to the line's last slash).

    Most posts produce the same text under both rules, so they are deduplicated and scanned once.
    """
    texts = read_posts(spark, data_dir).select(
        STANDARD_RULES.prepare(col("text")).alias("greedy"),
        PER_URL_RULES.prepare(col("text")).alias("per_url"),
    )
    text_variants = texts.withColumn(
        "text", explode(array_distinct(array("greedy", "per_url")))
    )
    matcher = Dictionary(read_entries(spark, data_dir, dictionary))
    return (
        explode_terms(matcher.with_terms_of(text_variants, col("text")))
        .groupBy("term")
        .agg(
            count_if(col("text") == col("greedy")).alias("cnt_greedy"),
            count_if(col("text") == col("per_url")).alias("cnt_per_url"),
        )
        .withColumn("lost", col("cnt_per_url") - col("cnt_greedy"))
    )
