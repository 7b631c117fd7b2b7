"""Load user dictionaries, match them against posts and evaluate their coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    posexplode_outer,
    struct,
    try_element_at,
    when,
)

from hayari.functions.clock import utc_date
from hayari.operators.search import add_contained_words
from hayari.operators.terms import Dictionary, add_matches_by_dictionary
from hayari.sinks.tables import write_table
from hayari.sources.dictionaries import (
    ENTRY_FIELDS,
    classify_lines,
    extract_dictionary_entries,
    read_dictionary_files,
    read_entries,
)
from hayari.sources.settings import DEFAULT_DICTIONARY
from hayari.sources.tables import read_posts, read_table
from hayari.workspace import resolve_job_folder, get_next_run_folder


def dictionary_load(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Parse dictionary lines into typed entries, flagging blank, malformed and duplicate lines.

    Reads the text files at `files` if given, otherwise the `dictionary_lines` table. Writes
    `entries`, `malformed` and `dictionary_lines.parquet` to `run=<n>` in the work directory. The
    last contains every line with its status and can serve as the input table for the other jobs.
    """
    if files:
        lines = read_dictionary_files(spark, files)
    else:
        lines = read_table(spark, data_dir, "dictionary_lines")
    run_dir = get_next_run_folder(resolve_job_folder(spark, work_dir))
    lines = write_table(classify_lines(lines), run_dir / "dictionary_lines.parquet")
    entries = lines.filter("status = 'entry'").select("dict", "line_no", *ENTRY_FIELDS)
    malformed = lines.filter("status = 'malformed'").select("dict", "line_no", "line")
    write_table(entries, run_dir / "entries")
    write_table(malformed, run_dir / "malformed")
    return lines.select("dict", "line_no", "status", *ENTRY_FIELDS)


def dictionary_matches(
    spark: SparkSession, data_dir: str, dictionary: str = DEFAULT_DICTIONARY
) -> DataFrame:
    """Locate every match in the cleaned posts, including stop words, to explain term counts."""
    matcher = Dictionary(read_entries(spark, data_dir, dictionary))
    posts = matcher.with_matches(read_posts(spark, data_dir))
    return posts.select("post_id", "received_at", inline("matches"))


def dictionary_terms(
    spark: SparkSession, data_dir: str, dictionary: str = DEFAULT_DICTIONARY
) -> DataFrame:
    """List each post's countable terms in text order."""
    matcher = Dictionary(read_entries(spark, data_dir, dictionary))
    posts = matcher.with_terms(read_posts(spark, data_dir))
    return posts.select(
        "post_id", "ts", "received_at", posexplode("terms").alias("seq", "term")
    )


def read_occurrences(spark: SparkSession, data_dir: str, dictionary: str) -> DataFrame:
    """Read posts and return one row per dictionary `term` occurrence, with the post's columns."""
    matcher = Dictionary(read_entries(spark, data_dir, dictionary))
    return matcher.occurrences(read_posts(spark, data_dir))


def large_dictionary_counts(
    spark: SparkSession, data_dir: str, dictionary: str = "catalog"
) -> DataFrame:
    """Count mentions and distinct posts per term for a catalog of any size."""
    return (
        read_occurrences(spark, data_dir, dictionary)
        .groupBy("term")
        .agg(
            count("*").alias("cnt"),
            count_distinct("post_id").alias("posts"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surfaces defined differently across dictionaries and count the affected posts."""
    definition = struct("segmentation", "pos")
    surface_window = Window.partitionBy("surface")
    has_conflict = F.min(definition).over(surface_window) != F.max(definition).over(
        surface_window
    )
    conflicts = (
        extract_dictionary_entries(read_table(spark, data_dir, "dictionary_lines"))
        .withColumn("differs", has_conflict)
        .filter("differs")
        .select("surface", "dict", "segmentation", "pos")
    )
    affected_post_counts = (
        add_contained_words(
            read_posts(spark, data_dir), col("text"), conflicts, into="found"
        )
        .select("post_id", explode("found").alias("surface"))
        .groupBy("surface")
        .agg(count_distinct("post_id").alias("posts"))
    )
    return conflicts.join(affected_post_counts, "surface", "left").fillna({"posts": 0})


def dictionary_entry_usage(
    spark: SparkSession, data_dir: str, dictionary: str = DEFAULT_DICTIONARY
) -> DataFrame:
    """Report which entries are matched, unused, or masked by longer entries and stop words."""
    entries = read_entries(spark, data_dir, dictionary)
    surfaces_by_metric = expr(
        "map('matches', usage.matched, 'rows_matched', array_distinct(usage.matched),"
        " 'rows_hidden', array_except(usage.contained, usage.matched))"
    )
    usage = (
        Dictionary(entries)
        .with_usage(read_posts(spark, data_dir))
        .select("received_at", explode(surfaces_by_metric).alias("figure", "surfaces"))
        .withColumn("surface", explode("surfaces"))
        .groupBy("surface")
        .agg(
            expr("count_if(figure = 'matches') as matches"),
            expr("count_if(figure = 'rows_matched') as rows_matched"),
            expr("count_if(figure = 'rows_hidden') as rows_hidden"),
            expr("max(if(figure = 'matches', received_at, null)) as last_matched"),
        )
    )
    return entries.select("surface", "pos").join(usage, "surface", "left").fillna(0)


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dictionary's daily coverage of the same posts, to see when to switch seasons."""
    lines = read_table(spark, data_dir, "dictionary_lines")
    posts = add_matches_by_dictionary(
        read_posts(spark, data_dir), extract_dictionary_entries(lines)
    )
    # Outer explodes retain posts without terms. To avoid double counting, a post counts toward the
    # overall total on its first row, and toward a dictionary on its first row for that dictionary.
    per_term = (
        posts.select(utc_date("received_at").alias("day"), "matches")
        .select("*", col("matches.dict").alias("dicts"))
        .select("day", "dicts", posexplode_outer("matches").alias("match_no", "match"))
        .select(
            "*", "match.dict", posexplode_outer("match.terms").alias("term_no", "term")
        )
        .groupBy("day", "dict", "term")
        .agg(
            expr(
                "count_if(dicts is not null and nvl(match_no + term_no, 0) = 0) as japanese"
            ),
            expr(
                "count_if(term_no = 0 and array_position(dicts, dict) = match_no + 1) as posts"
            ),
            count("term").alias("cnt"),
        )
    )
    per_dictionary = per_term.groupBy("day", "dict").agg(
        F.sum("japanese").alias("japanese"),
        struct(
            F.sum("posts").alias("with_terms"),
            F.sum("cnt").alias("occurrences"),
            count("term").alias("distinct_terms"),
        ).alias("figures"),
    )
    dictionary_metrics = collect_list(
        when(isnotnull("dict"), struct("dict", "figures"))
    )
    per_day = per_dictionary.groupBy("day").agg(
        F.sum("japanese").alias("japanese"),
        map_from_entries(dictionary_metrics).alias("figures_of"),
    )
    dictionary_names = lines.agg(collect_set("dict")).first()[0]
    return (
        per_day.withColumn("dict", explode(lit(dictionary_names).cast("array<string>")))
        .withColumn("figures", try_element_at("figures_of", "dict"))
        .select("dict", "day", "japanese", "figures.*")
        .fillna(0)
    )
