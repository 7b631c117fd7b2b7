"""Term rankings over fixed periods: overall, daily and hourly."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    octet_length,
    size,
)

from hayari.functions.clock import hour_start, utc_date
from hayari.operators.ranking import order_by_count_desc, rank_all, top_k
from hayari.operators.terms import noun_occurrences
from hayari.plans.dictionaries import read_occurrences
from hayari.sources.settings import DEFAULT_DICTIONARY, DEFAULT_K
from hayari.sources.tables import read_table
from hayari.workspace import (
    materialize_lookup_table,
    materialize,
    materialize_with_metrics,
)


def term_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all nouns by frequency, with each noun's post count and share of occurrences."""
    counts, metrics = materialize_with_metrics(
        noun_occurrences(read_table(spark, data_dir, "analyzed_posts"))
        .groupBy("term")
        .agg(count("*").alias("cnt"), count_distinct("post_id").alias("posts")),
        total=F.sum("cnt"),
    )
    share = col("cnt") / lit(metrics["total"])
    ranked = rank_all(counts, order_by_count_desc())
    return ranked.select("term", "rank", "cnt", "posts", share.alias("share"))


def daily_top_terms(
    spark: SparkSession,
    data_dir: str,
    dictionary: str = DEFAULT_DICTIONARY,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Rank each day's most mentioned terms, with their share and previous-day rank.

    The previous rank can exceed `k`. It is computed by counting higher-ranked terms, which avoids
    a full sort of each day's vocabulary.
    """
    counts = materialize(
        read_occurrences(spark, data_dir, dictionary)
        .groupBy(utc_date("received_at").alias("day"), "term")
        .agg(count("*").alias("cnt"))
    )
    top_terms = materialize(top_k(counts, ["day"], order_by_count_desc(), k))
    totals = counts.groupBy("day").agg(F.sum("cnt").alias("total"))
    return (
        top_terms.join(totals, "day")
        .join(_compute_previous_ranks(counts, top_terms), ["day", "term"], "left")
        .selectExpr(
            "day", "rank", "term", "cnt", "cnt / total as share", "previous_rank"
        )
    )


def _compute_previous_ranks(counts: DataFrame, top_terms: DataFrame) -> DataFrame:
    """Compute `previous_rank` for each day's top terms that also occurred the previous day.

    Their previous-day sort keys serve as bucket boundaries (`marks`). Each term is counted under
    the first boundary at or after its own sort key, and the running total gives the rank.
    """
    previous_day = counts.selectExpr(
        "date_add(day, 1) as day", "term", "(-cnt, term) as place"
    )
    top_term_keys = previous_day.join(top_terms, ["day", "term"], "left_semi")
    boundaries = materialize_lookup_table(
        top_term_keys.groupBy("day").agg(collect_list("place").alias("marks")),
        payload_bytes=40 * size("marks") + octet_length(array_join("marks.term", "")),
    )
    next_boundary = array_min(
        F.filter("marks", lambda boundary: boundary >= col("place"))
    )
    rank = F.sum("count").over(Window.partitionBy("day").orderBy("mark"))
    return (
        previous_day.join(boundaries, "day")
        .groupBy("day", next_boundary.alias("mark"))
        .count()
        .filter("mark is not null")
        .select("day", "mark.term", rank.cast("int").alias("previous_rank"))
    )


def trend_drilldown(
    spark: SparkSession,
    data_dir: str,
    dictionary: str = DEFAULT_DICTIONARY,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Return each hour's top terms with their repost count and top contributing original post."""
    per_origin = (
        read_occurrences(spark, data_dir, dictionary)
        .groupBy(
            hour_start("received_at").alias("hour_start"),
            "term",
            coalesce("repost_of", "post_id").alias("origin_id"),
        )
        .agg(count("*").alias("mentions"), count("repost_of").alias("reposted"))
    )
    per_term = per_origin.groupBy("hour_start", "term").agg(
        F.sum("mentions").alias("cnt"),
        F.sum("reposted").alias("repost_cnt"),
        expr("min_by(origin_id, (-mentions, origin_id)) as origin_id"),
        F.max("mentions").alias("origin_cnt"),
    )
    ranked = top_k(per_term, ["hour_start"], order_by_count_desc(), k)
    return ranked.select("hour_start", "rank", *per_term.columns[1:])
