"""Selection of keywords to track within the feed's keyword limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, count, explode, lit, lower

from hayari.operators.coverage import greedy_cover
from hayari.operators.search import add_contained_words
from hayari.operators.terms import Dictionary, split_segmentation
from hayari.sinks.tables import write_table
from hayari.sources.dictionaries import read_entries
from hayari.sources.tables import read_posts
from hayari.workspace import (
    resolve_job_folder,
    materialize_with_metrics,
    get_next_run_folder,
)


def keyword_selection(
    spark: SparkSession,
    data_dir: str,
    dictionary: str = "catalog",
    keywords: int = 200,
    work_dir: str | None = None,
) -> DataFrame:
    """Select keywords by greedy maximum coverage of `targets`, the posts with a dictionary term.

    Candidates are the terms that occur in the posts. For each keyword, `tracked` counts the targets
    it matches and `added` counts those not covered by an earlier keyword. The list is also written
    to `run=<n>/keywords` in the work folder, for use as a job's `search_keywords` setting.
    """
    entries = read_entries(spark, data_dir, dictionary)
    segments = entries.select(
        explode(split_segmentation(lower("segmentation"))).alias("surface")
    )
    targets = (
        Dictionary(entries)
        .with_terms(read_posts(spark, data_dir))
        .filter("size(terms) > 0")
    )
    post_groups, metrics = materialize_with_metrics(
        add_contained_words(targets, lower("text"), segments, "members")
        .groupBy("members", array_distinct("terms").alias("terms"))
        .agg(count("*").alias("weight")),
        targets=F.sum("weight"),
    )
    candidates = (
        post_groups.select(explode("terms").alias("term"))
        .select(lower("term"))
        .distinct()
    )
    selections = greedy_cover(
        post_groups.drop("terms"), candidates.toDF("member"), keywords
    )

    setting = spark.range(1).select(
        lit(",".join(selection.member for selection in selections))
    )
    folder = get_next_run_folder(resolve_job_folder(spark, work_dir))
    write_table(setting.toDF("search_keywords"), folder / "keywords")
    return spark.createDataFrame(
        [
            (rank, *selection, metrics["targets"])
            for rank, selection in enumerate(selections, 1)
        ],
        "rank int, keyword string, tracked bigint, added bigint, targets bigint",
    )
