"""Term co-occurrence analysis. Terms from all rows with the same `post_id` count as one post."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from hayari.operators.cooccurrence import TermSets
from hayari.operators.graphs import connected_components, page_rank
from hayari.operators.terms import noun_occurrences, title_occurrences
from hayari.sources.settings import DEFAULT_K
from hayari.sources.tables import read_table
from hayari.workspace import materialize


def related_terms(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Return each title term's top k related terms by the Jaccard similarity of their post sets."""
    term_sets = TermSets(
        title_occurrences(read_table(spark, data_dir, "analyzed_posts"))
    )
    intersection_size = col("shared_posts")
    union_size = col("either_posts")
    return term_sets.closest_pairs(k).select(
        "term",
        "rank",
        col("partner").alias("related"),
        intersection_size,
        (intersection_size / union_size).alias("similarity"),
    )


def term_groups(
    spark: SparkSession, data_dir: str, min_shared: int = 2, one_in: int = 5
) -> DataFrame:
    """Cluster frequently co-occurring nouns so that one topic does not dominate a top-k list.

    Two nouns are linked if they co-occur in at least `min_shared` posts and their Jaccard
    similarity is at least `1 / one_in`. Each group is named after its term with the most posts.
    """
    term_sets = TermSets(
        noun_occurrences(read_table(spark, data_dir, "analyzed_posts"))
    )
    components = connected_components(term_sets.strong_links(min_shared, one_in))
    post_counts = term_sets.members.select("term", "posts").distinct()
    members = materialize(
        components.withColumnRenamed("node", "term").join(post_counts, "term")
    )
    groups = members.groupBy("component").agg(
        expr("min_by(term, (-posts, term)) as group_term"),
        count("*").alias("group_size"),
    )
    grouped = members.join(materialize(groups), "component")
    return grouped.select("term", "group_term", "group_size", "posts")


def term_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score title terms by PageRank on the co-occurrence graph, to complement the raw counts."""
    term_sets = TermSets(
        title_occurrences(read_table(spark, data_dir, "analyzed_posts"))
    )
    terms = materialize(
        term_sets.partner_counts().withColumn("node", monotonically_increasing_id())
    )
    scores = page_rank(term_sets.members.join(terms, "term"))
    return terms.join(scores, "node").select("term", "partners", "score")
