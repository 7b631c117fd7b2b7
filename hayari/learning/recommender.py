"""Recommend titles that an author has not mentioned yet, based on all authors' mentions.

Each author is matched to the audience of one anchor term (see `AudienceModel`) and is recommended
its top terms. The most widely used terms anchor broad audiences. In addition, every cohesive term
cluster gets an anchor, regardless of its audience size or the number of clusters.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, desc, explode, lit

from hayari.learning.anchors import (
    choose_anchors,
    compute_context_vectors,
    get_most_used_terms,
)
from hayari.learning.audiences import AudienceModel
from hayari.learning.holdout import HELD_OUT_HOURS, split_holdout
from hayari.operators.ranking import order_by_count_desc, rank_all, top_k
from hayari.operators.terms import title_occurrences
from hayari.sinks.tables import create_empty_df
from hayari.sources.settings import DEFAULT_K
from hayari.sources.tables import read_table
from hayari.workspace import materialize

BROAD_AUDIENCES = 32

# A niche term co-occurs with other terms well above chance and has sufficiently similar users.
NICHE_CONDITION = "coherence >= 3 and coherence >= 0.1 * members"


def recommend_terms(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_K,
    held_out_hours: int = HELD_OUT_HOURS,
    broad_audiences: int = BROAD_AUDIENCES,
) -> DataFrame:
    """Recommend to each author title terms that similar authors use and they have not.

    The latest hours are held out, so recommendations can be evaluated against later mentions.
    """
    split = split_holdout(read_table(spark, data_dir, "analyzed_posts"), held_out_hours)
    return compute_recommendations(
        title_occurrences(split.training), k, broad_audiences
    )


def compute_recommendations(
    occurrences: DataFrame, k: int, broad_audiences: int
) -> DataFrame:
    """Return up to `k` ranked new terms per `user_id`, given (`user_id`, `term`) rows."""
    uses = materialize(
        occurrences.selectExpr("user_id as member", "term").dropna().distinct()
    )
    anchors = get_most_used_terms(uses, max(broad_audiences, 1))
    if not anchors:
        return create_empty_df(
            uses.sparkSession, "user_id bigint, rank int, term string"
        )
    model = AudienceModel(
        uses,
        anchors + choose_anchors(compute_context_vectors(uses).filter(NICHE_CONDITION)),
    )
    # All rankings share one rank sequence. The global ranking, with an empty anchor, comes last and
    # is the fallback when an audience has too few terms.
    term_scores = model.tastes.selectExpr("anchor", "term", "liking").union(
        model.general.selectExpr("'' as anchor", "term", "members as liking")
    )
    rankings = materialize(
        rank_all(term_scores, [desc("anchor"), *order_by_count_desc("liking")])
    )
    rank_bounds = rankings.groupBy("anchor").agg(
        F.min("rank").alias("top"), F.max("rank").alias("bottom")
    )
    # An author who has used n terms finds their first k new ones in a ranking's top k + n.
    candidates = (
        model.best_fits()
        .withColumn("anchor", explode(array("anchor", lit(""))))
        .join(materialize(rank_bounds), "anchor")
        .selectExpr(
            "member",
            f"explode(sequence(top, least(top + terms + {k}, bottom))) as place",
        )
        .join(rankings.selectExpr("rank as place", "term"), "place")
        .groupBy("member", "term")
        .agg(F.min("place").alias("place"))
        .join(uses, ["member", "term"], "left_anti")
    )
    recommendations = top_k(candidates, ["member"], [asc("place")], k)
    return recommendations.selectExpr("member as user_id", "rank", "term")
