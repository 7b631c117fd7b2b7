"""Exact term co-occurrence counts, without enumerating every term pair in every post.

A post with a thousand terms has half a million pairs, nearly all of which occur nowhere else.
Such pairs differ only in their terms' frequencies, so they can be ranked and counted without being
enumerated. Only recurring pairs are generated, using a prefix filter: two terms that share several
sets also share one that is not the largest set of either term.

Long near-duplicate posts would still make all their pairs recur. However, most of their terms are
*equivalent*: they occur in exactly the same sets, so a few of them can represent the whole class.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    ceil,
    col,
    count,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from hayari.operators.ranking import exact_ratio, rank_all, top_k
from hayari.workspace import materialize

# Each set's self-join is salted into slices of about this many terms to spread it across tasks.
SLICE_TERMS = 64

PAIR_COLUMNS = ("term", "posts", "partner", "partner_posts")


class TermSets:
    """The distinct term sets of posts. Reposts and bot posts are deduplicated into weighted sets.

    `members` has one row per `set_id` and `term` for sets of two or more terms, with the set's
    `size`, its `weight` (number of posts with exactly this set), the term's `posts` (number of
    posts containing it) and its `home` (size, id and weight of the largest set containing it).
    """

    def __init__(self, occurrences: DataFrame):
        post_terms = materialize(occurrences.select("post_id", "term").distinct())
        # Fingerprint each set with two XOR-aggregated hashes to avoid collecting its terms.
        fingerprint = [
            bit_xor(xxhash64(lit(n), "term")).alias(f"hash_{n}") for n in (1, 2)
        ]
        sets = (
            post_terms.groupBy("post_id")
            .agg(count("*").alias("size"), *fingerprint)
            .groupBy("size", "hash_1", "hash_2")
            .agg(F.min("post_id").alias("set_id"), count("*").alias("weight"))
            .select("set_id", "size", "weight")
        )
        members = materialize(
            post_terms.withColumnRenamed("post_id", "set_id").join(sets, "set_id")
        )
        hashes = [
            bit_xor(xxhash64(lit(n), "set_id")).alias(f"hash_{n}") for n in (1, 2)
        ]
        # Materialize first: Spark splits a skewed join only if neither side is an aggregate.
        self._terms = materialize(
            members.groupBy("term").agg(
                F.sum("weight").alias("posts"),
                F.max(struct("size", "set_id", "weight")).alias("home"),
                struct(count("*").alias("sets"), *hashes).alias("kind"),
            )
        ).filter("home.size > 1")
        self.members = materialize(
            members.filter("size > 1").join(self._terms.drop("kind"), "term")
        )

    def closest_pairs(self, k: int) -> DataFrame:
        """Return the top `k` partners of each `term` by Jaccard similarity, breaking ties by name.

        Among partners that share only one set with a term, rarer ones are more similar, so the
        candidates are just the recurring pairs plus the rarest terms of each set. The other
        columns are `rank`, `partner`, `shared_posts` and `either_posts`.
        """
        # Equivalent terms beyond the first k + 1 are in no top-k list and all have the same top k.
        representatives, members = self._without_twins(keep=k + 1)
        recurring = _recurring_pairs(members).selectExpr(
            f"stack(2, {', '.join(PAIR_COLUMNS)}, partner, partner_posts, term, posts)",
            "shared_posts",
        )
        pairs = (
            _pair_with_rarest_terms(members, k + 1)
            .union(recurring)
            .groupBy(*PAIR_COLUMNS)
            .agg(F.max("shared_posts").alias("shared_posts"))
            .withColumn("either_posts", expr("posts + partner_posts - shared_posts"))
            .withColumnRenamed("term", "stand_in")
        )
        similarity = exact_ratio(col("shared_posts"), col("either_posts"))
        top_pairs = materialize(
            top_k(pairs, ["stand_in"], [similarity.desc(), asc("partner")], k)
        )
        expanded_pairs = representatives.join(top_pairs, "stand_in")
        return expanded_pairs.select(
            "term", "rank", "partner", "shared_posts", "either_posts"
        )

    def strong_links(self, min_shared: int, jaccard_denom: int) -> DataFrame:
        """Return a subset of the strong pairs `(a, b)` that preserves their connected components.

        A pair is strong if it shares at least `min_shared` posts and its Jaccard similarity is at
        least 1 / `jaccard_denom`. Terms that qualify through a single set also form a strong pair
        with that set's rarest term.
        """
        representatives, members = self._without_twins(keep=1)
        equivalent_terms = representatives.filter(
            f"term != stand_in and posts >= {min_shared}"
        )
        high_weight = members.filter(
            f"weight >= {min_shared} and {jaccard_denom} * weight >= posts"
        )
        size_filter = f"greatest(posts, partner_posts) <= {jaccard_denom} * least(posts, partner_posts)"
        return (
            _pair_with_rarest_terms(high_weight, 1)
            .union(
                _recurring_pairs(members, size_filter).select(
                    *PAIR_COLUMNS, "shared_posts"
                )
            )
            .filter(f"shared_posts >= {min_shared}")
            .filter(
                f"{jaccard_denom} * shared_posts >= posts + partner_posts - shared_posts"
            )
            .selectExpr("term as a", "partner as b")
            .union(equivalent_terms.select("term", "stand_in"))
        )

    def partner_counts(self) -> DataFrame:
        """Count each term's distinct `partners` by summing over its sets and removing repeats."""
        representatives, members = self._without_twins(keep=1)
        per_set = members.selectExpr(
            "term as stand_in", "size - if(set_id = home.set_id, 1, twins) as partners"
        )
        corrections = _recurring_pairs(members).selectExpr(
            "stack(2, term, (1 - shared_sets) * partner_twins, partner, (1 - shared_sets) * twins)"
        )
        counts = (
            per_set.union(corrections)
            .groupBy("stand_in")
            .agg(F.sum("partners").alias("partners"))
        )
        return representatives.join(materialize(counts), "stand_in").select(
            "term", "partners"
        )

    def _without_twins(self, keep: int) -> tuple[DataFrame, DataFrame]:
        """Keep the first `keep` terms per equivalence class; the last one represents the rest.

        Returns every `term` with its `posts` and representative (`stand_in`), and the `members`
        rows of the representatives with their class size (`twins`).
        """
        ranked = materialize(
            rank_all(self._terms.drop("home"), [asc("kind"), asc("term")])
        )
        classes = ranked.groupBy("kind").agg(
            expr("min(rank) as first"), expr("count(*) as twins")
        )
        representative_rank = least("rank", col("first") + max(keep, 1) - 1)
        representatives = materialize(
            ranked.join(materialize(classes), "kind")
            .select("term", "posts", "twins", representative_rank.alias("rank"))
            .join(ranked.selectExpr("rank", "term as stand_in"), "rank")
        )
        retained_terms = representatives.filter("term = stand_in").select(
            "term", "twins"
        )
        members = materialize(self.members.join(retained_terms, "term"))
        return representatives.select("term", "posts", "stand_in"), members


def _recurring_pairs(members: DataFrame, wanted: str = "true") -> DataFrame:
    """Return the pairs that share multiple sets and satisfy the SQL predicate `wanted`.

    Each pair appears in one direction only, and some that share a single set may be included.
    The columns are `PAIR_COLUMNS`, `twins`, `partner_twins`, `shared_posts` and `shared_sets`.
    """
    prefix_members = members.filter("set_id != home.set_id").withColumn(
        "slices", ceil(col("size") / SLICE_TERMS)
    )
    left = prefix_members.selectExpr("*", "pmod(xxhash64(term), slices) as slice")
    right = prefix_members.selectExpr(
        "set_id",
        "explode(sequence(0L, slices - 1)) as slice",
        "term as partner",
        "posts as partner_posts",
        "twins as partner_twins",
        "(home.size, home.set_id, term) as partner_place",
    )
    candidates = (
        left.join(right.hint("merge"), ["set_id", "slice"])
        .filter(f"(home.size, home.set_id, term) < partner_place and {wanted}")
        .withColumns({"home_id": col("home.set_id"), "home_weight": col("home.weight")})
        .groupBy(*PAIR_COLUMNS, "twins", "partner_twins", "home_id", "home_weight")
        .agg(F.sum("weight").alias("shared_posts"), count("*").alias("shared_sets"))
    )
    # The only shared set that the prefix filter can miss is the smaller of the two `home` sets.
    memberships = members.selectExpr(
        "set_id as home_id", "term as partner", "1 as at_home"
    )
    pairs = candidates.join(memberships, ["home_id", "partner"], "left").fillna(
        {"at_home": 0}
    )
    return pairs.selectExpr(
        *PAIR_COLUMNS,
        "twins",
        "partner_twins",
        "shared_posts + at_home * home_weight as shared_posts",
        "shared_sets + at_home as shared_sets",
    )


def _pair_with_rarest_terms(members: DataFrame, k: int) -> DataFrame:
    """Pair each member with its set's `k` rarest terms. `shared_posts` counts only that set."""
    rarest = top_k(members, ["set_id"], [asc("posts"), asc("term")], k)
    partners = rarest.selectExpr("set_id", "term as partner", "posts as partner_posts")
    pairs = members.join(materialize(partners), "set_id").filter("term != partner")
    return pairs.selectExpr(*PAIR_COLUMNS, "weight as shared_posts")
