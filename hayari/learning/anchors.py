"""Select anchor terms from the full vocabulary to seed themes and audiences.

A good anchor has a distinctive co-occurrence context that differs from those of the other anchors
(Arora et al., "A practical algorithm for topic modeling with provable guarantees", 2013). Contexts
are compared by random projection: each term is hashed to a sign vector, and a context vector is a
sum of these. The cost scales with the number of member-term rows, and no term pairs are generated.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from hayari.operators.ranking import order_by_count_desc
from hayari.workspace import materialize, materialize_with_metrics

DIMENSIONS = range(64)
# An anchor explains a term if their context vectors have at least this cosine similarity.
EXPLAINED_THRESHOLD = 0.5
TERMS_PER_PAGE = 4096


def get_most_used_terms(uses: DataFrame, limit: int) -> list[str]:
    """Return the top terms by member count, given distinct (`member`, `term`) rows."""
    counts = uses.groupBy("term").count()
    return [
        row.term for row in counts.orderBy(*order_by_count_desc("count")).take(limit)
    ]


def compute_context_vectors(uses: DataFrame) -> DataFrame:
    """Compute the context vector (`company`) and `coherence` of each `term`.

    Only terms that at least two `members` use alongside other terms are included. The context
    vector is the sum of those members' other terms, minus the value expected by chance. Coherence
    is about 0 for random co-occurrence, and otherwise the member count times their mean similarity.
    """
    signs = [f"(2 * getbit(bits, {n}) - 1)" for n in DIMENSIONS]
    hashed = uses.withColumn("bits", xxhash64("term"))
    member_vectors, totals = materialize_with_metrics(
        hashed.groupBy("member")
        .agg(
            expr("count(*) as size"),
            *(expr(f"sum({signs[n]}) as d{n}") for n in DIMENSIONS),
        )
        .filter("size > 1"),
        size=F.sum("size"),
        **{f"d{n}": F.sum(f"d{n}") for n in DIMENSIONS},
    )
    totals = {name: value or 0 for name, value in totals.items()}
    # Scale member vectors to roughly the same norm, so members with many terms do not dominate.
    observed = [
        expr(f"sum((d{n} - {signs[n]}) / sqrt(size - 1)) as d{n}") for n in DIMENSIONS
    ]
    residuals = [
        f"d{n} - others * ({totals[f'd{n}']} - members * {signs[n]}) / ({totals['size']} - members)"
        for n in DIMENSIONS
    ]
    mean_square = f"aggregate(company, 0D, (sum, x) -> sum + x * x) / {len(DIMENSIONS)}"
    return materialize(
        hashed.join(member_vectors, "member")
        .groupBy("term", "bits")
        .agg(
            expr("count(*) as members"),
            expr("sum(sqrt(size - 1)) as others"),
            *observed,
        )
        .filter("members > 1")
        .selectExpr("term", "members", f"array({', '.join(residuals)}) as company")
        .withColumn("coherence", expr(f"round({mean_square} / members - 1, 6)"))
    )


def choose_anchors(candidates: DataFrame, max_anchors: float = math.inf) -> list[str]:
    """Greedily select up to `max_anchors` terms from the output of `compute_context_vectors`.

    Each step picks the strongest candidate after discounting for similarity to earlier anchors.
    Candidates are collected one page at a time by descending coherence, until enough anchors are
    selected or all terms are explained.
    """
    anchors = []
    anchor_vectors = np.empty((0, len(DIMENSIONS)))
    remaining = candidates = candidates.filter("coherence > -1")
    while True:
        page = remaining.orderBy(*order_by_count_desc("coherence")).take(TERMS_PER_PAGE)
        vectors = np.reshape([row.company for row in page], (-1, len(DIMENSIONS)))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        strength = np.array([row.coherence + 1 for row in page])
        max_similarity = (vectors @ anchor_vectors.T).max(axis=1, initial=0)
        while (
            len(anchors) < max_anchors
            and (is_eligible := max_similarity < EXPLAINED_THRESHOLD).any()
        ):
            best_idx = np.argmax(strength * (1 - max_similarity**2) * is_eligible)
            anchors.append(page[best_idx].term)
            anchor_vectors = np.vstack([anchor_vectors, vectors[best_idx]])
            max_similarity = np.maximum(max_similarity, vectors @ vectors[best_idx])
        if len(anchors) >= max_anchors or len(page) < TERMS_PER_PAGE:
            return anchors
        remaining = candidates.filter(_is_unexplained(anchor_vectors))


def _is_unexplained(anchor_vectors: np.ndarray) -> Column:
    @arrow_udf("boolean")
    def is_unexplained(context_vectors: pa.Array) -> pa.Array:
        vectors = context_vectors.flatten().to_numpy().reshape(-1, len(DIMENSIONS))
        max_projection = (vectors @ anchor_vectors.T).max(axis=1)
        return pa.array(
            max_projection < EXPLAINED_THRESHOLD * np.linalg.norm(vectors, axis=1)
        )

    return is_unexplained("company")
