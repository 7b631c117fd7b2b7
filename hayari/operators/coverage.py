"""Greedy maximum coverage with multiple selections per pass over the data.

Each pass computes every candidate's marginal gain and shortlists the best. Projecting the sets onto
the shortlist reduces them to a bounded number of patterns. Selection continues on those patterns
while the best candidate also beats the best one outside the shortlist, whose gain can only have
decreased. The result is therefore identical to recomputing all gains after every selection.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    arrays_overlap,
    col,
    explode,
    lit,
)

from hayari.operators.ranking import order_by_count_desc
from hayari.workspace import materialize, materialize_with_metrics

SHORTLIST = 1024
# The shortlist is halved until its patterns have at most this many members in total.
MAX_PATTERN_MEMBERS = 2_000_000


class CoverSelection(NamedTuple):
    """A selected member, the total weight of its sets, and its marginal gain when selected."""

    member: str
    weight: int
    added: int


def greedy_cover(
    sets: DataFrame, candidates: DataFrame, limit: int
) -> list[CoverSelection]:
    """Select up to `limit` candidates, each time the `member` with the largest marginal gain.

    `sets` has an array of distinct `members` and a `weight`. Ties are broken by code point order,
    including when nothing is left to cover.
    """
    candidates = materialize(
        candidates.join(_compute_gains(sets, "weight"), "member", "left").fillna(0)
    )
    selected: list[CoverSelection] = []
    size = SHORTLIST
    while len(selected) < limit:
        selected_members = lit([selection.member for selection in selected]).cast(
            "array<string>"
        )
        uncovered = sets.filter(~arrays_overlap("members", selected_members))
        ranked = (
            candidates.filter(~array_contains(selected_members, col("member")))
            .join(_compute_gains(uncovered, "gain"), "member", "left")
            .fillna(0)
            .orderBy(*order_by_count_desc("gain", "member"))
            .take(size + 1)
        )
        if not ranked:
            break
        while (patterns := _collect_pattern_weights(uncovered, ranked[:size])) is None:
            size //= 2
        selected += _select_from_shortlist(
            patterns, ranked[:size], ranked[size:], limit - len(selected)
        )
    return selected


def _compute_gains(sets: DataFrame, name: str) -> DataFrame:
    members = sets.select(explode("members").alias("member"), "weight")
    return members.groupBy("member").agg(F.sum("weight").alias(name))


def _collect_pattern_weights(sets: DataFrame, shortlist: list[Row]) -> pa.Table | None:
    """Collect the weight per combination of shortlisted members, or return None if too large."""
    pattern = array_intersect("members", lit([row.member for row in shortlist]))
    patterns, metrics = materialize_with_metrics(
        sets.groupBy(pattern.alias("members")).agg(F.sum("weight").alias("weight")),
        members=F.sum(F.size("members")),
    )
    return (
        patterns.toArrow() if (metrics["members"] or 0) <= MAX_PATTERN_MEMBERS else None
    )


def _select_from_shortlist(
    patterns: pa.Table, shortlist: list[Row], excluded: list[Row], limit: int
) -> list[CoverSelection]:
    shortlist = sorted(shortlist, key=lambda row: row.member)
    members = patterns["members"].combine_chunks()
    member_idx = pc.index_in(
        members.flatten(), pa.array([row.member for row in shortlist])
    ).to_numpy()
    pattern_idx = members.value_parent_indices().to_numpy()
    weights = patterns["weight"].to_numpy().copy()
    is_selected = np.zeros(len(shortlist), bool)
    selected = []
    while len(selected) < min(limit, len(shortlist)):
        gains = (
            np.bincount(member_idx, weights[pattern_idx], len(shortlist)) - is_selected
        )
        best_idx = gains.argmax()
        row, gain = shortlist[best_idx], int(gains[best_idx])
        if excluded and (-excluded[0].gain, excluded[0].member) < (-gain, row.member):
            break
        selected.append(CoverSelection(row.member, row.weight, gain))
        is_selected[best_idx] = True
        weights[pattern_idx[member_idx == best_idx]] = 0
    return selected
