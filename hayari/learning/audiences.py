"""A naive Bayes model that classifies members, such as authors or posts, by the terms they use.

Each class is an *audience*: the members who use a given *anchor* term. Its term distribution is the
relative frequency of each term among those members. Every member, whether or not they use an
anchor, is assigned to the audience that maximizes the likelihood of their terms.

Memberships and distributions are stored as sparse rows, so neither the vocabulary nor the number of
anchors needs a limit. A common term appears in nearly every distribution, so members are scored
against audiences inside tasks, one tile at a time, and only their best matches are shuffled.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from hayari.workspace import materialize, materialize_with_metrics

# Total pseudo-count added from the global term distribution, to smooth small audiences.
GLOBAL_PRIOR_WEIGHT = 100

# Every member of an audience uses its anchor by definition, so those uses are down-weighted.
ANCHOR_WEIGHT = 0.3

# Logarithms are stored in fixed point, so their sums do not depend on row order.
LOG_FIXED_POINT_SCALE = 1_000_000

# Approximate tile size: a slice of member-term rows is scored against a page of `tastes` rows.
USES_PER_SLICE = 2**19
TASTES_PER_PAGE = 2**22
CELLS_AT_ONCE = 2**18


class AudienceModel:
    """Naive Bayes model for one or more anchors, fitted on distinct (`member`, `term`) rows.

    `general` holds the number of `members` per `term`. `tastes` has one row per `anchor` and `term`
    used by its audience, with the smoothed count in `liking`.
    """

    def __init__(self, uses: DataFrame, anchors: list[str]):
        self._uses = uses
        self.general, metrics = materialize_with_metrics(
            uses.groupBy("term").agg(count("*").alias("members")), uses=F.sum("members")
        )
        self._use_count = metrics["uses"] or 0
        memberships = uses.filter(col("term").isin(anchors)).withColumnRenamed(
            "term", "anchor"
        )
        weight = when(col("term") == col("anchor"), ANCHOR_WEIGHT).otherwise(1)
        self.tastes = materialize(
            uses.join(memberships, "member")
            .groupBy("anchor", "term")
            .agg((count("*") * weight).cast("decimal(20, 1)").alias("shared"))
            .join(self.general, "term")
            .withColumn("prior", GLOBAL_PRIOR_WEIGHT * col("members") / metrics["uses"])
            .withColumn("liking", col("shared") + col("prior"))
        )

    def best_fits(self) -> DataFrame:
        """Return each `member` with their number of `terms` and their best audience's `anchor`.

        `gain` is the log-likelihood ratio of that audience to the global distribution. `anchor` and
        `gain` are null for members who share no term with any audience.
        """
        # An audience's score is its total `lift` on shared terms minus a per-term penalty (`toll`).
        spark = self._uses.sparkSession
        audiences = self._paged_audiences()
        num_pages = max(audiences["page"].to_pylist(), default=0) + 1
        num_slices = max(
            spark.sparkContext.defaultParallelism, self._use_count // USES_PER_SLICE + 1
        )
        uses = self._uses.withColumn("slice", pmod(xxhash64("member"), lit(num_slices)))
        term_slices = uses.groupBy("term").agg(collect_set("slice").alias("slices"))
        lift = expr(
            f"struct(place, floor({LOG_FIXED_POINT_SCALE} * ln(liking / prior)) as lift)"
        )
        lifts = (
            self.tastes.join(
                spark.createDataFrame(audiences.drop_columns("toll")), "anchor"
            )
            .groupBy("term", "page")
            .agg(collect_list(lift).alias("lifts"))
            .selectExpr("term", "page", "lifts.place as places", "lifts.lift as lifts")
            .join(term_slices, "term")
            .selectExpr("explode(slices) as slice", "page", "term", "places", "lifts")
        )
        member_ddl = f"member {self._uses.schema['member'].dataType.simpleString()}"
        return (
            uses.withColumn("page", expr(f"explode(sequence(0L, {num_pages - 1}L))"))
            .groupBy("slice", "page")
            .cogroup(lifts.groupBy("slice", "page"))
            .applyInArrow(
                lambda uses, lifts: _score_tile(audiences, uses, lifts),
                f"{member_ddl}, terms long, loss long, anchor string",
            )
            .groupBy("member", "terms")
            .agg(expr("min(if(anchor is null, null, struct(loss, anchor))) as best"))
            .selectExpr(
                "member",
                "terms",
                "best.anchor",
                f"-best.loss / {LOG_FIXED_POINT_SCALE} as gain",
            )
        )

    def _paged_audiences(self) -> pa.Table:
        """Return the sorted anchors with penalty (`toll`), `page` and in-page index (`place`)."""
        penalty_sql = f"floor({LOG_FIXED_POINT_SCALE} * ln(1 + sum(shared) / {GLOBAL_PRIOR_WEIGHT})) as toll"
        penalties = self.tastes.groupBy("anchor").agg(
            expr(penalty_sql), count("*").alias("size")
        )
        audiences = penalties.toArrow().sort_by("anchor")
        sizes = audiences["size"].to_numpy()
        _, page_starts, pages = np.unique(
            (sizes.cumsum() - sizes) // TASTES_PER_PAGE,
            return_index=True,
            return_inverse=True,
        )
        page_cols = {
            "page": pages,
            "place": (np.arange(len(pages)) - page_starts[pages]).astype(np.int32),
        }
        return pa.table(
            {"anchor": audiences["anchor"], "toll": audiences["toll"], **page_cols}
        )


def _score_tile(audiences: pa.Table, uses: pa.Table, lifts: pa.Table) -> pa.Table:
    """Return each member's minimum `loss` over the page's audiences that share a term with them."""
    uses = uses.sort_by("member")
    members = pc.run_end_encode(uses["member"].combine_chunks())
    offsets = np.append(0, members.run_ends.to_numpy())
    term_counts = np.diff(offsets)
    audiences = audiences.filter(pc.equal(audiences["page"], uses["page"][0]))
    penalties = audiences["toll"].to_numpy()

    # Terms that no audience on this page uses map to an empty list appended at the end.
    list_indices = (
        pc.index_in(uses["term"], lifts["term"]).fill_null(len(lifts)).to_numpy()
    )
    sizes = np.append(pc.list_value_length(lifts["places"]).to_numpy(), 0)
    starts = (sizes.cumsum() - sizes)[list_indices]
    sizes = sizes[list_indices]
    audience_indices, lift_values = (
        pc.list_flatten(lifts[name]).to_numpy() for name in ("places", "lifts")
    )

    best_indices, min_losses = np.zeros((2, len(term_counts)), np.int64)
    no_match_loss = np.iinfo(np.int64).max
    batch_size = CELLS_AT_ONCE // (len(penalties) + 1) + 1
    member_indices = np.repeat(np.arange(len(term_counts)), term_counts)
    for start in range(0, len(term_counts) if len(lifts) else 0, batch_size):
        end = min(start + batch_size, len(term_counts))
        lift_sums = np.zeros((end - start) * len(penalties), np.int64)
        for low, high in pairwise(
            [*range(offsets[start], offsets[end], batch_size), offsets[end]]
        ):
            counts = sizes[low:high]
            lift_indices = np.repeat(
                starts[low:high] - counts.cumsum() + counts, counts
            ) + np.arange(counts.sum())
            row_offsets = np.repeat(
                (member_indices[low:high] - start) * len(penalties), counts
            )
            np.add.at(
                lift_sums,
                row_offsets + audience_indices[lift_indices],
                lift_values[lift_indices],
            )
        lift_sums = lift_sums.reshape(end - start, -1)
        # Every lift is positive, so a zero sum means the audience shares no term with the member.
        loss = np.where(
            lift_sums > 0,
            term_counts[start:end, None] * penalties - lift_sums,
            no_match_loss,
        )
        best_indices[start:end], min_losses[start:end] = loss.argmin(axis=1), loss.min(
            axis=1
        )
    anchors = audiences["anchor"].take(
        pa.array(best_indices, mask=min_losses == no_match_loss)
    )
    return pa.table(
        {
            "member": members.values,
            "terms": term_counts,
            "loss": min_losses,
            "anchor": anchors,
        }
    )
