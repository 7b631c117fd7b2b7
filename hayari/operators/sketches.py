"""Probabilistic sketches whose size does not grow with the vocabulary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from hayari.functions.clock import tick_after
from hayari.operators.ranking import top_k
from hayari.workspace import materialize_with_metrics

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_BITS = 14

# Count-min: the probability of overestimating by more than 1/10,000 of the total is below 0.06%.
COUNT_MIN_ROWS = 4
COUNT_MIN_CELLS = 2**16

# Frequent items: a sketch of this size has an error of at most 3.5/8192 of the total, and retains
# every item whose count exceeds twice that bound.
FREQUENT_ITEMS = 6000


def estimate_frequent_minute_counts(
    occurrences: DataFrame, min_terms: int
) -> DataFrame:
    """Approximate `minute_counts`, keeping only the frequent terms of each minute.

    Per-minute errors are additive, so the error of any window is within 1/1,000 of its total. A
    minute with only rare terms is padded with `min_terms` of them, each with a count of 1.
    """
    tick_terms = occurrences.select(tick_after("received_at").alias("tick"), "term")
    items = expr(f"approx_top_k(term, {FREQUENT_ITEMS}, {FREQUENT_ITEMS}) as items")
    needs_padding = (size("items") < min_terms) & (col("total") > FREQUENT_ITEMS)
    minutes, metrics = materialize_with_metrics(
        tick_terms.groupBy("tick").agg(items, count("*").alias("total")),
        starved=count_if(needs_padding),
    )
    counts = minutes.select("tick", inline("items").alias("term", "cnt"))
    if not metrics["starved"]:
        return counts
    rare_terms = tick_terms.join(
        minutes.filter(needs_padding).select("tick"), "tick"
    ).distinct()
    padding = top_k(rare_terms, ["tick"], [asc("term")], min_terms).selectExpr(
        "tick", "term", "1L"
    )
    return counts.union(padding).groupBy("tick", "term").agg(F.max("cnt").alias("cnt"))


def build_count_min_sketch(occurrences: DataFrame, period_col: str) -> DataFrame:
    """Build a count-min sketch of each period's terms as non-zero counters: `row`, `cell`, `cnt`."""
    cells = occurrences.select(period_col, _explode_term_cells())
    return cells.groupBy(period_col, "row", "cell").agg(count("*").alias("cnt"))


def query_count_min_sketch(
    sketch: DataFrame, period_col: str, terms: DataFrame
) -> DataFrame:
    """Return an upper-bound `estimate` per period and `term`, with the period's exact `total`.

    Each term joins only to its own counters. Periods missing any of them are filled with 0 from a
    single array of all periods, so periods must have low cardinality, such as days or hours.
    """
    totals = (
        sketch.filter("row = 0").groupBy(period_col).agg(F.sum("cnt").alias("total"))
    )
    all_periods = totals.agg(collect_list(struct(period_col, "total"))).scalar()
    period_estimate = when(
        count("cnt") == COUNT_MIN_ROWS, struct(period_col, F.min("cnt"))
    )
    estimate = coalesce(try_element_at("estimates", period_col), lit(0))
    return (
        terms.select("term")
        .distinct()
        .select("term", _explode_term_cells())
        .join(sketch, ["row", "cell"], "left")
        .groupBy("term", period_col)
        .agg(period_estimate.alias("seen"))
        .groupBy("term")
        .agg(map_from_entries(collect_list("seen")).alias("estimates"))
        .withColumn("periods", all_periods)
        .select("term", "estimates", inline("periods"))
        .select(period_col, "term", "total", estimate.alias("estimate"))
    )


def _explode_term_cells() -> Column:
    cells = [
        pmod(xxhash64(lit(n), "term"), COUNT_MIN_CELLS) for n in range(COUNT_MIN_ROWS)
    ]
    return posexplode(array(*cells)).alias("row", "cell")
