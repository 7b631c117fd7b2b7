"""Weighted mixing of data sources using systematic sampling (Madow, 1949)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hayari.llm.corpus import WORD_PATTERN, text_or_empty, deduplicate_by_doc_id
from hayari.llm.prefix_sums import add_prefix_sum
from hayari.workspace import (
    materialize_lookup_table,
    materialize,
    materialize_with_metrics,
)

# Adds a `weight` column to a DataFrame with one (`source`, `source_size`) row per source.
Weighting = Callable[[DataFrame], DataFrame]

# Expected copy counts are summed as decimals so that totals do not depend on partitioning.
COPY_COUNT_TYPE = "decimal(16, 12)"
MAX_EPOCHS = 9999


def weights_by_name(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def weights_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sources = sources.withColumn("is_null", isnull("source"))
        ranked = add_prefix_sum(sources, "place", lit(1), ["is_null", "source"])
        weight_index = (col("place") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", get(lit([float(w) for w in weights]), weight_index)
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: Weighting,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of `budget` times the corpus word count.

    Returns one row per document with `doc_id`, `size` in words, `source`, `source_size`, the
    source's `target` in words, and `copies`. The budget is allocated by weight, with each source
    capped at `max_epochs` times its size. Any excess is redistributed to the other sources.

    Within a source, documents are sorted by size and assigned consecutive intervals whose lengths
    are their expected copy counts. The intervals are shifted by a single random offset, and a
    document is sampled once per integer in its interval. A source therefore deviates from its
    target by less than its largest document, and the mix is deterministic for a given seed. Ties
    in size are broken by a hash of the id.

    Null is treated as a regular source. Null and empty texts have size 0 and are sampled normally,
    but a source with no words contributes nothing. Duplicate rows count once, rows with a null id
    are dropped and other columns are ignored.
    """
    if budget < 0 or not 0 < max_epochs <= MAX_EPOCHS:
        raise ValueError(f"need budget >= 0 and 0 < max_epochs <= {MAX_EPOCHS}")
    doc_sizes = materialize(
        deduplicate_by_doc_id(docs).select(
            col("doc_id").cast("long"),
            col("source").cast("string"),
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        )
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = _compute_source_targets(
        weight_fn(sources), budget, max_epochs
    ).withColumnRenamed("source", "of")
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        COPY_COUNT_TYPE
    )
    expected_copies = doc_sizes.join(
        targets, col("source").eqNullSafe(col("of"))
    ).withColumns({"expected": sampling_rate, "lot": xxhash64(lit(seed), "doc_id")})
    intervals = add_prefix_sum(
        expected_copies,
        "before",
        col("expected"),
        ["size", "lot", "doc_id"],
        within=["source"],
    )
    offset = (pmod(xxhash64(lit(seed), "source"), lit(10**9)) / 10**9).cast(
        COPY_COUNT_TYPE
    )
    start = col("before").cast("decimal(30, 12)") + offset
    copies = (floor(start + col("expected")) - floor(start)).cast("int")
    return intervals.select(
        "doc_id", "size", "source", "source_size", "target", copies.alias("copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to the plan's `copies`, preserving all columns."""
    copy_counts = materialize_lookup_table(
        plan.filter("copies > 0").select("doc_id", "copies")
    )
    return (
        deduplicate_by_doc_id(docs)
        .select("doc_id", struct("*").alias("row"))
        .join(copy_counts, "doc_id")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    sources, metrics = materialize_with_metrics(
        sources,
        words=F.sum("source_size"),
        unfit=count_if(~expr("weight >= 0 is true")),
    )
    if metrics["unfit"]:
        raise ValueError("every source needs a weight of 0 or more")
    weight = col("weight").cast("double")
    max_words = col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = weight * scale > max_words
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (budget * metrics["words"] - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            target = least(weight * scale, max_words.cast("double"))
            return sources.select("source", "source_size", target.alias("target"))
        scale = next_scale
