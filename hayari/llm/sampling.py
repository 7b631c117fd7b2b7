"""Fixed-size, hash-based sampling from arbitrarily large tables."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, octet_length

from hayari.operators.ranking import top_k
from hayari.workspace import materialize_lookup_table


def sample_by_hash(df: DataFrame, row_count: int, size: int) -> list[Row]:
    """Return the `size` of `row_count` rows with the smallest `lot`, which must be a 64-bit hash.

    Only likely candidates are sorted, so the data sent by tasks does not grow with the task count.
    """
    return (
        df.filter(_is_sample_candidate(lit(row_count), size))
        .orderBy("lot", *df.columns)
        .take(size)
    )


def sample_stratified(df: DataFrame, stratum_col: str, size: int) -> list[Row]:
    """Sample at most `size` rows by smallest `lot`, split evenly across strata.

    `stratum_col` must be a string column. A stratum with too few rows is included in full, and its
    unused quota is redistributed among the others.
    """
    counts_df = materialize_lookup_table(
        df.groupBy(stratum_col).count(), octet_length(stratum_col)
    )
    counts = [row["count"] for row in counts_df.select("count").take(size + 1)]
    if len(counts) > size:
        raise ValueError(
            f"a sample of {size} rows cannot hold every value of {stratum_col}"
        )
    quota = compute_stratum_quota(counts, size)
    candidates_df = df.join(counts_df, stratum_col).filter(
        _is_sample_candidate(col("count"), quota)
    )
    sample_df = top_k(
        candidates_df,
        [stratum_col],
        [col(name) for name in ("lot", *df.columns)],
        quota,
    )
    return sorted(sample_df.select(*df.columns).collect())


def compute_stratum_quota(counts: list[int], size: int) -> int:
    """Return the maximum rows per stratum that keeps the total sample within `size`."""
    for i, count in enumerate(sorted(counts)):
        quota = size // (len(counts) - i)
        if count > quota:
            return quota
        size -= count
    return max(counts, default=0)


def _is_sample_candidate(row_count: Column, size: int) -> Column:
    """Check whether a row's `lot` could plausibly be among the smallest `size` of `row_count`."""
    return (col("lot") / 2.0**64 + 0.5) * row_count <= 1.2 * size + 200
