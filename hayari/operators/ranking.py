"""Rank rows without shuffling an entire group or table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from hayari.session import get_partition_count
from hayari.workspace import materialize

# For k up to this threshold, Spark applies the group limit in each task before the shuffle.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def order_by_count_desc(count_col: str = "cnt", name_col: str = "term") -> list[Column]:
    """Return the standard top-k sort order: count descending, then name in code point order."""
    return [desc(count_col), asc(name_col)]


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank` column."""
    spark = df.sparkSession

    def limit_per_group(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)

    if k > int(spark.conf.get(GROUP_LIMIT_SETTING)):
        df = limit_per_group(
            df, *group_cols, pmod(xxhash64(*df.columns), get_partition_count(spark))
        )
    return limit_per_group(df, *group_cols)


def rank_all(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add `rank`: a global 1-based row number in the given total order.

    Rows are range-partitioned and numbered in parallel, each partition offset by the row count of
    those before it. Range bounds are sampled, so the partitions are materialized before counting.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("part", spark_partition_id())
    )
    partition_sizes = dict(partitioned.groupBy("part").count().collect())
    offsets = [0]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    local_rank = row_number().over(Window.partitionBy("part").orderBy(*order_by))
    offset = lit(offsets).cast("array<bigint>")[col("part")]
    return partitioned.withColumn("rank", offset + local_rank).drop("part")


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Return a decimal sort key that, unlike a double, exactly orders ratios of counts < 10^12."""
    return numerator.cast("decimal(38, 25)") / denominator.cast("decimal(13, 0)")
