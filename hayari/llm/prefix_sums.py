"""Distributed prefix sums that scale to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from hayari.session import get_partition_count
from hayari.workspace import materialize


def add_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `value` within each group.

    A plain window would process each group in a single task. Instead, rows are range-partitioned
    evenly regardless of group boundaries, and only the partition totals are combined. Partition
    boundaries vary between runs, so `value` should be an integer or a decimal for reproducible
    results. `df` is evaluated twice.
    """
    partitioned_df = materialize(
        df.repartitionByRange(
            get_partition_count(df.sparkSession), *within, *order_by
        ).withColumn("_slice", struct(spark_partition_id().alias("number"), *within))
    )
    offset_window = Window.partitionBy(
        *(f"_slice.{column}" for column in within)
    ).orderBy("_slice.number")
    offsets_df = materialize(
        partitioned_df.groupBy("_slice")
        .agg(F.sum(value).alias("total"))
        .select(
            "_slice",
            (F.sum("total").over(offset_window) - col("total")).alias("_carried"),
        )
    )
    local_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned_df.withColumn(
            output_col, coalesce(F.sum(value).over(local_window), lit(0))
        )
        .join(offsets_df, "_slice")
        .select(*df.columns, (col("_carried") + col(output_col)).alias(output_col))
    )
