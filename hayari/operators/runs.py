"""Group rows into runs of consecutive minutes (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def group_by_run(df: DataFrame, keys: Sequence[str], minute_col: str) -> GroupedData:
    """Group rows by key and by maximal `run` of consecutive values in `minute_col`.

    Each key must have at most one row per minute. This bounds its window partition to about half
    a million rows per year, regardless of the underlying data volume.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(minute_col))
    return df.withColumn("run", col(minute_col) - row_number).groupBy(*keys, "run")
