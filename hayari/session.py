"""Spark session setup and partition count helpers."""

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("hayari").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            # Recording the Python call site of every expression slows each micro-batch down.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Share the codegen cache across queries and micro-batches to avoid recompilation.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            **(config or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive execution cannot or should not choose it.

    On a cluster this is the configured number of shuffle partitions. In local mode it is the
    number of cores, since more partitions would only add files and overhead.
    """
    if is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
