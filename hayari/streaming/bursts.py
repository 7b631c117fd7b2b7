"""Detect bursts of title mentions using session windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, session_window, timestamp_millis, unix_micros

from hayari.functions.tokens import is_title_term
from hayari.operators.terms import explode_terms_outer, tokens_without_features
from hayari.streaming.runner import CATCH_UP, Intake, run
from hayari.workspace import resolve_job_folder

# Merge sessions within each partition before the shuffle, so a hot term shuffles few rows.
LOCAL_SESSION_MERGE_CONFIG = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def stream_term_bursts(
    spark: SparkSession,
    data_dir: str,
    gap_minutes: int = 5,
    work_dir: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Append each title term's session to `bursts` once its inactivity exceeds `gap_minutes`."""
    folder = resolve_job_folder(spark, work_dir)
    # Watermarks have millisecond precision, but arrival times have microseconds. Scaling time by
    # 1000 lets a 1 ms watermark delay distinguish "more than the gap" from "exactly the gap".
    scaled_time = timestamp_millis(unix_micros("received_at"))
    posts = intake.read(spark, data_dir, "analyzed_posts").select(
        "received_at",
        scaled_time.alias("clock"),
        tokens_without_features().alias("tokens"),
    )
    # Keep posts without terms as null-term rows, because they also advance the watermark.
    bursts = (
        explode_terms_outer(posts, is_title_term)
        .withWatermark("clock", "1 millisecond")
        .groupBy("term", session_window("clock", f"{1000 * gap_minutes} minutes"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("term").alias("cnt"),
        )
        .filter("cnt > 0")
        .drop("session_window")
    )
    path = (folder / "bursts").path
    writer = bursts.writeStream.format("parquet").option("path", path)
    run(writer, folder, intake, LOCAL_SESSION_MERGE_CONFIG)
    return spark.read.schema(bursts.schema).parquet(path)
