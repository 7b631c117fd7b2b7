"""Input tables. Each is a Parquet file or directory named `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hayari.workspace import Folder

SCHEMAS = {
    "posts": (
        "post_id bigint, ts timestamp, received_at timestamp, user_id bigint,"
        " repost_of bigint, lang string, text string"
    ),
    "analyzed_posts": (
        "post_id bigint, ts timestamp, received_at timestamp, user_id bigint, text string,"
        " tokens array<struct<surface string, pos string, features array<string>>>"
    ),
    "feed_lines": "line_id bigint, received_at timestamp, payload string",
    "topic_messages": (
        "message_id bigint, sender_id bigint, topic string, sent_at timestamp, value string"
    ),
    "dictionary_lines": "dict string, line_no bigint, line string",
    "aliases": "alias string, title string",
    "lexicon": "entry_id bigint, surface string, pos string, features array<string>, cost int",
    "job_settings": (
        "job string, profile string, dict string, take_rank_num string, search_keywords string"
    ),
}

# The columns that identify one delivery of a post. Rows with the same key are duplicates.
DELIVERY_KEY = ("post_id", "received_at")

# Above this many bytes per core, a table has enough row groups to keep every core busy.
SPREAD_BELOW_BYTES_PER_CORE = 32 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, regardless of its partition layout."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(*schema.names)
    )


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw posts, repartitioning a small table to parallelize text processing."""
    return repartition_if_small(read_table(spark, data_dir, "posts"), data_dir, "posts")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    """Read an input table as a file stream, oldest file first, including files added later.

    Any `options` that are not None are passed to Spark's file source.
    """
    source_options = {key: value for key, value in options.items() if value is not None}
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        recursiveFileLookup=True, **source_options
    )
    return reader.parquet(table_path(data_dir, name))


def repartition_if_small(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a small table to one partition per core. A large table is never shuffled.

    Text matching costs far more than the scan, so a table with only a few row groups would
    otherwise leave most cores idle.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_files, size_bytes = Folder(spark, table_path(data_dir, name)).usage()
    is_small = (
        num_files < num_cores and size_bytes < num_cores * SPREAD_BELOW_BYTES_PER_CORE
    )
    return rows.repartition(num_cores) if is_small else rows
