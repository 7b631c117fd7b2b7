"""Kafka streaming source for the input tables. Requires Spark's Kafka connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, from_json, lit, shiftleft

from hayari.sources.tables import SCHEMAS

# Number of low bits in a record ID that hold the Kafka partition. The high bits hold the offset.
PARTITION_BITS = 16


@dataclass(frozen=True)
class KafkaSource:
    """Reads a comma-separated list of topics as a stream with an input table's schema."""

    bootstrap_servers: str
    topics: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, spark: SparkSession, name: str) -> DataFrame:
        base_options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topics,
        }
        records = (
            spark.readStream.format("kafka")
            .options(**base_options, **self.options)
            .load()
        )
        return parse_kafka_records(records, name)


def parse_kafka_records(records: DataFrame, name: str) -> DataFrame:
    """Convert Kafka records to the schema of the input table `name`.

    Each value is a published message, a raw feed line or a JSON post, depending on the table.
    Feed lines and posts use the micro-batch timestamp as `received_at` because, unlike broker
    clocks, it is monotonic. Messages are unkeyed, so all messages on a cluster get `sender_id` 0.
    """
    record_id = shiftleft("offset", PARTITION_BITS) + col("partition")
    value = col("value").cast("string")
    batch_time = current_timestamp()
    if name == "topic_messages":
        messages = records.select(
            record_id, lit(0).cast("bigint"), "topic", "timestamp", value
        )
        return messages.toDF("message_id", "sender_id", "topic", "sent_at", "value")
    if name == "feed_lines":
        return records.select(record_id, batch_time, value).toDF(
            "line_id", "received_at", "payload"
        )
    posts = records.select(from_json(value, SCHEMAS[name]).alias("post"))
    return posts.select("post.*").withColumn("received_at", batch_time)
