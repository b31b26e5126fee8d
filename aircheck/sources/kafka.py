"""Kafka source and sink. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEME = "kafka://"

_MAX_PARTITIONS = 65_536


def parse_url(url: str) -> tuple[str, str]:
    """The servers and the topic of an address like ``kafka://one:9092,two:9092/schedule``."""
    servers, _, topic = url.removeprefix(SCHEME).partition("/")
    if not (url.startswith(SCHEME) and servers and topic):
        raise ValueError(f"Expected {SCHEME}SERVERS/TOPIC, got {url}.")
    return servers, topic


def to_topic_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``topic_messages`` schema.

    Kafka offsets are only unique within a partition. The combined offset is unique across partitions and
    preserves the order of a station's messages, which all belong to the same partition.
    """
    return records.select(
        (F.col("offset") * _MAX_PARTITIONS + F.col("partition")).alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("received_at"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records with binary ``key`` and ``value`` columns."""
    return messages.select(
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
    )


def subscribe(
    spark: SparkSession,
    servers: str,
    topic: str,
    max_offsets_per_trigger: int = 50_000_000,
) -> DataFrame:
    """Stream messages from the topic, starting at the earliest offsets or resuming from the job's checkpoint."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": max_offsets_per_trigger,
    }
    return to_topic_messages(spark.readStream.format("kafka").options(**options).load())


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch of messages and wait for all in-sync replicas to acknowledge them."""
    options = {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "all"}
    to_kafka_records(messages).write.format("kafka").options(**options).save()
