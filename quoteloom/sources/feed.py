"""Streaming message sources, all using the :data:`quoteloom.schemas.MESSAGE` schema.

A backlog is processed as a single micro-batch. Limiting the batch size would let one topic run
ahead of another, and windows would close before the slower topic's ticks arrive.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import from_instant
from quoteloom.schemas import MESSAGE

TOPICS = ("quotes.stock", "quotes.crypto")
HEARTBEAT = '{"event_type":"feed.heartbeat"}'

# Sentinel timestamp for the final heartbeat of a replay, which closes all open windows.
END_OF_TIME = datetime(9000, 1, 1)

_PARTITION_SLOTS = 1 << 16


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str] = TOPICS,
    **options: str
) -> DataFrame:
    """Subscribe to Kafka topics as one stream, starting from the latest offsets.

    Requires the ``spark-sql-kafka`` package. A restarted job resumes from its checkpoint instead.
    """
    source_options = kafka_options(bootstrap_servers, topics) | options
    records = spark.readStream.format("kafka").options(**source_options).load()
    return messages_from_records(records, topics)


def kafka_options(
    bootstrap_servers: str, topics: Sequence[str] = TOPICS
) -> dict[str, str]:
    """Return the default Kafka source options used by :func:`read_kafka_stream`."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "latest",
    }


def messages_from_records(
    records: DataFrame, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Convert Kafka records to messages with unique IDs that increase within each partition."""
    topic_index = F.array_position(F.lit(list(topics)), F.col("topic")) - 1
    partition_slot = F.col("partition") * len(topics) + topic_index
    return records.select(
        (F.col("offset") * _PARTITION_SLOTS + partition_slot).alias("message_id"),
        "topic",
        from_instant("timestamp").alias("received_at"),
        F.col("value").cast("string"),
    )


def read_message_file_stream(
    spark: SparkSession, input_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream the message files that a collector writes to ``input_dir`` in arrival order."""
    return spark.readStream.load(input_dir, file_format, MESSAGE)


def heartbeats(trigger_df: DataFrame, received_at: Column) -> DataFrame:
    """Return one heartbeat per input row; heartbeats have no ID or data and only advance time."""
    return trigger_df.select(
        F.lit(None).cast("long").alias("message_id"),
        F.lit("clock").alias("topic"),
        received_at.alias("received_at"),
        F.lit(HEARTBEAT).alias("value"),
    )


def with_heartbeats(messages: DataFrame) -> DataFrame:
    """Add a heartbeat every second, so that windows close while the feed is idle."""
    rate_df = messages.sparkSession.readStream.load(
        format="rate", rowsPerSecond=1, numPartitions=1
    )
    return messages.unionByName(heartbeats(rate_df, from_instant("timestamp")))


def with_processing_time(messages: DataFrame) -> DataFrame:
    """Set ``received_at`` to the processing time instead of the broker timestamp.

    Spark stores each micro-batch's timestamp in the checkpoint, so a replayed batch reuses it.
    """
    return messages.withColumn("received_at", from_instant(F.current_timestamp()))
