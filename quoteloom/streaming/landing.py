"""Jobs that land the feed in tables: parsed ticks, dead letters and deduplicated ticks."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quoteloom.functions.times import day_of, seconds_interval, time_literal
from quoteloom.operators.spells import activity_buckets, with_activity_gaps
from quoteloom.operators.ticks import dead_letters, parse_ticks
from quoteloom.schemas import DATE, DOUBLE, LONG, MESSAGE, TEXT, TIME, record
from quoteloom.scratch import cached
from quoteloom.sources.tables import AtomicTable, Table
from quoteloom.streaming.job import StreamJob
from quoteloom.streaming.sinks import BatchLog, foreach_batch_with_state

log = logging.getLogger(__name__)

TICK = record(
    message_id=LONG,
    received_at=TIME,
    symbol=TEXT,
    source=TEXT,
    asset_class=TEXT,
    event_time=TIME,
    price=DOUBLE,
    pct_change=DOUBLE,
    volume=DOUBLE,
)
UNIQUE_TICK = record(message_id=LONG, symbol=TEXT, received_at=TIME, price=DOUBLE)


class TickLandingJob(StreamJob):
    """Appends typed, flattened ticks to a table partitioned by asset class and arrival date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        partition_by = ("asset_class", "received_on")
        self._table = Table(
            spark, f"{folder}/ticks", record(TICK, received_on=DATE), partition_by
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        ticks = parse_ticks(source).withColumn("received_on", day_of("received_at"))
        return _create_file_sink(ticks, self._table)

    def read(self) -> DataFrame:
        return self._table.read().drop("received_on")


class DeadLetterJob(StreamJob):
    """Stores the malformed messages that other jobs skip, for repair and replay."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = Table(spark, f"{folder}/messages", record(MESSAGE, reason=TEXT))

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return _create_file_sink(dead_letters(source), self._table)

    def read(self) -> DataFrame:
        return self._table.read()


class LateMessageJob(StreamJob):
    """Stores messages more than ``lateness_s`` behind the latest arrival time of earlier batches.

    Jobs with the same or a shorter watermark delay may have closed their windows without them.
    """

    def __init__(self, spark: SparkSession, folder: str, lateness_s: int = 1) -> None:
        super().__init__(spark, folder)
        self._lateness_s = lateness_s
        self._late = BatchLog(spark, f"{folder}/messages", MESSAGE)
        self._clock = AtomicTable(spark, f"{folder}/clock", record(received_at=TIME))

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return foreach_batch_with_state(source, self._clock, self._advance)

    def read(self) -> DataFrame:
        return self._late.read()

    def _advance(self, messages: DataFrame, batch_id: int) -> None:
        state = self._clock.read()
        max_received_at = F.max("received_at").alias("received_at")
        watermark = state.agg(max_received_at).scalar() - seconds_interval(
            self._lateness_s
        )
        self._late.write(messages.filter(F.col("received_at") < watermark), batch_id)
        self._clock.replace(
            state.unionByName(messages.select("received_at")).agg(max_received_at)
        )


class DeduplicationJob(StreamJob):
    """Appends ticks immediately, dropping any whose payload was seen in the last ``ttl_s``.

    Spark's built-in deduplication keeps an arbitrary row and does not refresh the TTL when it drops
    a duplicate. This job aggregates duplicates within a micro-batch before the shuffle, and stores
    the digests seen in the last ``ttl_s`` in a state table for the next batch.
    """

    def __init__(self, spark: SparkSession, folder: str, ttl_s: int = 600) -> None:
        super().__init__(spark, folder)
        self._memory_s = ttl_s
        self._kept = BatchLog(spark, f"{folder}/ticks", UNIQUE_TICK)
        self._recent = AtomicTable(
            spark, f"{folder}/recent", record(digest=TEXT, last_at=TIME)
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        ticks = parse_ticks(source).select(
            *UNIQUE_TICK.names, F.sha2("value", 256).alias("digest")
        )
        return foreach_batch_with_state(ticks, self._recent, self._advance)

    def read(self) -> DataFrame:
        return self._kept.read()

    def _advance(self, ticks: DataFrame, batch_id: int) -> None:
        first_tick = F.min(
            F.struct("received_at", "message_id", "symbol", "price")
        ).alias("tick")
        tick_count = F.count("*").alias("copies")
        buckets = activity_buckets(
            ticks, "digest", self._memory_s, first_tick, tick_count
        )
        is_new = F.expr("tick IS NOT NULL AND (previous_at IS NULL OR after_pause)")
        activity = with_activity_gaps(
            buckets, self._recent.read(), "digest", self._memory_s
        )
        flagged = activity.select(
            "tick", is_new.alias("is_new"), "copies", "digest", "last_at", "is_latest"
        )
        time_obs, count_obs = Observation(), Observation()
        with cached(flagged):
            observed = flagged.observe(time_obs, F.max("last_at").alias("now"))
            self._kept.write(observed.filter("is_new").select("tick.*"), batch_id)
            dropped_count = F.sum("copies") - F.count_if("is_new")
            recent = flagged.observe(count_obs, dropped_count.alias("dropped")).filter(
                "is_latest"
            )
            if (max_received_at := time_obs.get["now"]) is not None:
                cutoff = time_literal(max_received_at) - seconds_interval(
                    self._memory_s
                )
                recent = recent.filter(F.col("last_at") >= cutoff)
            self._recent.replace(recent)
        log.info(
            "batch %d: dropped %d redelivered ticks",
            batch_id,
            count_obs.get["dropped"] or 0,
        )


def _create_file_sink(df: DataFrame, table: Table) -> DataStreamWriter:
    """Create a Parquet file sink. Its commit log hides files written by incomplete batches."""
    writer = df.select(table.schema.names).writeStream.format("parquet")
    return writer.partitionBy(*table.folders).option("path", table.path)
