"""Feed monitoring: message health metrics and per-symbol gap detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quoteloom.functions.times import (
    day_of,
    from_instant,
    seconds_interval,
    time_literal,
    to_instant,
)
from quoteloom.operators.spells import activity_buckets, with_activity_gaps
from quoteloom.operators.ticks import parse_messages
from quoteloom.schemas import DATE, LONG, TEXT, TIME, record, uniform
from quoteloom.scratch import cached
from quoteloom.sources.feed import END_OF_TIME
from quoteloom.streaming.job import StreamJob
from quoteloom.streaming.sinks import (
    PartitionedKeyedTable,
    KeyedTable,
    foreach_batch_with_state,
)

# Maps each message kind to the name of its count column.
_KIND_COUNTS = {
    "unreadable": "unreadable",
    "other_event": "other_events",
    "no_symbol": "no_symbol",
    "tick": "ticks",
}
HEALTH = record(
    record(topic=TEXT, minute_start=TIME),
    uniform(("messages", *_KIND_COUNTS.values(), "unpriced", "untimed", "late"), LONG),
)
FEED_GAP = record(symbol=TEXT, last_seen_at=TIME, resumed_at=TIME)
_LAST_SEEN = record(symbol=TEXT, last_at=TIME)


def parse_and_count(messages: DataFrame) -> DataFrame:
    """Parse a stream and report message counts by kind as observed metrics."""
    return parse_messages(messages).observe("messages", *_build_kind_count_columns())


class FeedHealthJob(StreamJob):
    """Publishes counts of valid, non-tick, malformed and late messages per topic and minute.

    A tick is late if it arrives more than ``late_after_s`` after its event time. Each minute's
    counts can still be updated for ``lateness_s`` after it ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after_s: int = 600,
        lateness_s: int = 3600,
    ) -> None:
        super().__init__(spark, folder)
        self._late_after_s = late_after_s
        self._lateness_s = lateness_s
        schema = record(HEALTH, day=DATE)
        key = ["topic", "minute_start"]
        self._table = PartitionedKeyedTable(
            spark, f"{folder}/health", schema, key, "day"
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        is_tick = F.col("symbol").isNotNull()
        is_late = F.col("received_at") > F.col("event_time") + seconds_interval(
            self._late_after_s
        )
        # Exclude heartbeats injected by this package: they have no ID and are not part of the feed.
        counts = (
            parse_messages(source.filter("message_id IS NOT NULL"))
            .withColumn("clock", to_instant("received_at"))
            .withWatermark("clock", f"{self._lateness_s} seconds")
            .groupBy("topic", F.window("clock", "1 minute"))
            .agg(
                F.count("*").alias("messages"),
                *_build_kind_count_columns(),
                F.count_if(is_tick & F.col("price").isNull()).alias("unpriced"),
                F.count_if(is_tick & F.col("event_time").isNull()).alias("untimed"),
                F.count_if(is_tick & is_late).alias("late"),
            )
            .withColumn("minute_start", from_instant("window.start"))
            .withColumn("day", day_of("minute_start"))
        )
        return self._table.writer(counts)

    def read(self) -> DataFrame:
        return self._table.read().drop("day")


class SilenceJob(StreamJob):
    """Reports a gap as soon as a symbol has had no ticks for more than ``max_gap_s``.

    Gaps are measured in feed arrival time, not processing time. Each micro-batch is aggregated into
    a few time buckets per symbol and combined with a state table of last-seen timestamps.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap_s: int = 1800) -> None:
        super().__init__(spark, folder)
        self._quiet_s = max_gap_s
        schema = record(FEED_GAP, day=DATE)
        key = ["symbol", "last_seen_at"]
        self._silences = PartitionedKeyedTable(
            spark, f"{folder}/silences", schema, key, "day"
        )
        # Non-tick messages also advance the latest arrival time, so track them under a null symbol.
        self._last_seen = KeyedTable(
            spark, f"{folder}/last_seen", _LAST_SEEN, ["symbol"]
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        messages = source.filter(F.col("received_at") != time_literal(END_OF_TIME))
        arrivals = parse_messages(messages).select("symbol", "received_at")
        return foreach_batch_with_state(arrivals, self._last_seen, self._advance)

    def read(self) -> DataFrame:
        """Return the gaps and their durations. Open gaps are measured up to the latest message."""
        gap_end = F.coalesce("resumed_at", _latest_arrival_time(self._last_seen.read()))
        duration = (
            (gap_end - F.col("last_seen_at")).cast("long").alias("silent_seconds")
        )
        return self._silences.read().select(*FEED_GAP.names, duration)

    def _advance(self, arrivals: DataFrame, batch_id: int) -> None:
        buckets = activity_buckets(arrivals, "symbol", self._quiet_s)
        last_seen = self._last_seen.read()
        is_new = F.col("first_at").isNotNull()
        deadline = F.col("last_at") + seconds_interval(self._quiet_s)
        with cached(
            with_activity_gaps(buckets, last_seen, "symbol", self._quiet_s)
        ) as activity:
            latest = activity.filter("is_latest")
            closed_gaps = activity.filter("after_pause").selectExpr(
                "symbol", "previous_at AS last_seen_at", "first_at AS resumed_at"
            )
            is_unreported = is_new | (deadline >= _latest_arrival_time(last_seen))
            overdue = latest.filter(
                (deadline < _latest_arrival_time(activity)) & is_unreported
            )
            open_gaps = overdue.selectExpr("symbol", "last_at AS last_seen_at")
            gaps = closed_gaps.unionByName(open_gaps, allowMissingColumns=True)
            symbol_gaps = gaps.filter("symbol IS NOT NULL")
            self._silences.upsert(
                symbol_gaps.withColumn("day", day_of("last_seen_at")), batch_id
            )
            self._last_seen.upsert(latest.filter(is_new), batch_id)


def _latest_arrival_time(activity: DataFrame) -> Column:
    return activity.agg(F.max("last_at")).scalar()


def _build_kind_count_columns() -> list[Column]:
    return [
        F.count_if(F.col("kind") == kind).alias(name)
        for kind, name in _KIND_COUNTS.items()
    ]
