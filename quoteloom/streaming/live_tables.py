"""Tables updated from the live feed: today's bars, the latest quotes and hourly movers.

Spark maintains the running aggregates and the sinks store absolute values rather than deltas, so
replaying a micro-batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quoteloom.functions.columns import alias_columns
from quoteloom.functions.prices import ohlc
from quoteloom.functions.times import day_of, from_instant, seconds_interval, to_instant
from quoteloom.operators.movers import top_movers
from quoteloom.operators.ticks import parse_messages, parse_ticks
from quoteloom.schemas import (
    ARRIVAL_ORDER,
    DATE,
    DOUBLE,
    INT,
    LONG,
    OHLCV,
    TEXT,
    TIME,
    record,
    uniform,
)
from quoteloom.settings import DigestSettings
from quoteloom.streaming.job import StreamJob
from quoteloom.streaming.sinks import BatchLog, PartitionedKeyedTable, KeyedTable

LIVE_BAR = record(
    record(symbol=TEXT, asset_class=TEXT, bar_date=DATE),
    uniform(OHLCV, DOUBLE),
    ticks=LONG,
)
QUOTE = record(
    symbol=TEXT,
    message_id=LONG,
    event_time=TIME,
    price=DOUBLE,
    pct_change=DOUBLE,
    ticks=LONG,
)
MOVER = record(
    hour_start=TIME,
    category=TEXT,
    rank=INT,
    symbol=TEXT,
    pct_change=DOUBLE,
    volume=DOUBLE,
)


class LiveBarJob(StreamJob):
    """Upserts daily bars by event time, from ticks that arrive within ``max_skew_s`` of it."""

    def __init__(
        self, spark: SparkSession, folder: str, max_skew_s: int = 24 * 3600
    ) -> None:
        super().__init__(spark, folder)
        self._max_skew_s = max_skew_s
        key = ["symbol", "asset_class", "bar_date"]
        self._table = PartitionedKeyedTable(
            spark, f"{folder}/bars", LIVE_BAR, key, "bar_date"
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        skew = F.abs(F.col("received_at") - F.col("event_time"))
        bars = (
            parse_ticks(source)
            .filter(
                F.col("price").isNotNull()
                & (skew <= seconds_interval(self._max_skew_s))
            )
            .withColumn("clock", to_instant("event_time"))
            # Consecutive ticks can be skewed by max_skew_s in opposite directions.
            .withWatermark("clock", f"{2 * self._max_skew_s} seconds")
            .groupBy("symbol", "asset_class", F.window("clock", "24 hours"))
            .agg(
                *alias_columns(ohlc("event_time", "price")),
                F.sum("volume").alias("volume"),
                F.count("*").alias("ticks"),
            )
            .withColumn("bar_date", day_of(from_instant("window.start")))
        )
        return self._table.writer(bars)

    def read(self) -> DataFrame:
        return self._table.read()


class LatestQuoteJob(StreamJob):
    """Upserts each symbol's latest quote, ignoring ticks over ``max_ahead_s`` in the future."""

    def __init__(self, spark: SparkSession, folder: str, max_ahead_s: int = 60) -> None:
        super().__init__(spark, folder)
        self._max_ahead_s = max_ahead_s
        self._table = KeyedTable(spark, f"{folder}/quotes", QUOTE, ["symbol"])

    def writer(self, source: DataFrame) -> DataStreamWriter:
        is_valid = F.col("event_time") <= F.col("received_at") + seconds_interval(
            self._max_ahead_s
        )
        latest_quote = F.max(
            F.struct("event_time", *ARRIVAL_ORDER, "price", "pct_change")
        )
        quotes = (
            parse_ticks(source)
            .filter((F.col("price") > 0) & is_valid)
            .groupBy("symbol")
            .agg(latest_quote.alias("quote"), F.count("*").alias("ticks"))
            .select("symbol", "quote.*", "ticks")
        )
        return self._table.writer(quotes)

    def read(self) -> DataFrame:
        return self._table.read()


class HourlyMoverJob(StreamJob):
    """Stores the top gainers, losers and volume leaders for each hourly window once it closes.

    A window accepts late data for ``lateness_s`` after it ends.
    """

    waits_for_clock = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: DigestSettings = DigestSettings(),
        lateness_s: int = 60,
    ) -> None:
        super().__init__(spark, folder)
        self._settings = settings
        self._lateness_s = lateness_s
        self._log = BatchLog(spark, f"{folder}/movers", MOVER)

    def writer(self, source: DataFrame) -> DataStreamWriter:
        change = F.when(
            F.col("pct_change").isNotNull(), F.struct(*ARRIVAL_ORDER, "pct_change")
        )
        hourly_stats = (
            parse_messages(source)
            .withColumn("clock", to_instant("received_at"))
            .withWatermark("clock", f"{self._lateness_s} seconds")
            .groupBy("symbol", F.window("clock", "1 hour"))
            .agg(
                F.max(change)["pct_change"].alias("pct_change"),
                F.round(F.sum("volume"), 4).alias("volume"),
            )
            .withColumn("hour_start", from_instant("window.start"))
        )
        return hourly_stats.writeStream.foreachBatch(self._publish)

    def read(self) -> DataFrame:
        return self._log.read()

    def _publish(self, hourly_stats: DataFrame, batch_id: int) -> None:
        # When the watermark closes an hour, all of its symbols are emitted in the same micro-batch.
        movers = top_movers(
            hourly_stats, "hour_start", ["symbol"], self._settings.top_n
        )
        self._log.write(
            movers.filter("category != 'volume' OR volume IS NOT NULL"), batch_id
        )
