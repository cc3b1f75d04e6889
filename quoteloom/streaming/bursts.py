"""Streaming volatility burst detection: a sliding-window aggregation and a per-symbol cooldown.

Messages without a price are not filtered out before the aggregation. They do not affect its
results, but their timestamps advance the watermark that closes the windows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quoteloom.functions.alert_text import format_burst_alert
from quoteloom.functions.times import from_instant, seconds_interval, to_instant
from quoteloom.operators.bursts import (
    BURST,
    confirmed_bursts,
    is_burst,
    price_windows,
    round_burst_stats,
    with_bounds_in_millis,
)
from quoteloom.operators.rules import MATCH_ORDER, RuleIndex
from quoteloom.operators.ticks import parse_messages
from quoteloom.schemas import LONG, TIME, record
from quoteloom.scratch import materialize
from quoteloom.settings import AlertSettings, BurstSettings
from quoteloom.sources.tables import AtomicTable
from quoteloom.streaming.cooldown import (
    CONDITION_KEY,
    TableBackedCooldown,
    StreamCooldown,
)
from quoteloom.streaming.job import StreamJob
from quoteloom.streaming.monitoring import parse_and_count
from quoteloom.streaming.sinks import AlertSink, Outlet, foreach_batch_with_state

CONFIRMED_BURST = record(
    BURST, price_alerts=LONG, first_message_id=LONG, first_rule_id=LONG
)
_RULE_MATCH_SCHEMA = record(
    CONDITION_KEY, received_at=TIME, message_id=LONG, rule_id=LONG
)


class BurstJob(StreamJob):
    """Raises an alert when a symbol's prices are highly volatile within an arrival-time window."""

    waits_for_clock = True
    schema = BURST

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: BurstSettings = BurstSettings(),
        outlet: Outlet = Outlet(),
    ) -> None:
        super().__init__(spark, folder)
        self._settings = settings
        self._sink = AlertSink(
            spark, f"{folder}/alerts", self.schema, format_burst_alert(), outlet
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        ticks = parse_and_count(self._on_arrival_clock(source))
        return self._sink.writer(round_burst_stats(self._fired_bursts(ticks)))

    def read(self) -> DataFrame:
        return self._sink.read()

    def _on_arrival_clock(self, messages: DataFrame) -> DataFrame:
        timestamped = messages.withColumn("clock", to_instant("received_at"))
        return timestamped.withWatermark(
            "clock", f"{self._settings.lateness_s} seconds"
        )

    def _fired_bursts(self, ticks: DataFrame) -> DataFrame:
        """Detect bursts and apply the cooldown. ``ticks`` must have a watermark on ``clock``."""
        bursts = (
            price_windows(ticks, "clock", self._settings)
            .filter(is_burst(self._settings))
            .withColumn("window_start", from_instant("window.start"))
            .withColumn("window_end", from_instant("window.end"))
            .drop("window", "low", "high")
        )
        cooldown = StreamCooldown(
            ["symbol"], "window_start", self._settings.cooldown_ms
        )
        return with_bounds_in_millis(cooldown.apply(bursts, self.state_shards()))


class EventTimeBurstJob(BurstJob):
    """Detects bursts by event time, using only ticks that arrive within ``max_skew_s`` of it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: BurstSettings = BurstSettings(),
        outlet: Outlet = Outlet(),
        max_skew_s: int = 600,
    ) -> None:
        super().__init__(spark, folder, settings, outlet)
        self._max_skew_s = max_skew_s

    def writer(self, source: DataFrame) -> DataStreamWriter:
        skew = F.abs(F.col("received_at") - F.col("event_time"))
        is_timely = F.col("timely")
        dropped_count = F.count_if(F.col("symbol").isNotNull() & ~is_timely).alias(
            "dropped"
        )
        timestamp = F.when(is_timely, F.col("event_time")).otherwise(
            F.col("received_at")
        )
        # Consecutive ticks can be skewed by max_skew_s in opposite directions. Allowing twice the
        # skew ensures the watermark never drops a timely tick, regardless of batch boundaries.
        watermark_delay_s = 2 * self._max_skew_s + self._settings.lateness_s
        ticks = (
            parse_and_count(source)
            .withColumn(
                "timely", (skew <= seconds_interval(self._max_skew_s)).eqNullSafe(True)
            )
            .observe("mistimed ticks", dropped_count)
            .withColumns(
                {
                    "price": F.when(is_timely, F.col("price")),
                    "clock": to_instant(timestamp),
                }
            )
            .withWatermark("clock", f"{watermark_delay_s} seconds")
        )
        return self._sink.writer(self._fired_bursts(ticks))


class ConfirmedBurstJob(BurstJob):
    """Escalates bursts during which a price alert fired for the same symbol.

    Each micro-batch contains its own rule matches and the bursts from the windows it closes. The
    matches go through a cooldown that splits hot keys, and the resulting alerts are buffered in a
    table until their windows close.
    """

    schema = CONFIRMED_BURST

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: DataFrame,
        settings: BurstSettings = BurstSettings(),
        alert_settings: AlertSettings | None = None,
        outlet: Outlet = Outlet(),
    ) -> None:
        super().__init__(spark, folder, settings, outlet)
        self._rules = RuleIndex(rules)
        cooldown_ms = (alert_settings or AlertSettings()).cooldown_ms
        self._cooldown = TableBackedCooldown(
            spark, f"{folder}/last_fired", CONDITION_KEY, cooldown_ms
        )
        self._waiting = AtomicTable(
            spark, f"{folder}/waiting", record(_RULE_MATCH_SCHEMA, batch_id=LONG)
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        bursts = self._fired_bursts(parse_and_count(self._on_arrival_clock(source)))
        matches = self._rules.match_ticks(parse_messages(source)).select(
            _RULE_MATCH_SCHEMA.names
        )
        combined = round_burst_stats(bursts).unionByName(
            matches, allowMissingColumns=True
        )
        return foreach_batch_with_state(
            combined, self._cooldown.last_fired, self._advance
        )

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, "bursts-and-matches")
        last_fired = self._cooldown.last_fired
        bursts = batch.filter("window_start IS NOT NULL").select(BURST.names)
        matches = batch.filter("window_start IS NULL").select(_RULE_MATCH_SCHEMA.names)
        if self._waiting.version() < batch_id:
            fired = self._cooldown.fire(matches, MATCH_ORDER)
            new_alerts = fired.withColumn("batch_id", F.lit(batch_id))
            self._waiting.replace(
                self._in_open_windows(batch_id).unionByName(new_alerts)
            )
        alerts = self._waiting.read()
        self._sink.write(confirmed_bursts(bursts, alerts, self._settings), batch_id)
        last_fired.replace(self._cooldown.remembering(last_fired.read(), alerts))

    def _in_open_windows(self, batch_id: int) -> DataFrame:
        """Return the buffered alerts that can still match a burst in this or a later batch.

        The watermark lags by one batch: the previous batch closed its windows based on timestamps
        from the batches before it.
        """
        alerts = self._waiting.read()
        max_time = (
            alerts.filter(F.col("batch_id") < batch_id - 1)
            .agg(F.max("received_at"))
            .scalar()
        )
        retention = seconds_interval(
            self._settings.window_size_s + self._settings.lateness_s
        )
        return alerts.filter(
            F.coalesce(F.col("received_at") >= max_time - retention, F.lit(True))
        )
