"""Streaming alerts on individual ticks, based on rules or the previous night's Bollinger bands."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quoteloom.functions.alert_text import format_band_breach_alert, format_price_alert
from quoteloom.functions.numbers import exceeds
from quoteloom.operators.joins import Lookup
from quoteloom.operators.ordering import first_per_key
from quoteloom.operators.rules import MATCH_ORDER, RuleIndex, explode_payload
from quoteloom.operators.ticks import parse_ticks
from quoteloom.operators.watch_list import eligible_rules, fire_rules, split_by_time
from quoteloom.schemas import ARRIVAL_ORDER, DOUBLE, INT, LONG, TEXT, TIME, record
from quoteloom.scratch import materialize
from quoteloom.settings import AlertSettings
from quoteloom.streaming.cooldown import CONDITION_KEY, TableBackedCooldown
from quoteloom.streaming.job import StreamJob
from quoteloom.streaming.monitoring import parse_and_count
from quoteloom.streaming.sinks import AlertSink, Outlet, foreach_batch_with_state

PRICE_ALERT = record(
    message_id=LONG,
    rule_id=LONG,
    symbol=TEXT,
    received_at=TIME,
    field=TEXT,
    operator=TEXT,
    threshold=DOUBLE,
    matched_value=DOUBLE,
    message=TEXT,
)
BAND_BREACH = record(
    message_id=LONG, symbol=TEXT, received_at=TIME, side=TEXT, price=DOUBLE, band=DOUBLE
)

_SIDE_KEY = record(symbol=TEXT, side=TEXT)
# Tick fields included in the alert text.
_QUOTE_FIELDS = ("timestamp", "price", "pct_change")


class PriceAlertJob(StreamJob):
    """Raises an alert for each rule a tick matches, unless the same condition is in cooldown.

    Rules are loaded and validated once, when the job is created. To change them, stop the job and
    create another with the same folder: offsets and cooldown state are preserved, and ``revision``
    records in the alert log which version of the rules produced each alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: DataFrame,
        settings: AlertSettings | None = None,
        outlet: Outlet = Outlet(),
        revision: int = 1,
    ) -> None:
        super().__init__(spark, folder)
        self._cooldown = _create_cooldown(self, CONDITION_KEY, settings)
        self._rules = RuleIndex(rules, first_of_equals=self._cooldown.cooldown_ms > 0)
        self._revision = revision
        schema = record(PRICE_ALERT, revision=INT)
        self._sink = AlertSink(
            spark, f"{folder}/alerts", schema, format_price_alert(), outlet
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        matches = self._rules.match_ticks(parse_and_count(source))
        matches = matches.select(*PRICE_ALERT.names, *_QUOTE_FIELDS)
        return foreach_batch_with_state(
            matches, self._cooldown.last_fired, self._advance
        )

    def read(self) -> DataFrame:
        return self._sink.read()

    def _advance(self, matches: DataFrame, batch_id: int) -> None:
        fired = self._cooldown.fire(matches, MATCH_ORDER)
        alerts = fired.withColumn("revision", F.lit(self._revision))
        _emit_alerts(alerts, batch_id, self._sink, self._cooldown)


class WatchListJob(StreamJob):
    """Raises the same alerts as :class:`PriceAlertJob`, optimized for many rules per symbol.

    Rules are filtered by cooldown before being joined to ticks, so cost scales with the number of
    ticks and alerts rather than matches. The trade-off is a few extra stages per micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: DataFrame,
        settings: AlertSettings | None = None,
        outlet: Outlet = Outlet(),
    ) -> None:
        super().__init__(spark, folder)
        self._cooldown = _create_cooldown(self, CONDITION_KEY, settings)
        self._rules = RuleIndex(rules, first_of_equals=True)
        self._sink = AlertSink(
            spark, f"{folder}/alerts", PRICE_ALERT, format_price_alert(), outlet
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        values = explode_payload(parse_and_count(source)).select(
            *ARRIVAL_ORDER,
            "symbol",
            "asset_class",
            "field",
            "matched_value",
            *_QUOTE_FIELDS,
        )
        return foreach_batch_with_state(
            values, self._cooldown.last_fired, self._advance
        )

    def read(self) -> DataFrame:
        return self._sink.read()

    def _advance(self, values: DataFrame, batch_id: int) -> None:
        cooldown_ms = self._cooldown.cooldown_ms
        last_fired = self._cooldown.last_fired.read()
        fired = []
        for chunk in split_by_time(materialize(values, "values")):
            if fired:
                last_fired = materialize(
                    self._cooldown.remembering(last_fired, fired[-1]), "fired"
                )
            eligible = materialize(
                eligible_rules(chunk, self._rules, last_fired, cooldown_ms), "due"
            )
            fired.append(
                materialize(fire_rules(chunk, eligible, cooldown_ms), "alerts")
            )
        _emit_alerts(
            reduce(DataFrame.unionByName, fired), batch_id, self._sink, self._cooldown
        )


class BandBreachJob(StreamJob):
    """Raises an alert when a price breaches the Bollinger bands of its symbol's longest series."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        latest_indicators: DataFrame,
        settings: AlertSettings | None = None,
        outlet: Outlet = Outlet(),
    ) -> None:
        super().__init__(spark, folder)
        longest_first = [F.desc("bar_count"), "exchange", "asset_class"]
        bands = first_per_key(latest_indicators, ["symbol"], longest_first)
        self._bands = Lookup(bands.select("symbol", "bb_upper", "bb_lower"), ["symbol"])
        self._cooldown = _create_cooldown(self, _SIDE_KEY, settings)
        self._sink = AlertSink(
            spark, f"{folder}/alerts", BAND_BREACH, format_band_breach_alert(), outlet
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        above = exceeds("price", "bb_upper", "price")
        below = exceeds("bb_lower", "price", "price")
        breaches = (
            self._bands.attach(parse_ticks(source), ["message_id"])
            .filter((F.col("price") > 0) & (above | below))
            .withColumn("side", F.when(above, "upper").otherwise("lower"))
            .withColumn(
                "band", F.when(above, F.col("bb_upper")).otherwise(F.col("bb_lower"))
            )
            .select(BAND_BREACH.names)
        )
        return foreach_batch_with_state(
            breaches, self._cooldown.last_fired, self._advance
        )

    def read(self) -> DataFrame:
        return self._sink.read()

    def _advance(self, breaches: DataFrame, batch_id: int) -> None:
        alerts = self._cooldown.fire(breaches, ["message_id"])
        _emit_alerts(alerts, batch_id, self._sink, self._cooldown)


def _create_cooldown(
    job: StreamJob, key_schema: StructType, settings: AlertSettings | None
) -> TableBackedCooldown:
    cooldown_ms = (settings or AlertSettings()).cooldown_ms
    return TableBackedCooldown(
        job.spark, f"{job.folder}/last_fired", key_schema, cooldown_ms
    )


def _emit_alerts(
    alerts: DataFrame, batch_id: int, sink: AlertSink, cooldown: TableBackedCooldown
) -> None:
    sink.write(alerts, batch_id)
    last_fired = cooldown.last_fired
    last_fired.replace(cooldown.remembering(last_fired.read(), sink.read(batch_id)))
