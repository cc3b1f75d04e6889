"""Replay price alerts over archived ticks and report on rule performance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.numbers import floor_divide, pct_change
from quoteloom.functions.times import MICROS_PER_SECOND, epoch_micros
from quoteloom.operators.cooldown import apply_cooldown
from quoteloom.operators.rules import (
    COOLDOWN_KEY,
    MATCH_COLUMNS,
    MATCH_ORDER,
    RuleIndex,
)
from quoteloom.schemas import ARRIVAL_ORDER
from quoteloom.scratch import materialize
from quoteloom.settings import AlertSettings

_BUCKET_MICROS = 60 * MICROS_PER_SECOND


def price_alerts(
    ticks: DataFrame, rules: DataFrame, settings: AlertSettings | None = None
) -> DataFrame:
    """Return the alerts the streaming job would have raised, each with its tick's price."""
    matches = _materialize_matches(ticks, rules, ["matched_value", "message", "price"])
    return _apply_alert_cooldown(matches, settings).select(*MATCH_COLUMNS, "price")


def rule_activity(
    ticks: DataFrame, rules: DataFrame, settings: AlertSettings | None = None
) -> DataFrame:
    """Count how often each rule matches, fires and is suppressed; invalid rules get zero counts."""
    matches = _materialize_matches(ticks, rules)
    match_counts = matches.groupBy("rule_id").agg(F.count("*").alias("matches"))
    alert_stats = (
        _apply_alert_cooldown(matches, settings)
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("fired"),
            F.count_distinct("symbol").alias("symbols"),
            F.min("received_at").alias("first_fired_at"),
            F.max("received_at").alias("last_fired_at"),
        )
    )
    count_exprs = ["matches", "fired", "matches - fired AS suppressed", "symbols"]
    return (
        rules.join(match_counts, "rule_id", "left")
        .join(alert_stats, "rule_id", "left")
        .fillna(0, ["matches", "fired", "symbols"])
        .selectExpr("rule_id", *count_exprs, "first_fired_at", "last_fired_at")
    )


def alerts_by_cooldown(
    ticks: DataFrame,
    rules: DataFrame,
    cooldowns_s: Sequence[int] = (0, 60, 300, 900, 3600),
) -> DataFrame:
    """Count total and peak-hour alerts per symbol for each candidate cooldown."""
    matches = _materialize_matches(ticks, rules)
    exploded = matches.withColumn("cooldown_s", F.explode(F.lit(list(cooldowns_s))))
    keys = [*COOLDOWN_KEY, "cooldown_s"]
    cooldown_ms = F.col("cooldown_s").cast("long") * 1000
    alert_counts = (
        apply_cooldown(exploded, keys, "received_at", cooldown_ms, MATCH_ORDER)
        .groupBy("cooldown_s", "symbol", F.window("received_at", "1 hour"))
        .count()
        .groupBy("cooldown_s", "symbol")
        .agg(F.sum("count").alias("alerts"), F.max("count").alias("peak_hour_alerts"))
    )
    match_counts = matches.groupBy("symbol").agg(F.count("*").alias("matches"))
    return alert_counts.join(match_counts, "symbol").select(
        "cooldown_s", "symbol", "matches", "alerts", "peak_hour_alerts"
    )


def post_alert_price_moves(
    ticks: DataFrame, rules: DataFrame, horizon_s: int = 900
) -> DataFrame:
    """Compute the price move in the ``horizon_s`` seconds after each alert on a positive price."""
    ticks = ticks.select(*ARRIVAL_ORDER, "symbol", "asset_class", "payload", "price")
    ticks = materialize(ticks, "ticks")
    alerts = price_alerts(ticks, rules).filter("price > 0")
    alerts = materialize(
        alerts.select(
            *MATCH_ORDER,
            "symbol",
            F.col("price").alias("alert_price"),
            epoch_micros("received_at").alias("since"),
        ),
        "alerts",
    )
    moves = _forward_price_stats(
        alerts.select("symbol", "since").distinct(), ticks, horizon_s
    )
    return (
        alerts.join(moves, ["symbol", "since"], "left")
        .fillna(0, ["later_ticks"])
        .select(
            *MATCH_ORDER,
            "symbol",
            "alert_price",
            "later_ticks",
            "last_price",
            "high",
            "low",
        )
        .withColumn("move_pct", pct_change("alert_price", "last_price"))
    )


def _forward_price_stats(
    alert_times: DataFrame, ticks: DataFrame, horizon_s: int
) -> DataFrame:
    """Compute count, high, low and last of positive prices within the horizon after ``since``.

    The range join is keyed on symbol and one-minute bucket. Interior buckets are pre-aggregated and
    only the two boundary buckets join to raw ticks, which avoids hot-symbol skew and row explosion.
    """
    start = F.col("since")
    tick_time = F.col("last.at")
    end = start + horizon_s * MICROS_PER_SECOND
    first_bucket = floor_divide(start, _BUCKET_MICROS)
    last_bucket = floor_divide(end, _BUCKET_MICROS)
    buckets = alert_times.withColumn(
        "cell", F.explode(F.sequence(first_bucket, last_bucket))
    )
    is_boundary = F.col("cell").isin(first_bucket, last_bucket)

    received_micros = epoch_micros("received_at")
    tick_stats = ticks.filter("price > 0").select(
        "symbol",
        floor_divide(received_micros, _BUCKET_MICROS).alias("cell"),
        F.lit(1).cast("long").alias("later_ticks"),
        F.struct(received_micros.alias("at"), "message_id", "price").alias("last"),
        F.col("price").alias("high"),
        F.col("price").alias("low"),
    )
    aggs = [
        F.sum("later_ticks").alias("later_ticks"),
        F.max("last").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
    ]
    keys = ["symbol", "cell"]
    interior = buckets.filter(~is_boundary).join(
        tick_stats.groupBy(*keys).agg(*aggs), keys
    )
    boundary = (
        buckets.filter(is_boundary)
        .join(tick_stats, keys)
        .filter((tick_time > start) & (tick_time <= end))
    )
    combined = interior.unionByName(boundary).groupBy("symbol", "since").agg(*aggs)
    return combined.withColumn("last_price", F.col("last.price"))


def _materialize_matches(
    ticks: DataFrame, rules: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    matches = RuleIndex(rules).match_ticks(ticks)
    projected = matches.select(*COOLDOWN_KEY, "received_at", *MATCH_ORDER, *extra_cols)
    return materialize(projected, "matches")


def _apply_alert_cooldown(
    matches: DataFrame, settings: AlertSettings | None
) -> DataFrame:
    cooldown_ms = (settings or AlertSettings()).cooldown_ms
    return apply_cooldown(
        matches, COOLDOWN_KEY, "received_at", cooldown_ms, MATCH_ORDER
    )
