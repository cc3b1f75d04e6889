"""Rule-based price alerts: streaming jobs and replays for analyzing rule behavior."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import time_literal
from quoteloom.operators import alert_analysis
from quoteloom.operators.bars import priced_bars
from quoteloom.operators.feed_quality import suggested_thresholds
from quoteloom.operators.rules import (
    WILDCARD,
    MATCH_COLUMNS,
    MATCH_ORDER,
    RuleIndex,
    validate_rules,
)
from quoteloom.operators.summaries import latest_indicators
from quoteloom.operators.ticks import parse_ticks
from quoteloom.scratch import scratch_path
from quoteloom.sources.market_data import MarketData
from quoteloom.streaming.delivery import DryRunReceiver
from quoteloom.streaming.landing import DeadLetterJob
from quoteloom.streaming.price_alerts import (
    BAND_BREACH,
    BandBreachJob,
    PriceAlertJob,
    WatchListJob,
)
from quoteloom.streaming.replay import Replay, replay_messages
from quoteloom.streaming.sinks import Outlet

_RELOAD_TIME_OF_DAY = timedelta(hours=4)


def price_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message log through the price alert job, dead-lettering malformed messages."""
    data = MarketData(spark, data_dir)
    job = PriceAlertJob(spark, scratch_path(spark, "price-alerts"), data.alert_rules())
    dead_letter_job = DeadLetterJob(spark, scratch_path(spark, "dead-letters"))
    replay_messages(data.message_log(), job, dead_letter_job)
    return job.read().select(*MATCH_COLUMNS)


def watch_rule_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming alerts for single-symbol rules, whose number grows with the symbol count."""
    data = MarketData(spark, data_dir)
    job = WatchListJob(spark, scratch_path(spark, "watch-alerts"), data.watch_rules())
    replay_messages(data.message_log(), job)
    return job.read().select(*MATCH_COLUMNS)


def price_alert_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's chat message and dry-run delivery status with a 500-character limit."""
    data = MarketData(spark, data_dir)
    destination = Outlet(DryRunReceiver(max_characters=500))
    job_dir = scratch_path(spark, "price-alerts")
    job = PriceAlertJob(spark, job_dir, data.alert_rules(), outlet=destination)
    replay_messages(data.message_log(), job)
    return job.read().select(*MATCH_ORDER, "alert_text", "status")


def price_alert_rule_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a rule change by restarting the streaming job at 04:00 on the first day.

    The first run uses only wildcard rules; the second uses all rules. Stream offsets and cooldown
    state persist across the restart.
    """
    data = MarketData(spark, data_dir)
    job_dir = scratch_path(spark, "price-alerts")
    message_log = data.message_log()
    rules = data.alert_rules()
    pre_reload = F.col("received_at") < time_literal(
        data.first_message_day() + _RELOAD_TIME_OF_DAY
    )
    replay = Replay(spark, scratch_path(spark, "replay"))
    first_job = PriceAlertJob(
        spark, job_dir, rules.filter(F.col("symbol") == WILDCARD), revision=1
    )
    replay.feed(message_log.filter(pre_reload), [first_job])
    second_job = PriceAlertJob(spark, job_dir, rules, revision=2)
    replay.feed(message_log.filter(~pre_reload), [second_job])
    return second_job.read().selectExpr(*MATCH_COLUMNS, "revision AS run")


def band_breach_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming alerts for breaches of the Bollinger bands of each symbol's bar history."""
    data = MarketData(spark, data_dir)
    indicators = latest_indicators(priced_bars(data.bars()))
    job = BandBreachJob(spark, scratch_path(spark, "band-breaches"), indicators)
    replay_messages(data.message_log(), job)
    return job.read().select(BAND_BREACH.names)


def indicator_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day alerts by applying the rules to each series' latest bar and indicators."""
    data = MarketData(spark, data_dir)
    indicators = latest_indicators(priced_bars(data.bars()))
    return RuleIndex(data.alert_rules()).match_indicators(indicators)


def rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert and watch rule's status and any earlier rule that shares its cooldown."""
    data = MarketData(spark, data_dir)
    return validate_rules(
        {"alert_rules": data.alert_rules(), "watch_rules": data.watch_rules()}
    )


def rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches between logged ticks and alert rules, without applying cooldowns."""
    data = MarketData(spark, data_dir)
    matches = RuleIndex(data.alert_rules()).match_ticks(parse_ticks(data.messages()))
    return matches.select(*MATCH_COLUMNS)


def price_alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the streaming job's alert history from the full message log in one batch."""
    data = MarketData(spark, data_dir)
    alerts = alert_analysis.price_alerts(
        parse_ticks(data.messages()), data.alert_rules()
    )
    return alerts.select(*MATCH_COLUMNS)


def alert_rule_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches, fired alerts and suppressed alerts per rule to find noisy or unused rules."""
    data = MarketData(spark, data_dir)
    return alert_analysis.rule_activity(
        parse_ticks(data.messages()), data.alert_rules()
    )


def cooldown_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per symbol for cooldowns ranging from zero to one hour."""
    data = MarketData(spark, data_dir)
    return alert_analysis.alerts_by_cooldown(
        parse_ticks(data.messages()), data.alert_rules()
    )


def alert_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the price movement in the 15 minutes after each alert."""
    data = MarketData(spark, data_dir)
    return alert_analysis.post_alert_price_moves(
        parse_ticks(data.messages()), data.alert_rules()
    )


def alert_threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rise and drop thresholds per asset class that about 1% of ticks would cross."""
    return suggested_thresholds(parse_ticks(MarketData(spark, data_dir).messages()))
