"""Volatility burst detection: streaming jobs and replays for tuning them."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators import bursts
from quoteloom.operators.ticks import parse_ticks
from quoteloom.scratch import scratch_path
from quoteloom.sources.market_data import MarketData
from quoteloom.streaming.bursts import BurstJob, ConfirmedBurstJob, EventTimeBurstJob
from quoteloom.streaming.landing import DeadLetterJob
from quoteloom.streaming.replay import replay_messages

_STATISTICS = ("price_count", "std_dev", "mean_price")
_ALERT_COLUMNS = ("symbol", "window_start_ms", "window_end_ms", *_STATISTICS)


def volatility_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message log through the burst job, dead-lettering malformed messages."""
    job = BurstJob(spark, scratch_path(spark, "bursts"))
    dead_letter_job = DeadLetterJob(spark, scratch_path(spark, "dead-letters"))
    replay_messages(MarketData(spark, data_dir).message_log(), job, dead_letter_job)
    return job.read().select(*_ALERT_COLUMNS)


def burst_alert_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each burst's logged chat message and delivery status, with no receiver configured."""
    job = BurstJob(spark, scratch_path(spark, "bursts"))
    replay_messages(MarketData(spark, data_dir).message_log(), job)
    return job.read().select("symbol", "window_start_ms", "alert_text", "status")


def event_time_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in the stream by event time, allowing ticks up to ten minutes late."""
    job = EventTimeBurstJob(spark, scratch_path(spark, "bursts"))
    replay_messages(MarketData(spark, data_dir).message_log(), job)
    return job.read().select("symbol", "window_start", "window_end", *_STATISTICS)


def confirmed_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts in the stream during which a price alert fired for the same symbol."""
    data = MarketData(spark, data_dir)
    job = ConfirmedBurstJob(
        spark, scratch_path(spark, "confirmed-bursts"), data.alert_rules()
    )
    replay_messages(data.message_log(), job)
    confirmation_columns = ["price_alerts", "first_message_id", "first_rule_id"]
    return job.read().select(
        "symbol", "window_start_ms", "std_dev", *confirmation_columns
    )


def burst_alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the streaming job's burst alert history from the full message log in one batch."""
    ticks = parse_ticks(MarketData(spark, data_dir).messages())
    return bursts.burst_alerts(ticks).select(*_ALERT_COLUMNS)


def sliding_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per symbol for all five-minute sliding windows, not just bursts."""
    return bursts.arrival_windows(parse_ticks(MarketData(spark, data_dir).messages()))


def burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping bursts into episodes and report their duration and peak volatility."""
    return bursts.merge_overlapping_bursts(
        parse_ticks(MarketData(spark, data_dir).messages())
    )


def burst_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bursts under absolute and price-relative thresholds.

    Absolute thresholds are biased toward high-priced symbols.
    """
    return bursts.bursts_by_threshold(
        parse_ticks(MarketData(spark, data_dir).messages())
    )
