"""Streaming tables and health metrics for the live feed."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators.feed_quality import delay_quantiles
from quoteloom.operators.ticks import parse_ticks
from quoteloom.scratch import scratch_path
from quoteloom.sources.market_data import MarketData
from quoteloom.streaming.job import StreamJob
from quoteloom.streaming.landing import DeadLetterJob, DeduplicationJob, TickLandingJob
from quoteloom.streaming.live_tables import HourlyMoverJob, LatestQuoteJob, LiveBarJob
from quoteloom.streaming.monitoring import FeedHealthJob, SilenceJob
from quoteloom.streaming.replay import replay_messages


def tick_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the message stream into a flat, typed landing table of ticks."""
    return _replay_stream(TickLandingJob, spark, data_dir)


def tick_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's malformed messages with their raw payload and rejection reason."""
    return _replay_stream(DeadLetterJob, spark, data_dir)


def tick_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks redelivered within ten minutes of their previous occurrence."""
    return _replay_stream(DeduplicationJob, spark, data_dir)


def live_daily_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily bars incrementally from the stream, ahead of the nightly ingest."""
    return _replay_stream(LiveBarJob, spark, data_dir)


def latest_quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest quote; late or misdated ticks cannot overwrite it."""
    return _replay_stream(LatestQuoteJob, spark, data_dir)


def live_movers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly top ten gainers, losers and volume leaders from the stream."""
    return _replay_stream(HourlyMoverJob, spark, data_dir)


def stream_health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, non-tick, malformed and late messages per topic and minute."""
    return _replay_stream(FeedHealthJob, spark, data_dir)


def silent_symbol_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of over 30 minutes in a symbol's ticks, during which its alerts cannot fire."""
    return _replay_stream(SilenceJob, spark, data_dir)


def feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery latency quantiles per source and hour, for tuning watermark delays."""
    return delay_quantiles(parse_ticks(MarketData(spark, data_dir).messages()))


def _replay_stream(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_class(spark, scratch_path(spark, job_class.__name__))
    replay_messages(MarketData(spark, data_dir).message_log(), job)
    return job.read()
