"""Models trained and evaluated on a chronological train/test split."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quoteloom.models import burst_warning, next_bar, regimes
from quoteloom.operators.ticks import parse_ticks
from quoteloom.scratch import scratch_path
from quoteloom.sources.market_data import MarketData

_HOLDOUT_PERIOD = timedelta(days=60)


def next_bar_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close for bars in the last 60 days."""
    data = MarketData(spark, data_dir)
    model_path = scratch_path(spark, "direction-model")
    cutoff = data.last_bar_time() - _HOLDOUT_PERIOD
    return next_bar.forecast_direction(data.bars(), cutoff, model_path).rows


def next_bar_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next trading range for bars in the last 60 days."""
    data = MarketData(spark, data_dir)
    model_path = scratch_path(spark, "range-model")
    cutoff = data.last_bar_time() - _HOLDOUT_PERIOD
    return next_bar.forecast_range(data.bars(), cutoff, model_path).rows


def burst_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a burst follows each calm window after the log's first day."""
    data = MarketData(spark, data_dir)
    model_path = scratch_path(spark, "burst-model")
    cutoff = data.first_message_day() + timedelta(days=1)
    return burst_warning.forecast_bursts(
        parse_ticks(data.messages()), cutoff, model_path
    ).rows


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar as calm or turbulent using a hidden Markov model of its series' returns."""
    return regimes.label_regimes(MarketData(spark, data_dir).bars())
