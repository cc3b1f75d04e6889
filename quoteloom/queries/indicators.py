"""Technical indicator queries: latest values, history and trading signals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import day_partition_values
from quoteloom.operators import indicators, signals
from quoteloom.operators.bars import priced_bars
from quoteloom.operators.ticks import parse_ticks
from quoteloom.plans import technical
from quoteloom.schemas import BANDS, INDICATORS, MACD, MOVING_AVERAGES, SERIES
from quoteloom.scratch import scratch_path
from quoteloom.sources.market_data import MarketData
from quoteloom.sources.warehouse import Warehouse
from quoteloom.streaming.indicators import IndicatorJob
from quoteloom.streaming.replay import replay_bars

_WEEK = timedelta(weeks=1)


def technical_full_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each series' latest indicators, computed from its full history."""
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    day = data.last_bar_time().date()
    technical.run_technical(data.bar_store(), warehouse, day, full_recompute=True)
    return warehouse.indicators.read()


def technical_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest indicators incrementally from a week-old checkpoint."""
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    bars = data.bar_store()
    end_time = data.last_bar_time()
    technical.run_technical(
        bars.as_of(end_time - _WEEK), warehouse, (end_time - _WEEK).date()
    )
    technical.run_technical(bars, warehouse, end_time.date())
    return warehouse.indicators.read_folders([day_partition_values(end_time)])


def technical_checkpoint_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in the second of three weekly runs and return the final checkpoint.

    The second run stages its checkpoint without committing it and is then retried.
    """
    data = MarketData(spark, data_dir)
    checkpoint = Warehouse.temporary(spark).checkpoint
    bars = data.bar_store()
    end_time = data.last_bar_time()
    checkpoint.replace(
        technical.next_checkpoint(bars.as_of(end_time - 2 * _WEEK), checkpoint)
    )
    checkpoint.stage(
        technical.next_checkpoint(bars.as_of(end_time - _WEEK), checkpoint)
    )
    checkpoint.replace(
        technical.next_checkpoint(bars.as_of(end_time - _WEEK), checkpoint)
    )
    checkpoint.replace(technical.next_checkpoint(bars, checkpoint))
    return checkpoint.read()


def checkpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that need a recompute because a week-old checkpoint is missing late bars."""
    data = MarketData(spark, data_dir)
    checkpoint = Warehouse.temporary(spark).checkpoint
    week_old_store = data.bar_store().as_of(data.last_bar_time() - _WEEK)
    checkpoint.replace(technical.next_checkpoint(week_old_store, checkpoint))
    return technical.find_missed_bars(data.bar_store(), checkpoint)


def technical_late_bar_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update week-old indicator state to match a full recompute, including late bars."""
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    end_time = data.last_bar_time()
    last_written_at = data.bars().agg(F.max("written_at")).first()[0] or end_time
    for as_of in (end_time - _WEEK, max(end_time, last_written_at)):
        technical.update_indicator_state(data.bar_store(), warehouse, as_of)
    state = warehouse.indicator_state.read()
    return state.select(*SERIES, "mode", "bar_count", "time", "close", *INDICATORS)


def indicator_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bars in arrival order and return each series' resulting indicators."""
    job = IndicatorJob(spark, scratch_path(spark, "indicators"))
    replay_bars(MarketData(spark, data_dir).bars(), job)
    return job.read().selectExpr(
        *SERIES, "bar_count AS accepted", "time", "close", *INDICATORS
    )


def moving_average_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20, 50 and 200-bar moving averages and Bollinger bands for each bar."""
    history = indicators.with_averages_and_bands(_numbered_closes(spark, data_dir))
    return history.select(*SERIES, "time", "bar_no", "close", *MOVING_AVERAGES, *BANDS)


def rsi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's gain, loss and 14-bar relative strength index using simple averages."""
    history = indicators.with_rsi(_numbered_closes(spark, data_dir))
    return history.select(*SERIES, "time", "close", "gain", "loss", "rsi14")


def macd_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's exponential moving averages, MACD line, signal line and histogram."""
    history = indicators.with_macd(_numbered_closes(spark, data_dir))
    return history.select(*SERIES, "time", "close", "ema12", "ema26", *MACD)


def wilder_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's RSI and average true range with Wilder smoothing, as charting tools do."""
    return indicators.wilder_indicators(MarketData(spark, data_dir).bars())


def intraday_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SMA, RSI and MACD on five-minute closes, using only positive snapshot prices."""
    history = indicators.intraday_history(MarketData(spark, data_dir).snapshots())
    return history.select(
        *SERIES, "bar_start", "close", "sma20", "rsi14", "macd", "macd_signal"
    )


def tick_macd_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-symbol MACD for each priced tick, in parallel even within one symbol."""
    return indicators.tick_macd(parse_ticks(MarketData(spark, data_dir).messages()))


def indicator_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all historical moving-average and MACD crossovers, RSI extremes and band breakouts."""
    return signals.signal_changes(MarketData(spark, data_dir).bars())


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 1, 5 and 20-bar forward returns for each signal type."""
    return signals.forward_returns(MarketData(spark, data_dir).bars())


def _numbered_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.with_bar_numbers(
        priced_bars(MarketData(spark, data_dir).bars(), ["close"])
    )
