"""Indicator signals (crossovers and breakouts), their forward returns, and market breadth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.numbers import exceeds, pct_change, positive_or_null
from quoteloom.operators.bars import priced_bars
from quoteloom.operators.indicators import (
    with_bar_numbers,
    time_ordered_window,
    with_indicators,
    with_moving_averages,
)
from quoteloom.schemas import SERIES

OVERBOUGHT_RSI = 70.0
OVERSOLD_RSI = 30.0


def signal_states() -> dict[str, Column]:
    """Map each signal to a boolean expression over a bar's indicators, null while undefined."""
    return {
        "trend": exceeds("sma50", "sma200", "close"),
        "momentum": exceeds("macd", "macd_signal", "close"),
        "above_band": exceeds("close", "bb_upper", "close"),
        "below_band": exceeds("bb_lower", "close", "close"),
        "overbought": exceeds("rsi14", F.lit(OVERBOUGHT_RSI), F.lit(1.0)),
        "oversold": exceeds(F.lit(OVERSOLD_RSI), "rsi14", F.lit(1.0)),
    }


def signal_changes(bars: DataFrame) -> DataFrame:
    """Return one row per bar and signal that turned on or off at that bar."""
    transitions = _signal_transitions(with_indicators(priced_bars(bars, ["close"])))
    return transitions.select(*SERIES, "time", "signal", "turned_on", "close")


def forward_returns(bars: DataFrame, horizons: Sequence[int] = (1, 5, 20)) -> DataFrame:
    """Compute the mean return and share of gains ``horizons`` bars after each transition type."""
    window = time_ordered_window()
    forward_closes = F.map_from_arrays(
        F.lit(list(horizons)),
        F.array(*(F.lead("close", horizon).over(window) for horizon in horizons)),
    )
    history = with_indicators(priced_bars(bars, ["close"])).withColumn(
        "later_closes", forward_closes
    )
    return (
        _signal_transitions(history)
        .select("*", F.explode("later_closes").alias("horizon", "later_close"))
        .filter("close > 0 AND later_close IS NOT NULL")
        .groupBy("asset_class", "signal", "turned_on", "horizon")
        .agg(
            F.count("*").alias("events"),
            F.avg(pct_change("close", "later_close")).alias("mean_return_pct"),
            F.avg((F.col("later_close") > F.col("close")).cast("double")).alias(
                "share_up"
            ),
        )
    )


def daily_breadth(bars: DataFrame) -> DataFrame:
    """Compute market breadth per asset class and day.

    Includes advancers, decliners, the advance-decline line and closes above the 200-bar SMA.
    """
    close = F.col("close")
    open_ = positive_or_null("open")
    daily_counts = (
        with_moving_averages(
            with_bar_numbers(priced_bars(bars, ["open", "close"])), [200]
        )
        .groupBy("asset_class", "time")
        .agg(
            F.count("*").alias("bars"),
            F.count_if(close > open_).alias("advancers"),
            F.count_if(close < open_).alias("decliners"),
            F.count_if(close == open_).alias("unchanged"),
            F.count("sma200").alias("with_sma200"),
            F.count_if(exceeds(close, "sma200", close)).alias("above_sma200"),
        )
    )
    advance_line = F.sum(F.col("advancers") - F.col("decliners")).over(
        time_ordered_window(["asset_class"])
    )
    metrics = [
        "bars",
        "advancers",
        "decliners",
        "unchanged",
        advance_line.alias("advance_line"),
    ]
    return daily_counts.select(
        "asset_class", "time", *metrics, "with_sma200", "above_sma200"
    )


def _signal_transitions(history: DataFrame) -> DataFrame:
    """Return one row per bar and changed ``signal``, with the new state as ``turned_on``."""
    states = signal_states()
    window = time_ordered_window()
    new_states = {
        name: F.when(F.col(name) != F.lag(name).over(window), F.col(name))
        for name in states
    }
    return (
        history.withColumns(states)
        .withColumns(new_states)
        .unpivot(history.columns, list(states), "signal", "turned_on")
        .filter("turned_on IS NOT NULL")
    )
