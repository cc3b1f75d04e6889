"""Compute the latest indicators of each series from a mergeable summary.

A summary (:data:`quoteloom.schemas.SERIES_SUMMARY`) has a fixed size: the latest bar, the last 200
closes (newest first) and three decayed sums. Merging the summaries of two consecutive time ranges
gives the summary of the combined range, so an incremental update equals a full recompute.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions import indicators as formulas
from quoteloom.functions.columns import alias_columns
from quoteloom.functions.indicators import (
    BAND_SPAN,
    LEAD_DECAYS,
    LONGEST_SPAN,
    RSI_SPAN,
    null_during_warmup,
)
from quoteloom.operators.joins import join_null_safe
from quoteloom.schemas import INDICATORS, OHLCV, SERIES, SERIES_SUMMARY

_SUMMARY_VALUES = [name for name in SERIES_SUMMARY.names if name not in SERIES]


def with_age(bars: DataFrame) -> DataFrame:
    """Add ``age`` (number of later bars in the series) and ``change`` from the previous close."""
    newest_first = Window.partitionBy(*SERIES).orderBy(F.desc("time"))
    change = F.col("close") - F.lead("close").over(newest_first)
    return bars.withColumns(
        {
            "age": F.row_number().over(newest_first) - 1,
            "change": F.coalesce(change, F.lit(0.0)),
        }
    )


def summarize(bars_with_age: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate the output of :func:`with_age` into one summary per series."""
    age, change = F.col("age"), F.col("change")
    latest_bar = {
        name: F.max(F.when(age == 0, F.col(name))) for name in ("time", *OHLCV)
    }
    recent_closes = F.collect_list(F.when(age < LONGEST_SPAN, F.struct("age", "close")))
    decayed_sums = {
        name: F.sum(change * F.pow(F.lit(decay), age + 1))
        for name, decay in LEAD_DECAYS.items()
    }
    return bars_with_age.groupBy(*SERIES).agg(
        *alias_columns(latest_bar),
        F.count("*").alias("bar_count"),
        F.min("time").alias("first_time"),
        F.min_by("close", "time").alias("first_close"),
        F.sort_array(recent_closes)["close"].alias("recent_closes"),
        *alias_columns(decayed_sums),
        *extra_aggregates,
    )


def pair_summaries(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Full outer join summaries by series into nullable ``older`` and ``newer`` structs."""
    return join_null_safe(
        older.select(*SERIES, F.struct(*_SUMMARY_VALUES).alias("older")),
        newer.select(*SERIES, F.struct(*_SUMMARY_VALUES).alias("newer")),
        SERIES,
        "full",
    )


def merge_summaries(pairs: DataFrame) -> DataFrame:
    """Merge each pair into one summary. All newer bars must come after all older bars."""
    older, newer = F.col("older"), F.col("newer")
    boundary_change = newer["first_close"] - older["close"]
    closes = F.concat(newer["recent_closes"], older["recent_closes"])
    merged = {name: newer[name] for name in _SUMMARY_VALUES} | {
        "bar_count": older["bar_count"] + newer["bar_count"],
        "first_time": older["first_time"],
        "first_close": older["first_close"],
        "recent_closes": F.slice(closes, 1, LONGEST_SPAN),
    }
    for name, decay in LEAD_DECAYS.items():
        merged[name] += (older[name] + boundary_change) * F.pow(
            F.lit(decay), newer["bar_count"]
        )
    merged_struct = F.when(
        older.isNotNull() & newer.isNotNull(), F.struct(*alias_columns(merged))
    )
    other_cols = [name for name in pairs.columns if name not in ("older", "newer")]
    return pairs.withColumn("merged", F.coalesce(merged_struct, older, newer)).select(
        *other_cols, "merged.*"
    )


def with_latest_indicators(summaries: DataFrame) -> DataFrame:
    """Add the ten indicators of each summary's latest bar."""
    count = F.col("bar_count")
    close = F.col("close")
    closes = F.col("recent_closes")

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    def mean(span: int) -> Column:
        # Sum offsets from the latest close so that a constant series has no rounding error.
        return (
            close
            + array_sum(F.transform(F.slice(closes, 1, span), lambda c: c - close))
            / span
        )

    averages = {
        f"sma{span}": null_during_warmup(mean(span), count, span)
        for span in formulas.SMA_SPANS
    }
    middle_band = F.col(f"sma{BAND_SPAN}")
    squared_diffs = F.transform(
        F.slice(closes, 1, BAND_SPAN), lambda c: (c - middle_band) ** 2
    )
    bands = formulas.bollinger_bands(
        middle_band, F.sqrt(array_sum(squared_diffs) / BAND_SPAN), count
    )

    curr_closes = F.slice(closes, 1, RSI_SPAN)
    prev_closes = F.slice(closes, 2, RSI_SPAN)
    gains = array_sum(
        F.zip_with(
            curr_closes, prev_closes, lambda curr, prev: formulas.gain(curr - prev)
        )
    )
    losses = array_sum(
        F.zip_with(
            curr_closes, prev_closes, lambda curr, prev: formulas.gain(prev - curr)
        )
    )
    rsi = {
        "rsi14": null_during_warmup(
            formulas.relative_strength_index(gains, losses), count, RSI_SPAN
        )
    }
    macd = formulas.macd_lines(count)
    return summaries.withColumns(averages).withColumns(bands | rsi | macd)


def latest_indicators(priced_bars: DataFrame) -> DataFrame:
    """Return the latest bar of each series with its ``bar_count`` and indicators."""
    summaries = with_latest_indicators(summarize(with_age(priced_bars)))
    return summaries.select(*SERIES, "time", *OHLCV, "bar_count", *INDICATORS)
