"""Detect volatility bursts: sliding windows where a symbol's price standard deviation is high."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.numbers import TOLERANCE, positive_or_null
from quoteloom.functions.times import epoch_millis, seconds_interval
from quoteloom.operators.cooldown import apply_cooldown
from quoteloom.schemas import DOUBLE, LONG, TEXT, TIME, record
from quoteloom.scratch import materialize
from quoteloom.settings import BurstSettings

BURST = record(
    symbol=TEXT,
    window_start=TIME,
    window_end=TIME,
    window_start_ms=LONG,
    window_end_ms=LONG,
    price_count=LONG,
    std_dev=DOUBLE,
    mean_price=DOUBLE,
)

_REPORTED_DECIMALS = 6
_COMPARISON_DECIMALS = 9


def sliding_window(time_col: str, settings: BurstSettings) -> Column:
    """Return the sliding window expression over ``time_col``."""
    return F.window(
        time_col,
        f"{settings.window_size_s} seconds",
        f"{settings.slide_size_s} seconds",
    )


def price_windows(
    ticks: DataFrame, time_col: str, settings: BurstSettings, *extra_aggs: Column
) -> DataFrame:
    """Aggregate prices per ``symbol`` and sliding ``window``; supports batch and streaming."""
    return (
        ticks.withColumn("window", sliding_window(time_col, settings))
        .groupBy("symbol", "window")
        .agg(
            F.count("price").alias("price_count"),
            F.avg("price").alias("mean_price"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.stddev_pop("price").alias("std_dev"),
            *extra_aggs,
        )
    )


def is_burst(settings: BurstSettings) -> Column:
    """Check whether a window meets the tick count and standard deviation thresholds."""
    is_volatile = F.col("std_dev") >= settings.std_dev_threshold - TOLERANCE
    return (F.col("price_count") >= settings.min_ticks) & is_volatile


def arrival_windows(
    ticks: DataFrame, settings: BurstSettings = BurstSettings(), *extra_aggs: Column
) -> DataFrame:
    """Compute price statistics for every ``received_at`` window with a non-null price."""
    priced_ticks = ticks.filter("price IS NOT NULL")
    windows = price_windows(priced_ticks, "received_at", settings, *extra_aggs)
    bounds = ["window.start AS window_start", "window.end AS window_end"]
    return windows.selectExpr("symbol", *bounds, *windows.columns[2:])


def burst_alerts(
    ticks: DataFrame, settings: BurstSettings = BurstSettings()
) -> DataFrame:
    """Return the bursts that the streaming job would have reported for these ticks."""
    bursts = materialize(
        arrival_windows(ticks, settings).filter(is_burst(settings)), "bursts"
    )
    alerts = apply_cooldown(bursts, ["symbol"], "window_start", settings.cooldown_ms)
    return round_burst_stats(with_bounds_in_millis(alerts)).select(BURST.names)


def confirmed_bursts(
    bursts: DataFrame, alerts: DataFrame, settings: BurstSettings
) -> DataFrame:
    """Return bursts containing ``price_alerts`` for their symbol, with the first alert's ids."""
    first_alert = F.min(F.struct("received_at", "message_id", "rule_id"))
    confirmations = (
        alerts.withColumn("window", sliding_window("received_at", settings))
        .groupBy("symbol", F.col("window.start").alias("window_start"))
        .agg(
            F.count("*").alias("price_alerts"),
            first_alert["message_id"].alias("first_message_id"),
            first_alert["rule_id"].alias("first_rule_id"),
        )
    )
    return bursts.join(confirmations, ["symbol", "window_start"])


def with_bounds_in_millis(windows: DataFrame) -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms``."""
    bounds = ("window_start", "window_end")
    return windows.withColumns({f"{bound}_ms": epoch_millis(bound) for bound in bounds})


def round_burst_stats(bursts: DataFrame) -> DataFrame:
    """Round burst statistics to the precision reported in alerts."""
    # A mean of decimal prices can fall exactly on a rounding tie. Removing floating-point error
    # first makes the result independent of summation order.
    mean = F.round(F.round("mean_price", _COMPARISON_DECIMALS), _REPORTED_DECIMALS)
    std_dev = F.round("std_dev", _REPORTED_DECIMALS)
    return bursts.withColumns({"std_dev": std_dev, "mean_price": mean})


def merge_overlapping_bursts(
    ticks: DataFrame, settings: BurstSettings = BurstSettings()
) -> DataFrame:
    """Merge each symbol's overlapping or adjacent bursts, counting each price once."""
    # Every price falls in the first slide of exactly one window, so a running total of those
    # counts gives the number of prices before any window without rescanning the ticks.
    in_first_slide = F.col("received_at") < F.col("window.start") + seconds_interval(
        settings.slide_size_s
    )
    windows = arrival_windows(
        ticks, settings, F.count_if(in_first_slide).alias("leading")
    )
    window_spec = Window.partitionBy("symbol").orderBy("window_start")
    prior_count = F.col("prices_before")
    is_new_episode = F.col("window_start") > F.lag("window_end").over(window_spec)
    return (
        windows.withColumn(
            "prices_before", F.sum("leading").over(window_spec) - F.col("leading")
        )
        .filter(is_burst(settings))
        .withColumn("starts_anew", is_new_episode)
        .withColumn("episode", F.count_if("starts_anew").over(window_spec))
        .groupBy("symbol", "episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count("*").alias("bursts"),
            F.max("std_dev").alias("peak_std_dev"),
            (F.max(prior_count + F.col("price_count")) - F.min(prior_count)).alias(
                "price_count"
            ),
        )
        .drop("episode")
    )


def bursts_by_threshold(
    ticks: DataFrame,
    thresholds: Sequence[float] = (0.25, 0.5, 1.0, 2.0),
    settings: BurstSettings = BurstSettings(),
) -> DataFrame:
    """Count bursts, alerts and symbols per threshold, as an absolute value and as a percentage."""
    std_dev = F.col("std_dev")
    measures = {
        "absolute": std_dev,
        "percent": std_dev / positive_or_null("mean_price") * 100,
    }
    exploded_thresholds = F.explode(
        F.lit([float(threshold) for threshold in thresholds])
    )
    grid_keys = ["measure", "threshold"]
    bursts = materialize(
        arrival_windows(ticks, settings)
        .filter(F.col("price_count") >= settings.min_ticks)
        .withColumns(measures)
        .unpivot(["symbol", "window_start"], list(measures), "measure", "scatter")
        .withColumn("threshold", exploded_thresholds)
        .filter(F.col("scatter") >= F.col("threshold") - TOLERANCE)
        .drop("scatter"),
        "bursts",
    )
    burst_counts = bursts.groupBy(*grid_keys).agg(
        F.count("*").alias("bursts"), F.count_distinct("symbol").alias("symbols")
    )
    alert_counts = (
        apply_cooldown(
            bursts, ["symbol", *grid_keys], "window_start", settings.cooldown_ms
        )
        .groupBy(*grid_keys)
        .agg(F.count("*").alias("alerts"))
    )
    measures_df = ticks.sparkSession.tvf.explode(F.lit(list(measures))).toDF("measure")
    return (
        measures_df.withColumn("threshold", exploded_thresholds)
        .join(burst_counts, grid_keys, "left")
        .join(alert_counts, grid_keys, "left")
        .select(*grid_keys, "bursts", "alerts", "symbols")
        .fillna(0)
    )
