"""Daily returns and per-series risk metrics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.numbers import is_positive, pct_change
from quoteloom.functions.times import day_of
from quoteloom.operators.bars import deduplicate_bars
from quoteloom.operators.indicators import time_ordered_window
from quoteloom.operators.joins import Lookup
from quoteloom.schemas import SERIES
from quoteloom.scratch import materialize


def with_log_returns(bars: DataFrame) -> DataFrame:
    """Keep distinct bars with a positive close and add ``log_return`` (null on the first bar)."""
    close = F.col("close")
    closes = deduplicate_bars(bars, is_positive(close), ["close"])
    return closes.withColumn(
        "log_return", F.log(close / F.lag(close).over(time_ordered_window()))
    )


def risk_summary(bars: DataFrame) -> DataFrame:
    """Compute each series' total return, daily volatility and maximum drawdown."""
    peak = F.max("close").over(
        time_ordered_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    first_close = F.min_by("close", "time")
    last_close = F.max_by("close", "time")
    trough_time = F.when(F.col("drawdown") == F.col("deepest"), F.col("time"))
    return (
        with_log_returns(bars)
        .withColumn("peak", peak)
        .withColumn("drawdown", F.expr("(peak - close) / peak * 100"))
        .withColumn("deepest", F.max("drawdown").over(Window.partitionBy(*SERIES)))
        .groupBy(*SERIES)
        .agg(
            F.count("*").alias("bars"),
            pct_change(first_close, last_close).alias("total_return_pct"),
            F.stddev_pop("log_return").alias("volatility"),
            F.max("drawdown").alias("max_drawdown_pct"),
            F.min(trough_time).alias("trough_time"),
        )
    )


def market_betas(bars: DataFrame, min_returns: int = 30) -> DataFrame:
    """Fit an OLS regression of each series' returns on the mean return of its asset class."""
    returns = with_log_returns(bars).filter("log_return IS NOT NULL").drop("close")
    returns = materialize(returns, "returns")
    join_keys = ["asset_class", "time"]
    market_returns = returns.groupBy(*join_keys).agg(
        F.avg("log_return").alias("market")
    )
    market_varies = F.max("market") > F.min("market")
    both_vary = market_varies & (F.max("log_return") > F.min("log_return"))
    return (
        Lookup(market_returns, join_keys)
        .attach(returns, ["symbol"])
        .groupBy(*SERIES)
        .agg(
            F.count("*").alias("returns"),
            F.when(market_varies, F.regr_intercept("log_return", "market")).alias(
                "alpha"
            ),
            F.when(market_varies, F.regr_slope("log_return", "market")).alias("beta"),
            F.when(both_vary, F.regr_r2("log_return", "market")).alias("r_squared"),
        )
        .filter(F.col("returns") >= min_returns)
    )


def return_vectors(bars: DataFrame, min_returns: int = 100) -> DataFrame:
    """Materialize each non-constant series' returns as an L2-normalized sparse vector.

    ``days`` holds the epoch days with a return and ``weights`` the normalized returns; a series has
    at most one return per calendar day. ``id`` uniquely identifies the series.
    """
    entry = F.struct(F.unix_date(day_of("time")).alias("day"), "log_return")
    vectors = (
        with_log_returns(bars)
        .filter("log_return IS NOT NULL")
        .groupBy(*SERIES)
        .agg(
            F.count("*").alias("returns"),
            F.sqrt(F.sum(F.expr("log_return * log_return"))).alias("length"),
            F.collect_list(entry).alias("entries"),
        )
        .filter((F.col("returns") >= min_returns) & (F.col("length") > 0))
        .select(
            F.monotonically_increasing_id().alias("id"),
            *SERIES,
            "returns",
            F.col("entries.day").alias("days"),
            F.transform("entries.log_return", lambda x: x / F.col("length")).alias(
                "weights"
            ),
        )
    )
    return materialize(vectors, "return-vectors")


def flatten_sparse_vectors(
    days: pa.ListArray, weights: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a batch of sparse vectors into coordinate (COO) arrays: row, day and weight."""
    row_indices = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy())
    return row_indices, days.flatten().to_numpy(), weights.flatten().to_numpy()
