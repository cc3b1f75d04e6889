"""Technical indicators for every bar of a series.

Inputs have one row per key and ``time`` and a finite ``close``. All operators use the same
partitioning, so chaining them costs one shuffle. Start a chain with :func:`with_bar_numbers`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteloom.functions import indicators as formulas
from quoteloom.functions.indicators import (
    BAND_SPAN,
    RSI_SPAN,
    SMA_SPANS,
    null_during_warmup,
)
from quoteloom.functions.numbers import floor_divide, is_finite
from quoteloom.operators.bars import deduplicate_bars, intraday_bars
from quoteloom.operators.ordering import repartition_by_keys, with_row_numbers
from quoteloom.operators.smoothing import with_decayed_sums
from quoteloom.schemas import ARRIVAL_ORDER, SERIES
from quoteloom.scratch import materialize

_SUM_STRIDE = 10

# After this many rows, the initial value's weight in the slowest MACD EMA is below double precision.
MACD_MEMORY_ROWS = 512


def time_ordered_window(keys: Sequence[str] = SERIES) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``time``."""
    return Window.partitionBy(*keys).orderBy("time")


def trailing_window(size: int, keys: Sequence[str] = SERIES) -> WindowSpec:
    """Return a window over the current row and the ``size - 1`` preceding rows."""
    return time_ordered_window(keys).rowsBetween(1 - size, 0)


def with_bar_numbers(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Add a 1-based ``bar_no`` and the ``change`` from the previous close (0 on the first bar)."""
    window = time_ordered_window(keys)
    change = F.coalesce(F.col("close") - F.lag("close").over(window), F.lit(0.0))
    return bars.withColumns({"bar_no": F.row_number().over(window), "change": change})


def with_moving_averages(
    bars: DataFrame, spans: Sequence[int] = SMA_SPANS, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Add ``sma<span>`` for each span.

    Spark recomputes a sliding frame for every row, so long spans are built from partial sums of
    ten closes: 30 additions per row instead of 200, with no loss of precision.
    """
    stride = math.gcd(_SUM_STRIDE, *spans)
    window = time_ordered_window(keys)
    lagged = [
        F.lag("_stride_sum", lag).over(window)
        for lag in range(stride, max(spans), stride)
    ]
    averages = {
        f"sma{span}": null_during_warmup(
            sum(lagged[: span // stride - 1], F.col("_stride_sum")) / span,
            F.col("bar_no"),
            span,
        )
        for span in spans
    }
    summed = bars.withColumn(
        "_stride_sum", F.sum("close").over(trailing_window(stride, keys))
    )
    return summed.withColumns(averages).drop("_stride_sum")


def with_averages_and_bands(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Add the standard moving averages and the Bollinger bands around ``sma20``."""
    stddev = F.stddev_pop("close").over(trailing_window(BAND_SPAN, keys))
    bands = formulas.bollinger_bands(
        F.col(f"sma{BAND_SPAN}"), F.col("_deviation"), F.col("bar_no")
    )
    averaged = with_moving_averages(bars.withColumn("_deviation", stddev), keys=keys)
    return averaged.withColumns(bands).drop("_deviation")


def with_rsi(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Add ``gain``, ``loss`` and ``rsi14``, computed from their 14-bar rolling sums."""
    change = F.col("change")
    window = trailing_window(RSI_SPAN, keys)
    rsi = formulas.relative_strength_index(F.col("_gains"), F.col("_losses"))
    return (
        bars.withColumns(
            {"gain": formulas.gain(change), "loss": formulas.gain(-change)}
        )
        .withColumns(
            {
                "_gains": F.sum("gain").over(window),
                "_losses": F.sum("loss").over(window),
            }
        )
        .withColumn("rsi14", null_during_warmup(rsi, F.col("bar_no"), RSI_SPAN))
        .drop("_gains", "_losses")
    )


def with_macd(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Add ``ema12``, ``ema26``, ``macd``, ``macd_signal`` and ``macd_hist``."""
    leads = {
        name: (F.col("change") * decay, decay)
        for name, decay in formulas.LEAD_DECAYS.items()
    }
    emas = {
        f"ema{span}": F.col("close") - F.col(f"lead{span}")
        for span in (formulas.FAST_SPAN, formulas.SLOW_SPAN)
    }
    return (
        with_decayed_sums(bars, keys, "bar_no", leads)
        .withColumns(emas | formulas.macd_lines(F.col("bar_no")))
        .drop(*leads)
    )


def with_indicators(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Number the bars and add moving averages, Bollinger bands, RSI and MACD."""
    # This order lets Spark evaluate all sliding frames in a single pass.
    return with_macd(
        with_averages_and_bands(with_rsi(with_bar_numbers(bars, keys), keys), keys),
        keys,
    )


def intraday_history(snapshots: DataFrame, minutes: int = 5) -> DataFrame:
    """Build intraday bars from positive snapshot prices, with indicators that carry across days."""
    bars = intraday_bars(snapshots.filter("price > 0"), minutes)
    return with_indicators(
        repartition_by_keys(bars, SERIES).withColumn("time", F.col("bar_start"))
    )


def wilder_indicators(bars: DataFrame) -> DataFrame:
    """Compute Wilder-smoothed ``wilder_rsi14`` and ``atr14`` for bars with a valid price range."""
    high, low, close, bar_no = (
        F.col(name) for name in ("high", "low", "close", "bar_no")
    )
    is_valid = is_finite(high) & is_finite(low) & is_finite(close) & (high >= low)
    series = with_bar_numbers(
        deduplicate_bars(bars, is_valid, ["high", "low", "close"])
    )
    series = series.withColumn("previous", F.lag(close).over(time_ordered_window()))

    prev_close = F.col("previous")
    true_range = F.greatest(
        high - low, F.abs(high - prev_close), F.abs(low - prev_close)
    )
    inputs = {
        "gains": formulas.gain(F.col("change")),
        "losses": formulas.gain(-F.col("change")),
        "ranges": F.when(bar_no > 1, true_range).otherwise(0.0),
    }
    # Seed the smoothing with a simple mean: scale up the initial values to cancel the decay they
    # accumulate before the starting bar.
    decay, start = 1 - 1 / RSI_SPAN, RSI_SPAN + 1
    weight = (
        F.when(bar_no < start, F.pow(F.lit(decay), bar_no - start)).otherwise(1.0)
        / RSI_SPAN
    )
    smoothed = with_decayed_sums(
        series,
        SERIES,
        "bar_no",
        {name: (value * weight, decay) for name, value in inputs.items()},
    )
    rsi = formulas.relative_strength_index(F.col("gains"), F.col("losses"))
    return smoothed.select(
        *SERIES,
        "time",
        null_during_warmup(rsi, bar_no, start).alias("wilder_rsi14"),
        null_during_warmup(F.col("ranges"), bar_no, start).alias("atr14"),
    )


def tick_macd(ticks: DataFrame, stretch_rows: int = 32 * MACD_MEMORY_ROWS) -> DataFrame:
    """Compute ``macd`` and ``macd_signal`` for every tick with a positive price, in arrival order.

    The number of ticks per symbol is unbounded, so they are split into chunks that are smoothed
    independently, each warmed up on the last :data:`MACD_MEMORY_ROWS` rows of the previous chunk.
    """
    if stretch_rows < MACD_MEMORY_ROWS:
        raise ValueError(f"stretch_rows must be at least {MACD_MEMORY_ROWS}")
    # Materialize first, or sampling for range partitioning would parse the messages twice.
    valid_ticks = ticks.filter("price > 0").select("symbol", *ARRIVAL_ORDER, "price")
    valid_ticks = materialize(valid_ticks, "ticks")
    chunk_id = floor_divide("time", stretch_rows)
    warmup_chunk_id = floor_divide(F.col("time") + MACD_MEMORY_ROWS, stretch_rows)
    chunks = with_row_numbers(valid_ticks, ["symbol"], ARRIVAL_ORDER, "time").select(
        "message_id",
        "symbol",
        "time",
        F.col("price").alias("close"),
        F.explode(F.sequence(chunk_id, warmup_chunk_id)).alias("stretch"),
    )
    keys = ["symbol", "stretch"]
    return (
        with_macd(with_bar_numbers(repartition_by_keys(chunks, keys), keys), keys)
        .filter(F.col("stretch") == chunk_id)
        .select(
            "message_id", "symbol", F.col("close").alias("price"), "macd", "macd_signal"
        )
    )
