"""Build, validate and roll up price bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.columns import alias_columns
from quoteloom.functions.numbers import (
    finite_or_null,
    is_finite,
    is_positive,
    pct_change,
)
from quoteloom.functions.prices import ohlc, trading_totals, vwap
from quoteloom.functions.times import day_of, start_of_day
from quoteloom.operators.ordering import repartition_by_keys
from quoteloom.schemas import OHLCV, SERIES


def is_usable_snapshot() -> Column:
    """Check that a snapshot has the timestamp and finite price a bar needs; zero is allowed."""
    return F.col("time").isNotNull() & is_finite("price")


def bar_rejection_reason() -> Column:
    """Return a bar's first failed check (``range``, ``high``, ``low``, ``volume``), or null.

    Non-finite values are treated as null. If only one of open and close is present, it is used for
    both; any other null fails its check.
    """
    open_, high, low, close, volume = (finite_or_null(name) for name in OHLCV)
    checks = {
        "range": high >= low,
        "high": high >= F.greatest(open_, close),
        "low": low <= F.least(open_, close),
        "volume": volume >= 0,
    }
    return F.coalesce(
        *(F.when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )


def deduplicate_bars(
    bars: DataFrame,
    condition: Column,
    value_cols: Sequence[str] = OHLCV,
    few_copies: bool = False,
) -> DataFrame:
    """Filter bars by ``condition`` and return one row per series and time, with ``value_cols``.

    Duplicates are dropped map-side before the shuffle. Each series then has at most one row per
    day, so it safely fits in a single partition.

    Set ``few_copies`` if each series already fits in one partition; it never changes the result.
    The bars are then shuffled only once and deduplicated in a window ordered by descending time.
    """
    filtered = bars.filter(condition).select(*SERIES, "time", *value_cols)
    if not few_copies:
        return repartition_by_keys(filtered.distinct(), SERIES)
    newest_first = Window.partitionBy(*SERIES).orderBy(F.desc("time"), *value_cols)
    is_duplicate = F.row_number().over(newest_first) > F.rank().over(newest_first)
    deduped = (
        repartition_by_keys(filtered, SERIES)
        .withColumn("is_copy", is_duplicate)
        .filter("NOT is_copy")
    )
    # Adding zero normalizes -0.0 to 0.0, as ``distinct`` does.
    return deduped.select(
        *SERIES, "time", *alias_columns({name: F.col(name) + 0 for name in value_cols})
    )


def priced_bars(
    bars: DataFrame, value_cols: Sequence[str] = OHLCV, few_copies: bool = False
) -> DataFrame:
    """Return deduplicated bars with a finite close, the input to all indicators."""
    return deduplicate_bars(bars, is_finite("close"), value_cols, few_copies)


def daily_bars(snapshots: DataFrame) -> DataFrame:
    """Aggregate snapshots into one candidate bar per ``folder_date`` and series in a single pass.

    ``valid`` flags the bars that may be stored. ``snapshots`` and ``usable`` count each bar's input
    rows, so that a run can report everything it dropped without rescanning the snapshots.
    """
    is_usable = is_usable_snapshot()
    quotes = snapshots.select(
        "folder_date",
        *SERIES,
        "stored_at",
        F.when(is_usable, F.col("time")).alias("time"),
        F.when(is_usable, F.col("price")).alias("price"),
        F.when(is_usable, finite_or_null("volume")).alias("volume"),
    )
    bars = quotes.groupBy("folder_date", *SERIES).agg(
        start_of_day(F.min("time")).alias("time"),
        *alias_columns(ohlc("time", "price")),
        F.sum("volume").alias("volume"),
        F.count("*").alias("snapshots"),
        F.count("price").alias("usable"),
        F.max("stored_at").alias("stored_at"),
    )
    return bars.withColumn("valid", bar_rejection_reason().isNull())


def intraday_bars(snapshots: DataFrame, minutes: int = 5) -> DataFrame:
    """Aggregate snapshots into ``minutes``-long bars with VWAP; empty intervals are not filled."""
    interval = F.window("time", f"{minutes} minutes")
    bars = (
        snapshots.filter(is_usable_snapshot())
        .withColumn("bar_start", interval["start"])
        .groupBy(*SERIES, "bar_start")
        .agg(
            *alias_columns(ohlc("time", "price") | trading_totals("price", "volume")),
            F.count("*").alias("snapshots"),
        )
    )
    return bars.select(*SERIES, "bar_start", *OHLCV, vwap().alias("vwap"), "snapshots")


def calendar_bars(
    bars: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll complete, valid daily bars up to calendar periods; weeks start on Monday."""
    is_valid = is_finite("open") & is_finite("close") & bar_rejection_reason().isNull()
    period_bars = (
        deduplicate_bars(bars, is_valid)
        .withColumn("period", F.explode(F.lit(list(periods))))
        .withColumn(
            "period_start", F.call_function("trunc", day_of("time"), F.col("period"))
        )
        .groupBy(*SERIES, "period", "period_start")
        .agg(
            F.min_by("open", "time").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "time").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bars"),
        )
    )
    change = pct_change("open", "close").alias("pct_change")
    return period_bars.select(*SERIES, "period", "period_start", *OHLCV, change, "bars")


def consolidated_prices(snapshots: DataFrame) -> DataFrame:
    """Compute one daily price per symbol across exchanges, and the spread between their closes."""
    group_keys = ["symbol", "asset_class", "folder_date"]
    exchange_stats = (
        snapshots.filter("exchange IS NOT NULL AND time IS NOT NULL")
        .filter(is_positive("price"))
        .groupBy(*group_keys, "exchange")
        .agg(
            F.count("*").alias("snapshots"),
            F.max(F.struct("time", "price")).alias("last"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            *alias_columns(trading_totals("price", "volume")),
        )
    )
    consolidated = exchange_stats.groupBy(*group_keys).agg(
        F.count("*").alias("exchanges"),
        F.min_by("exchange", F.struct(-F.col("snapshots"), "exchange")).alias(
            "lead_exchange"
        ),
        F.max("last")["price"].alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").alias("turnover"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        pct_change(F.min("last.price"), F.max("last.price")).alias("spread_pct"),
    )
    return consolidated.withColumn("vwap", vwap()).select(
        *group_keys,
        "exchanges",
        "lead_exchange",
        "close",
        "volume",
        "vwap",
        "spread_pct",
    )
