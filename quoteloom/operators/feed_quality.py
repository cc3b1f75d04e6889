"""Data quality profiles of the raw feeds. Quantiles and distinct counts use fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.columns import alias_columns
from quoteloom.functions.numbers import (
    TOLERANCE,
    finite_or_null,
    floor_divide,
    is_finite,
)
from quoteloom.functions.times import (
    MICROS_PER_MILLI,
    epoch_micros,
    start_of_day,
    seconds_interval,
)
from quoteloom.operators.joins import Lookup
from quoteloom.schemas import SERIES, SNAPSHOT
from quoteloom.scratch import materialize

LATE_SNAPSHOT_S = 3600

# 2**14 HyperLogLog registers give a standard error of 0.8%, so 5% is six standard errors.
_DISTINCT_SKETCH_BITS = 14


def snapshot_quality(snapshots: DataFrame) -> DataFrame:
    """Count incomplete, invalid, late and duplicate snapshots per day, asset class and exchange."""
    group_keys = ["folder_date", "asset_class", "exchange"]
    is_late = F.col("stored_at") > F.col("time") + seconds_interval(LATE_SNAPSHOT_S)
    quotes = snapshots.groupBy(*group_keys, "symbol", "time", "price", "volume").agg(
        F.count("*").alias("copies"), F.count_if(is_late).alias("late")
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return quotes.groupBy(*group_keys).agg(
        F.sum("copies").alias("snapshots"),
        count_where(F.col("time").isNull()).alias("no_time"),
        count_where(finite_or_null("price").isNull()).alias("bad_price"),
        count_where(F.col("price") == 0).alias("zero_price"),
        count_where(finite_or_null("volume").isNull() | (F.col("volume") < 0)).alias(
            "bad_volume"
        ),
        F.sum("late").alias("late"),
        F.sum(F.col("copies") - 1).alias("repeats"),
    )


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots, keeping the earliest ``stored_at`` and the row count as ``copies``."""
    dedup_keys = [name for name in SNAPSHOT.names if name != "stored_at"]
    return snapshots.groupBy(*dedup_keys).agg(
        F.min("stored_at").alias("stored_at"), F.count("*").alias("copies")
    )


def price_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per series and day."""
    quantiles = _quantiles(
        "price", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, rank_error=0.002
    )
    valid = snapshots.filter(is_finite("price"))
    return valid.groupBy("folder_date", *SERIES).agg(
        F.count("*").alias("snapshots"), *quantiles
    )


def delay_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate quantiles of event-to-arrival latency in milliseconds, per source and hour."""
    delay = epoch_micros("received_at") - epoch_micros("event_time")
    delays = ticks.filter("event_time IS NOT NULL").select(
        "source",
        F.window("received_at", "1 hour")["start"].alias("hour_start"),
        floor_divide(delay, MICROS_PER_MILLI).alias("delay"),
    )
    probabilities = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return delays.groupBy("source", "hour_start").agg(
        F.count("*").alias("ticks"),
        F.max("delay").alias("max_ms"),
        *_quantiles("delay", probabilities, rank_error=0.0002),
    )


def suggested_thresholds(ticks: DataFrame, tail_fraction: float = 0.01) -> DataFrame:
    """Suggest drop and rise thresholds that each match about ``tail_fraction`` of a class's ticks."""
    changes = ticks.filter("pct_change IS NOT NULL").select("asset_class", "pct_change")
    changes = materialize(changes, "changes")
    probabilities = {
        "drop_threshold": tail_fraction,
        "rise_threshold": 1 - tail_fraction,
    }
    thresholds = changes.groupBy("asset_class").agg(
        F.count("*").alias("ticks"),
        *_quantiles("pct_change", probabilities, rank_error=0.0001),
    )
    return (
        Lookup(thresholds, ["asset_class"])
        .attach(changes, ["pct_change"])
        .groupBy(thresholds.columns)
        .agg(
            F.count_if(F.col("pct_change") <= F.col("drop_threshold")).alias(
                "drop_matches"
            ),
            F.count_if(F.col("pct_change") >= F.col("rise_threshold")).alias(
                "rise_matches"
            ),
        )
    )


def symbol_coverage(snapshots: DataFrame) -> DataFrame:
    """Count snapshots and estimate distinct symbols per asset class by hour, by day and overall."""
    hourly = (
        snapshots.groupBy("asset_class", F.window("time", "1 hour"))
        .agg(
            F.count("*").alias("snapshots"),
            F.hll_sketch_agg("symbol", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .withColumn("hour", F.col("window.start"))
    )
    grains = {"hour": F.col("hour"), "day": start_of_day("hour"), "all": F.lit(None)}
    periods = F.map_from_arrays(F.lit(list(grains)), F.array(*grains.values()))
    return (
        hourly.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("asset_class", "grain", "period")
        .agg(
            F.coalesce("period", start_of_day(F.min("hour"))).alias("period_start"),
            F.sum("snapshots").alias("snapshots"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("symbols"),
        )
        .drop("period")
    )


def heavy_hitter_symbols(snapshots: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the symbols with at least ``min_share`` of a day's snapshots, using exact counts."""
    counts = snapshots.groupBy("folder_date", "symbol").agg(
        F.count("*").alias("snapshots")
    )
    totals = counts.groupBy("folder_date").agg(
        F.sum("snapshots").alias("day_snapshots")
    )
    return (
        counts.join(totals, "folder_date")
        .filter(F.col("snapshots") / F.col("day_snapshots") >= min_share - TOLERANCE)
        .select("folder_date", "symbol", "day_snapshots", "snapshots")
    )


def _quantiles(
    column: str, probabilities: dict[str, float], rank_error: float
) -> list[Column]:
    """Build named quantile columns from one sketch, each within ``rank_error`` of its true rank."""
    values = F.percentile_approx(
        column, list(probabilities.values()), round(1 / rank_error)
    )
    return alias_columns(
        {name: values[index] for index, name in enumerate(probabilities)}
    )
