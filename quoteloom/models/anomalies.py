"""Anomaly detection for snapshots using per-series robust z-scores.

Each snapshot has four features: price relative to the hourly median, volume, hourly quote rate and
ingestion delay. The center and spread of each feature are estimated per series from quantiles,
which are robust to outliers. In a sparse hour a bad price would be its own median, so the baseline
falls back to the daily median, then to the series median.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.columns import alias_columns
from quoteloom.functions.numbers import finite_or_null, positive_or_null
from quoteloom.functions.times import MICROS_PER_SECOND, epoch_micros
from quoteloom.operators.bars import is_usable_snapshot
from quoteloom.operators.joins import Lookup
from quoteloom.schemas import SERIES

ANOMALY_THRESHOLD = 8.0

# Minimum spread per feature, so that small changes in a low-variance series are not flagged.
_MIN_SPREAD = {"price": 0.002, "volume": 0.25, "pace": 0.5, "delay": 0.25}

# Minimum price spread when the baseline is the daily median or the series median.
_DAY_DRIFT, _SERIES_DRIFT = 0.02, 0.05

# The median, and one standard deviation either side of it under a normal distribution.
_QUANTILES = [0.16, 0.5, 0.84]
_SKETCH_ACCURACY = 200
_MIN_PRICES_FOR_MEDIAN = 5
_HOUR_MICROS = 3600 * MICROS_PER_SECOND


def score_snapshots(
    snapshots: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add per-feature z-scores (``<feature>_z``) and a combined ``score`` to each snapshot.

    The score is the Euclidean norm of the z-scores, and ``main_cause`` names the feature that
    deviates most. A snapshot is an anomaly if its score is at least ``threshold``, its time or
    price is missing, or its price is not positive.
    """
    features_df = _with_features(snapshots)
    quantile_aggs = {
        f"usual_{feature}": F.percentile_approx(
            f"{feature}_trait", _QUANTILES, _SKETCH_ACCURACY
        )
        for feature in _MIN_SPREAD
    }
    series_stats = Lookup(
        features_df.groupBy(*SERIES).agg(*alias_columns(quantile_aggs)), SERIES
    )

    z_scores, abs_z_scores = {}, {}
    for feature, min_spread in _MIN_SPREAD.items():
        quantiles = F.col(f"usual_{feature}")
        spread = F.greatest((quantiles[2] - quantiles[0]) / 2, F.lit(min_spread))
        if feature == "price":
            spread = F.greatest(spread, F.col("baseline.drift"))
        z_scores[f"{feature}_z"] = (F.col(f"{feature}_trait") - quantiles[1]) / spread
        abs_z_scores[feature] = F.coalesce(F.abs(f"{feature}_z"), F.lit(0.0))
    score = F.sqrt(sum(z * z for z in abs_z_scores.values()))
    max_deviation = F.greatest(
        *(
            F.struct(z.alias("size"), F.lit(name).alias("trait"))
            for name, z in abs_z_scores.items()
        )
    )
    is_complete = is_usable_snapshot().eqNullSafe(True)
    is_nonpositive = F.col("price") <= 0
    cause = (
        F.when(~is_complete, "incomplete")
        .when(is_nonpositive, "price")
        .otherwise(max_deviation["trait"])
    )
    return (
        series_stats.attach(features_df, ["time", "price"])
        .select(*snapshots.columns, *alias_columns(z_scores))
        .withColumns(
            {
                "score": score,
                "main_cause": cause,
                "is_anomaly": ~is_complete | is_nonpositive | (score >= threshold),
            }
        )
    )


def _with_features(snapshots: DataFrame) -> DataFrame:
    with_hour = snapshots.withColumn(
        "hour", F.floor(epoch_micros("time") / _HOUR_MICROS)
    )
    hourly_stats = (
        with_hour.filter("time IS NOT NULL")
        .groupBy(*SERIES, "hour")
        .agg(
            F.percentile_approx(positive_or_null("price"), 0.5, _SKETCH_ACCURACY).alias(
                "hour_price"
            ),
            F.count(positive_or_null("price")).alias("hour_prices"),
            F.count("*").alias("hour_quotes"),
        )
    )
    hourly_stats = hourly_stats.select(
        *SERIES, "hour", "hour_quotes", _baseline_price().alias("baseline")
    )
    delay_hours = (F.col("stored_at") - F.col("time")).cast("long") / 3600
    # asinh behaves like a log transform but accepts zero and negative values.
    features = {
        "price_trait": finite_or_null("price") / F.col("baseline.price") - 1,
        "volume_trait": F.asinh(finite_or_null("volume")),
        "pace_trait": F.log("hour_quotes"),
        "delay_trait": F.asinh(delay_hours),
    }
    # Including the hour in the join key already spreads out hot series, so no salting is needed.
    hourly_lookup = Lookup(hourly_stats, [*SERIES, "hour"], salts=1)
    return hourly_lookup.attach(with_hour, ["time", "price"], "left").withColumns(
        features
    )


def _baseline_price() -> Column:
    """Return the median ``price`` of the shortest period (hour, day, series) with enough data."""

    def make_baseline(price: Column, drift: float) -> Column:
        return F.struct(price.alias("price"), F.lit(drift).alias("drift"))

    day_window = Window.partitionBy(*SERIES, F.floor(F.col("hour") / 24))
    median_price = F.percentile_approx("hour_price", 0.5, _SKETCH_ACCURACY)
    has_enough_hours = F.count("hour_price").over(day_window) >= _MIN_PRICES_FOR_MEDIAN
    return (
        F.when(
            F.col("hour_prices") >= _MIN_PRICES_FOR_MEDIAN,
            make_baseline(F.col("hour_price"), 0.0),
        )
        .when(
            has_enough_hours, make_baseline(median_price.over(day_window), _DAY_DRIFT)
        )
        .otherwise(
            make_baseline(median_price.over(Window.partitionBy(*SERIES)), _SERIES_DRIFT)
        )
    )
