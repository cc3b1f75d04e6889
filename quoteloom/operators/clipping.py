"""Sigma clipping: iteratively remove outlier prices per series and day until convergence.

Clipping takes many iterations, so it runs on a histogram: Spark aggregates each day's prices into
narrow logarithmic bins with their exact moments, and a task clips whole bins. If a bound falls
inside a bin, that day is rebinned within the current bounds, which keeps the result exact.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.numbers import TOLERANCE, is_positive
from quoteloom.operators.joins import Lookup
from quoteloom.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    SERIES,
    SERIES_KEY,
    record,
)
from quoteloom.scratch import materialize

SERIES_DAY = ("folder_date", *SERIES)

# Bins are 0.01% wide: prices that span a factor of 100 fill at most 46,052 of them.
_BINS_PER_LOG_UNIT = 10_000
_VALUES_PER_BIN = 5
_CLIP_RESULT = record(
    rounds=INT,
    kept=LONG,
    clean_low=DOUBLE,
    clean_high=DOUBLE,
    clean_mean=DOUBLE,
    settled=BOOLEAN,
)
_CLIP_STATE = record(
    record(folder_date=DATE), SERIES_KEY, record(total=LONG), _CLIP_RESULT
)


def clip_prices(snapshots: DataFrame, deviations: float = 4.0) -> DataFrame:
    """Summarize prices per series and day after clipping at ``deviations`` sigmas from the mean.

    ``rounds`` counts the iterations that removed at least one price.
    """
    if deviations < 1:
        raise ValueError("clipping below one deviation could remove every price")
    prices = snapshots.where(is_positive("price")).select(*SERIES_DAY, "price")
    remaining = prices.withColumns(
        {"total": F.lit(None).cast("long"), "rounds": F.lit(0)}
    )
    clip = partial(_clip_histograms, deviations=deviations)
    results = []
    while True:
        state = materialize(
            _build_histograms(remaining).mapInPandas(clip, _CLIP_STATE), "clipping"
        )
        results.append(state.where("settled"))
        unconverged = state.where("NOT settled")
        if unconverged.isEmpty():
            break
        prices_with_bounds = Lookup(unconverged, SERIES_DAY).attach(prices, ["price"])
        remaining = prices_with_bounds.where("price BETWEEN clean_low AND clean_high")
    count_exprs = ["rounds", "kept", "total - kept AS removed"]
    return reduce(DataFrame.unionByName, results).selectExpr(
        *SERIES_DAY, *count_exprs, "clean_low", "clean_high", "clean_mean"
    )


def outlier_snapshots(snapshots: DataFrame, clipped: DataFrame) -> DataFrame:
    """Return the snapshots that :func:`clip_prices` removed."""
    bounds = Lookup(clipped.where("removed > 0"), SERIES_DAY)
    return (
        bounds.attach(snapshots.where(is_positive("price")), ["time", "price"])
        .where("price NOT BETWEEN clean_low AND clean_high")
        .select(snapshots.columns)
    )


def _build_histograms(prices: DataFrame) -> DataFrame:
    """Build one histogram per series and day, as a flat array with five values per bin."""
    group_keys = [*SERIES, "folder_date", "total", "rounds"]
    count = F.count("*")
    moments = F.array(
        count, F.avg("price"), F.var_pop("price"), F.min("price"), F.max("price")
    )
    return (
        prices.groupBy(*group_keys, F.floor(F.log("price") * _BINS_PER_LOG_UNIT))
        .agg(count.alias("count"), moments.alias("bin"))
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("count"),
            F.flatten(F.collect_list("bin")).alias("bins"),
        )
        .select(
            *SERIES_DAY, F.coalesce("total", "count").alias("total"), "rounds", "bins"
        )
    )


def _clip_histograms(
    batches: Iterator[pd.DataFrame], deviations: float
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        results = [
            _clip(bins.reshape(-1, _VALUES_PER_BIN), iterations, deviations)
            for bins, iterations in zip(batch.pop("bins"), batch.pop("rounds"))
        ]
        yield batch.join(pd.DataFrame(results, columns=_CLIP_RESULT.names))


def _clip(bins: np.ndarray, iterations: int, deviations: float) -> tuple:
    """Clip one histogram until it converges or a bound falls inside a bin."""
    while True:
        counts, means, variances, lows, highs = bins.T
        num_prices = counts.sum()
        mean = counts @ means / num_prices
        std_dev = np.sqrt(counts @ (variances + (means - mean) ** 2) / num_prices)
        margin = deviations * std_dev + TOLERANCE * mean
        low = max(lows.min(), mean - margin)
        high = min(highs.max(), mean + margin)
        in_bounds = (lows >= low) & (highs <= high)
        if in_bounds.all():
            return (
                iterations,
                int(num_prices),
                low,
                high,
                min(max(mean, low), high),
                True,
            )
        iterations += 1
        if not (in_bounds | (highs < low) | (lows > high)).all():
            return iterations, int(num_prices), low, high, mean, False
        bins = bins[in_bounds]
