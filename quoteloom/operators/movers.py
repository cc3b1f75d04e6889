"""Market movers: ranked lists of gainers, losers and volume leaders."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.numbers import TOLERANCE, finite_or_null, pct_change
from quoteloom.operators.bars import deduplicate_bars
from quoteloom.operators.calendar import trading_calendar
from quoteloom.operators.indicators import time_ordered_window
from quoteloom.operators.joins import Lookup
from quoteloom.operators.ordering import top_ranked
from quoteloom.schemas import SERIES
from quoteloom.settings import DigestSettings

# Number of bars a single task can comfortably rank.
MAX_TASK_BARS = 250_000

# Enough hash buckets per rank that top-N bars rarely collide in the same bucket.
_BUCKETS_PER_RANK = 4


def top_movers(
    df: DataFrame,
    period: str,
    tie_break: Sequence[str],
    top_n: int = DigestSettings.top_n,
) -> DataFrame:
    """Rank rows by ``pct_change`` and ``volume`` per ``period``, adding ``category`` and ``rank``.

    Every row is ranked under ``volume``, with null or non-finite volumes last. Rows with a nonzero
    change are also ranked under ``gainer`` or ``loser``. All three are computed in one pass.
    """
    change = F.col("pct_change")
    direction = F.when(change > 0, "gainer").when(change < 0, "loser")
    scores = F.stack(
        F.lit(2), direction, F.abs(change), F.lit("volume"), finite_or_null("volume")
    )
    candidates = df.select("*", scores.alias("category", "score")).filter(
        "category IS NOT NULL"
    )
    order_by = [F.desc_nulls_last("score"), *tie_break]
    return top_ranked(candidates, [period, "category"], order_by, top_n).drop("score")


def daily_digests(
    bars: DataFrame,
    top_n: int = DigestSettings.top_n,
    max_task_bars: int = MAX_TASK_BARS,
    bar_count: int | None = None,
) -> DataFrame:
    """Return the top movers for each ``time``.

    Above ``max_task_bars`` bars, only top-N candidates are shuffled and sorted, which never changes
    the result. Ties can make every bar a candidate, so partitions are sized for the full input.
    Pass ``bar_count`` if it is known to avoid an extra scan.
    """
    df = bars.select(*SERIES, "time", "open", "close", "volume")
    num_partitions = math.ceil((bar_count or df.count()) / max_task_bars)
    if num_partitions > 1:
        df = _filter_top_n_candidates(df, top_n).repartition(
            num_partitions, *SERIES, "time"
        )
    changes = df.distinct().withColumn("pct_change", pct_change("open", "close"))
    return top_movers(changes, "time", SERIES, top_n)


def listing_streaks(bars: DataFrame, top_n: int = DigestSettings.top_n) -> DataFrame:
    """Find streaks of two or more consecutive trading days that a series ranks in one category."""
    rankings = trading_calendar(bars).attach(daily_digests(bars, top_n), ["symbol"])
    # Gaps and islands: the day number minus the row number is constant within a streak.
    streak_id = F.col("day_no") - F.row_number().over(
        time_ordered_window([*SERIES, "category"])
    )
    return (
        rankings.withColumn("run", streak_id)
        .groupBy(*SERIES, "category", "run")
        .agg(
            F.min("time").alias("first_day"),
            F.max("time").alias("last_day"),
            F.count("*").alias("streak_days"),
            F.min("rank").alias("best_rank"),
        )
        .filter("streak_days >= 2")
        .drop("run")
    )


def volume_spikes(
    bars: DataFrame, lookback: int = 20, min_ratio: float = 3.0
) -> DataFrame:
    """Find bars with at least ``min_ratio`` times the mean volume of the prior ``lookback`` bars."""
    window = time_ordered_window()
    baseline_volume = F.when(
        F.row_number().over(window) > lookback,
        F.avg("volume").over(window.rowsBetween(-lookback, -1)),
    )
    return (
        deduplicate_bars(
            bars, finite_or_null("volume") >= 0, ["open", "close", "volume"]
        )
        .withColumn("usual_volume", baseline_volume)
        .select(
            *SERIES,
            "time",
            "volume",
            "usual_volume",
            F.try_divide("volume", "usual_volume").alias("volume_ratio"),
            pct_change("open", "close").alias("pct_change"),
        )
        .filter(F.col("volume_ratio") >= min_ratio - TOLERANCE)
    )


def _filter_top_n_candidates(bars: DataFrame, top_n: int) -> DataFrame:
    """Keep the bars that meet any category's daily cutoff, a superset of the top-N bars.

    Series are hashed into buckets, and a category's cutoff is the ``top_n``-th highest bucket
    maximum. Duplicates share a bucket, so ``top_n`` distinct bars outrank any bar below the cutoff.
    If fewer than ``top_n`` buckets have a score, no cutoff applies.
    """
    change = pct_change("open", "close")
    neg_inf = F.lit(-math.inf)
    scores = {
        "gain": F.when(change > 0, change),
        "loss": F.when(change < 0, -change),
        "traded": F.coalesce(finite_or_null("volume"), neg_inf),
    }
    cutoffs = (
        bars.groupBy("time", F.pmod(F.hash(*SERIES), F.lit(_BUCKETS_PER_RANK * top_n)))
        .agg(*(F.max(score).alias(name) for name, score in scores.items()))
        .groupBy("time")
        .agg(*(_nth_greatest(name, top_n).alias(name) for name in scores))
    )
    eligible = reduce(
        or_, (score >= F.coalesce(name, neg_inf) for name, score in scores.items())
    )
    return (
        Lookup(cutoffs, ["time"])
        .attach(bars, ["symbol"])
        .filter(eligible)
        .drop(*scores)
    )


def _nth_greatest(column: str, n: int) -> Column:
    return F.try_element_at(F.sort_array(F.collect_list(column), asc=False), F.lit(n))
