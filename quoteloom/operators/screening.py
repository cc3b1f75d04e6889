"""Stock screens: lists of thresholds that a company's ratios must all meet."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.comparisons import COMPARISONS
from quoteloom.functions.numbers import exceeds
from quoteloom.operators.bars import priced_bars
from quoteloom.operators.fundamentals import usable_ratios
from quoteloom.operators.joins import Lookup
from quoteloom.operators.summaries import latest_indicators
from quoteloom.schemas import RATIOS

log = logging.getLogger(__name__)

DEFAULT_COMPARISON = "<="

_FUNNEL_STEPS = (
    "array<struct<threshold_id bigint, screen string, field string, status string,"
    " rows_before bigint, rows_after bigint>>"
)


@dataclass(frozen=True)
class Threshold:
    """The predicate ``field op value``; without an ``op`` the value is an upper bound."""

    threshold_id: int
    field: str
    op: str | None
    value: float | None

    @property
    def status(self) -> str:
        """``applied``, or the reason the threshold is skipped."""
        if self.field not in RATIOS:
            return "unknown_field"
        if self.value is None:
            return "no_value"
        if self.op is not None and self.op not in COMPARISONS:
            return "unknown_op"
        return "applied"

    def holds(self) -> Column:
        """Return a non-null predicate: missing ratios fail and skipped thresholds always pass."""
        if self.status != "applied":
            return F.lit(True)
        comparison = COMPARISONS[self.op or DEFAULT_COMPARISON]
        return F.coalesce(comparison(F.col(self.field), self.value), F.lit(False))


@dataclass(frozen=True)
class Screen:
    """A named sequence of thresholds, applied in order."""

    name: str
    thresholds: tuple[Threshold, ...]

    def stages(self) -> list[Column]:
        """Return cumulative predicates: an initial true, then one after each threshold."""
        predicates = (threshold.holds() for threshold in self.thresholds)
        return list(accumulate(predicates, and_, initial=F.lit(True)))

    def passes(self) -> Column:
        """Return whether a company meets every threshold."""
        return self.stages()[-1]

    def first_failure(self) -> Column:
        """Return the field of the first threshold a company fails, or null if it passes."""
        failures = (
            F.when(~threshold.holds(), threshold.field) for threshold in self.thresholds
        )
        return F.coalesce(*failures, F.lit(None).cast("string"))

    def warn_of_skipped(self) -> None:
        """Log the thresholds that cannot be applied."""
        for threshold in self.thresholds:
            if threshold.status != "applied":
                log.warning(
                    "screen %s skips %s: %s", self.name, threshold, threshold.status
                )


def apply_screens(ratios: DataFrame, screens: Sequence[Screen]) -> DataFrame:
    """Return one row per record and ``screen`` that it passes."""
    passed = F.array(*(F.when(screen.passes(), screen.name) for screen in screens))
    return ratios.withColumn(
        "screen", F.explode(F.array_compact(passed.cast("array<string>")))
    )


def screening_funnel(ratios: DataFrame, screens: Sequence[Screen]) -> DataFrame:
    """Count the companies remaining before and after each threshold of each screen in one pass."""
    steps = []
    for screen in screens:
        stage_counts = [F.count_if(stage) for stage in screen.stages()]
        for threshold, before, after in zip(
            screen.thresholds, stage_counts, stage_counts[1:]
        ):
            labels = (
                threshold.threshold_id,
                screen.name,
                threshold.field,
                threshold.status,
            )
            steps.append(F.struct(*map(F.lit, labels), before, after))
    return ratios.agg(F.array(*steps).cast(_FUNNEL_STEPS).alias("steps")).select(
        F.inline("steps")
    )


def membership_changes(sheet_rows: DataFrame, screen: Screen) -> DataFrame:
    """Return the companies that enter or leave a screen between consecutive fetch dates.

    ``cause`` refers to the date on which the company does not pass: the first failing field, or
    ``no_sheet``.
    """
    # There is at most one fetch date per calendar day, so the collected array is small.
    fetch_dates = sheet_rows.agg(
        F.sort_array(F.collect_set("fetched_on")).alias("days")
    )
    fetch_pairs = (
        fetch_dates.select(
            "days", F.posexplode("days").alias("position", "current_fetch")
        )
        .filter("position > 0")
        .select(
            "current_fetch",
            F.get("days", F.col("position") - 1).alias("previous_fetch"),
        )
        .withColumn("fetched_on", F.explode(F.array("current_fetch", "previous_fetch")))
    )
    screen_results = usable_ratios(sheet_rows).select(
        "symbol", "fetched_on", screen.first_failure().alias("failure")
    )
    passed_on = F.when(F.col("failure").isNull(), F.col("fetched_on"))
    entered = F.col("passed_on") == F.col("current_fetch")
    return (
        Lookup(fetch_pairs, ["fetched_on"])
        .attach(screen_results, ["symbol"])
        .groupBy("current_fetch", "symbol", "previous_fetch")
        .agg(
            F.count(passed_on).alias("passes"),
            F.max(passed_on).alias("passed_on"),
            F.max("failure").alias("failure"),
        )
        .filter("passes = 1")
        .select(
            F.col("current_fetch").alias("fetched_on"),
            "symbol",
            "previous_fetch",
            F.when(entered, "entered").otherwise("left").alias("change"),
            F.coalesce("failure", F.lit("no_sheet")).alias("cause"),
        )
    )


def with_price_trend(companies: DataFrame, bars: DataFrame) -> DataFrame:
    """Left join each company to its latest share price and trend on each exchange."""
    company_lookup = Lookup(companies, ["symbol"])
    company_bars = company_lookup.attach(
        bars.filter("asset_class = 'stock'"), ["time"], "left_semi"
    )
    is_rising = exceeds("close", "sma50", "close") & exceeds("sma50", "sma200", "close")
    uptrend = F.when(F.col("sma200").isNotNull(), is_rising).alias("uptrend")
    trends = latest_indicators(priced_bars(company_bars)).select(
        "symbol", "exchange", "time", "close", "sma50", "sma200", "rsi14", uptrend
    )
    return company_lookup.rows.join(trends, "symbol", "left")
