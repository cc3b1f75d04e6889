"""Screen companies by financial ratios and write the matches to weekly partitions."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.times import (
    utc_now,
    week_partition_values,
    week_partition_columns,
)
from quoteloom.operators.fundamentals import sheet_ratios, usable_ratios
from quoteloom.operators.screening import Screen, apply_screens
from quoteloom.scratch import cached
from quoteloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_screener(
    sheet_rows: DataFrame,
    screen: Screen,
    warehouse: Warehouse,
    day: date | None = None,
    symbols: Sequence[str] | None = None,
) -> None:
    """Screen the latest download in the week partition of ``day`` and overwrite its matches.

    A week that spans a year boundary has one partition in each year. ``day`` defaults to today;
    ``symbols`` restricts the run to the given companies.
    """
    day = day or utc_now().date()
    nearby_days = (day + timedelta(days=offset) for offset in range(-6, 7))
    days = [
        d for d in nearby_days if week_partition_values(d) == week_partition_values(day)
    ]
    week_rows = sheet_rows.filter(F.col("fetched_on").between(days[0], days[-1]))
    if symbols is not None:
        week_rows = week_rows.filter(F.col("symbol").isin(list(symbols)))
    fetched_on = week_rows.agg(F.max("fetched_on")).first()[0] or day

    screen.warn_of_skipped()
    with cached(
        sheet_ratios(week_rows.filter(F.col("fetched_on") == fetched_on))
    ) as ratios:
        is_usable = F.col("usable")
        stage_aggs = [F.count_if(is_usable & stage) for stage in screen.stages()]
        skipped, candidates, *pass_counts = ratios.agg(
            F.count_if(~is_usable), *stage_aggs
        ).first()
        if skipped:
            log.warning(
                "skipped %d sheets of %s that have no cells", skipped, fetched_on
            )
        if not candidates:
            log.warning("the week of %s has no usable sheet; nothing was written", day)
            return
        for threshold, pass_count in zip(screen.thresholds, pass_counts):
            log.info(
                "%d of %d companies are left after %s",
                pass_count,
                candidates,
                threshold,
            )
        matches = ratios.filter(is_usable & screen.passes())
        warehouse.screener.replace_folders(
            matches.withColumns(week_partition_columns("fetched_on")),
            scope=[week_partition_values(day)],
        )


def backfill_screens(
    sheet_rows: DataFrame, screens: Sequence[Screen], warehouse: Warehouse
) -> None:
    """Overwrite every week partition that has a download with the matches of all ``screens``.

    Only each week's latest download is read, since its results would overwrite the earlier ones.
    """
    fetch_dates = sorted(
        day for (day,) in sheet_rows.select("fetched_on").distinct().collect()
    )
    latest_dates = list(
        {tuple(week_partition_values(d).values()): d for d in fetch_dates}.values()
    )
    for screen in screens:
        screen.warn_of_skipped()
    ratios = usable_ratios(sheet_rows.filter(F.col("fetched_on").isin(latest_dates)))
    matches = apply_screens(ratios, screens)
    warehouse.named_screens.replace_folders(
        matches.withColumns(week_partition_columns("fetched_on")),
        scope=[week_partition_values(day) for day in latest_dates],
    )
