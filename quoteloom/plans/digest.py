"""Publish the daily lists of top gainers, losers and volume leaders."""

import logging
from datetime import date

from quoteloom.functions.times import day_partition_columns, time_literal, utc_now
from quoteloom.operators.movers import daily_digests
from quoteloom.settings import DigestSettings
from quoteloom.sources.bars import BarStore
from quoteloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_digest(
    bar_store: BarStore,
    warehouse: Warehouse,
    day: date | None = None,
    settings: DigestSettings = DigestSettings(),
) -> None:
    """Overwrite the digest partition for ``day``, which defaults to today (UTC)."""
    day = day or utc_now().date()
    day_bars = bar_store.on_day(day).withColumn("time", time_literal(day))
    bar_count = day_bars.count()
    if not bar_count:
        log.warning("%s has no bars; no digest was written", day)
        return
    digest = daily_digests(day_bars, settings.top_n, bar_count=bar_count)
    warehouse.digest.replace_folders(digest.withColumns(day_partition_columns("time")))


def backfill_digests(
    bar_store: BarStore,
    warehouse: Warehouse,
    settings: DigestSettings = DigestSettings(),
) -> None:
    """Overwrite the digest partition of every day that has bars, in one run."""
    digests = daily_digests(bar_store.read(), settings.top_n)
    warehouse.digest.replace_folders(digests.withColumns(day_partition_columns("time")))
