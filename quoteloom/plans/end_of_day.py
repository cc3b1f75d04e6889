"""End-of-day pipeline: run the ingest, indicator and digest jobs on one bar store."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from quoteloom.functions.times import day_partition_values
from quoteloom.operators.joins import join_null_safe
from quoteloom.plans.digest import run_digest
from quoteloom.plans.ingest import ingest_snapshots
from quoteloom.plans.technical import run_technical
from quoteloom.schemas import DAY_FOLDERS, MOVING_AVERAGES, SERIES
from quoteloom.settings import DigestSettings
from quoteloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

JOBS = ("ingest", "technical", "digest")


def run_end_of_day(
    snapshots: DataFrame,
    warehouse: Warehouse,
    day: date,
    jobs: Sequence[str] = JOBS,
    full_recompute: bool = False,
    digest_settings: DigestSettings = DigestSettings(),
) -> None:
    """Run the named ``jobs`` for ``day`` in pipeline order.

    Every day in ``snapshots`` is ingested; downstream jobs read the bars back from the store.
    """
    if unknown := set(jobs) - set(JOBS):
        raise ValueError(f"unknown jobs {sorted(unknown)}; choose from {JOBS}")
    if "ingest" in jobs and not ingest_snapshots(
        snapshots, warehouse, date_by_folder=True
    ):
        log.warning("there are no snapshots to ingest for %s", day)
    if "technical" in jobs:
        run_technical(warehouse.bars, warehouse, day, full_recompute)
    if "digest" in jobs:
        run_digest(warehouse.bars, warehouse, day, digest_settings)


def movers_with_indicators(warehouse: Warehouse, day: date) -> DataFrame:
    """Left join a day's stored digest to the stored indicators of each series."""
    partitions = [day_partition_values(day)]
    digest = warehouse.digest.read_folders(partitions).drop(*DAY_FOLDERS)
    indicators = warehouse.indicators.read_folders(partitions)
    selected_indicators = indicators.select(
        *SERIES, *MOVING_AVERAGES, "rsi14", "macd_hist"
    )
    return join_null_safe(digest, selected_indicators, SERIES, "left")
