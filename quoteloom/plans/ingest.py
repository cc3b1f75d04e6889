"""Ingest raw snapshots into daily bars and record completed days in the ledger."""

import logging
from collections.abc import Mapping
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quoteloom.functions.times import (
    day_partition_values,
    day_partition_columns,
    time_literal,
    utc_now,
)
from quoteloom.operators.bars import daily_bars, is_usable_snapshot
from quoteloom.operators.joins import Lookup, join_null_safe
from quoteloom.operators.ordering import first_per_key
from quoteloom.schemas import (
    DATE,
    DAY_FOLDERS,
    INGEST_COUNTS,
    MARKER,
    OHLCV,
    SERIES,
    record,
)
from quoteloom.scratch import cached, materialize
from quoteloom.settings import IngestSettings
from quoteloom.sources.snapshots import SnapshotSource
from quoteloom.sources.tables import local_frame
from quoteloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_BAR_KEY = ("folder_date", *SERIES)


def ingest_day(
    source: SnapshotSource,
    warehouse: Warehouse,
    day: date | None = None,
    settings: IngestSettings = IngestSettings(),
) -> list[Row]:
    """Ingest one day, by default today minus the configured lookback."""
    day = day or utc_now().date() - timedelta(days=settings.lookback_days)
    reports = ingest_snapshots(source.read([day]), warehouse)
    if not reports:
        log.warning("%s has no snapshots; nothing was written", day)
    return reports


def ingest_snapshots(
    snapshots: DataFrame,
    warehouse: Warehouse,
    *,
    date_by_folder: bool = False,
    run_id: str | None = None,
    actions: Mapping[date, str] | None = None,
) -> list[Row]:
    """Overwrite the bar partitions for every day in ``snapshots``, then mark those days complete.

    A bar's timestamp comes from its earliest snapshot or, with ``date_by_folder``, its partition
    date. ``run_id`` and ``actions`` are recorded in the ledger. Returns one row of counts per day.
    """
    started_at = utc_now()
    with cached(daily_bars(snapshots)) as candidate_bars:
        reports = _daily_ingest_counts(candidate_bars).collect()
        if not reports:
            return []
        bars = candidate_bars.filter("valid").withColumns(
            day_partition_columns("folder_date")
            | {"written_at": time_literal(utc_now())}
        )
        if date_by_folder:
            bars = bars.withColumn("time", F.col("folder_date").cast("timestamp_ntz"))
        partitions = [day_partition_values(report.folder_date) for report in reports]
        warehouse.bars.table.replace_folders(bars, scope=partitions)

    ledger_entries = [
        report.asDict()
        | {
            # Use the run's start time so that files arriving mid-run trigger a rerun of the day.
            "marked_at": max(started_at, report.stored_at),
            "run_id": run_id,
            "action": (actions or {}).get(report.folder_date, "requested"),
        }
        for report in reports
    ]
    # Write a single file so that the run's markers become visible atomically.
    markers = local_frame(
        warehouse.spark, ledger_entries, warehouse.ledger.schema
    ).coalesce(1)
    warehouse.ledger.append(markers)
    for report in sorted(reports):
        log.log(
            logging.WARNING if report.bars_dropped else logging.INFO,
            "%s: stored %d bars, dropped %d snapshots and %d bars",
            report.folder_date,
            report.bars_written,
            report.snapshots - report.usable,
            report.bars_dropped,
        )
    return reports


def catch_up(
    source: SnapshotSource,
    warehouse: Warehouse,
    run_id: str,
    legacy_markers: DataFrame | None = None,
    days_per_step: int = 31,
) -> DataFrame:
    """Ingest days with no completion marker or with late snapshots; return the run's ledger.

    Days are written and marked in batches of ``days_per_step``. Restarting an interrupted run with
    the same ``run_id`` processes the remaining days and produces the same ledger.
    """
    action = (
        F.when(F.col("marked_at").isNull(), "first_run")
        .when(F.col("stored_at") > F.col("marked_at"), "rerun")
        .otherwise("skipped")
    )
    arrivals = (
        source.read().groupBy("folder_date").agg(F.max("stored_at").alias("stored_at"))
    )
    day_status = arrivals.join(
        latest_markers(warehouse, legacy_markers), "folder_date", "left"
    )
    actions = dict(day_status.select("folder_date", action).collect())
    pending_days = sorted(day for day in actions if actions[day] != "skipped")
    for days in batched(pending_days, days_per_step):
        ingest_snapshots(source.read(days), warehouse, run_id=run_id, actions=actions)

    run_entries = warehouse.ledger.read().filter(F.col("run_id") == run_id)
    latest_entries = first_per_key(run_entries, ["folder_date"], [F.desc("marked_at")])
    all_days = [{"folder_date": day} for day in actions]
    return (
        local_frame(warehouse.spark, all_days, record(folder_date=DATE))
        .join(latest_entries, "folder_date", "left")
        .fillna({"action": "skipped"})
        .select("folder_date", "action", *INGEST_COUNTS.names)
    )


def rerun_late_days(
    source: SnapshotSource, warehouse: Warehouse, markers: DataFrame | None = None
) -> DataFrame:
    """Reingest completed days that have usable late snapshots and report the changed bars.

    ``markers`` defaults to the latest completion markers in the warehouse ledger.
    """
    markers = latest_markers(warehouse) if markers is None else markers
    late_counts = materialize(
        with_markers(source.read(), markers)
        .filter(is_usable_snapshot() & (F.col("stored_at") > F.col("marked_at")))
        .groupBy(*_BAR_KEY)
        .agg(F.count("*").alias("late_snapshots")),
        "late",
    )
    days = [
        row.folder_date
        for row in late_counts.select("folder_date").distinct().collect()
    ]

    def read_bars() -> DataFrame:
        bars = warehouse.bars.table.read_folders(
            [day_partition_values(day) for day in days]
        )
        return bars.withColumn("folder_date", F.make_date(*DAY_FOLDERS))

    old_bars = read_bars().selectExpr(
        *_BAR_KEY, "close AS old_close", "volume AS old_volume"
    )
    baseline = materialize(
        join_null_safe(late_counts, old_bars, _BAR_KEY, "left"), "before-rerun"
    )
    ingest_snapshots(source.read(days), warehouse, actions=dict.fromkeys(days, "rerun"))

    change_type = (
        F.when(F.col("old_close").isNull(), "added")
        .when(F.col("close").isNull(), "removed")
        .otherwise("restated")
    )
    return (
        join_null_safe(baseline, read_bars(), _BAR_KEY, "left")
        .filter("old_close IS NOT NULL OR close IS NOT NULL")
        .withColumn("change", change_type)
        .select(
            *_BAR_KEY, "change", "late_snapshots", "old_close", "old_volume", *OHLCV
        )
    )


def latest_markers(
    warehouse: Warehouse, legacy_markers: DataFrame | None = None
) -> DataFrame:
    """Return each day's latest completion marker, optionally including pre-ledger runs."""
    markers = warehouse.ledger.read().select(MARKER.names)
    if legacy_markers is not None:
        markers = markers.unionByName(legacy_markers)
    return markers.groupBy("folder_date").agg(F.max("marked_at").alias("marked_at"))


def with_markers(snapshots: DataFrame, markers: DataFrame) -> DataFrame:
    """Join each snapshot to its day's ``marked_at``, dropping days without a marker."""
    return Lookup(markers, ["folder_date"]).attach(snapshots, ["symbol", "time"])


def _daily_ingest_counts(candidate_bars: DataFrame) -> DataFrame:
    return candidate_bars.groupBy("folder_date").agg(
        F.sum("snapshots").alias("snapshots"),
        F.sum("usable").alias("usable"),
        F.count_if("valid").alias("bars_written"),
        F.count_if(F.expr("usable > 0 AND NOT valid")).alias("bars_dropped"),
        F.sum(F.when(F.col("valid"), F.col("volume")).otherwise(0.0)).alias(
            "total_volume"
        ),
        F.max("stored_at").alias("stored_at"),
    )
