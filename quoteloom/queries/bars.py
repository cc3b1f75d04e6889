"""Queries that build daily bars and maintain the bar store."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.numbers import positive_or_null
from quoteloom.functions.times import time_literal
from quoteloom.operators import bars, calendar
from quoteloom.plans import end_of_day, ingest, maintenance
from quoteloom.schemas import DAY_FOLDERS
from quoteloom.sources.market_data import MarketData
from quoteloom.sources.warehouse import Warehouse


def ohlcv_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest day of raw snapshots and return its stored bars."""
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    ingest.ingest_day(data.snapshot_source(), warehouse, data.last_snapshot_day())
    return warehouse.bars.table.read().drop("written_at")


def ohlcv_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every day that has raw snapshots in one run and return the stored bars."""
    warehouse = Warehouse.temporary(spark)
    ingest.ingest_snapshots(MarketData(spark, data_dir).snapshots(), warehouse)
    return warehouse.bars.table.read().drop("written_at")


def ohlcv_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest days with no completion marker or with late snapshots; return the run's ledger."""
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return ingest.catch_up(
        data.snapshot_source(), warehouse, "catch-up", data.ingest_markers()
    )


def ohlcv_late_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bars that late snapshots add, restate or remove when completed days are rerun.

    The store is first seeded from the snapshots available when each day was marked complete.
    """
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    marked_snapshots = ingest.with_markers(data.snapshots(), data.ingest_markers())
    ingest.ingest_snapshots(
        marked_snapshots.filter("stored_at <= marked_at"), warehouse
    )
    return ingest.rerun_late_days(
        data.snapshot_source(), warehouse, data.ingest_markers()
    )


def end_of_day_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, indicators and digest on top of the bar history and return the day's movers."""
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    day = data.last_snapshot_day()
    maintenance.merge_bars(data.bars(), warehouse)
    end_of_day.run_end_of_day(data.snapshots(), warehouse, day, full_recompute=True)
    return end_of_day.movers_with_indicators(warehouse, day)


def bar_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bar history into an empty store in overlapping batches; return partition stats.

    The first batch ends a week before the latest bar. The second starts a week before that cutoff
    and is merged twice.
    """
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    latest_time = data.last_bar_time()
    written_at = F.col("written_at")
    first_batch = data.bars().filter(
        written_at <= time_literal(latest_time - timedelta(weeks=1))
    )
    second_batch = data.bars().filter(
        written_at > time_literal(latest_time - timedelta(weeks=2))
    )
    for batch in (first_batch, second_batch, second_batch):
        maintenance.merge_bars(batch, warehouse)
    by_partition = warehouse.bars.table.read().groupBy("asset_class", *DAY_FOLDERS)
    return by_partition.agg(
        F.count("*").alias("bars"),
        F.coalesce(F.sum(positive_or_null("volume")), F.lit(0.0)).alias("total_volume"),
        F.max(written_at).alias("last_written_at"),
    )


def bar_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored bars and return the quarantined ones with their rejection reason."""
    warehouse = Warehouse.temporary(spark)
    maintenance.quarantine_bars(MarketData(spark, data_dir).bars(), warehouse)
    return warehouse.quarantined_bars.read()


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days per series; indicators silently ignore these gaps."""
    return calendar.missing_days(MarketData(spark, data_dir).bars())


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all raw snapshots into five-minute bars with a volume-weighted average price."""
    return bars.intraday_bars(MarketData(spark, data_dir).snapshots())


def calendar_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly bars with their percent change."""
    return bars.calendar_bars(MarketData(spark, data_dir).bars())


def consolidated_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's consolidated daily price and the spread of closes across exchanges."""
    return bars.consolidated_prices(MarketData(spark, data_dir).snapshots())
