"""Table maintenance: merge loads, compact raw data and quarantine invalid rows."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quoteloom.functions.times import day_partition_columns
from quoteloom.operators.bars import bar_rejection_reason
from quoteloom.operators.clipping import clip_prices, outlier_snapshots
from quoteloom.operators.feed_quality import deduplicate_snapshots
from quoteloom.operators.ordering import first_per_key
from quoteloom.schemas import BAR, OHLCV, SERIES
from quoteloom.scratch import cached
from quoteloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def merge_bars(updates: DataFrame, warehouse: Warehouse) -> None:
    """Upsert bars by series and time, using the most recently written version in ``updates``."""
    merge_key = [*SERIES, "time"]
    latest_bars = first_per_key(updates, merge_key, [F.desc("written_at"), *OHLCV])
    warehouse.bars.table.upsert(
        latest_bars.withColumns(day_partition_columns("time")), merge_key
    )


def compact_snapshots(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Deduplicate ``snapshots`` and overwrite their day partitions in the compacted table."""
    warehouse.compacted_snapshots.replace_folders(deduplicate_snapshots(snapshots))


def quarantine_bars(bars: DataFrame, warehouse: Warehouse) -> int:
    """Split distinct bars into valid and quarantine tables and return the quarantined count."""
    metrics = Observation()
    with cached(
        bars.select(BAR.names).distinct().withColumn("reason", bar_rejection_reason())
    ) as checked:
        warehouse.valid_bars.overwrite(checked.filter("reason IS NULL"))
        invalid = checked.filter("reason IS NOT NULL").observe(
            metrics, F.count("*").alias("bars")
        )
        warehouse.quarantined_bars.overwrite(invalid)
    count = metrics.get["bars"]
    log.log(logging.WARNING if count else logging.INFO, "quarantined %d bars", count)
    return count


def quarantine_price_outliers(snapshots: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine snapshots rejected by sigma clipping and return the clipped results per day."""
    clipped = clip_prices(snapshots)
    warehouse.quarantined_snapshots.overwrite(outlier_snapshots(snapshots, clipped))
    return clipped
