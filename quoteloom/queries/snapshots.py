"""Data quality and cleaning queries for raw snapshots."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.models.anomalies import score_snapshots
from quoteloom.operators import feed_quality
from quoteloom.plans import maintenance
from quoteloom.sources.market_data import MarketData
from quoteloom.sources.warehouse import Warehouse


def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, invalid, duplicate and late snapshots per day and exchange."""
    return feed_quality.snapshot_quality(MarketData(spark, data_dir).snapshots())


def snapshot_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return deduplicated snapshots, so redeliveries do not double-count volume."""
    warehouse = Warehouse.temporary(spark)
    maintenance.compact_snapshots(MarketData(spark, data_dir).snapshots(), warehouse)
    return warehouse.compacted_snapshots.read()


def bad_price_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine prices over four standard deviations from the daily mean; summarize the rest."""
    snapshots = MarketData(spark, data_dir).snapshots()
    return maintenance.quarantine_price_outliers(snapshots, Warehouse.temporary(spark))


def daily_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' daily median and 5th-95th percentile price range, robust to outliers."""
    return feed_quality.price_quantiles(MarketData(spark, data_dir).snapshots())


def active_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol counts per hour, per day and overall, to detect coverage drops."""
    return feed_quality.symbol_coverage(MarketData(spark, data_dir).snapshots())


def busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that account for at least one percent of a day's snapshots."""
    return feed_quality.heavy_hitter_symbols(MarketData(spark, data_dir).snapshots())


def snapshot_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each snapshot for price, volume and timing anomalies relative to its series."""
    return score_snapshots(MarketData(spark, data_dir).snapshots())
