"""Market-wide queries: movers, breadth, risk and co-movement."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators import movers, returns
from quoteloom.operators.co_movement import SimilarityIndex
from quoteloom.operators.factors import market_factors
from quoteloom.operators.signals import daily_breadth
from quoteloom.plans import digest
from quoteloom.schemas import DAY_FOLDERS
from quoteloom.sources.market_data import MarketData
from quoteloom.sources.warehouse import Warehouse


def daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest day's top ten gainers, losers and volume leaders."""
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    digest.run_digest(data.bar_store(), warehouse, data.last_bar_time().date())
    return warehouse.digest.read()


def digest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the digest for every day in the bar history."""
    warehouse = Warehouse.temporary(spark)
    digest.backfill_digests(MarketData(spark, data_dir).bar_store(), warehouse)
    digests = warehouse.digest.read()
    return digests.select(*DAY_FOLDERS, *digests.drop(*DAY_FOLDERS).columns)


def digest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that appear in the same digest ranking on consecutive trading days."""
    return movers.listing_streaks(MarketData(spark, data_dir).bars())


def unusual_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with at least 3x their series' baseline volume, which absolute rankings miss."""
    return movers.volume_spikes(MarketData(spark, data_dir).bars())


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancers, decliners, the advance-decline line and the count above trend."""
    return daily_breadth(MarketData(spark, data_dir).bars())


def series_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' total return, daily volatility and maximum drawdown."""
    return returns.risk_summary(MarketData(spark, data_dir).bars())


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' beta against the mean return of its asset class."""
    return returns.market_betas(MarketData(spark, data_dir).bars())


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' loading on the dominant daily return factor of its asset class."""
    return market_factors(MarketData(spark, data_dir).bars())


def co_moving_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of series whose return vectors have a cosine similarity of at least 0.8.

    The search is approximate and may miss a few pairs.
    """
    return SimilarityIndex(MarketData(spark, data_dir).bars()).pairs()


def co_moving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-moving series into connected components."""
    return SimilarityIndex(MarketData(spark, data_dir).bars()).groups()
