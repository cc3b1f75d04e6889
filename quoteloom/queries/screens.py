"""Company fundamentals and stock screening queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.models.peer_groups import assign_peer_groups
from quoteloom.operators import fundamentals, screening
from quoteloom.plans import screener
from quoteloom.scratch import scratch_path
from quoteloom.sources.market_data import MarketData
from quoteloom.sources.rules import load_screen, load_screens
from quoteloom.sources.warehouse import Warehouse


def weekly_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the companies in the latest download that pass the default screen."""
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    screen = load_screen(data.screen_thresholds())
    screener.run_screener(
        data.ratio_sheets(), screen, warehouse, data.last_download_day()
    )
    return warehouse.screener.read()


def screener_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the matches of every named screen for each week with a download."""
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    screens = load_screens(data.screen_thresholds())
    screener.backfill_screens(data.ratio_sheets(), screens, warehouse)
    return warehouse.named_screens.read()


def latest_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of latest-year ratios per company, from its most recent usable sheet."""
    return fundamentals.latest_ratios(MarketData(spark, data_dir).ratio_sheets())


def fundamentals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company and fiscal year, with the year-over-year change in ROE."""
    return fundamentals.ratios_by_year(MarketData(spark, data_dir).ratio_sheets())


def screen_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies filtered out per screen and threshold, and flag skipped thresholds."""
    data = MarketData(spark, data_dir)
    return screening.screening_funnel(
        _latest_download_ratios(data), load_screens(data.screen_thresholds())
    )


def screener_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies that enter or leave the default screen between downloads, with reasons."""
    data = MarketData(spark, data_dir)
    return screening.membership_changes(
        data.ratio_sheets(), load_screen(data.screen_thresholds())
    )


def screener_with_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies that pass the default screen, each with its latest price trend."""
    data = MarketData(spark, data_dir)
    screened_df = _latest_download_ratios(data).filter(
        load_screen(data.screen_thresholds()).passes()
    )
    trend_cols = ["time", "close", "sma50", "sma200", "rsi14", "uptrend"]
    trends_df = screening.with_price_trend(screened_df, data.bars())
    return trends_df.select(
        "symbol", "exchange", "pe_ratio", "roe", "de_ratio", *trend_cols
    )


def fundamental_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into five groups by their ratios, for peer-relative screening."""
    ratios = latest_fundamentals(spark, data_dir)
    return assign_peer_groups(ratios, scratch_path(spark, "peer-groups"))


def _latest_download_ratios(data: MarketData) -> DataFrame:
    sheets = data.ratio_sheets().filter(F.col("fetched_on") == data.last_download_day())
    return fundamentals.usable_ratios(sheets)
