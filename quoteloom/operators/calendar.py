"""Build the trading calendar and detect gaps in each series.

A trading day is any day on which the asset class has a bar, so no weekend or holiday table is used.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.operators.indicators import time_ordered_window
from quoteloom.operators.joins import Lookup
from quoteloom.schemas import SERIES


def trading_calendar(bars: DataFrame) -> Lookup:
    """Build a lookup of ``day_no`` and the previous, next and ``final`` day per asset class."""
    window_spec = Window.partitionBy("asset_class").orderBy("time")
    days = (
        bars.select("asset_class", "time")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(window_spec).cast("long"),
                "day_before": F.lag("time").over(window_spec),
                "day_after": F.lead("time").over(window_spec),
            }
        )
    )
    last_day = F.max(F.struct("day_no", "time")).over(Window.partitionBy("asset_class"))
    return Lookup(days.withColumn("final", last_day), ["asset_class", "time"])


def missing_days(bars: DataFrame) -> DataFrame:
    """Return each range of consecutive trading days missing from a series after its first bar."""
    bar_days = trading_calendar(bars).attach(
        bars.select(*SERIES, "time").distinct(), ["symbol"]
    )
    # A gap ends on the trading day before the next bar, or else at the end of the calendar.
    prev_day = F.struct(
        (F.col("day_no") - 1).alias("day_no"), F.col("day_before").alias("time")
    )
    gap_end = F.coalesce("next_eve", "final")
    return (
        bar_days.withColumn("next_eve", F.lead(prev_day).over(time_ordered_window()))
        .select(
            *SERIES,
            F.col("day_after").alias("gap_start"),
            gap_end["time"].alias("gap_end"),
            (gap_end["day_no"] - F.col("day_no")).alias("missing_days"),
            F.col("next_eve").isNull().alias("ongoing"),
        )
        .filter("missing_days > 0")
    )
