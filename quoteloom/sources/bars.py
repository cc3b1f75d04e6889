"""Readers for the daily bar store, either unpartitioned or partitioned by day."""

from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import day_partition_values, time_literal
from quoteloom.schemas import DAY_FOLDERS, STORED_BAR
from quoteloom.sources.tables import Table


def read_bar_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream bars from Parquet files as they arrive in ``input_dir``."""
    return spark.readStream.schema(STORED_BAR).parquet(input_dir)


@dataclass(frozen=True)
class BarStore:
    """Daily bar store, with optional point-in-time reads as of ``written_until``."""

    table: Table
    written_until: datetime | None = None

    def as_of(self, timestamp: datetime) -> "BarStore":
        """Return a view of the store that excludes bars written after ``timestamp``."""
        return replace(self, written_until=timestamp)

    def read(self) -> DataFrame:
        """Read all bars."""
        return self._visible(self.table.read())

    def on_day(self, day: date) -> DataFrame:
        """Read the bars for ``day``."""
        if self.table.folders:
            return self._visible(self.table.read_folders([day_partition_values(day)]))
        return self.read().filter(F.col("time") == time_literal(day))

    def after(self, watermark: datetime) -> DataFrame:
        """Read the bars strictly after ``watermark``, pruning partitions for earlier days."""
        bars = self.table.read()
        if self.table.folders:
            bars = bars.filter(
                F.concat_ws("-", *DAY_FOLDERS) >= watermark.date().isoformat()
            )
        return self._visible(bars.filter(F.col("time") > time_literal(watermark)))

    def _visible(self, bars: DataFrame) -> DataFrame:
        if self.written_until is not None:
            bars = bars.filter(F.col("written_at") <= time_literal(self.written_until))
        return bars.select(STORED_BAR.names)
