"""Readers for a directory of market data tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom import filesystem, schemas
from quoteloom.functions.times import start_of_day, utc_now
from quoteloom.sources.bars import BarStore
from quoteloom.sources.snapshots import SnapshotTable
from quoteloom.sources.tables import Table

# Below this size per core, a compressed log has too few row groups to parse on all cores.
_LOG_BYTES_PER_CORE = 16 * 1024 * 1024


@dataclass(frozen=True)
class MarketData:
    """Reader for the input tables, using their explicit schemas."""

    spark: SparkSession
    folder: str

    def snapshot_source(self) -> SnapshotTable:
        """Return the raw price snapshot source, which supports filtering by day."""
        return SnapshotTable(self._table("price_snapshots", schemas.SNAPSHOT))

    def snapshots(self) -> DataFrame:
        """Read all raw price snapshots."""
        return self.snapshot_source().read()

    def bar_store(self) -> BarStore:
        """Return the daily bar store, which supports filtering by time."""
        return BarStore(self._table("bar_history", schemas.STORED_BAR))

    def bars(self) -> DataFrame:
        """Read all daily bars."""
        return self.bar_store().read()

    def message_log(self) -> DataFrame:
        """Read the archived feed messages without repartitioning."""
        return self._table("tick_messages", schemas.MESSAGE).read()

    def messages(self) -> DataFrame:
        """Read archived feed messages, repartitioning small logs to parallelize costly parsing."""
        table = self._table("tick_messages", schemas.MESSAGE)
        num_cores = self.spark.sparkContext.defaultParallelism
        if (
            filesystem.size_in_bytes(self.spark, table.path)
            < num_cores * _LOG_BYTES_PER_CORE
        ):
            return table.read().repartition(num_cores, "message_id")
        return table.read()

    def ratio_sheets(self) -> DataFrame:
        """Read the downloaded company ratio sheets, one record per sheet row."""
        return self._table("ratio_sheets", schemas.RATIO_SHEET).read()

    def alert_rules(self) -> DataFrame:
        """Read the market-wide alert rules."""
        return self._table("alert_rules", schemas.RULE).read()

    def watch_rules(self) -> DataFrame:
        """Read the large table of single-symbol rules."""
        return self._table("watch_rules", schemas.RULE).read()

    def screen_thresholds(self) -> DataFrame:
        """Read the thresholds for all named screens."""
        return self._table("screen_thresholds", schemas.THRESHOLD).read()

    def ingest_markers(self) -> DataFrame:
        """Read the completion markers from previous ingest runs."""
        return self._table("ingest_markers", schemas.MARKER).read()

    def last_bar_time(self) -> datetime:
        """Return the latest bar timestamp, or the current time if there are no bars."""
        return self.bars().agg(F.max("time")).first()[0] or utc_now()

    def last_snapshot_day(self) -> date:
        """Return the latest snapshot date, or today if there are no snapshots."""
        return self.snapshots().agg(F.max("folder_date")).first()[0] or utc_now().date()

    def last_download_day(self) -> date:
        """Return the latest ratio sheet download date, or today if there are no sheets."""
        return (
            self.ratio_sheets().agg(F.max("fetched_on")).first()[0] or utc_now().date()
        )

    def first_message_day(self) -> datetime:
        """Return the start of the first message's day, or the current time if the log is empty."""
        return (
            self.message_log().agg(start_of_day(F.min("received_at"))).first()[0]
            or utc_now()
        )

    def _table(self, name: str, schema: StructType) -> Table:
        return Table(self.spark, f"{self.folder}/{name}.parquet", schema).required()
