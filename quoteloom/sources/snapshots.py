"""Readers for raw price snapshots in the collectors' partition directories or a single table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom import filesystem, schemas
from quoteloom.functions.times import day_partition_values, from_instant
from quoteloom.sources.tables import Table, empty_frame

_DAY_PATH = "year={year}/month={month}/day={day}"


class SnapshotSource(Protocol):
    """Interface for sources with the :data:`quoteloom.schemas.SNAPSHOT` schema."""

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the snapshots whose ``folder_date`` is in ``days`` (all by default)."""


@dataclass(frozen=True)
class SnapshotTable:
    """Snapshot source backed by a table; the ``folder_date`` filter is pushed down to the scan."""

    table: Table

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the snapshots whose ``folder_date`` is in ``days`` (all by default)."""
        df = self.table.read()
        return df if days is None else df.filter(F.col("folder_date").isin(list(days)))


@dataclass(frozen=True)
class SnapshotFolders:
    """Snapshot files of any format, partitioned as ``asset_class=/symbol=/year=/month=/day=``.

    Symbols in paths can differ from those in the data (``BTC-USDT`` for ``BTC/USDT``), and Spark
    lets a partition value override a data column. Partition discovery is therefore disabled: the
    symbol comes from the rows, asset class and day from the path, and ``stored_at`` from the
    file's modification time.

    Set ``zoned_times`` if the files store ``time`` as an instant rather than timezone-naive UTC.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    zoned_times: bool = False

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (all by default) without listing other days' files."""
        paths = self._folders(days)
        if not paths:
            return empty_frame(self.spark, schemas.SNAPSHOT)
        schema = (
            schemas.ZONED_RAW_SNAPSHOT if self.zoned_times else schemas.RAW_SNAPSHOT
        )
        df = self.spark.read.load(
            paths, self.file_format, schema, recursiveFileLookup=True
        )
        asset_class, *date_parts = (
            F.regexp_extract("_metadata.file_path", f".*/{column}=([^/]*)/", 1)
            for column in ("asset_class", *schemas.DAY_FOLDERS)
        )
        return df.withColumns(
            {
                "asset_class": asset_class,
                "time": from_instant("time") if self.zoned_times else F.col("time"),
                "folder_date": F.make_date(*date_parts),
                "stored_at": from_instant("_metadata.file_modification_time"),
            }
        ).select(schemas.SNAPSHOT.names)

    def _folders(self, days: Sequence[date] | None) -> list[str]:
        asset_class_dirs = filesystem.children(self.spark, self.root, "asset_class=")
        if days is None:
            return asset_class_dirs
        candidate_paths = [
            f"{symbol_dir}/{_DAY_PATH.format(**day_partition_values(day))}"
            for asset_class_dir in asset_class_dirs
            for symbol_dir in filesystem.children(
                self.spark, asset_class_dir, "symbol="
            )
            for day in days
        ]
        return filesystem.filter_existing_paths(self.spark, candidate_paths)
