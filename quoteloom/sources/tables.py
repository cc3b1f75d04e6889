"""Parquet tables with an explicit schema, supporting append, overwrite and upsert.

Existing data is never deleted directly; it is only replaced by a Spark overwrite.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom import filesystem
from quoteloom.operators.joins import join_null_safe
from quoteloom.scratch import cached

# Partition specs that all set the same partition columns; omitted columns match any value.
PartitionScope = Sequence[Mapping[str, Any]]

_PATH_SAFE_VALUE = re.compile(r"[A-Za-z0-9_.-]+")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return local_frame(spark, [], schema)


def local_frame(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from ``rows`` without type inference; missing keys become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table with optional Hive-style partitioning by the columns in ``folders``.

    Set ``small_folders`` only if a single task can write any partition, as with top-ten lists.
    """

    spark: SparkSession
    path: str
    schema: StructType
    folders: tuple[str, ...] = ()
    small_folders: bool = False

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return filesystem.exists(self.spark, self.path)

    def required(self) -> "Table":
        """Return this table, or raise if it is missing; a missing input indicates a wrong path."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        return self

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        if not self.exists():
            return empty_frame(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df.select(self.schema.names) if self.folders else df

    def read_folders(self, scope: PartitionScope) -> DataFrame:
        """Read the partitions in ``scope`` without listing the others."""
        paths = self._folder_paths(scope)
        if not paths:
            return empty_frame(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.where(_partition_filter(scope)).select(self.schema.names)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._finish_upsert()
        self._write(self._clustered(rows), "append")

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._finish_upsert()
        self._write(self._clustered(rows), "overwrite")

    def replace_folders(self, rows: DataFrame, scope: PartitionScope = ()) -> None:
        """Overwrite the partitions present in ``rows`` and truncate the others in ``scope``.

        Without a scope, a rerun that produces no rows for a partition would leave stale data.
        """
        self._finish_upsert()
        old_files = {
            partition_dir: filesystem.glob(self.spark, f"{partition_dir}/*.parquet")
            for partition_dir in self._folder_paths(scope)
        }
        self._swap_in(rows)
        file_schema = StructType(
            [field for field in self.schema if field.name not in self.folders]
        )
        for partition_dir, files in old_files.items():
            if files and filesystem.exists(self.spark, files[0]):
                empty_frame(self.spark, file_schema).write.mode("overwrite").parquet(
                    partition_dir
                )

    def upsert(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert ``rows`` on ``key_cols``, one row per key, rewriting only changed partitions.

        A key must always map to the same partition. Merged partitions are first written to a
        write-ahead journal, so a crash during the overwrite loses no data. The next write replays
        the pending journal before making its own changes, so a replay never overwrites newer rows.
        """
        self._finish_upsert()
        if not self.exists():
            self.replace_folders(rows)
            return
        with cached(rows.select(self.schema.names)) as source_df:
            source_partitions = self._folders_of(source_df)
            if not source_partitions:
                return
            target_df = self.read_folders(_widen_to_path_safe_scope(source_partitions))
            changed_partitions = self._folders_of(source_df.subtract(target_df))
            if not changed_partitions:
                return
            merged_df = join_null_safe(
                target_df, source_df, key_cols, "left_anti"
            ).unionByName(source_df)
            self._journal.overwrite(
                merged_df.where(_partition_filter(changed_partitions))
            )
        filesystem.touch(self.spark, f"{self._journal.path}/_PENDING")
        self._finish_upsert()

    @property
    def _journal(self) -> "Table":
        return Table(self.spark, f"{self.path}.journal", self.schema)

    def _finish_upsert(self) -> None:
        pending_marker = f"{self._journal.path}/_PENDING"
        if filesystem.exists(self.spark, pending_marker):
            self._swap_in(self._journal.read())
            filesystem.rename(
                self.spark, pending_marker, f"{self._journal.path}/_APPLIED"
            )

    def _swap_in(self, rows: DataFrame) -> None:
        self._write(self._clustered(rows), "overwrite", only_touched=True)

    def _folders_of(self, rows: DataFrame) -> PartitionScope:
        return [row.asDict() for row in rows.select(*self.folders).distinct().collect()]

    def _folder_paths(self, scope: PartitionScope) -> list[str]:
        if not scope or not self.exists():
            return []
        if _widen_to_path_safe_scope(scope) != list(scope):
            raise ValueError(
                f"folders can only be selected by plain names, not by {scope}"
            )
        patterns = {
            "/".join(f"{column}={spec.get(column, '*')}" for column in self.folders)
            for spec in scope
        }
        return [
            path
            for pattern in sorted(patterns)
            for path in filesystem.glob(self.spark, f"{self.path}/{pattern}")
        ]

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Cluster rows by partition to avoid small files; rebalancing splits large partitions."""
        rows = rows.select(self.schema.names)
        if self.small_folders:
            return rows.repartition(
                self.spark.sparkContext.defaultParallelism, *self.folders
            )
        return _rebalance(rows, self.folders) if self.folders else rows

    def _write(self, rows: DataFrame, mode: str, only_touched: bool = False) -> None:
        overwrite_mode = "dynamic" if only_touched else "static"
        writer = rows.write.mode(mode).option("partitionOverwriteMode", overwrite_mode)
        writer.partitionBy(*self.folders).parquet(self.path)


@dataclass(frozen=True)
class AtomicTable:
    """A table that is overwritten atomically, even with rows derived from the table itself.

    Versions alternate between two directories, and a version is committed once its marker file
    exists. The current version therefore stays readable until the next is committed, partial
    writes are never read, and at most two versions are stored.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def version(self) -> int:
        """Return the latest committed version number (0-based), or -1 if there is none."""
        markers = filesystem.glob(self.spark, f"{self.path}/slot-*/_VERSION-*")
        return max((int(marker.rpartition("-")[2]) for marker in markers), default=-1)

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        version = self.version()
        return (
            self._slot(version).read()
            if version >= 0
            else empty_frame(self.spark, self.schema)
        )

    def stage(self, rows: DataFrame) -> int:
        """Write the next version without committing it, and return its version number."""
        version = self.version() + 1
        self._slot(version).overwrite(rows)
        return version

    def replace(self, rows: DataFrame) -> None:
        """Write and commit the next version."""
        version = self.stage(rows)
        filesystem.touch(self.spark, f"{self._slot(version).path}/_VERSION-{version}")

    def _slot(self, version: int) -> Table:
        return Table(self.spark, f"{self.path}/slot-{version % 2}", self.schema)


def _rebalance(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance partitions for writing, unless AQE is disabled, as in stateful streams."""
    aqe_enabled = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return rows.hint("rebalance", *columns) if aqe_enabled else rows


def _widen_to_path_safe_scope(scope: PartitionScope) -> PartitionScope:
    """Widen ``scope`` by keeping only partition columns whose values need no path escaping."""
    safe_cols = [
        column
        for column in scope[0]
        if all(_PATH_SAFE_VALUE.fullmatch(str(spec[column])) for spec in scope)
    ]
    return [{column: spec[column] for column in safe_cols} for spec in scope]


def _partition_filter(scope: PartitionScope) -> Column:
    """Build a predicate for ``scope`` that Spark can use for partition pruning."""
    partition_cols = list(scope[0])
    partition_keys = {
        "/".join(str(spec[column]) for column in partition_cols) for spec in scope
    }
    return F.concat_ws("/", *partition_cols).isin(sorted(partition_keys))
