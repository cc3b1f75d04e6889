"""Idempotent sinks that store each micro-batch once, even if Spark replays it."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quoteloom import filesystem
from quoteloom.functions.times import time_literal, utc_now
from quoteloom.operators.joins import join_null_safe
from quoteloom.operators.ordering import first_per_key
from quoteloom.schemas import LONG, TEXT, TIME, record
from quoteloom.scratch import transient_scratch
from quoteloom.sources.tables import AtomicTable, Table, empty_frame
from quoteloom.streaming.delivery import Receiver, deliver_messages

log = logging.getLogger(__name__)


class KeyedTable:
    """A merge-on-read table with one row per ``key``; micro-batches write only changed rows.

    Changes go to a ring buffer of directories and are compacted into a base table when it fills.
    The full table is thus rewritten once every ``ring`` batches, and no directory is ever deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        ring: int = 64,
    ) -> None:
        self.path = path
        self._spark = spark
        self._base = AtomicTable(spark, f"{path}/base", schema)
        self._change = record(schema, batch_id=LONG)
        self._key = key
        self._ring = ring

    def version(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return max(self._change_folders(), default=-1)

    def writer(self, aggregates_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts a streaming aggregate into this table."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= self.version():
                _force_evaluation(batch_df)
            self.upsert(batch_df, batch_id)

        return aggregates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows idempotently. Must be called for every batch."""
        if batch_id > self.version():
            # Use twice as many slots so an interrupted compaction can be deferred to a later batch.
            slot = batch_id % (2 * self._ring)
            change_table = Table(
                self._spark, f"{self.path}/changes-{slot}", self._change
            )
            change_table.overwrite(
                updates_df.withColumn("batch_id", F.lit(batch_id).cast(LONG))
            )
            filesystem.touch(self._spark, f"{change_table.path}/_BATCH-{batch_id}")
        if batch_id + 1 >= self._first_unfolded() + self._ring:
            self._fold()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        changes_df = self._unfolded_changes()
        unchanged_df = join_null_safe(
            self._base.read(), changes_df, self._key, "left_anti"
        )
        return unchanged_df.unionByName(self._latest(changes_df))

    def _fold(self) -> None:
        self._base.replace(self.read())

    def _folds(self) -> int:
        return self._base.version() + 1

    def _first_unfolded(self) -> int:
        return self._folds() * self._ring

    def _unfolded_changes(self) -> DataFrame:
        first_batch_id = self._first_unfolded()
        change_dirs = [
            path
            for batch_id, path in self._change_folders().items()
            if batch_id >= first_batch_id
        ]
        if not change_dirs:
            return empty_frame(self._spark, self._change)
        return self._spark.read.schema(self._change).parquet(*change_dirs)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return first_per_key(changes_df, self._key, [F.desc("batch_id")]).drop(
            "batch_id"
        )

    def _change_folders(self) -> dict[int, str]:
        markers = filesystem.glob(self._spark, f"{self.path}/changes-*/_BATCH-*")
        return {
            int(path.rpartition("-")[2]): path.rpartition("/")[0] for path in markers
        }


class PartitionedKeyedTable(KeyedTable):
    """A :class:`KeyedTable` partitioned by ``day``; compaction rewrites only changed partitions.

    A key must always map to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        day: str,
        ring: int = 64,
    ) -> None:
        super().__init__(spark, path, schema, key, ring)
        self._base = Table(spark, f"{path}/base", schema, (day,))

    def _fold(self) -> None:
        num_compactions = self._folds()
        marker_prefix = f"{self.path}/_FOLDS"
        self._base.upsert(self._latest(self._unfolded_changes()), self._key)
        if num_compactions:
            filesystem.rename(
                self._spark,
                f"{marker_prefix}-{num_compactions}",
                f"{marker_prefix}-{num_compactions + 1}",
            )
        else:
            filesystem.touch(self._spark, f"{marker_prefix}-1")

    def _folds(self) -> int:
        markers = filesystem.children(self._spark, self.path, "_FOLDS-")
        return max((int(marker.rpartition("-")[2]) for marker in markers), default=0)


def foreach_batch_with_state(
    stream_df: DataFrame,
    state: AtomicTable | KeyedTable,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Call ``process_batch`` for each micro-batch not yet committed to ``state``.

    ``process_batch`` must write its output idempotently and update ``state`` once, as its last
    step. State versions then equal batch IDs, so a replayed batch either starts from the same state
    or is skipped. Scratch tables are cleaned up after each batch.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = state.version()
        if version == batch_id - 1:
            with transient_scratch(batch_df.sparkSession):
                process_batch(batch_df, batch_id)
        elif version == batch_id:
            _force_evaluation(batch_df)
        else:
            raise RuntimeError(
                f"{state.path} is at batch {version}, the stream at {batch_id}"
            )

    return stream_df.writeStream.foreachBatch(on_batch)


def _force_evaluation(df: DataFrame) -> None:
    """Run a no-op write, because Spark commits its state store only for evaluated batches."""
    df.write.save(format="noop", mode="overwrite")


class BatchLog:
    """An append-only table partitioned by batch ID; a replayed batch overwrites its partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._table = Table(spark, path, record(schema, batch_id=LONG), ("batch_id",))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        self._table.replace_folders(batch_df.withColumn("batch_id", F.lit(batch_id)))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return all rows, or only those for ``batch_id`` if given."""
        if batch_id is None:
            return self._table.read().drop("batch_id")
        return self._table.read_folders([{"batch_id": batch_id}]).drop("batch_id")


@dataclass(frozen=True)
class Outlet:
    """Alert outputs besides the log: an optional ``receiver`` and, with ``echo``, the console."""

    receiver: Receiver | None = None
    echo: bool = False


class AlertSink:
    """A sink that formats and sends each alert, then logs it with its delivery status and time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        text: Column,
        outlet: Outlet,
    ) -> None:
        log_schema = record(schema, alert_text=TEXT, status=TEXT, emitted_at=TIME)
        self._log = BatchLog(spark, path, log_schema)
        self._text = text
        self._outlet = outlet
        if outlet.receiver is None:
            log.warning("no receiver is configured; alerts are only stored in %s", path)

    def writer(self, alerts_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that sends alerts to this sink."""
        return alerts_df.writeStream.foreachBatch(self.write)

    def write(self, alerts_df: DataFrame, batch_id: int) -> None:
        """Deliver and store the alerts of one micro-batch."""
        observation = Observation()
        failed_count = F.count_if(F.col("status") == "failed").alias("failed")
        delivery_df = (
            alerts_df.withColumns(
                {"alert_text": self._text, "emitted_at": time_literal(utc_now())}
            )
            .withColumn("status", deliver_messages("alert_text", self._outlet.receiver))
            .observe(observation, F.count("*").alias("alerts"), failed_count)
        )
        self._log.write(delivery_df, batch_id)
        counts = observation.get
        level = logging.ERROR if counts["failed"] else logging.INFO
        log.log(
            level,
            "batch %d: %d alerts, %d failed deliveries",
            batch_id,
            *counts.values(),
        )
        if self._outlet.echo and counts["alerts"]:
            for alert in (
                self._log.read(batch_id).select("alert_text").toLocalIterator()
            ):
                print(alert.alert_text, end="\n\n")

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return all logged alerts, or only those for ``batch_id`` if given."""
        return self._log.read(batch_id)
