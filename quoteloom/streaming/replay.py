"""Replay an archived table through streaming jobs in arrival order."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quoteloom import filesystem
from quoteloom.functions.numbers import floor_divide
from quoteloom.functions.times import time_literal
from quoteloom.schemas import ARRIVAL_ORDER, MESSAGE, STORED_BAR
from quoteloom.scratch import scratch_folder
from quoteloom.sources.feed import END_OF_TIME, heartbeats
from quoteloom.streaming.job import StreamJob, follow, running

BATCH_ROWS_SETTING = "spark.quoteloom.replay.batchRows"
BATCH_ROWS_PER_CORE = 1_000_000
BAR_ARRIVAL_ORDER = ("written_at", "time", "symbol")


@dataclass(frozen=True)
class Replay:
    """A file stream source that replays archived data in order.

    File streams preserve order between micro-batches, but not within one. The archive is therefore
    range-partitioned by ``order``, and each range is published after the previous one has been
    processed. Batch size scales with the cluster unless :data:`BATCH_ROWS_SETTING` is set.
    """

    spark: SparkSession
    folder: str
    schema: StructType = MESSAGE
    order: tuple[str, ...] = ARRIVAL_ORDER

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the published batches."""
        filesystem.touch(self.spark, f"{self.folder}/released/_OPEN")
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(f"{self.folder}/released", recursiveFileLookup=True)

    def feed(self, archive_df: DataFrame, jobs: Sequence[StreamJob]) -> None:
        """Start the jobs once from their checkpoints, process ``archive_df``, then stop them."""
        if ranges := self._stage(archive_df):
            with running(jobs, self.stream()) as queries:
                self._release(ranges, queries)
            follow(queries)

    def publish(self, archive_df: DataFrame, queries: Sequence[StreamingQuery]) -> None:
        """Publish ``archive_df`` to queries that are already running on :meth:`stream`."""
        self._release(self._stage(archive_df), queries)

    def _stage(self, archive_df: DataFrame) -> list[str]:
        """Write each range to its own staging directory and return the paths in order."""
        num_cores = self.spark.sparkContext.defaultParallelism
        rows_per_batch = int(
            self.spark.conf.get(
                BATCH_ROWS_SETTING, str(num_cores * BATCH_ROWS_PER_CORE)
            )
        )
        num_batches = math.ceil(archive_df.count() / rows_per_batch)
        if num_batches > 1:
            partitioned_df = archive_df.repartitionByRange(
                num_batches * num_cores, *self.order
            )
        else:
            partitioned_df = archive_df.repartition(num_cores, *self.order)
        staging_dir = f"{self.folder}/staged/{uuid4().hex}"
        batched_df = partitioned_df.withColumn(
            "batch", floor_divide(F.spark_partition_id(), num_cores)
        )
        batched_df.write.partitionBy("batch").parquet(staging_dir)
        batch_dirs = filesystem.children(self.spark, staging_dir, "batch=")
        return sorted(
            batch_dirs, key=lambda batch_dir: int(batch_dir.rpartition("=")[2])
        )

    def _release(
        self, ranges: Sequence[str], queries: Sequence[StreamingQuery]
    ) -> None:
        for batch_dir in ranges:
            filesystem.rename(
                self.spark, batch_dir, f"{self.folder}/released/{uuid4().hex}"
            )
            for query in queries:
                query.processAllAvailable()


def replay_messages(messages_df: DataFrame, *jobs: StreamJob) -> None:
    """Replay a full message log through new jobs and close any windows still open at the end."""
    if any(job.waits_for_clock for job in jobs):
        messages_df = messages_df.unionByName(
            heartbeats(messages_df.sparkSession.range(1), time_literal(END_OF_TIME))
        )
    _replay_archive(messages_df, MESSAGE, ARRIVAL_ORDER, jobs)


def replay_bars(bars_df: DataFrame, *jobs: StreamJob) -> None:
    """Replay a bar history through new jobs in write order."""
    _replay_archive(bars_df, STORED_BAR, BAR_ARRIVAL_ORDER, jobs)


def _replay_archive(
    archive_df: DataFrame,
    schema: StructType,
    order_cols: tuple[str, ...],
    jobs: Sequence[StreamJob],
) -> None:
    # Reusing a checkpoint would double-count rows or permanently advance the job's event time.
    if used_dirs := [
        job.folder for job in jobs if filesystem.exists(job.spark, job.checkpoint)
    ]:
        raise FileExistsError(
            f"a replay needs new job folders, but these are in use: {used_dirs}"
        )
    with scratch_folder(archive_df.sparkSession, "replay") as replay_dir:
        Replay(archive_df.sparkSession, replay_dir, schema, order_cols).feed(
            archive_df, jobs
        )
