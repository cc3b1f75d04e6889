"""Base class for streaming jobs, with helpers for query lifecycle and progress logging."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quoteloom import filesystem
from quoteloom.session import (
    SHUFFLE_PARTITIONS,
    session_settings,
    get_shuffle_partitions,
)

log = logging.getLogger(__name__)

_STREAM_SETTINGS = {
    # Watermarked timestamps pass through pandas as local times; UTC avoids DST ambiguity.
    "spark.sql.session.timeZone": "UTC",
    # RocksDB keeps state off-heap, and changelog checkpointing avoids a snapshot upload per batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config on startup, so queries must not start concurrently.
_START_LOCK = threading.Lock()

_PROGRESS_LOG_INTERVAL_S = 10
_SHARDS_PER_PARTITION = 4


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``folder``.

    Restarting with the same folder resumes from the checkpoint.
    """

    # Whether output waits for a watermark. If so, a bounded replay must end by advancing it.
    waits_for_clock = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output the job has written so far."""

    def state_shards(self) -> int:
        """Return the shard count for keyed state, sized for the cluster on first start only."""
        if markers := filesystem.children(self.spark, self.folder, "_SHARDS-"):
            return int(markers[0].rpartition("-")[2])
        num_shards = get_shuffle_partitions(self.spark) * _SHARDS_PER_PARTITION
        filesystem.touch(self.spark, f"{self.folder}/_SHARDS-{num_shards}")
        return num_shards

    def start(self, source: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query on ``source``, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = self.writer(source).option("checkpointLocation", self.checkpoint)
        settings = _STREAM_SETTINGS | {
            SHUFFLE_PARTITIONS: str(get_shuffle_partitions(self.spark))
        }
        with _START_LOCK, session_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()


@contextmanager
def running(
    jobs: Sequence[StreamJob], source: DataFrame, **trigger: Any
) -> Iterator[list[StreamingQuery]]:
    """Run the jobs concurrently, yield their queries, and stop them all on exit."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(source, **trigger))
            stack.callback(queries[-1].stop)
        yield queries


def follow(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate or one fails, logging their observed metrics."""
    last_batch_ids = {query.id: -1 for query in queries}
    active = list(queries)
    while active:
        active[0].awaitTermination(_PROGRESS_LOG_INTERVAL_S)
        active = [query for query in queries if query.isActive]
        for query in queries:
            if exc := query.exception():
                raise exc
            last_batch_ids[query.id] = _log_progress(query, last_batch_ids[query.id])


def drain(jobs: Sequence[StreamJob], source: DataFrame) -> None:
    """Run the jobs on all data currently available in ``source``, then stop them."""
    with running(jobs, source, availableNow=True) as queries:
        follow(queries)


def _log_progress(query: StreamingQuery, last_batch: int) -> int:
    """Log non-empty micro-batches after ``last_batch`` and return the last batch ID logged."""
    for progress in query.recentProgress:
        if progress.batchId <= last_batch or not progress.numInputRows:
            continue
        last_batch = progress.batchId
        for name, metrics in progress.observedMetrics.items():
            log.info("batch %d, %s: %s", last_batch, name, metrics.asDict())
        if num_late := sum(
            op.numRowsDroppedByWatermark for op in progress.stateOperators
        ):
            log.warning(
                "batch %d: %d updates came after their window had closed",
                last_batch,
                num_late,
            )
    return last_batch
