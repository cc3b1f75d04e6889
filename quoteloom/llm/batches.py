"""Helpers for tasks that process Arrow batches of documents."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]

MEGABYTE = 1024 * 1024

_ID_BITS_PER_TASK = 36


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], target_size: int, column: str = "text"
) -> Batches:
    """Split batches so that each holds about ``target_size`` bytes or list elements in ``column``.

    The column must not contain nulls. Rows are never split, so a large row can push its batch over
    the target size.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_fn(batch[column]).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(cumulative_sizes // target_size, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def first_id_of_task() -> int:
    """Return the start of the current task's id range, offset by partition to avoid collisions."""
    return TaskContext.get().partitionId() << _ID_BITS_PER_TASK


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily builds and caches one object per Python worker.

    Each worker keeps its own copy of a broadcast value between tasks, which serves as the cache.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def unpack_token_ids(packed: Sequence[bytes]) -> pa.ListArray:
    """Unpack little-endian int32 buffers into lists of token ids."""
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), "<i4"))
