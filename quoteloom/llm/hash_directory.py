"""Bucket directory for an extendible hash index."""

from dataclasses import dataclass, field
from typing import Self

import numpy as np
import pyarrow as pa

KEY_BITS = 63
# Caps the directory at four million slots. Beyond that, buckets grow instead of splitting, which
# is safe because tasks stream their contents.
MAX_DEPTH = 22


@dataclass
class BucketDirectory:
    """Mapping from ``depth``-bit key prefixes to buckets, and from buckets to their files.

    A bucket ID is a 1 bit followed by the common prefix of its keys: bucket 1 holds every key, and
    bucket b splits into 2b and 2b + 1. A bucket whose local depth is less than the global depth
    spans multiple slots.
    """

    slots: np.ndarray = field(default_factory=lambda: np.ones(1, np.int64))
    files: dict[int, str] = field(default_factory=dict)

    @classmethod
    def from_table(cls, table: pa.Table) -> Self:
        """Deserialize a directory from the output of ``to_table``."""
        files = dict(zip(table["bucket"].to_pylist(), table["file"].to_pylist()))
        slots = np.zeros(1 << _bucket_depth(max(files)), np.int64)
        directory = cls(slots, {bucket: file for bucket, file in files.items() if file})
        for bucket in files:
            directory._assign(bucket)
        return directory

    def to_table(self) -> pa.Table:
        """Serialize to a table of ``bucket`` and ``file``, which is null for empty buckets."""
        buckets = list(dict.fromkeys(self.slots.tolist()))
        files = pa.array([self.files.get(bucket) for bucket in buckets], pa.string())
        return pa.table({"bucket": buckets, "file": files})

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits used to select a slot."""
        return _bucket_depth(len(self.slots))

    def slots_of(self, bucket: int) -> range:
        """Return the slots that point to a bucket."""
        return _bucket_prefixes(bucket, self.depth)

    def buckets_with(self, prefix_sizes: np.ndarray) -> list[int]:
        """Return the buckets with a nonzero size in ``prefix_sizes``, in key order.

        ``prefix_sizes`` must be indexed by key prefixes of at least ``depth`` bits.
        """
        slots = np.flatnonzero(prefix_sizes) >> (
            _bucket_depth(len(prefix_sizes)) - self.depth
        )
        return list(dict.fromkeys(self.slots[slots].tolist()))

    def split_overfull(self, prefix_sizes: np.ndarray, capacity: int) -> None:
        """Split buckets until each fits ``capacity`` or covers one prefix of ``prefix_sizes``.

        Splitting a bucket that has only one slot doubles the directory.
        """
        cumulative_sizes = np.concatenate([[0], np.cumsum(prefix_sizes)])
        pending = self.buckets_with(prefix_sizes)
        while pending:
            bucket = pending.pop()
            span = _bucket_prefixes(bucket, _bucket_depth(len(prefix_sizes)))
            if (
                len(span) == 1
                or cumulative_sizes[span.stop] - cumulative_sizes[span.start]
                <= capacity
            ):
                continue
            if _bucket_depth(bucket) == self.depth:
                self.slots = np.repeat(self.slots, 2)
            for child in (2 * bucket, 2 * bucket + 1):
                self._assign(child)
                pending.append(child)

    def _assign(self, bucket: int) -> None:
        slots = self.slots_of(bucket)
        self.slots[slots.start : slots.stop] = bucket


def _bucket_depth(bucket: int) -> int:
    return bucket.bit_length() - 1


def _bucket_prefixes(bucket: int, depth: int) -> range:
    """Return the range of ``depth``-bit key prefixes covered by a bucket."""
    free_bits = depth - _bucket_depth(bucket)
    start = (bucket << free_bits) - (1 << depth)
    return range(start, start + (1 << free_bits))
