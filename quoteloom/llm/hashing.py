"""64-bit hashing of words and n-grams, with compact serialization for shuffles."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from quoteloom.llm.batches import MEGABYTE

# Corresponds to a few million words, whose hashes a single task can easily sort.
TEXT_BYTES_PER_RANGE = 16 * MEGABYTE

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + _GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes of all ASCII-lowercased words and each text's offsets."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    codes = encoded.indices.to_numpy()
    # Exclude the empty tokens produced by leading or trailing whitespace.
    is_word = codes != encoded.dictionary.index("").as_py()
    word_offsets = np.concatenate([[0], np.cumsum(is_word)])
    return hashes[codes[is_word]], word_offsets[tokens.offsets.to_numpy()]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    windows = hashes
    for offset in range(1, width):
        windows = mix64(windows[:-1]) + hashes[offset:]
    return windows


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    (boundaries,) = is_boundary.nonzero()
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) spans into one concatenated array of indices."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


@dataclass(frozen=True)
class HashRangePartitioner:
    """Partitions the 64-bit hash space into equal ranges, each processed by one task."""

    count: int

    @classmethod
    def for_text(
        cls, text_bytes: int, bytes_per_range: int = TEXT_BYTES_PER_RANGE
    ) -> Self:
        """Create a partitioner sized for the n-grams in ``text_bytes`` bytes of text."""
        return cls(text_bytes // bytes_per_range + 1)

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate hashes to the range prefix plus 32 bits, so that under 0.1% of keys collide."""
        unused_bits = 32 - self.count.bit_length()
        return hashes >> unused_bits << unused_bits

    def cut(self, sorted_hashes: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Yield the ID and slice of each range present in the sorted hashes."""
        range_ids = (sorted_hashes >> 32) * np.uint64(self.count) >> 32
        for start, end in pairwise([*find_runs(range_ids)[0], len(sorted_hashes)]):
            yield int(range_ids[start]), slice(start, end)


def pack_hashes(sorted_hashes: np.ndarray, *columns: np.ndarray) -> bytes:
    """Compress sorted hashes and their associated non-negative integer columns.

    Hashes are delta-encoded, and all values are byte-shuffled (grouped by byte significance) so
    that constant bytes compress to almost nothing.
    """
    deltas = np.diff(sorted_hashes, prepend=np.uint64(0))
    table = np.stack([deltas, *columns], dtype="<u8", casting="unsafe")
    planes = table.view(np.uint8).reshape(len(table), -1, 8).transpose(0, 2, 1)
    # On a transposed view, ``tobytes`` is many times slower than ``copy``.
    return zstandard.compress(planes.copy().tobytes(), 1)


def unpack_hashes(blobs: Iterable[bytes], num_columns: int) -> np.ndarray:
    """Decompress and concatenate blobs into an array: hashes in row 0, then one row per column."""
    tables = [np.empty((num_columns + 1, 0), np.uint64)]
    for blob in blobs:
        planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(
            num_columns + 1, 8, -1
        )
        table = np.stack(planes.swapaxes(0, 1), axis=2).view("<u8")[:, :, 0]
        np.cumsum(table[0], out=table[0])
        tables.append(table)
    return np.concatenate(tables, axis=1)
