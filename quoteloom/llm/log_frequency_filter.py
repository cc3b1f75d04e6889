"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A count c is quantized to level 1 + floor(log2 c), and its key is inserted once for each level up to
that one. A lookup probes successive levels until one is absent. It never underestimates the level,
and overestimates it with the filter's false-positive rate for each additional level. All bits of an
entry are stored in one 64-bit word, so a probe costs one memory access.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from quoteloom.llm.hashing import mix64

_BITS_SET_PER_ENTRY = 5
_MAX_LEVEL = 63
_LEVEL_SALTS = mix64(np.arange(_MAX_LEVEL + 1, dtype=np.uint64))


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to log-scale levels: 0 for 0, 1 for 1, 2 for 2-3, 3 for 4-7 and so on."""
    return np.frexp(counts)[1]


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.where(levels > 0, 0.75 * np.exp2(levels, dtype=np.float64) - 0.5, 0.0)


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A Bloom filter that stores quantized counts for 64-bit keys without storing the keys."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, bits_per_entry: int) -> Self:
        """Size and populate a filter from distinct keys and their counts."""
        levels = quantize_counts(counts)
        bloom_filter = cls(
            np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
        )
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(bloom_filter.words, *bloom_filter._bits_of(keys, level))
        return bloom_filter

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's estimated level. Absent keys get 0, barring false positives."""
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(1, _MAX_LEVEL + 1):
            word_indices, masks = self._bits_of(keys[active_indices], level)
            active_indices = active_indices[self.words[word_indices] & masks == masks]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels

    def _bits_of(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys ^ _LEVEL_SALTS[level])
        masks = np.zeros_like(hashes)
        for i in range(_BITS_SET_PER_ENTRY):
            masks |= np.uint64(1) << (hashes >> 6 * i & 63)
        return ((hashes >> 32) * np.uint64(len(self.words)) >> 32).view(np.int64), masks
