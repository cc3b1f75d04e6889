"""Word shingle sets for near-duplicate detection."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from quoteloom.llm.hashing import find_runs, hash_windows, hash_words


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    A text with fewer than ``width`` words forms a single shingle; a text with no words has none.
    """
    word_hashes, bounds = hash_words(texts)
    window_hashes = hash_windows(word_hashes, width)
    shingle_sets = []
    for start, end in pairwise(bounds.tolist()):
        if end - start < width:
            shingle_sets.append(hash_windows(word_hashes[start:end], end - start))
        else:
            sorted_hashes = np.sort(window_hashes[start : end - width + 1])
            shingle_sets.append(sorted_hashes[find_runs(sorted_hashes)[0]])
    return shingle_sets
