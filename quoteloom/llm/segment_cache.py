"""A token id cache for text segments that can be tokenized independently."""

from collections.abc import Callable, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quoteloom.llm.batches import MEGABYTE

# Enough for about 1.5 million words and their token ids.
CACHE_BYTES = 64 * MEGABYTE
_MAX_SEGMENT_BYTES = 32
_SEGMENTS_PER_CALL = 64

# Maps UTF-8 bytes to a mask of safe split points: no token can span the boundary before a marked
# byte. The mask does not have to include every such boundary.
BoundaryFinder = Callable[[np.ndarray], np.ndarray]


class SegmentCache:
    """Caches token ids per segment until full, without eviction, as frequent segments appear early.

    The output matches encoding each full text, regardless of the cache contents. ``token_bytes``
    gives the number of text bytes that each token id represents.
    """

    def __init__(
        self,
        find_boundaries: BoundaryFinder,
        encode: Callable[[list[str]], Sequence[list[int]]],
        token_bytes: Sequence[int],
        capacity: int = CACHE_BYTES,
    ) -> None:
        self._find_cuts = find_boundaries
        self._encode = encode
        self._token_bytes = np.array(token_bytes)
        self._capacity = capacity
        self._segments = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        content, text_bounds = _unpack_binary_array(texts)
        is_boundary = self._cuts(content, text_bounds)
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        segments = _build_binary_array(content, bounds).dictionary_encode()
        ids, id_bounds = _unpack_binary_array(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        offsets = id_bounds[np.searchsorted(bounds, text_bounds)] // 4
        return pa.ListArray.from_arrays(offsets, ids.view(np.int32))

    def _cuts(self, content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mark split points in concatenated texts, except any that may depend on the next text."""
        is_boundary = np.append(self._find_cuts(content), False)
        is_boundary[bounds - 1] = False
        return is_boundary

    def _look_up(self, unique_segments: pa.Array) -> pa.Array:
        # Build the hash table on the batch and probe it with the cache, which is far larger.
        batch_indices = pc.index_in(self._segments, unique_segments)
        hits = batch_indices.drop_null().to_numpy()
        ids = self._ids.filter(batch_indices.is_valid())
        misses = np.delete(np.arange(len(unique_segments)), hits)
        if len(misses):
            segments = unique_segments.take(misses)
            new_ids = self._encode_new(segments)
            self._remember(segments, new_ids)
            ids = pa.concat_arrays([ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _remember(self, segments: pa.Array, ids: pa.Array) -> None:
        if self._segments.nbytes + self._ids.nbytes < self._capacity:
            is_cacheable = pc.less_equal(pc.binary_length(segments), _MAX_SEGMENT_BYTES)
            self._segments = pa.concat_arrays(
                [self._segments, segments.filter(is_cacheable)]
            )
            self._ids = pa.concat_arrays([self._ids, ids.filter(is_cacheable)])

    def _encode_new(self, segments: pa.Array) -> pa.Array:
        """Encode uncached segments, concatenated at safe boundaries to reduce per-text overhead.

        Token byte lengths are used to map the ids back to segments. If the lengths do not line up,
        for example because of unknown characters, fall back to encoding each segment separately.
        """
        content, bounds = _unpack_binary_array(segments)
        is_break = ~self._cuts(content, bounds)[bounds]
        is_break[::_SEGMENTS_PER_CALL] = True
        ids, chunk_bounds = self._encode_pieces(content, bounds[is_break])
        token_bounds = np.append(0, np.cumsum(self._token_bytes[ids]))
        id_bounds = np.searchsorted(token_bounds, bounds)
        if (id_bounds[is_break] != chunk_bounds).any() or (
            token_bounds[id_bounds] != bounds
        ).any():
            ids, id_bounds = self._encode_pieces(content, bounds)
        return _build_binary_array(ids.view(np.uint8), 4 * id_bounds)

    def _encode_pieces(
        self, content: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        text = content.tobytes()
        encoded = self._encode(
            [text[a:b].decode() for a, b in pairwise(bounds.tolist())]
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return ids, np.cumsum([0, *map(len, encoded)])


def _unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _build_binary_array(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
