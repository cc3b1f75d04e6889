"""Encode documents as token IDs using the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

from quoteloom.llm.batches import MEGABYTE, Batches, split_batches_by_size
from quoteloom.llm.segment_cache import BoundaryFinder, SegmentCache
from quoteloom.llm.token_shards import Document

_PUNCTUATION = ".,;:!?"
# Bytes that never start a Unicode whitespace character in UTF-8.
_NON_WHITESPACE_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
_BATCH_BYTES = 4 * MEGABYTE


class TokenIdEncoder:
    """Encodes texts as token IDs, caching each word's encoding for byte-level tokenizers."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level token has one character per byte.
        token_lengths = np.zeros(max(end_id, *vocabulary.values()) + 1, np.int64)
        token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self.id_bytes = 2 if len(token_lengths) <= 1 << 16 else 4
        self._cache = SegmentCache(
            _build_boundary_finder(json.loads(tokenizer_json)),
            self._encode,
            token_lengths,
        )

    def documents(self, batches: Batches) -> Iterator[Document]:
        """Yield each row's ``doc_id`` and token IDs, with the end-of-document ID appended."""
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            encoded = self._cache.encode(batch["text"])
            token_ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_pylist()
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets)
            ):
                yield doc_id, np.append(token_ids[start:end], self._end_id)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _build_boundary_finder(config: dict) -> BoundaryFinder:
    """Build a function that finds where text can be split without changing its tokenization.

    The byte-level regex splits before the last space of a run and after a run of letters. Texts
    are left unsplit for other tokenizer types, or if an added token could span such a boundary.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", ())
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        or any(
            set(token["content"]) & set(f" {_PUNCTUATION}") for token in added_tokens
        )
    ):
        return partial(np.zeros_like, dtype=bool)

    starts_word, is_letter, is_punct = np.zeros((3, 256), bool)
    starts_word[_NON_WHITESPACE_BYTES] = True
    starts_word[[token["content"].encode()[0] for token in added_tokens]] = False
    is_letter[list(string.ascii_letters.encode())] = True
    is_punct[list(_PUNCTUATION.encode())] = True

    def find_boundaries(content: np.ndarray) -> np.ndarray:
        mask = content <= ord(max(_PUNCTUATION))
        indices = np.flatnonzero(mask)
        before, current, after = (
            content.take(indices + step, mode="clip") for step in (-1, 0, 1)
        )
        mask[indices] = (current == ord(" ")) & starts_word[after] | is_punct[
            current
        ] & is_letter[before]
        return mask

    return find_boundaries
