"""SentencePiece encoding and decoding built on the ``tokenizers`` library, with parity checks."""

import os
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quoteloom.llm.batches import (
    MEGABYTE,
    Batches,
    split_batches_by_size,
    cache_per_worker,
)
from quoteloom.llm.character_map import CharacterMap
from quoteloom.llm.piece_model import (
    SPACE_MARKER,
    build_encoder,
    build_normalizer,
    parse_model,
    get_piece_bytes,
    get_user_defined_pieces,
)
from quoteloom.llm.segment_cache import BoundaryFinder, SegmentCache
from quoteloom.llm.text import text_or_empty

_SEGMENT_DELIMITERS = b" .,;:!?"
_BATCH_BYTES = 2 * MEGABYTE
_ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")


class PieceCodec:
    """Encodes and decodes batches with a SentencePiece model converted to ``tokenizers``.

    Texts are split into words at boundaries that no piece can span, and each distinct word is
    encoded once. Every encoded segment and every text's normalization is checked against the
    SentencePiece library, so the parity check covers each text in full. After the first mismatch,
    full texts are compared to identify the affected ones. Unigram models always need the full-text
    comparison, because the library's tie-breaking depends on rounding in a score accumulated over
    the whole text.
    """

    def __init__(self, model_bytes: bytes) -> None:
        model = parse_model(model_bytes)
        spec = model.normalizer_spec
        self._has_prefix = spec.add_dummy_prefix
        self._map_characters = CharacterMap(
            spec.precompiled_charsmap, get_user_defined_pieces(model)
        )
        spec.precompiled_charsmap = b""
        piece_bytes = get_piece_bytes(model)
        self._surfaces = pa.array(piece_bytes, pa.large_binary())
        self._tokenizer = build_encoder(model)
        self._normalize = build_normalizer(spec).normalize_str
        self._original = SentencePieceProcessor(model_proto=model_bytes)
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self._original_on_segments = SentencePieceProcessor(
            model_proto=model.SerializeToString()
        )
        sizes = [
            len(s) * (p.type != p.UNKNOWN) for s, p in zip(piece_bytes, model.pieces)
        ]
        self._cache = SegmentCache(
            _build_boundary_finder(piece_bytes), self._encode_and_verify, sizes
        )
        self._segments_suffice = model.trainer_spec.model_type == model.trainer_spec.BPE

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, list[bool]]:
        """Return each text's token ids and whether they match the SentencePiece library's."""
        mapped = map(self._map_characters, texts)
        normalized = [
            self._normalize(text).replace(SPACE_MARKER, " ") for text in mapped
        ]
        ids = self._cache.encode(pa.array(normalized, pa.large_string()))
        return ids, list(map(self._has_parity, texts, normalized, ids))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        piece_bytes = self._surfaces.take(ids.flatten())
        _, offsets, content = piece_bytes.buffers()
        id_bounds = np.cumsum([0, *pc.list_value_length(ids).to_numpy()])
        bounds = np.frombuffer(offsets, np.int64)[id_bounds]
        texts = [
            _decode_utf8(content[start:end].to_pybytes())
            for start, end in pairwise(bounds)
        ]
        return [text.removeprefix(" ") for text in texts] if self._has_prefix else texts

    def _encode_and_verify(self, segments: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            segments, add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        self._segments_suffice &= ids == self._original_on_segments.encode(
            segments, num_threads=1
        )
        return ids

    def _has_parity(self, text: str, normalized: str, ids: pa.ListScalar) -> bool:
        same_input = self._original.normalize(text) == normalized.replace(
            " ", SPACE_MARKER
        )
        return (
            same_input and self._segments_suffice
        ) or ids.as_py() == self._original.encode(text)


def encode_pieces(documents: DataFrame, model_file: str, threads: int = 2) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens``, ``parity`` and ``round_trip`` for each document.

    ``parity`` is true if the SentencePiece library produces the same ids. ``round_trip`` is true if
    the ids decode to the original text, which fails if the model's normalizer changes the text or
    it contains a literal space marker. Null or empty texts have no ids, control piece names are
    treated as plain text, and duplicate rows are encoded independently. No shuffle is needed. Each
    task uses ``threads`` threads; set ``spark.task.cpus`` to match on a busy cluster.
    """
    get_codec = _make_codec_provider(
        documents.sparkSession, Path(model_file).read_bytes(), threads
    )

    def encode(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            texts = batch["text"].to_pylist()
            ids, parity = get_codec().encode(texts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                    "parity": parity,
                    "round_trip": [
                        a == b for a, b in zip(texts, get_codec().decode(ids))
                    ],
                }
            )

    return documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        encode,
        "doc_id long, ids array<int>, n_tokens long, parity boolean, round_trip boolean",
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` to ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are skipped, and each
    byte piece that is not part of a valid UTF-8 sequence is replaced with U+FFFD.
    """
    model_bytes = Path(model_file).read_bytes()
    get_codec = _make_codec_provider(encoded.sparkSession, model_bytes, threads=1)
    max_id = len(parse_model(model_bytes).pieces) - 1

    def decode(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, MEGABYTE, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    ids = F.filter(
        F.coalesce("ids", F.array()), lambda token_id: token_id.between(0, max_id)
    )
    cleaned = encoded.select(
        F.col("doc_id").cast("long"), ids.cast("array<int>").alias("ids")
    )
    return cleaned.mapInArrow(decode, "doc_id long, text string")


def _make_codec_provider(
    spark: SparkSession, model_bytes: bytes, threads: int
) -> Callable[[], PieceCodec]:
    parse_model(model_bytes)

    def build_codec() -> PieceCodec:
        # tokenizers sizes its thread pool from these variables when a worker first encodes a batch.
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        return PieceCodec(model_bytes)

    return cache_per_worker(spark, build_codec)


def _build_boundary_finder(piece_bytes: list[bytes]) -> BoundaryFinder:
    """Build a finder that splits before a delimiter unless a piece contains that byte pair."""
    can_split = np.zeros((256, 256), bool)
    can_split[
        :, [byte for byte in _SEGMENT_DELIMITERS if bytes([byte]) in piece_bytes]
    ] = True
    for pair in {pair for piece in piece_bytes for pair in pairwise(piece)}:
        can_split[pair] = False

    def find_boundaries(content: np.ndarray) -> np.ndarray:
        is_boundary = can_split.any(axis=0)[content]
        positions = np.flatnonzero(is_boundary)
        is_boundary[positions] = can_split[content[positions - 1], content[positions]]
        return is_boundary

    return find_boundaries


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", content.decode(errors="surrogateescape"))
