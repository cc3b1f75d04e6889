"""Binary storage for a tokenized corpus, compressed per document with a shared dictionary.

A store is a folder containing the dictionary, shard files ordered by ``doc_id``, and a manifest.
Each task attempt writes uniquely named shards. Spark commits the manifest last, and it lists only
shards from successful attempts, so a lost executor leaves nothing but orphan files.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom import filesystem
from quoteloom.llm.batches import (
    MEGABYTE,
    Batches,
    first_id_of_task,
    unpack_token_ids,
    cache_per_worker,
)
from quoteloom.llm.id_encoder import TokenIdEncoder
from quoteloom.llm.rows import ROW_KEY, row_key
from quoteloom.llm.running_sums import with_running_sums
from quoteloom.llm.text import text_or_empty
from quoteloom.llm.token_shards import Document, ShardFiles
from quoteloom.scratch import materialize
from quoteloom.session import get_shuffle_partitions

DICTIONARY_FILE = "dictionary.zdict"
MANIFEST_FOLDER = "manifest"

_SHARD_SCHEMA = "shard long, file string, n_documents long, n_tokens long, first_id long, last_id long"
_DOCUMENTS_PER_BATCH = 256


@dataclass(frozen=True)
class StoreSettings:
    """Settings for writing a token store.

    The dictionary is trained on a hash-based sample of up to ``sample_documents`` texts, each no
    larger than ``sample_bytes``. The sample affects only the compression ratio.
    """

    end_id: int = 0
    dictionary_bytes: int = 112 * 1024
    sample_documents: int = 2000
    sample_bytes: int = 8192
    shard_bytes: int = 64 * MEGABYTE


@dataclass(frozen=True)
class TokenStore:
    """A folder of token ids on a filesystem accessible to both Spark and PyArrow."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str,
        settings: StoreSettings = StoreSettings(),
    ) -> None:
        """Tokenize all documents and write them to the folder, which must not already exist.

        A null or empty text is stored as just the end token id. Rows that share a ``doc_id`` are
        all stored, ordered by text hash, and rows with a null ``doc_id`` come last.
        """
        if filesystem.exists(self.spark, self.folder):
            raise FileExistsError(self.folder)
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        get_encoder = cache_per_worker(
            self.spark, lambda: TokenIdEncoder(definition, settings.end_id)
        )
        texts = documents.select(*row_key(), text_or_empty().alias("text"))

        dictionary = _train_dictionary(texts, get_encoder, settings)
        filesystem.write_bytes(
            self.spark, f"{self.folder}/{DICTIONARY_FILE}", dictionary
        )
        shards = _write_shards(texts, self.folder, dictionary, get_encoder, settings)
        with_sums = with_running_sums(shards, [], ["shard"], ["n_tokens"])
        start = (F.col("n_tokens_so_far") - F.col("n_tokens")).alias("start")
        with_sums.select(*shards.columns, start).write.parquet(
            f"{self.folder}/{MANIFEST_FOLDER}"
        )

    def manifest(self) -> DataFrame:
        """Return one row per shard with its file, counts, ``doc_id`` range and token offset."""
        return self.spark.read.parquet(f"{self.folder}/{MANIFEST_FOLDER}")

    def read(
        self, doc_ids: Sequence[int] | None = None, packed: bool = False
    ) -> DataFrame:
        """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

        If ``doc_ids`` is given, only those documents' frames are read. ``ids`` is an array, or a
        binary value of little-endian unsigned 32-bit integers if ``packed`` is true.
        """
        folder, shards = self.folder, self.manifest()
        dictionary = filesystem.read_bytes(self.spark, f"{folder}/{DICTIONARY_FILE}")
        requested_ids = None if doc_ids is None else list(doc_ids)
        if requested_ids is not None:
            in_range = F.exists(
                F.lit(requested_ids).cast("array<long>"),
                lambda doc_id: doc_id.between(F.col("first_id"), F.col("last_id")),
            )
            shards = shards.filter(in_range)

        def read_shards(batches: Batches) -> Batches:
            files = ShardFiles(folder, dictionary)
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                for rows in batched(
                    files.read(shard["file"], requested_ids), _DOCUMENTS_PER_BATCH
                ):
                    yield _to_record_batch(rows, shard["start"], packed)

        ids_type = "binary" if packed else "array<int>"
        return (
            shards.select("file", "start")
            .repartition(get_shuffle_partitions(self.spark))
            .mapInArrow(
                read_shards, f"doc_id long, start long, n_tokens long, ids {ids_type}"
            )
        )


def _train_dictionary(
    texts: DataFrame, get_encoder: Callable[[], TokenIdEncoder], settings: StoreSettings
) -> bytes:
    """Train a zstandard dictionary on serialized token ids; empty if the sample is too small."""
    row_hash = F.xxhash64(*ROW_KEY)
    n_buckets = texts.count() // (2 * settings.sample_documents) + 1
    sample = (
        texts.filter(F.octet_length("text").between(1, settings.sample_bytes))
        .filter(F.pmod(row_hash, F.lit(n_buckets)) == 0)
        .orderBy(row_hash)
        .limit(settings.sample_documents)
    )

    def train(batches: Batches) -> Batches:
        id_type = f"<u{get_encoder().id_bytes}"
        arrays = [
            ids.astype(id_type).tobytes() for _, ids in get_encoder().documents(batches)
        ]
        try:
            dictionary = zstandard.train_dictionary(
                settings.dictionary_bytes, arrays, k=200, d=6
            )
        except zstandard.ZstdError:
            return
        yield pa.record_batch({"dictionary": [dictionary.as_bytes()]})

    rows = sample.mapInArrow(train, "dictionary binary").collect()
    return bytes(rows[0].dictionary) if rows else b""


def _write_shards(
    texts: DataFrame,
    folder: str,
    dictionary: bytes,
    get_encoder: Callable[[], TokenIdEncoder],
    settings: StoreSettings,
) -> DataFrame:
    """Write range partitions in parallel and return one row per shard, numbered in sort order."""

    def write_partition(batches: Batches) -> Batches:
        files = ShardFiles(folder, dictionary)
        documents = get_encoder().documents(batches)
        for shard_id, first_document in enumerate(documents, first_id_of_task()):
            name = f"shard-{shard_id:016x}-{uuid4().hex[:12]}.tokens"
            remaining = chain([first_document], documents)
            index = files.write(
                name, remaining, get_encoder().id_bytes, settings.shard_bytes
            )
            doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
            yield pa.record_batch(
                {
                    "shard": [shard_id],
                    "file": [name],
                    "n_documents": [len(index)],
                    "n_tokens": [int(index["n_tokens"].sum())],
                    "first_id": pa.array(doc_ids[:1], pa.int64()),
                    "last_id": pa.array(doc_ids[-1:], pa.int64()),
                }
            )

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.col("text_hash")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(
        sorted_texts.mapInArrow(write_partition, _SHARD_SCHEMA), "shards"
    )


def _to_record_batch(
    rows: Sequence[tuple[int, Document]], offset: int, packed: bool
) -> pa.RecordBatch:
    ids = [ids.astype("<u4").tobytes() for _, (_, ids) in rows]
    return pa.record_batch(
        {
            "doc_id": pa.array([doc_id for _, (doc_id, _) in rows], pa.int64()),
            "start": [offset + start for start, _ in rows],
            "n_tokens": [len(content) // 4 for content in ids],
            "ids": ids if packed else unpack_token_ids(ids),
        }
    )
