"""Exact deduplication using an extendible hash index on shared storage.

Texts are duplicates if they match after removing ASCII whitespace. The index stores each distinct
text once, in the bucket selected by its hash prefix. It consists of versioned bucket directories
and bucket files. Adding documents rewrites only the affected buckets to new paths (copy-on-write)
and then commits a new directory version, so a failed run leaves the index unchanged.
"""

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quoteloom import filesystem
from quoteloom.llm.batches import (
    MEGABYTE,
    Batches,
    split_batches_by_size,
    first_id_of_task,
)
from quoteloom.llm.hash_directory import KEY_BITS, MAX_DEPTH, BucketDirectory
from quoteloom.llm.rows import apply_copy_counts, attach, row_key
from quoteloom.llm.text import text_or_empty
from quoteloom.scratch import ScratchTables, materialize, scratch_folder
from quoteloom.session import get_shuffle_partitions

_WHITE_SPACE = b" \t\n\v\f\r"

# Duplicates within a batch share a ``ticket``: the row ID of their representative, which is the
# only row that carries the content.
_STAGED_ROW_SCHEMA = pa.schema(
    dict.fromkeys(
        ["row", "doc_id", "text_hash", "n_chars", "ticket", "key", "copies"], pa.int64()
    )
    | {"size": pa.int64(), "digest": pa.binary(), "content": pa.binary()}
)
# ``tickets`` lists the representative rows that matched the entry when its bucket was last written.
_INDEX_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(
        ["bucket", "key", "size", "keep_id", "keep_row", "group_size"], pa.int64()
    )
    | {"tickets": pa.list_(pa.int64()), "content": pa.binary()}
)
_CANDIDATE_COLUMNS = ("key", "size", "ticket", "doc_id", "n_chars", "copies", "content")
_ENTRIES_PER_BATCH = 256


@dataclass(frozen=True)
class HashIndex:
    """Persistent index of distinct texts. Supports one writer at a time and never deletes data.

    A bucket is split when its texts exceed ``bucket_bytes``. Lowering ``key_bits`` causes more hash
    collisions without affecting results; it must stay constant for the lifetime of an index.
    """

    spark: SparkSession
    folder: str
    bucket_bytes: int = 32 * MEGABYTE
    key_bits: int = KEY_BITS

    def add(self, documents: DataFrame) -> DataFrame:
        """Index the documents and return results in the format of ``find_exact_duplicates``.

        If a text is already indexed, the existing document is retained and ``group_size`` includes
        the previously added rows.
        """
        texts = documents.select(*row_key(), text_or_empty().alias("text"))
        texts = texts.withColumns(
            {"n_chars": F.length("text"), "text": F.col("text").cast("binary")}
        )
        stage = partial(_stage, key_bits=self.key_bits)
        with ScratchTables(self.spark) as tables:
            staged = tables.store(
                texts.mapInArrow(stage, from_arrow_schema(_STAGED_ROW_SCHEMA)), "staged"
            )
            directory = self.directory()
            entries = self._insert(
                staged.where("row = ticket").select(*_CANDIDATE_COLUMNS), directory
            )
            results = materialize(_build_dedup_results(staged, entries), "duplicates")
        next_version = max(self._directories(), default=0) + 1
        directory_df = self.spark.createDataFrame(directory.to_table())
        directory_df.write.parquet(f"{self.folder}/directory-{next_version}")
        return results

    def directory(self) -> BucketDirectory:
        """Load the latest committed directory, defaulting to a single empty bucket."""
        for _, path in sorted(self._directories().items(), reverse=True):
            if filesystem.exists(self.spark, f"{path}/_SUCCESS"):
                return BucketDirectory.from_table(
                    self.spark.read.parquet(path).toArrow()
                )
        return BucketDirectory()

    def _directories(self) -> dict[int, str]:
        paths = filesystem.children(self.spark, self.folder, "directory-")
        return {int(path.rpartition("-")[2]): path for path in paths}

    def _insert(self, candidates: DataFrame, directory: BucketDirectory) -> DataFrame:
        """Upsert candidates, update the directory, and return the rewritten buckets' entries."""
        affected = directory.buckets_with(
            _compute_bytes_per_prefix(candidates, directory.depth)
        )
        stored = self._entries(
            [directory.files.pop(b) for b in affected if b in directory.files]
        )
        existing = stored.selectExpr(
            "key", "size", "keep_id doc_id", "group_size copies", "content"
        )
        candidates = candidates.unionByName(existing, allowMissingColumns=True)

        buckets_needed = (
            candidates.agg(F.sum("size")).first()[0] or 0
        ) // self.bucket_bytes
        depth = min(max(directory.depth, buckets_needed.bit_length()) + 3, MAX_DEPTH)
        prefix_sizes = _compute_bytes_per_prefix(candidates, depth)
        directory.split_overfull(prefix_sizes, self.bucket_bytes)
        buckets = directory.buckets_with(prefix_sizes)

        generation = f"buckets-{uuid4().hex}"
        if buckets:
            entries = _partition_by_bucket(candidates, directory, buckets).mapInArrow(
                _build_index_entries, from_arrow_schema(_INDEX_ENTRY_SCHEMA)
            )
            entries.write.parquet(
                f"{self.folder}/{generation}", partitionBy="bucket", compression="zstd"
            )
        directory.files.update(
            {bucket: f"{generation}/bucket={bucket}" for bucket in buckets}
        )
        return self._entries([generation] if buckets else [])

    def _entries(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(from_arrow_schema(_INDEX_ENTRY_SCHEMA))
        paths = [f"{self.folder}/{folder}" for folder in folders]
        return reader.parquet(*paths, recursiveFileLookup=True)


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Each duplicate group retains the row with the most characters, breaking ties by smallest
    ``doc_id``. Exactly one row per group is ``kept``, even if rows are identical. Null, empty and
    blank texts form one group. The digest is computed on the text with whitespace removed.
    """
    with scratch_folder(documents.sparkSession, "hash-index") as folder:
        return HashIndex(documents.sparkSession, folder).add(documents)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents retained by ``find_exact_duplicates``, preserving all columns."""
    return apply_copy_counts(documents, find_exact_duplicates(documents), "kept")


def _stage(batches: Batches, key_bits: int) -> Batches:
    """Hash texts and pre-aggregate duplicates per batch, so a hot key cannot overload a task."""
    first_row_id = first_id_of_task()
    for batch in split_batches_by_size(batches, 16 * MEGABYTE):
        rows = batch.to_pylist()
        groups: dict[bytes, list[dict]] = {}
        for row_id, row in enumerate(rows, first_row_id):
            row["row"] = row_id
            groups.setdefault(row.pop("text").translate(None, _WHITE_SPACE), []).append(
                row
            )
        first_row_id += len(rows)
        for content, group in groups.items():
            digest = hashlib.sha256(content).digest()
            key = int.from_bytes(digest[:8]) >> (64 - key_bits) << (KEY_BITS - key_bits)
            representative = min(
                group,
                key=lambda r: (-r["n_chars"], r["doc_id"] is None, r["doc_id"] or 0),
            )
            representative.update(
                key=key, copies=len(group), size=len(content) + 1, content=content
            )
            for row in group:
                row.update(ticket=representative["row"], digest=digest)
        yield pa.RecordBatch.from_pylist(rows, _STAGED_ROW_SCHEMA)


def _compute_bytes_per_prefix(candidates: DataFrame, depth: int) -> np.ndarray:
    """Return the total size in bytes of the distinct texts for each ``depth``-bit key prefix."""
    slot = F.shiftright("key", KEY_BITS - depth).alias("slot")
    totals = (
        candidates.select("key", "size").distinct().groupBy(slot).sum("size").toArrow()
    )
    prefix_sizes = np.zeros(1 << depth, np.int64)
    prefix_sizes[totals[0].to_numpy()] = totals[1].to_numpy()
    return prefix_sizes


def _partition_by_bucket(
    candidates: DataFrame, directory: BucketDirectory, buckets: list[int]
) -> DataFrame:
    """Range-partition candidates by bucket and sort by key, then by retention priority."""
    spark = candidates.sparkSession
    num_partitions = min(len(buckets), get_shuffle_partitions(spark))
    partition_lookup = spark.createDataFrame(
        pa.table(
            {
                "bucket": buckets,
                "owner": [
                    i * num_partitions // len(buckets) for i in range(len(buckets))
                ],
                "slots": [list(directory.slots_of(bucket)) for bucket in buckets],
            }
        )
    ).select("bucket", "owner", F.explode("slots").alias("slot"))
    with_slots = candidates.withColumn(
        "slot", F.shiftright("key", KEY_BITS - directory.depth)
    )
    # Existing entries have a null ``n_chars``, so they sort before all new candidates.
    priority_order = [
        F.desc_nulls_first("n_chars"),
        F.asc_nulls_last("doc_id"),
        "ticket",
    ]
    return (
        attach(with_slots, partition_lookup, ["slot"])
        .repartitionById(num_partitions, F.col("owner").cast("int"))
        .sortWithinPartitions("key", *priority_order)
    )


def _build_index_entries(batches: Batches) -> Batches:
    """Stream a partition's candidates into index entries, one key's collision chain at a time."""
    candidates = chain.from_iterable(
        b.to_pylist() for b in split_batches_by_size(batches, MEGABYTE, "content")
    )
    entries = chain.from_iterable(
        _deduplicate_by_content(group)
        for _, group in groupby(candidates, itemgetter("key"))
    )
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, _INDEX_ENTRY_SCHEMA)


def _deduplicate_by_content(candidates: Iterable[dict]) -> Iterator[dict]:
    """Merge one key's candidates into one entry per distinct content, comparing byte for byte."""
    entries: list[dict] = []
    for candidate in candidates:
        entry = next((e for e in entries if e["content"] == candidate["content"]), None)
        if entry is None:
            entry = candidate | {
                "keep_id": candidate["doc_id"],
                "keep_row": candidate["ticket"],
            }
            entry.update(group_size=0, tickets=array("q"))
            entries.append(entry)
        entry["group_size"] += candidate["copies"]
        if candidate["ticket"] is not None:
            entry["tickets"].append(candidate["ticket"])
    return (
        entry | {"tickets": np.array(entry["tickets"], np.int64)} for entry in entries
    )


def _build_dedup_results(staged: DataFrame, entries: DataFrame) -> DataFrame:
    group_lookup = entries.select(
        F.explode("tickets").alias("ticket"), "keep_id", "keep_row", "group_size"
    )
    return staged.join(group_lookup, "ticket").select(
        *("doc_id", "keep_id", "group_size"),
        F.col("row").eqNullSafe(F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )
