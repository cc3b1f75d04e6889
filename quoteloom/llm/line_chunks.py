"""Deduplicate multi-line passages across a corpus using only DataFrame operations.

Texts are split with content-defined chunking. A repeated passage is therefore split at the same
lines wherever it appears, producing identical chunks except at its edges.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.columns import prevent_inlining
from quoteloom.llm.rows import ROW_KEY, attach, doc_id_sort_key, row_key
from quoteloom.llm.text import WHITE_SPACE, let, indices_where, total, text_or_empty
from quoteloom.operators.joins import join_null_safe
from quoteloom.scratch import ScratchTables, materialize


@dataclass(frozen=True)
class ChunkSettings:
    """Settings for content-defined chunking.

    A chunk ends where the rolling hash of the last ``window_lines`` lines is a local minimum within
    ``radius`` lines. Chunks have more than ``radius`` lines, and ``2 * radius + 1`` on average.
    """

    window_lines: int = 2
    radius: int = 1

    def __post_init__(self) -> None:
        if not (1 <= self.window_lines < 64 and self.radius >= 1):
            raise ValueError("window_lines must be from 1 to 63, and radius at least 1")


def split_into_chunks(
    text: Column, settings: ChunkSettings = ChunkSettings()
) -> Column:
    """Split text into chunks that reproduce the original when joined with newlines."""

    def chunk_lines(lines: Column) -> Column:
        def join_lines(start: Column, end: Column) -> Column:
            indices = F.sequence(start, end - 1)
            return F.concat_ws("\n", F.transform(indices, lambda index: lines[index]))

        def split_at(boundaries: Column) -> Column:
            return F.zip_with(
                F.array_prepend(boundaries, 0),
                F.array_append(boundaries, F.size(lines)),
                join_lines,
            )

        return let(_cuts(lines, settings), split_at)

    return let(F.split(text, "\n"), chunk_lines)


def remove_repeated_chunks(
    documents: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Remove duplicate chunks from ``text``, keeping the first occurrence in the corpus.

    Occurrences are ordered by ``doc_id``, then position. Duplicate candidates are found by hash;
    only those chunks are shuffled and compared byte by byte. Adds or overwrites ``n_chunks``,
    ``n_removed_chunks`` and ``n_removed_lines``; other columns are preserved.

    Single-line texts and whitespace-only chunks are never removed. A null text stays null, and a
    text with all its chunks removed becomes empty. Rows with the same ``doc_id`` and text are
    treated as one document and get the same result; different texts with the same ID are ordered
    by hash.
    """
    chunks = split_into_chunks(text_or_empty(), settings).alias("chunks")
    removals = _find_chunks_to_remove(documents.select(*row_key(), "text"), chunks)
    keyed_documents = documents.select(
        *row_key(), "text", F.struct("*").alias("document")
    )
    with_removals = attach(keyed_documents, removals, ROW_KEY, "left").select(
        "document", "text", chunks, F.coalesce("removed", F.array()).alias("removed")
    )

    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("chunks") - 1), "removed"
    )
    deduplicated_text = F.concat_ws("\n", F.transform(retained_indices, _chunk_at))
    removed_line_counts = F.transform(
        "removed", lambda place: F.size(F.split(_chunk_at(place), "\n"))
    )
    document = (
        F.col("document")
        .withField(
            "text",
            F.when(F.size("removed") > 0, deduplicated_text).otherwise(F.col("text")),
        )
        .withField("n_chunks", F.size("chunks").cast("long"))
        .withField("n_removed_chunks", F.size("removed").cast("long"))
        .withField("n_removed_lines", total(removed_line_counts))
    )
    return with_removals.select(document.alias("document")).select("document.*")


def _find_chunks_to_remove(texts: DataFrame, chunks: Column) -> DataFrame:
    """Return the chunk indices to drop from each affected document, in the ``removed`` column."""
    candidates = _find_duplicate_candidates(texts, chunks)
    candidate_chunks = F.transform(
        "suspects",
        lambda place: F.struct(place.alias("place"), _chunk_at(place).alias("chunk")),
    )
    first_occurrences = (
        attach(texts, candidates, ROW_KEY)
        .select(*ROW_KEY, "suspects", prevent_inlining(chunks).alias("chunks"))
        .select(*ROW_KEY, F.inline(candidate_chunks))
        .groupBy(F.xxhash64("chunk"), F.col("chunk").cast("binary"))
        .agg(F.min(doc_id_sort_key("text_hash", "place")).alias("first"))
        .groupBy("first.doc_id", "first.text_hash")
        .agg(F.collect_list("first.place").alias("firsts"))
    )
    removed_indices = F.array_except("suspects", F.coalesce("firsts", F.array())).alias(
        "removed"
    )
    joined = join_null_safe(candidates, first_occurrences, ROW_KEY, "left")
    return joined.select(*ROW_KEY, removed_indices).filter(F.size("removed") > 0)


def _find_duplicate_candidates(texts: DataFrame, chunks: Column) -> DataFrame:
    """Return, per document, the indices of chunks whose hash occurs more than once."""
    chunk = F.col("chunk")
    hashes = (
        texts.select(*ROW_KEY, F.posexplode(chunks).alias("place", "chunk"))
        .filter(chunk.contains("\n") & chunk.rlike(f"[^{WHITE_SPACE}]"))
        .select(*ROW_KEY, "place", F.xxhash64(chunk).alias("chunk_hash"))
    )
    with ScratchTables(texts.sparkSession) as tables:
        hashes = tables.store(hashes, "chunk-hashes")
        duplicate_hashes = (
            hashes.groupBy("chunk_hash").count().filter("count > 1").drop("count")
        )
        candidates = attach(hashes, duplicate_hashes, ["chunk_hash"]).groupBy(*ROW_KEY)
        return materialize(
            candidates.agg(F.collect_set("place").alias("suspects")), "suspects"
        )


def _chunk_at(place: Column) -> Column:
    return F.col("chunks")[place]


def _cuts(lines: Column, settings: ChunkSettings) -> Column:
    """Return the zero-based starting line index of every chunk except the first."""
    radius = settings.radius

    def compute_rolling_hashes(hashes: Column) -> Column:
        def hash_window(line_hash: Column, index: Column) -> Column:
            preceding_hashes = (
                _rotate_left(F.coalesce(F.get(hashes, index - lag), F.lit(0)), lag)
                for lag in range(1, settings.window_lines)
            )
            return reduce(lambda a, b: a.bitwiseXOR(b), preceding_hashes, line_hash)

        return F.transform(hashes, hash_window)

    def find_boundaries(window_hashes: Column) -> Column:
        def is_chunk_end(window_hash: Column, index: Column) -> Column:
            neighbors = [
                F.get(window_hashes, index + offset)
                for offset in range(-radius, radius + 1)
                if offset
            ]
            return index.between(radius, F.size(window_hashes) - radius - 2) & (
                window_hash < F.least(*neighbors)
            )

        return F.transform(
            indices_where(window_hashes, is_chunk_end), lambda index: index + 1
        )

    return let(
        let(F.transform(lines, lambda line: F.xxhash64(line)), compute_rolling_hashes),
        find_boundaries,
    )


def _rotate_left(value: Column, n_bits: int) -> Column:
    return F.shiftleft(value, n_bits).bitwiseOR(
        F.shiftrightunsigned(value, 64 - n_bits)
    )
