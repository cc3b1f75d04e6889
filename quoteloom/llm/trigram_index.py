"""Inverted index from trigrams to documents, built with DataFrame operations only.

Posting lists are stored as bitmaps, one per block of 64 consecutive ids. This avoids skew even for
a trigram that occurs in every document, and lets postings be intersected with bitwise operations.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.rows import attach
from quoteloom.llm.trigram_query import AllOf, Query, trigrams_in


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Return ``trigram``, ``block`` and ``members`` for each byte trigram of the lowercased texts.

    Persist the index to reuse it across scans. Otherwise, Spark builds only the postings that the
    queries reference. Rows with the same id share a bit, and a null id is treated as 0.
    """
    content = F.lower("text").cast("binary").alias("content")
    start_positions = F.sequence(F.lit(1), F.length("content") - 2)
    return (
        documents.filter(F.octet_length("text") >= 3)
        .select(_bitmap_block().alias("block"), _bitmap_mask().alias("bit"), content)
        .withColumn("start", F.explode(start_positions))
        .select(
            "block", "bit", F.substring("content", F.col("start"), 3).alias("trigram")
        )
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("members"))
    )


def with_candidate_flags(
    df: DataFrame, index: DataFrame, queries: Sequence[Query]
) -> DataFrame:
    """Add a ``candidate`` array flagging which queries match the row's ``doc_id`` in the index."""
    query_trigrams = sorted(set().union(*map(trigrams_in, queries)))
    trigram = F.col("trigram").cast("string")
    block_matches = (
        index.filter(trigram.isin(query_trigrams))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(trigram, "members"))).alias(
                "postings"
            )
        )
        .select("block", F.array(*map(_members, queries)).alias("matching"))
    )
    flags = [
        F.coalesce(
            F.col("matching")[i].bitwiseAND(_bitmap_mask()) != 0,
            F.lit(not trigrams_in(query)),
        )
        for i, query in enumerate(queries)
    ]
    joined = attach(
        df.withColumn("block", _bitmap_block()), block_matches, ["block"], "left"
    )
    return joined.select(*df.columns, F.array(*flags).alias("candidate"))


def _members(query: Query) -> Column:
    """Return the bitmap of the documents in a block that match the query."""
    empty_bitmap = F.lit(0).cast("long")
    full_bitmap = F.lit(-1).cast("long")
    if isinstance(query, str):
        return F.coalesce(F.col("postings")[query], empty_bitmap)
    bitmaps = map(_members, query.parts)
    if isinstance(query, AllOf):
        return reduce(lambda a, b: a.bitwiseAND(b), bitmaps, full_bitmap)
    return reduce(lambda a, b: a.bitwiseOR(b), bitmaps, empty_bitmap)


def _bitmap_block() -> Column:
    return F.shiftright(_doc_id_or_zero(), 6)


def _bitmap_mask() -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), _doc_id_or_zero().bitwiseAND(63).cast("int")
    )


def _doc_id_or_zero() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
