"""Helpers for joining operator results back to documents whose ids may be null or duplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.text import text_or_empty
from quoteloom.operators.joins import Lookup

ROW_KEY = ("doc_id", "text_hash")


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns; the hash distinguishes different texts that share an id."""
    return [
        F.col("doc_id").cast("long"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def doc_id_sort_key(*tie_breakers: str) -> Column:
    """Return a struct that sorts by ``doc_id`` (nulls last), then by ``tie_breakers``."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *tie_breakers)


def attach(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` to a possibly skewed ``df`` using null-safe key equality.

    The lookup table is materialized to measure its size, and broadcast if it is small. Otherwise
    the join is salted, with each row's salt derived from its source partition id.
    """
    with_partition_id = df.withColumn("_partition", F.spark_partition_id())
    return (
        Lookup(lookup_df, keys)
        .attach(with_partition_id, ["_partition"], how)
        .drop("_partition")
    )


def apply_copy_counts(
    documents: DataFrame,
    copy_counts: DataFrame,
    count_col: str,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Drop or replicate documents according to their copy counts, preserving all columns.

    ``copy_counts`` has one row per document, keyed by ``ROW_KEY`` and the ``also_by`` columns. Its
    ``count_col`` column is a number, or a boolean for keep or drop. Rows that share a key are
    indistinguishable: if their total count changes, all copies use the row whose JSON sorts first.
    """
    keys = [*ROW_KEY, *also_by]
    changes = (
        copy_counts.groupBy(*keys)
        .agg(
            F.count("*").alias("present"),
            F.sum(F.col(count_col).cast("int")).alias("wanted"),
        )
        .filter("present != wanted")
    )
    keyed = documents.select(*row_key(), *also_by, F.struct("*").alias("document"))
    joined = attach(keyed, changes, keys, "left")
    selected = joined.filter("present IS NULL OR present = 1").select(
        "document", "wanted"
    )
    needs_dedup = "present > 1 AND wanted > 0"
    if not changes.filter(needs_dedup).isEmpty():
        first_document = F.min_by("document", F.to_json("document")).alias("document")
        deduplicated = (
            joined.filter(needs_dedup).groupBy(*keys, "wanted").agg(first_document)
        )
        selected = selected.unionByName(deduplicated.select("document", "wanted"))
    repeats = F.array_repeat(F.lit(0), F.coalesce("wanted", F.lit(1)).cast("int"))
    return selected.select("document", F.explode(repeats)).select("document.*")
