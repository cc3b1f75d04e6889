"""Small synthetic corpora for tests."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "text_hash",
        "document",
        "kept",
        "size",
        "count",
        "key",
        "row",
        "rank",
        "block",
        "words",
    ),
    *(
        "copies",
        "wanted",
        "ids",
        "spans",
        "chunks",
        "n_chunks",
        "score",
        "_partition",
        "a.b",
    ),
)

_FUNCTION_WORDS = [
    "the",
    "of",
    "and",
    "to",
    "a",
    "in",
    "is",
    "it",
    "that",
    "was",
    "for",
    "on",
]
_SYLLABLES = [
    "ba",
    "ren",
    "to",
    "mi",
    "sal",
    "ke",
    "or",
    "un",
    "dri",
    "pel",
    "vo",
    "nth",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(seed: int, num_words: int) -> str:
    """Generate text that mimics natural language by mixing function words with random words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + "." * (index % 12 == 11) for index in range(num_words)
    )


def make_edge_case_documents() -> list[Doc]:
    """Return documents covering nulls, blank and very long texts, duplicate rows and a reused ID."""
    duplicate_doc = Doc(9005, generate_text(9005, 60))
    return [
        Doc(9000, None),
        Doc(9001, ""),
        Doc(9002, " \t\n\v\f\r"),
        Doc(9003, generate_text(9003, 70), None, None),
        Doc(9004, generate_text(9004, 30_000)),
        duplicate_doc,
        duplicate_doc,
        Doc(9005, generate_text(9006, 60)),
        Doc(None, generate_text(9007, 60)),
        Doc(-9008, "Ünïcödé\xa0STAYS 😀 one word \x00 \x1c 中文"),
        Doc(None, None, None, None),
    ]


def make_documents_df(
    spark: SparkSession, docs: Sequence[Doc], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with operator column names."""
    table = pa.Table.from_pylist([doc._asdict() for doc in docs], DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array([name] * len(docs), pa.string()))
    return spark.createDataFrame(table).coalesce(partitions)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns).collect())


def run_sql(statement: str, **tables: pa.Table) -> list[tuple]:
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(statement).fetchall()
