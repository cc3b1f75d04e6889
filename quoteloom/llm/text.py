"""Column expressions for processing document text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITE_SPACE}]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split a text into words on ASCII whitespace, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def count_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices_where(
    items: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indices of the elements that satisfy ``predicate(element, index)``."""
    return F.array_compact(
        F.transform(items, lambda item, i: F.when(predicate(item, i), i))
    )


def total(values: Column, data_type: str = "long") -> Column:
    """Return the sum of an array column as ``data_type``."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)
