"""Column expressions for exact counts of repeated lines and words within a text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteloom.llm.text import WHITE_SPACE, let, total

WINDOW_WORDS = 8
_PROBED_OFFSETS = (0, 2, 5, 7)


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    return let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def sorted_windows(words: Column) -> Column:
    """Return 8-word windows (``content``, ``start``) sorted by content, or null if none can repeat.

    A cheap prefilter on a few words per window rules out repeats in most texts. Built-in array
    functions are used because higher-order functions do not support code generation.
    """
    count = F.size(words) - WINDOW_WORDS + 1

    def zip_words(offsets: Iterable[int]) -> Column:
        return F.arrays_zip(*(F.slice(words, k + 1, count) for k in offsets)).cast(
            "array<string>"
        )

    may_repeat = F.when(
        count > 1, F.size(F.array_distinct(zip_words(_PROBED_OFFSETS))) < count
    )
    windows = F.arrays_zip(
        zip_words(range(WINDOW_WORDS)).alias("content"),
        F.sequence(F.lit(1), count).alias("start"),
    )
    return F.when(may_repeat, F.sort_array(windows))


def count_repeated_words(windows: Column) -> Column:
    """Count the words covered by any window that occurs more than once in ``sorted_windows``."""

    def is_duplicate(window: Column, index: Column) -> Column:
        before, after = (F.get(windows, index + step)["content"] for step in (-1, 1))
        return (window["content"] == before) | (window["content"] == after)

    def count_covered_words(starts: Column) -> Column:
        def count_words_until_next(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS))

        return total(F.transform(starts, count_words_until_next))

    starts = F.sort_array(F.filter(windows, is_duplicate)["start"])
    return F.coalesce(let(starts, count_covered_words), F.lit(0))
