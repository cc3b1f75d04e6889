"""Filter low-quality documents by distribution divergence, using only DataFrame operations.

Prose in a given language has a stable distribution of character classes and common words. Menus,
all-caps text, symbol noise and keyword lists deviate from it. A profile for each language is
learned from the corpus itself, and documents that diverge too far from it are rejected.
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.repetition import (
    count_duplicate_lines,
    count_repeated_words,
    sorted_windows,
)
from quoteloom.llm.rows import ROW_KEY, apply_copy_counts, attach, row_key
from quoteloom.llm.text import WHITE_SPACE, let, total, text_or_empty, split_words
from quoteloom.operators.ordering import top_ranked
from quoteloom.scratch import materialize

# Character classes. Plain letters are lowercase or caseless. Any non-whitespace character outside
# these classes counts as a symbol.
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_CAPITALS = r"\p{Lu}\p{Lt}"
_DIGITS = r"\p{N}"
_PUNCTUATION = r".,;:!?'\"¡¿…、。，！？\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}"
_MARKUP_SYMBOLS = "#*$%&|<>"

_MAX_COMMON_WORD_LENGTH = 5
_CHARACTER_CLASSES = 6
_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualitySettings:
    """Thresholds for the quality rules. Distances are Jensen-Shannon distances, from 0 to 1.

    A small sample can be far from any profile due to sampling noise alone. The character and word
    checks therefore require ``min_characters`` and ``min_profile_words`` respectively, and their
    thresholds are relaxed for short texts.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    common_words: int = 24
    max_character_distance: float = 0.18
    max_word_distance: float = 0.3
    min_characters: int = 100
    min_profile_words: int = 50
    min_language_documents: int = 5


def assess_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each document (``doc_id, text, lang``).

    ``base_failed`` flags texts with too few words, including null and empty texts, or too many
    words in repeated 8-word windows. ``character_distance`` and ``word_distance`` are measured
    against the language's profiles, and ``reason`` names the first rule that failed.

    If the text is too short for a check or its language has too few eligible documents, the
    distance is null and the check is skipped. Documents with a null ``lang`` share one character
    profile and have no word profile. Duplicate rows are counted separately, and ties in word
    frequency are broken by code point.
    """
    texts = documents.select(
        *row_key(), F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    with_common_words = attach(
        texts, _find_common_words(texts, settings.common_words), ["lang"], "left"
    )
    metrics = materialize(_compute_text_metrics(with_common_words, settings), "quality")

    is_too_short = F.col("n_words") < settings.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > settings.max_repeat_percent * F.col(
        "n_words"
    )
    assessed = metrics.withColumn("base_failed", is_too_short | is_repetitive)
    assessed = _compare_to_profiles(
        assessed,
        _build_character_profiles(assessed.filter("NOT base_failed"), settings),
        "character",
        settings.min_characters,
        settings.max_character_distance,
    )
    assessed = _compare_to_profiles(
        assessed,
        _build_word_profiles(
            assessed.filter("NOT base_failed AND NOT character_diverges"), settings
        ),
        "word",
        settings.min_profile_words,
        settings.max_word_distance,
    )
    reason = (
        F.when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(F.col("character_diverges"), "unusual_characters")
        .when(F.col("word_diverges"), "unusual_words")
    )
    return assessed.select(
        *("doc_id", *_BASE_COUNTS, "base_failed", reason.isNull().alias("kept")),
        *(reason.alias("reason"), "character_distance", "word_distance", "text_hash"),
    )


def drop_low_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, preserving all columns."""
    return apply_copy_counts(documents, assess_quality(documents, settings), "kept")


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Normalize two histograms and return their distance, from 0 (identical) to 1 (disjoint)."""

    def bin_divergence(p: Column, q: Column) -> Column:
        p_term, q_term = (
            F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)
        )
        return (p_term + q_term) / 2

    divergence = total(
        F.zip_with(
            _normalize_histogram(left), _normalize_histogram(right), bin_divergence
        ),
        "double",
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _find_common_words(texts: DataFrame, top_n: int) -> DataFrame:
    """Return each language's most frequent short words, comma-separated, and their max byte length."""
    counts = (
        texts.select("lang", F.explode(F.split("text", " ")).alias("word"))
        .filter(F.length("word") <= _MAX_COMMON_WORD_LENGTH)
        .groupBy("lang", "word")
        .count()
    )
    # Tie the regex to the count so it runs after aggregation, once per distinct word.
    frequency = F.when(F.col("word").rlike(r"\A\p{L}+\z"), F.col("count"))
    top_words = top_ranked(
        counts.filter(frequency > 0), ["lang"], [F.desc("count"), "word"], top_n
    )
    words_csv = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "word")))["word"], ","
    )
    max_word_bytes = F.max(F.octet_length("word"))
    return top_words.groupBy("lang").agg(
        words_csv.alias("common_words"), max_word_bytes.alias("longest")
    )


def _compute_text_metrics(texts: DataFrame, settings: QualitySettings) -> DataFrame:
    """Compute the base counts and the character and word histograms in a single pass."""
    # Each step removes a character class, and the cheap first pattern removes most of the text.
    remaining_chars = _remove_characters(
        _remove_characters(F.col("text"), "a-z "), WHITE_SPACE + _PLAIN_LETTERS
    )
    tokenized = texts.withColumns(
        {"words": split_words(F.col("text")), "marks": remaining_chars}
    )
    base_metrics = tokenized.select(
        *(*ROW_KEY, "lang", "marks"),
        F.length("text").alias("n_characters"),
        (F.octet_length("text") - F.octet_length(F.concat_ws("", "words"))).alias(
            "n_spaces"
        ),
        F.size("words").alias("n_words"),
        count_duplicate_lines(F.col("text")).alias("n_dup_lines"),
        sorted_windows(F.col("words")).alias("windows"),
        _word_histogram(F.col("words"), settings.common_words).alias("word_counts"),
    )
    remainders = list(
        accumulate(
            (_CAPITALS, _PUNCTUATION, _DIGITS),
            _remove_characters,
            initial=F.col("marks"),
        )
    )
    word_chars = F.col("n_characters") - F.col("n_spaces")
    remaining_lengths = [
        F.col("n_characters"),
        word_chars,
        *map(F.length, remainders),
        F.lit(0),
    ]
    derived_columns = {
        "word_chars": word_chars,
        "n_symbols": F.length(
            _remove_characters(remainders[-1], f"^{_MARKUP_SYMBOLS}")
        ),
        "n_repeat_words": count_repeated_words(F.col("windows")),
        "character_counts": F.array(
            *(before - after for before, after in pairwise(remaining_lengths))
        ),
    }
    return base_metrics.withColumns(derived_columns).select(
        *(*ROW_KEY, "lang", "character_counts", "word_counts"),
        *(F.col(name).cast("long") for name in _BASE_COUNTS),
    )


def _word_histogram(words: Column, n_common_words: int) -> Column:
    """Count occurrences of each of the ``common_words``, with a final bin for all other words."""

    def build_histogram(matches: Column) -> Column:
        ranks = F.sequence(F.lit(1), F.lit(n_common_words))
        common_counts = F.transform(
            ranks, lambda rank: F.size(matches) - F.size(F.array_remove(matches, rank))
        )
        return F.array_append(common_counts, F.size(words) - F.size(matches))

    short_words = F.filter(words, lambda word: F.octet_length(word) <= F.col("longest"))
    word_ranks = F.transform(
        short_words, lambda word: F.find_in_set(word, F.col("common_words"))
    )
    return let(F.array_remove(word_ranks, 0), build_histogram)


def _remove_characters(text: Column, characters: str) -> Column:
    return F.regexp_replace(text, f"[{characters}]+", "")


def _build_character_profiles(
    metrics: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Compute the median proportion of each character class per language.

    The median is robust to a minority of low-quality documents. Proportions are rounded to three
    decimal places, so an exact median needs only 1001 counters.
    """
    proportions = metrics.select(
        "lang", _normalize_histogram(F.col("character_counts")).alias("shares")
    )
    bins = [
        F.median(F.round(F.col("shares")[index], 3))
        for index in range(_CHARACTER_CLASSES)
    ]
    return _aggregate_language_profiles(proportions, bins, settings)


def _build_word_profiles(metrics: DataFrame, settings: QualitySettings) -> DataFrame:
    """Sum the word histograms of eligible documents per language, including the other-words bin."""
    bins = [
        F.sum(F.col("word_counts")[index]) for index in range(settings.common_words + 1)
    ]
    return _aggregate_language_profiles(
        metrics.filter("lang IS NOT NULL"), bins, settings
    )


def _aggregate_language_profiles(
    df: DataFrame, bins: list[Column], settings: QualitySettings
) -> DataFrame:
    return (
        df.groupBy("lang")
        .agg(F.array(*bins).alias("profile"), F.count("*").alias("documents"))
        .filter(F.col("documents") >= settings.min_language_documents)
        .drop("documents")
    )


def _compare_to_profiles(
    df: DataFrame,
    profiles: DataFrame,
    kind: str,
    min_sample_size: int,
    max_distance: float,
) -> DataFrame:
    """Add ``<kind>_distance`` and ``<kind>_diverges`` from the ``<kind>_counts`` histograms.

    Sampling noise makes n items in k bins diverge from their true distribution by about
    (k-1)/(8 n ln 2) bits. The divergence threshold is ``max_distance`` squared plus twice that.
    """
    counts = F.col(f"{kind}_counts")
    sample_size = total(counts)
    is_comparable = F.col("profile").isNotNull() & (sample_size >= min_sample_size)
    distance = F.when(is_comparable, jensen_shannon_distance(counts, F.col("profile")))
    sampling_noise = F.try_divide(
        F.size(counts) - 1, 8 * sample_size * F.log(F.lit(2.0))
    )
    diverges = F.col(f"{kind}_distance") ** 2 > max_distance**2 + 2 * sampling_noise
    return (
        attach(df, profiles, ["lang"], "left")
        .withColumn(f"{kind}_distance", distance)
        .withColumn(f"{kind}_diverges", F.coalesce(diverges, F.lit(False)))
        .drop("profile")
    )


def _normalize_histogram(counts: Column) -> Column:
    return let(
        total(counts, "double"),
        lambda total_count: F.transform(
            counts, lambda count: F.try_divide(count, total_count)
        ),
    )
