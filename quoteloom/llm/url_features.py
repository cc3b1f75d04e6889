"""Column expressions for parsing URLs and extracting lexical features."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteloom.llm.text import let, indices_where, total

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_url_parts(url: Column) -> dict[str, Column]:
    """Return ``url``, ``host`` (ASCII-lowercased) and ``path``. Missing parts are empty strings."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    return {
        "url": url,
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    }


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the numeric lexical features of a URL. Values are never null."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": _count_matches(host, "[^.]+"),
        "path_depth": _count_matches(path, "[^/]+"),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "host_hyphens": _count_matches(host, "-"),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": _count_matches(query, "[^&]+"),
        "query_length": F.length(query),
        "extension_length": F.length(F.regexp_extract(path, r"\.([^./]*)\z", 1)),
    }


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of a string in bits per character, or 0 if it is empty."""

    def entropy_from_sorted_chars(chars: Column) -> Column:
        length = F.size(chars)

        def entropy_from_runs(run_starts: Column) -> Column:
            def entropy_term(start: Column, index: Column) -> Column:
                probability = (
                    F.coalesce(F.get(run_starts, index + 1), length) - start
                ) / length
                return -probability * F.log2(probability)

            return total(F.transform(run_starts, entropy_term), "double")

        def is_run_start(char: Column, index: Column) -> Column:
            return ~char.eqNullSafe(F.get(chars, index - 1))

        return let(indices_where(chars, is_run_start), entropy_from_runs)

    return let(F.sort_array(F.split(text, "")), entropy_from_sorted_chars)


def _digit_ratio(text: Column) -> Column:
    return _count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))
