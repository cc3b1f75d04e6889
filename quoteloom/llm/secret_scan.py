"""Secret scanning with a trigram index, using only DataFrame operations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.text import let, text_or_empty
from quoteloom.llm.trigram_index import build_trigram_index, with_candidate_flags
from quoteloom.llm.trigram_query import build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regular expression that must not match the empty string.

    A match is reported only if capture group ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", "gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", "[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]{6,}@"),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (``kind``, ``start``, ``end``) of each document.

    Each rule's required trigrams are looked up in ``index`` (built with ``build_trigram_index`` by
    default), and its regex runs only on the candidates. Rules with no required trigrams run on all
    texts. Matches of one rule are leftmost and non-overlapping; matches of different rules may
    overlap. A span covers the full match, as zero-based, end-exclusive code point offsets. Spans
    are sorted by start, then by rule order. Null or empty texts have no spans, and duplicate rows
    are scanned independently.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    flagged = with_candidate_flags(
        texts, build_trigram_index(texts) if index is None else index, queries
    )
    spans_by_rule = [
        F.when(F.col("candidate")[rule_index], _find_match_spans(rule, rule_index))
        for rule_index, rule in enumerate(rules)
    ]
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_rule))))
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(*(span[f].alias(f) for f in ("kind", "start", "end"))),
    )
    return flagged.select("doc_id", spans.alias("spans"))


def _find_match_spans(rule: SecretRule, rule_index: int) -> Column:
    """Find the rule's spans in ``text``, deriving offsets from cumulative match and gap lengths."""
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda s: F.length(s))

    def build_spans(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(F.split(text, rule.pattern)), 1, F.size(match_lengths)
        )
        ends = _running_sums(
            F.zip_with(gap_lengths, match_lengths, lambda gap, size: gap + size)
        )
        spans = F.zip_with(ends, match_lengths, build_span)
        group_lengths = get_lengths(F.regexp_extract_all(text, pattern, rule.group))
        valid_spans = F.zip_with(
            spans, group_lengths, lambda s, n: F.when(n >= rule.min_length, s)
        )
        return F.when(F.size(match_lengths) > 0, F.array_compact(valid_spans))

    def build_span(end: Column, length: Column) -> Column:
        return F.struct(
            (end - length).alias("start"),
            F.lit(rule_index).alias("rule"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )

    return let(get_lengths(F.regexp_extract_all(text, pattern, 0)), build_spans)


def _running_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending to an array takes quadratic time."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    def scan(arr: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr)).cast("int")), arr, add_shifted
        )

    return let(values, scan)
