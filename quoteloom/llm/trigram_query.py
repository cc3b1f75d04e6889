"""Extract the trigrams that a text must contain to match a regular expression.

A query is a trigram, ``AllOf`` or ``AnyOf``. It can produce false positives but never false
negatives. Trigrams are lowercase and contain only printable ASCII characters.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser

# Size limits for enumerating the exact strings that a subpattern can match.
_MAX_STRINGS = 32
_MAX_CLASS_SIZE = 8

# Patterns are parsed in Python but executed in Java. The two dialects disagree on nested and
# intersected character classes, octal escapes, "{,n}" and flags other than i, m and s.
_DIALECT_DEPENDENT = re.compile(
    r"(?<!\\)\[\^?\]?(?:\\.|[^\\\]])*\[|\\\\\[|&&|\\0|\\\d\d|\{,|\(\?[-ims]*[a-hj-ln-rt-zA-Z]"
)


@dataclass(frozen=True)
class AllOf:
    """Logical AND of subqueries. Matches everything if ``parts`` is empty."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of subqueries."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())

# Analysis result for a subpattern: the exact set of strings it can match, or a fallback query.
_MatchInfo = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Return the pattern's query, or ``MATCH_ALL`` if it requires no trigram or is unsupported."""
    if _DIALECT_DEPENDENT.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Concatenate the nodes' string sets, starting a new segment when inexact or too large."""
    segments: list[_MatchInfo] = []
    strings = {""}
    for node in nodes:
        match_info = _analyze_node(*node)
        if not isinstance(match_info, set):
            segments += [strings, match_info]
            strings = {""}
        elif len(strings) * len(match_info) > _MAX_STRINGS:
            segments.append(strings)
            strings = match_info
        else:
            strings = {prefix + suffix for prefix in strings for suffix in match_info}
    return _all_of(map(_as_query, [*segments, strings])) if segments else strings


def _analyze_node(opcode: object, argument: object) -> _MatchInfo:
    match opcode, argument:
        case _parser.LITERAL, code if " " <= chr(code) <= "~":
            return {chr(code).lower()}
        case _parser.RANGE, (low, high) if high - low < _MAX_CLASS_SIZE:
            return _analyze_alternation(
                [_analyze_node(_parser.LITERAL, code) for code in range(low, high + 1)]
            )
        case _parser.IN, members:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case _parser.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case _parser.SUBPATTERN, (*_, body):
            return _analyze_sequence(body)
        case _parser.MAX_REPEAT | _parser.MIN_REPEAT, (min_count, max_count, body):
            return _analyze_repeat(list(body), min_count, max_count)
    return MATCH_ALL


def _analyze_repeat(body: list[tuple], min_count: int, max_count: int) -> _MatchInfo:
    if (min_count, max_count) == (0, 1):
        return _analyze_alternation([{""}, _analyze_sequence(body)])
    # Repetitions beyond the third add no new trigrams.
    match_info = _analyze_sequence(body * min(min_count, 3))
    return match_info if min_count == max_count <= 3 else _as_query(match_info)


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
