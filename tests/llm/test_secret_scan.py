import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm import queries
from quoteloom.llm.secret_scan import DEFAULT_RULES, FORMAT_RULES, scan_secrets
from quoteloom.llm.trigram_index import build_trigram_index
from quoteloom.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from quoteloom.scratch import materialize
from tests.llm.corpora import (
    Doc,
    make_documents_df,
    make_edge_case_documents,
    sort_rows,
)

# All credentials below are fake test data.
SECRETS = [
    "😀 é PassWord = 'hunter2hunter2' and API_KEY\":\"abcd/efg+h",
    "token=secret: abcdefghij apikey:1234567 passwd:12345678",
    "AKIA" + "A" * 11 + " AKIA" + "B" * 12 + " akia" + "C" * 12,
    "f" * 31 + " " + "0" * 32 + " token=" + "ab" * 20,
    "-----BEGIN TEST PRIVATE KEY-----\nghp_" + "x" * 36 + " xoxb-not-a-real-token",
    "sk_live_" + "x" * 16 + " AIza" + "x" * 35 + " eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "db://someone:notreal@host.test",
    " ".join(f"secret={i:08d}" for i in range(3000)),
    "a token of a secret password",
    "ab",
]
CORPUS = [
    *(Doc(63 * i - 64, text) for i, text in enumerate(SECRETS)),
    Doc(None, SECRETS[0]),
    Doc(9005, SECRETS[2]),
    *make_edge_case_documents(),
]
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
GENERIC_REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
ALL_REFERENCE_RULES = GENERIC_REFERENCE_RULES + [
    (rule.kind, f"(?a){rule.pattern}", 0, 1) for rule in FORMAT_RULES
]

REGEX_ATOMS = st.sampled_from(
    ["a", "b", "C", "abc", "[ab]", "[^a]", "[a-c]", ".", r"\d", "é"]
)
PATTERNS = st.recursive(
    REGEX_ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=5).map("".join)
    | st.tuples(inner, inner).map(lambda pair: "({}|{})".format(*pair))
    | st.tuples(inner, st.sampled_from(["?", "{0,2}", "{1,3}", "{2}", "{4}"])).map(
        lambda pair: "(?:{}){}".format(*pair)
    ),
    max_leaves=8,
)


def find_expected_spans(text: str | None, rules: list[tuple]) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def holds(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(part, text) for part in query.parts
    )


def test_builds_expected_trigram_queries_for_known_patterns():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert build_trigram_query("ab[cd]") == AnyOf(frozenset({"abc", "abd"}))
    assert build_trigram_query("abc.*xyz(foo)?.") == AllOf(
        frozenset({"abc", AnyOf(frozenset({"xyz", build_trigram_query("xyzfoo")}))})
    )
    for pattern in [
        "[0-9a-f]+",
        "abc|x",
        "(abc)*",
        r"abc\p{L}",
        "[a[b]]cde",
        "(?x)a b c d",
    ]:
        assert build_trigram_query(pattern) == MATCH_ALL
    unindexed = [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ]
    assert unindexed == ["hex"]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert holds(
        build_trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_spans_match_full_scan(spark):
    rows = scan_secrets(make_documents_df(spark, CORPUS)).collect()
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.spans))) for row in rows
    ) == sort_rows(
        (doc.doc_id, find_expected_spans(doc.text, ALL_REFERENCE_RULES))
        for doc in CORPUS
    )
    assert {span.kind for row in rows for span in row.spans} == {
        r.kind for r in DEFAULT_RULES
    }


def test_indexed_rules_scan_only_documents_in_prebuilt_index(spark):
    documents_df = make_documents_df(spark, [Doc(1, SECRETS[3]), Doc(2, SECRETS[3])])
    index_df = materialize(
        build_trigram_index(documents_df.filter("doc_id = 1")), "trigrams"
    )
    rows = scan_secrets(documents_df, index=index_df).collect()
    kinds_by_id = {row.doc_id: {span.kind for span in row.spans} for row in rows}
    assert kinds_by_id == {1: {"assign", "hex"}, 2: {"hex"}}


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_documents_df(spark, [])).count() == 0


def test_sample_corpus_matches_full_scan(spark, sample_corpus, sample_documents):
    def build_expected_row(doc: dict) -> tuple:
        generic_spans, all_spans = (
            find_expected_spans(doc["text"], rules)
            for rules in (GENERIC_REFERENCE_RULES, ALL_REFERENCE_RULES)
        )
        counts = [
            sum(span[0] == kind for span in generic_spans)
            for kind, *_ in GENERIC_REFERENCE_RULES
        ]
        serialized = [
            ",".join("{}:{}:{}".format(*s) for s in spans)
            for spans in (generic_spans, all_spans)
        ]
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized[0].encode()).hexdigest(),
            serialized[1],
        )

    rows = queries.secret_spans(spark, sample_corpus).collect()
    assert sort_rows(rows) == sort_rows(
        map(build_expected_row, sample_documents.to_pylist())
    )
    assert any(row.spans for row in rows)


def test_scan_requires_at_least_one_rule(spark):
    with pytest.raises(ValueError, match="at least one rule"):
        scan_secrets(make_documents_df(spark, []), rules=[])
