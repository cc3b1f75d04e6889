import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quoteloom.llm import queries
from quoteloom.llm.quality import (
    assess_quality,
    drop_low_quality,
    jensen_shannon_distance,
)
from tests.llm.corpora import (
    Doc,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    sort_rows,
    words,
)

EIGHT_WORDS = "one two three four five six seven eight"
# Synthetic low-quality texts, mapped to their expected rejection reasons.
LOW_QUALITY_TEXTS = {
    generate_text(1, 19): "too_short",
    "spam " * 200: "repetitive",
    f"{EIGHT_WORDS} {generate_text(2, 37)} {EIGHT_WORDS}": "repetitive",
    generate_text(3, 200).upper(): "unusual_characters",
    generate_text(4, 200).replace(" ", " | "): "unusual_characters",
    " ".join(
        word for word in words(generate_text(5, 600)) if len(word) > 4
    ): "unusual_words",
}
CLEAN_TEXTS = [
    *(generate_text(100 + length, length) for length in range(20, 620, 20)),
    f"{EIGHT_WORDS} {generate_text(6, 38)} {EIGHT_WORDS}",
    f"{generate_text(7, 90)}\nagain\n\n \nagain\n \nagain \nagain\n#1 <b>",
    f"{generate_text(8, 200)} {'ha ' * 9}",
]


def compute_expected_counts(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    num_repeated_tokens = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    return (
        *(
            doc_id,
            len(tokens),
            sum(map(len, tokens)),
            len(re.findall("[#*$%&|<>]", text or "")),
        ),
        *(len(lines) - len(set(lines)), num_repeated_tokens),
        len(tokens) < 20 or 100 * num_repeated_tokens > 30 * len(tokens),
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([1, 3], [2, 6]), ([1, 0], [0, 5]), ([1, 0], [1, 1])]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(F.lit(a), F.lit(b)) for a, b in pairs)
    )
    assert tuple(distances_df.first()) == pytest.approx((0, 1, 0.557923), abs=1e-6)


def test_rejects_only_low_quality_documents_with_expected_reasons(spark):
    docs = [
        *(
            Doc(doc_id, text)
            for doc_id, text in enumerate([*LOW_QUALITY_TEXTS, *CLEAN_TEXTS])
        ),
        Doc(500, generate_text(9, 200).upper(), lang="too rare for a profile"),
        *make_edge_case_documents(),
    ]
    rows = assess_quality(make_documents_df(spark, docs)).collect()
    assert sort_rows(row[:7] for row in rows) == sort_rows(
        compute_expected_counts(*doc[:2]) for doc in docs
    )
    too_short = [(doc_id, "too_short") for doc_id in (9000, 9001, 9002, -9008, None)]
    rejected = [(row.doc_id, row.reason) for row in rows if not row.kept]
    assert sort_rows(rejected) == sort_rows(
        [*enumerate(LOW_QUALITY_TEXTS.values()), *too_short]
    )
    assert all(row.word_distance is None for row in rows if row.n_words < 50)


def test_empty_input_preserves_columns(spark):
    empty_df = make_documents_df(spark, [])
    filtered_df = drop_low_quality(empty_df)
    assert (filtered_df.columns, filtered_df.count()) == (empty_df.columns, 0)


def test_sample_corpus_agrees_with_quality_labels(
    spark, sample_corpus, sample_documents
):
    rows = queries.quality_verdicts(spark, sample_corpus).collect()
    assert sort_rows(row[:7] for row in rows) == sort_rows(
        compute_expected_counts(doc["doc_id"], doc["text"])
        for doc in sample_documents.to_pylist()
    )
    labels = pq.read_table(f"{sample_corpus}/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    confusion_matrix = Counter(
        (label_by_id.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
