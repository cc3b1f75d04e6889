import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quoteloom.llm import queries, sql
from quoteloom.llm.language_model import (
    LanguageModel,
    SmoothingSettings,
    score_documents,
    train_language_model,
)
from quoteloom.llm.log_frequency_filter import (
    LogFrequencyFilter,
    dequantize_levels,
    quantize_counts,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    Doc,
    make_documents_df,
    tokenize_lowercase,
    make_edge_case_documents,
    generate_text,
    run_sql,
)

NGRAM_ORDER = 3
TRAINING_DOCS = [
    Doc(doc_id, generate_text(doc_id % 25, 80)) for doc_id in range(40)
] + make_edge_case_documents()
SCORING_DOCS = [
    *TRAINING_DOCS,
    Doc(100, generate_text(100, 80)),
    Doc(101, " ".join(reversed(generate_text(3, 80).split()))),
    Doc(102, generate_text(3, 80).upper()),
]
END_TOKEN = None


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return train_language_model(
        make_documents_df(spark, TRAINING_DOCS),
        NGRAM_ORDER,
        bits_per_entry=2048,
        text_bytes_per_shard=80_000,
    )


def compute_expected_scores() -> list[tuple]:
    """Compute reference scores with a Counter-based implementation of the same model."""
    counts = Counter()
    for doc in TRAINING_DOCS:
        tokens = [END_TOKEN, *tokenize_lowercase(doc.text), END_TOKEN]
        for end in range(2, len(tokens) + 1):
            counts.update(
                tuple(tokens[end - n : end])
                for n in range(1, min(NGRAM_ORDER, end) + 1)
            )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
    smoothing = SmoothingSettings()

    def estimate_count(ngram: tuple) -> float:
        if len(ngram) == 1 or not counts[ngram]:
            return counts[ngram]
        quantized = 0.75 * 2 ** counts[ngram].bit_length() - 0.5
        return min(quantized, estimate_count(ngram[:-1]), estimate_count(ngram[1:]))

    rows = []
    for doc in SCORING_DOCS:
        tokens = [END_TOKEN, *tokenize_lowercase(doc.text), END_TOKEN]
        base_score = score = 0.0
        for end in range(2, len(tokens) + 1):
            prob = (counts[tokens[end - 1],] + 0.1) / smoothed_total
            base_score += math.log10(prob)
            for n in range(2, min(NGRAM_ORDER, end) + 1):
                ngram = tuple(tokens[end - n : end])
                if context_count := estimate_count(ngram[:-1]):
                    weight = (
                        smoothing.max_weight
                        * context_count
                        / (context_count + smoothing.half_count)
                    )
                    prob = (
                        weight * estimate_count(ngram) / context_count
                        + (1 - weight) * prob
                    )
            score += math.log10(prob)
        num_known = sum(counts[token,] > 0 for token in tokens[1:])
        rows.append((doc.doc_id, len(tokens) - 1, num_known, base_score, score))
    return rows


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = rng.zipf(2.0, len(keys))
    bloom = LogFrequencyFilter.of(keys, counts, bits_per_entry=12)
    errors = bloom.levels(keys) - quantize_counts(counts)
    assert errors.min() == 0
    assert (errors > 0).mean() < 0.015 and (
        bloom.levels(absent_keys) > 0
    ).mean() < 0.015
    assert dequantize_levels(
        quantize_counts(np.array([0, 1, 2, 3, 4, 7]))
    ).tolist() == [0, 1, 2.5, 2.5, 5.5, 5.5]


@pytest.mark.parametrize(
    "max_broadcast_bytes", [2**30, 0], ids=["broadcast", "shuffled"]
)
def test_scores_match_reference_implementation(spark, model, max_broadcast_bytes):
    assert model.ranges.count > 1
    scores_df = score_documents(
        make_documents_df(spark, SCORING_DOCS),
        model,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    rows = scores_df.drop("perplexity").collect()
    assert_same_rows(rows, compute_expected_scores())
    original_row, reversed_row = (
        next(row for row in rows if row.doc_id == i) for i in (3, 101)
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > reversed_row.score + 50


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark, model):
    empty_model = train_language_model(make_documents_df(spark, []))
    scores_df = score_documents(
        make_documents_df(spark, [Doc(1, "two words")]), empty_model
    )
    assert_same_rows(scores_df.collect(), [(1, 3, 0, 0.0, 0.0, 1.0)])
    assert score_documents(make_documents_df(spark, []), model).count() == 0


def test_sample_corpus_matches_sql_and_beats_unigram_baseline_on_holdout(
    spark, sample_corpus, sample_documents
):
    ids = sample_documents["doc_id"].to_pylist()
    folds = pa.table(
        {"doc_id": ids, "held_out": [zlib.crc32(b"%d" % i) % 10 == 0 for i in ids]}
    )
    rows = queries.language_model_scores(spark, sample_corpus).collect()
    expected = run_sql(sql.UNIGRAM_SCORES, documents=sample_documents, folds=folds)
    assert_same_rows([row[:6] for row in rows], expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
