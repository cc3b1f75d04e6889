import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quoteloom.llm import queries, sql
from quoteloom.llm.mixing import (
    MixSettings,
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
)
from quoteloom.session import session_settings
from tests.llm.corpora import (
    Doc,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    run_sql,
    sort_rows,
    words,
)

SOURCES = ["hot", "hot", "hot", "Z", "a", "é", "😀", "￮", None]
CORPUS = [
    *(
        Doc(n, generate_text(n, 5 + n % 90), source=SOURCES[n % len(SOURCES)])
        for n in range(500)
    ),
    Doc(500, "", source="blank"),
    *make_edge_case_documents(),
]


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        budget_per_weight = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: weights[source] * budget_per_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(rows) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
        assert (
            math.floor(row.expected_copies)
            <= row.copies
            <= math.ceil(row.expected_copies)
            <= 2
        )
        assert row.taken == row.copies * row.size
    targets = compute_expected_targets(
        {s: sum(row.size for row in group) for s, group in by_source.items()}
    )
    for source, group in by_source.items():
        assert [row.target for row in group] == pytest.approx(
            [targets[source]] * len(group)
        )
        assert sum(row.expected_copies * row.size for row in group) == pytest.approx(
            targets[source]
        )
        abs_error = abs(sum(row.taken for row in group) - targets[source])
        assert abs_error <= max(row.size for row in group) / 2 + 1e-3


def test_sources_meet_targets_regardless_of_partitioning(spark):
    documents_df = make_documents_df(spark, CORPUS)
    weights_df = assign_round_robin_weights(documents_df, (5, 2, 1))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan = plan_mix(documents_df, weights_df).collect()
    assert sort_rows(row[:2] for row in plan) == sort_rows(
        (doc.doc_id, len(words(doc.text))) for doc in CORPUS
    )
    assert_meets_targets(plan)

    mixed_df = mix_sources(
        make_documents_df(spark, CORPUS[::-1], partitions=1), weights_df
    )
    assert mixed_df.columns == documents_df.columns
    planned_copies = Counter(
        (row.doc_id, row.size) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, len(words(row.text))) for row in mixed_df.collect())
        == planned_copies
    )


def test_sampling_probability_is_proportional_to_priority(spark):
    docs = [
        Doc(n, "a few words", source="web" if n < 4000 else "other")
        for n in range(4010)
    ]
    weights_df = spark.createDataFrame([("web", 1.0)], "source string, weight double")
    priority = F.when(F.col("doc_id") % 2 == 1, 4.0)
    settings = MixSettings(volume=2000 / 4010)
    plan = plan_mix(
        make_documents_df(spark, docs), weights_df, settings, priority
    ).collect()
    assert sum(row.copies for row in plan) == 2000
    assert sum(row.copies for row in plan if row.source == "other") == 0
    assert sum(row.copies for row in plan if row.doc_id % 2) / 2000 == pytest.approx(
        0.8, abs=0.03
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        mix_sources(empty_df, assign_round_robin_weights(empty_df, (5, 2, 1))).count()
        == 0
    )


def test_sample_corpus_matches_sql_and_meets_targets(
    spark, sample_corpus, sample_documents
):
    plan = queries.source_mix(spark, sample_corpus).collect()
    expected = run_sql(sql.SOURCE_SIZES, documents=sample_documents)
    assert sort_rows(row[:3] for row in plan) == sort_rows(expected)
    assert_meets_targets(plan)
