import cProfile
import pstats
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quoteloom import filesystem, scratch
from quoteloom.llm import islands, queries, sql
from quoteloom.llm.hashing import (
    HashRangePartitioner,
    pack_hashes,
    find_runs,
    unpack_hashes,
)
from quoteloom.llm.islands import find_candidate_groups
from quoteloom.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from quoteloom.llm.rows import row_key
from quoteloom.llm.voronoi import JaccardSpace, jaccard_distances
from quoteloom.session import session_settings
from tests.helpers import sum_plan_metric
from tests.llm.corpora import (
    Doc,
    collect_sorted_rows,
    make_documents_df,
    tokenize_lowercase,
    make_edge_case_documents,
    generate_text,
    run_sql,
    sort_rows,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links", "kept")


def make_numbered_tokens(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def perturb_text(text: str, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for _ in range(rng.randint(0, 3)):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}"
    return " ".join([*tokens, f"end{seed}"])


TEXTS = [
    # A cluster of near-duplicates, with some pairs just below the similarity threshold.
    *(perturb_text(generate_text(1, 120), seed) for seed in range(70)),
    # A dense cluster that matches by the triangle inequality alone, plus outliers that do not.
    *(
        f"{generate_text(4, 120)} {make_numbered_tokens(f'own{n}-', 0, max(1, 4 * (n - 35)))}"
        for n in range(48)
    ),
    # A chain in which only neighbouring documents match.
    *(make_numbered_tokens("chain", start, start + 60) for start in range(0, 240, 4)),
    # One pair exactly at the threshold and one just below it.
    *(make_numbered_tokens("on", 0, end) for end in (79, 104)),
    *(make_numbered_tokens("below", 0, end) for end in (78, 104)),
    # Texts that individually exceed the per-task load when regions are split.
    *(make_numbered_tokens("long", start, 50_000) for start in (0, 100)),
    # Documents that share a passage but are not near-duplicates.
    *(
        f"{generate_text(2, 60)} {generate_text(100 + seed, 5 + 3 * seed)}"
        for seed in range(15)
    ),
    *[
        "a b c",
        "A  B\nc",
        "a b",
        "b a c",
        "É b c",
        "é b c",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ],
    *20 * [generate_text(3, 50)],
]
CORPUS = [
    *(Doc(n * 37 % 251, text) for n, text in enumerate(TEXTS)),
    *make_edge_case_documents(),
]


def brute_force_jaccard_dedup(docs: list[Doc]) -> list[tuple]:
    docs = sorted(docs, key=lambda doc: (doc.doc_id is None, doc.doc_id or 0))
    shingles = [
        (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
        for tokens in (tokenize_lowercase(doc.text) for doc in docs)
    ]
    labels, degrees = list(range(len(docs))), [0] * len(docs)
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return sort_rows(
        (
            doc.doc_id,
            len(shingles[i]),
            docs[labels[i]].doc_id,
            degrees[i],
            labels[i] == i,
        )
        for i, doc in enumerate(docs)
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(text) for text in ("1/3", "3/4", "9/10", "1")]
)
@pytest.mark.parametrize("seed", range(3))
def test_voronoi_cells_and_distance_bounds_preserve_exact_results(threshold, seed):
    rng = np.random.default_rng(seed)
    starts = rng.integers(0, 120, 200)
    sizes = rng.integers(4, 40, 200)
    sets = [
        np.arange(start, start + size, dtype=np.uint64)
        for start, size in zip(starts, sizes)
    ]
    ends = starts + sizes
    intersection = (
        np.minimum.outer(ends, ends) - np.maximum.outer(starts, starts)
    ).clip(0)
    union = np.add.outer(sizes, sizes) - intersection
    expected = threshold.denominator * intersection >= threshold.numerator * union

    space = JaccardSpace(threshold)
    cells = list(space.cells(jaccard_distances(sets, space.choose_pivots(sets))))
    assert (sum(in_cell.astype(int) for _, in_cell, _ in cells) == 1).all()
    assert not any(
        expected[np.ix_(in_cell, ~in_window)].any() for _, in_cell, in_window in cells
    )
    left_mask, right_mask = rng.random((2, 200)) < 0.8
    assert (
        space.links(sets, left_mask, right_mask)
        == expected[np.ix_(left_mask, right_mask)]
    ).all()


@pytest.mark.parametrize(
    "task_load", [2_000_000, 50_000], ids=["whole regions", "split regions"]
)
def test_join_matches_brute_force(spark, task_load):
    result_df = find_near_duplicates(
        make_documents_df(spark, CORPUS), JoinSettings(task_load=task_load)
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_jaccard_dedup(
        CORPUS
    )


@pytest.fixture
def scattered(spark, monkeypatch):
    """Simulate a large corpus with multiple Arrow batches per task and many hash ranges."""
    monkeypatch.setattr(
        HashRangePartitioner, "for_text", lambda size: HashRangePartitioner(50)
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        yield


def run_find_islands(spark, docs: list[Doc]):
    return find_candidate_groups(
        make_documents_df(spark, docs, 1).select(*row_key(), "text"), 5, Fraction(3, 4)
    )


def test_finds_all_matches_across_batches_and_hash_ranges(spark, scattered):
    result_df = find_near_duplicates(make_documents_df(spark, CORPUS))
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_jaccard_dedup(
        CORPUS
    )


def test_candidate_grouping_writes_few_bytes_per_shingle(spark, scattered, monkeypatch):
    bytes_written = []
    original_store = scratch._stored

    def store_and_measure(df, path):
        stored_df = original_store(df, path)
        bytes_written.append(filesystem.size_in_bytes(spark, path))
        bytes_written.append(sum_plan_metric(df, "shuffleBytesWritten"))
        return stored_df

    monkeypatch.setattr(scratch, "_stored", store_and_measure)
    corpus = run_find_islands(
        spark, [Doc(n, f"{generate_text(n % 300, 1003)} end{n}") for n in range(400)]
    )
    assert corpus.islands.count() == 200
    assert sum(bytes_written) / (400 * 1000) < 6


def test_row_ids_are_independent_of_order_within_partition(spark, scattered):
    docs = [Doc(n, generate_text(n % 100, 20)) for n in range(120)]
    forward_df, reversed_df = (
        run_find_islands(spark, input_docs).rows for input_docs in (docs, docs[::-1])
    )
    assert collect_sorted_rows(forward_df, "doc_id", "row") == collect_sorted_rows(
        reversed_df, "doc_id", "row"
    )


def test_python_calls_per_document_are_bounded(monkeypatch):
    monkeypatch.setattr(islands, "first_id_of_task", lambda: 0)

    def count_calls(num_docs: int) -> int:
        ids = list(range(num_docs))
        partitioner = HashRangePartitioner(1)
        texts = [f"{generate_text(n // 2, 40)} end{n}" for n in ids]
        batch = pa.record_batch({"doc_id": ids, "text_hash": ids, "text": texts})
        with cProfile.Profile() as profile:
            postings = pa.Table.from_batches(
                islands._emit_postings([batch], 5, partitioner)
            )
            reduced = [
                islands._reduce_postings(postings.slice(n, 1), partitioner)
                for n in range(len(postings))
            ]
            anchor_table = islands._assign_prefix_anchors(
                pa.concat_tables(reduced), Fraction(3, 4)
            )
        anchors = anchor_table["anchors"].to_pylist()
        assert all(set(a) & set(b) for a, b in zip(anchors[::2], anchors[1::2]))
        return pstats.Stats(profile).total_calls

    # Discard the warm-up run, which also counts module imports.
    _, small_batch_calls, large_batch_calls = map(count_calls, (2, 200, 1200))
    assert (large_batch_calls - small_batch_calls) / 1000 < 30


@pytest.mark.parametrize(
    "values", [[], [7], [7, 7], [0, 1, 1, 2**40, 2**64 - 1, 2**64 - 1]]
)
def test_hash_runs_round_trip_through_packing(values):
    sorted_hashes = np.array(values, np.uint64)
    starts, counts = find_runs(sorted_hashes)
    expected = [
        [value, values.index(value), values.count(value)]
        for value in sorted(set(values))
    ]
    assert (
        unpack_hashes(
            2 * [pack_hashes(sorted_hashes[starts], starts, counts)], 2
        ).T.tolist()
        == 2 * expected
    )


@pytest.mark.parametrize(
    "texts", [[], ["a b", "c d", "a b"]], ids=["no words", "a repeated id"]
)
def test_preserves_rows_in_batches_without_shared_shingles(spark, texts):
    docs = [
        Doc(1, None),
        Doc(1, None),
        Doc(None, ""),
        Doc(2, " "),
        *(Doc(3, t) for t in texts),
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        result_df = find_near_duplicates(make_documents_df(spark, docs))
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_jaccard_dedup(
        docs
    )


def test_empty_input_preserves_columns(spark):
    empty_df = make_documents_df(spark, [])
    deduplicated_df = drop_near_duplicates(empty_df)
    assert (deduplicated_df.columns, deduplicated_df.count()) == (empty_df.columns, 0)


def test_sample_corpus_matches_sql(spark, sample_corpus, sample_documents):
    expected = run_sql(sql.NEAR_DUPLICATES, documents=sample_documents)
    assert sort_rows(
        queries.near_duplicates(spark, sample_corpus).collect()
    ) == sort_rows(expected)
