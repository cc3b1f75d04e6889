import pytest

from quoteloom.llm import queries
from quoteloom.llm.line_chunks import (
    ChunkSettings,
    split_into_chunks,
    remove_repeated_chunks,
)
from quoteloom.llm.rows import row_key
from quoteloom.llm.tables import read_documents
from quoteloom.llm.text import text_or_empty
from quoteloom.operators.joins import BROADCAST_LIMIT_SETTING
from quoteloom.session import session_settings
from tests.llm.corpora import (
    Doc,
    collect_sorted_rows,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    sort_rows,
    words,
)

RESULT_COLUMNS = ("doc_id", "text", "n_chunks", "n_removed_chunks", "n_removed_lines")


def generate_lines(seed: int, num_lines: int) -> list[str]:
    return [generate_text(1000 * seed + i, 6) for i in range(num_lines)]


def join_lines(*parts: list[str]) -> str:
    return "\n".join(line for part in parts for line in part)


PASSAGE = generate_lines(1, 30)
CORPUS = [
    *(
        Doc(
            n, join_lines(generate_lines(10 + n, n), PASSAGE, generate_lines(50 + n, 3))
        )
        for n in range(8)
    ),
    Doc(20, join_lines(generate_lines(2, 20), generate_lines(2, 20))),
    Doc(21, join_lines(generate_lines(3, 5))),
    Doc(22, join_lines(generate_lines(3, 5))),
    Doc(None, join_lines(generate_lines(3, 5))),
    Doc(23, join_lines(generate_lines(3, 5)).upper()),
    *(Doc(n, "one line only") for n in (24, 25)),
    *(Doc(n, "\n \n\n") for n in (26, 27)),
    *2 * [Doc(28, join_lines(generate_lines(4, 9)))],
    Doc(29, join_lines(generate_lines(100, 5000))),
    *make_edge_case_documents(),
]


def reference_chunk_dedup(documents_df) -> list[tuple]:
    """Compute the expected rows by deduplicating chunks sequentially on the driver."""
    rows = documents_df.select(
        *row_key(), "text", split_into_chunks(text_or_empty()).alias("chunks")
    ).collect()
    seen, results = set(), {}
    for row in sorted(
        rows, key=lambda row: (row.doc_id is None, row.doc_id or 0, row.text_hash)
    ):
        retained, removed = [], []
        for chunk in row.chunks:
            (
                removed
                if chunk in seen and "\n" in chunk and words(chunk)
                else retained
            ).append(chunk)
            seen.add(chunk)
        text = "\n".join(retained) if removed else row.text
        counts = (
            len(row.chunks),
            len(removed),
            sum(chunk.count("\n") + 1 for chunk in removed),
        )
        results.setdefault(row[:2], (row.doc_id, text, *counts))
    return sort_rows(results[row[:2]] for row in rows)


@pytest.mark.parametrize(
    "chunking", [ChunkSettings(), ChunkSettings(window_lines=3, radius=2)]
)
def test_chunking_is_lossless_and_shift_resistant(spark, chunking):
    rows = (
        make_documents_df(spark, CORPUS[:8])
        .select("text", split_into_chunks(text_or_empty(), chunking))
        .collect()
    )
    for text, chunks in rows:
        assert "\n".join(chunks) == text
        assert min(chunk.count("\n") for chunk in chunks) >= chunking.radius
    common_chunks = set.intersection(*(set(chunks) for _, chunks in rows))
    assert sum(chunk.count("\n") + 1 for chunk in common_chunks) >= len(PASSAGE) // 2


@pytest.mark.parametrize(
    "broadcast_bytes", ["1000000", "-1"], ids=["broadcast", "salted"]
)
def test_keeps_only_first_occurrence_of_each_chunk(spark, broadcast_bytes):
    documents_df = make_documents_df(spark, CORPUS)
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_bytes}):
        result_df = remove_repeated_chunks(documents_df)
        rows = collect_sorted_rows(result_df, *RESULT_COLUMNS)
    assert rows == reference_chunk_dedup(documents_df)
    assert result_df.columns == [
        *documents_df.columns,
        "n_removed_chunks",
        "n_removed_lines",
    ]
    text_by_id = {row[0]: row[1] for row in rows}
    assert {row[0] for row in rows if row[3]} == {*range(1, 8), 20, 22, None}
    assert (text_by_id[22], text_by_id[9000]) == ("", None)
    assert PASSAGE[15] in text_by_id[0] and PASSAGE[15] not in text_by_id[7]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).count() == 0


def test_sample_corpus_matches_sequential_dedup(spark, sample_corpus):
    rows = collect_sorted_rows(
        queries.without_repeated_chunks(spark, sample_corpus), *RESULT_COLUMNS
    )
    assert rows == reference_chunk_dedup(read_documents(spark, sample_corpus))
    assert 0 < sum(row[3] > 0 for row in rows) < len(rows) / 3
