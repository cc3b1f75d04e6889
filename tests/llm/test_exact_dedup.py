import hashlib
from collections import defaultdict

import numpy as np

from quoteloom.llm import queries, sql
from quoteloom.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from quoteloom.llm.hash_directory import BucketDirectory
from tests.llm.corpora import (
    Doc,
    collect_sorted_rows,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    run_sql,
    sort_rows,
    words,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
CORPUS = [
    *(
        Doc(n, "the hot text" if n % 3 == 0 else generate_text(n % 100, 20))
        for n in range(300)
    ),
    Doc(300, "the  hot text"),
    Doc(301, "th ehot\ttext\n"),
    Doc(None, " the hot text"),
    Doc(302, "The hot text"),
    Doc(303, "the\xa0hot text"),
    *make_edge_case_documents(),
]


def compute_expected_dedup_rows(docs: list[Doc]) -> list[tuple]:
    groups = defaultdict(list)
    for doc in sorted(
        docs, key=lambda d: (-len(d.text or ""), d.doc_id is None, d.doc_id or 0)
    ):
        groups["".join(words(doc.text)).encode()].append(doc.doc_id)
    return sort_rows(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(content).hexdigest())
        for content, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def test_directory_doubles_only_when_splitting_single_slot_buckets():
    directory = BucketDirectory()
    directory.split_overfull(np.array([9, 9, 1, 1, 1, 1, 1, 1]), capacity=10)
    assert directory.slots.tolist() == [0b1000, 0b1001, 0b101, 0b101, *4 * [0b11]]
    directory.split_overfull(np.array([0, 0, 0, 0, 5, 5, 5, 5]), capacity=10)
    assert directory.slots.tolist()[4:] == [0b110, 0b110, 0b111, 0b111]
    assert (
        BucketDirectory.from_table(directory.to_table()).slots.tolist()
        == directory.slots.tolist()
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    index = HashIndex(spark, str(tmp_path), bucket_bytes=2000, key_bits=3)
    assert collect_sorted_rows(
        index.add(make_documents_df(spark, CORPUS)), *RESULT_COLUMNS
    ) == compute_expected_dedup_rows(CORPUS)
    assert index.directory().depth >= 2


def test_incremental_add_deduplicates_against_index_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    index = HashIndex(spark, str(tmp_path), bucket_bytes=1500)
    index.add(make_documents_df(spark, CORPUS[:300]))
    files_before = index.directory().files
    (tmp_path / "directory-7").mkdir()

    new_docs = [Doc(-1, "the   hot   text"), Doc(-2, generate_text(777, 230))]
    dedup_rows = collect_sorted_rows(
        index.add(make_documents_df(spark, new_docs)), *RESULT_COLUMNS[:4]
    )
    assert dedup_rows == [(-1, 0, 101, False), (-2, -2, 1, True)]
    files_after = index.directory().files
    assert (
        1
        <= len(files_before.items() - files_after.items())
        <= 2
        < len(files_before)
        < len(files_after)
    )

    reingested_df = index.add(make_documents_df(spark, [*CORPUS[:300], *new_docs]))
    assert (
        collect_sorted_rows(reingested_df.filter("kept OR group_size < 2"), "doc_id")
        == []
    )


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    documents_df = make_documents_df(spark, CORPUS)
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        r[:1] for r in compute_expected_dedup_rows(CORPUS) if r[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            find_exact_duplicates(make_documents_df(spark, [])), *RESULT_COLUMNS
        )
        == []
    )


def test_matches_reference_sql_on_sample_corpus(spark, sample_corpus, sample_documents):
    expected = run_sql(sql.EXACT_DUPLICATES, documents=sample_documents)
    actual = queries.exact_duplicates(spark, sample_corpus).collect()
    assert sort_rows(actual) == sort_rows(expected)
