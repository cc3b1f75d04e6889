from collections import Counter

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from quoteloom.llm.tables import PIECE_MODEL, get_tokenizer_path
from quoteloom.scratch import materialize
from tests.llm.corpora import (
    Doc,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

# Synthetic corpus that includes low-quality documents and duplicates.
CORPUS = [
    *(Doc(n, generate_text(n, 150), source=f"source {n % 4}") for n in range(40)),
    Doc(100, generate_text(100, 150).upper()),
    Doc(101, generate_text(1, 150)),
    Doc(102, generate_text(2, 150) + " postscript"),
    *make_edge_case_documents(),
]


def test_each_stage_processes_previous_stage_output(spark):
    df = make_documents_df(spark, CORPUS)
    input_columns = df.columns
    input_rows = set(df.collect())
    id_counts = [Counter(doc.doc_id for doc in CORPUS)]
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, ""), name)
        rows = df.collect()
        id_counts.append(Counter(row.doc_id for row in rows))
        if name != "sentence_pieces":
            assert df.columns == input_columns and set(rows) <= input_rows

    raw, filtered, exact_deduped, near_deduped, mixed, encoded = id_counts
    assert raw - filtered == Counter([100, 9000, 9001, 9002, -9008, None])
    assert filtered - exact_deduped == Counter([101, 9005])
    assert exact_deduped - near_deduped == Counter([102])
    assert mixed <= near_deduped + near_deduped and mixed.total() > near_deduped.total()
    assert encoded == mixed


def test_run_returns_token_ids_for_mixed_corpus(spark, sample_corpus):
    corpus_dir = sample_corpus.replace("sf0.01", "sf0.001")
    documents = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    text_by_id = dict(zip(documents["doc_id"], documents["text"]))
    reference = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert all(row.ids == reference.encode(text_by_id[row.doc_id]) for row in rows)
    text_counts = Counter(text_by_id[row.doc_id] for row in rows)
    assert len(text_counts) > len(text_by_id) / 2 and max(text_counts.values()) == 2
