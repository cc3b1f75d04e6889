import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quoteloom.llm import queries
from quoteloom.llm.id_encoder import TokenIdEncoder
from quoteloom.llm.segment_cache import SegmentCache
from quoteloom.llm.tables import BYTE_PAIR_TOKENIZER, get_tokenizer_path
from quoteloom.llm.token_shards import ShardFiles
from quoteloom.llm.token_store import DICTIONARY_FILE, StoreSettings, TokenStore
from tests.llm.corpora import (
    Doc,
    collect_sorted_rows,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    sort_rows,
)

CORPUS = [
    *make_edge_case_documents(),
    *(Doc(n * 7 % 400, generate_text(n, 30)) for n in range(400)),
]
FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u180e\u2003\u200b\u3000.,!é9'",
    *("  ", " ", "'s", "the", " of", "<|endoftext|>"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_PAIR_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encoder() -> TokenIdEncoder:
    return TokenIdEncoder(
        Path(get_tokenizer_path(BYTE_PAIR_TOKENIZER)).read_text("utf-8"), end_id=0
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> TokenStore:
    store = TokenStore(spark, str(tmp_path_factory.mktemp("tokens") / "store"))
    store_settings = StoreSettings(dictionary_bytes=8192, shard_bytes=10_000)
    store.write(
        make_documents_df(spark, CORPUS),
        get_tokenizer_path(BYTE_PAIR_TOKENIZER),
        store_settings,
    )
    return store


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    batch = pa.record_batch({"doc_id": [1] * len(texts), "text": texts})
    assert [ids.tolist() for _, ids in encoder.documents([batch])] == list(
        map(encode, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = ["Two  WORDS, é", " ", "", generate_text(1, 50)]
    encoder = TokenIdEncoder(Path(path).read_text("utf-8"), 0)
    tokenizer = Tokenizer.from_file(path)
    encoded = encoder.documents(
        [pa.record_batch({"doc_id": [1] * len(texts), "text": texts})]
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[:-1].tolist() for _, ids in encoded] == expected


def test_segment_cache_encodes_correctly_when_full():
    def encode_as_bytes(texts):
        return [list(text.encode()) for text in texts]

    cache = SegmentCache(
        lambda content: content == ord(" "), encode_as_bytes, [1] * 256, capacity=1
    )
    for texts in (["a"], ["bb a", "", "a ccc"], ["ccc bb bb"], [""]):
        assert cache.encode(pa.array(texts)).to_pylist() == encode_as_bytes(texts)


def test_stores_all_documents_in_doc_id_order(store, encode):
    rows = store.read().orderBy("start").collect()
    assert store.manifest().count() > 3
    assert sort_rows((row.doc_id, row.ids) for row in rows) == sort_rows(
        (doc.doc_id, encode(doc.text)) for doc in CORPUS
    )
    non_null_ids = sorted(doc.doc_id for doc in CORPUS if doc.doc_id is not None)
    assert [row.doc_id for row in rows] == [*non_null_ids, None, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_index_lookup_matches_filtered_full_scan(store):
    lookup_df = store.read([0, 399, 9005, 123_456])
    assert sort_rows(lookup_df.collect()) == sort_rows(
        store.read().filter("doc_id IN (0, 399, 9005)").collect()
    )


def test_dictionary_improves_compression_of_short_documents(store, encode):
    dictionary = zstandard.ZstdCompressionDict(
        Path(store.folder, DICTIONARY_FILE).read_bytes()
    )
    token_bytes = np.array(encode(generate_text(10_000, 30)), "<u2").tobytes()
    dict_compressed = zstandard.ZstdCompressor(dict_data=dictionary).compress(
        token_bytes
    )
    assert len(dict_compressed) < 0.9 * len(zstandard.compress(token_bytes))


def test_read_rejects_mismatched_dictionary_and_truncated_shard(tmp_path):
    shard_files = ShardFiles(str(tmp_path), b"")
    shard_files.write("wide", [(7, np.array([70_000, 0]))], id_bytes=4, max_bytes=100)
    assert [ids.tolist() for _, (_, ids) in shard_files.read("wide")] == [[70_000, 0]]
    with pytest.raises(ValueError, match="another dictionary"):
        list(ShardFiles(str(tmp_path), b"other dictionary").read("wide"))
    (tmp_path / "cut").write_bytes((tmp_path / "wide").read_bytes()[:-1])
    with pytest.raises(ValueError, match="not a complete"):
        list(shard_files.read("cut"))


def test_store_ignores_orphaned_shards_and_rejects_overwrite(spark, store):
    shard = next(Path(store.folder).glob("*.tokens"))
    shard.with_stem(f"{shard.stem}-lost").write_bytes(shard.read_bytes())
    assert store.read().count() == len(CORPUS)
    with pytest.raises(FileExistsError):
        store.write(
            make_documents_df(spark, []), get_tokenizer_path(BYTE_PAIR_TOKENIZER)
        )


@pytest.mark.parametrize(
    "docs", [[], [Doc(1, "too few to train on")]], ids=["empty", "single"]
)
def test_round_trips_input_too_small_to_train_dictionary(spark, tmp_path, encode, docs):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(make_documents_df(spark, docs), get_tokenizer_path(BYTE_PAIR_TOKENIZER))
    assert collect_sorted_rows(store.read(), "ids") == [
        (encode(doc.text),) for doc in docs
    ]


def test_sample_corpus_checksums_match_full_text_encoding(
    spark, sample_corpus, sample_documents, encode
):
    expected, offset = [], 0
    for doc in sample_documents.sort_by("doc_id").to_pylist():
        ids = np.array(encode(doc["text"]), "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    rows = queries.stored_token_ids(spark, sample_corpus).collect()
    assert sort_rows(rows) == sort_rows(expected)
