import math
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from quoteloom.llm import queries
from quoteloom.llm.piece_model import build_tokenizer, parse_model
from quoteloom.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from quoteloom.llm.tables import PIECE_MODEL, get_tokenizer_path
from tests.llm.corpora import (
    collect_sorted_rows,
    make_documents_df,
    make_edge_case_documents,
    sort_rows,
)

FRAGMENTS = [*" \n\t.,)▁é🧵", "  ", " " * 15, "the", "ing", "12", "<s>", "<0x41>"]
# Ligatures, full-width and half-width forms, combining marks, Hangul jamo and invisible characters.
NORMALIZATION_CHARS = (
    "ﬁｆｶﾞ²①¨eEA<= \r\n\x00\u0301\u0302\u0323\u0338\u1112\u1161\u11ab\u200b\u3000"
)
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def original(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model) -> PieceCodec:
    return PieceCodec(model)


@pytest.fixture(scope="module", params=["nmt_nfkc", "nfkc_cf"])
def with_character_map(request, model) -> tuple[PieceCodec, SentencePieceProcessor]:
    model_proto = parse_model(model)
    model_proto.normalizer_spec.precompiled_charsmap = load_precompiled_charsmap(
        request.param
    )
    model_proto.normalizer_spec.remove_extra_whitespaces = True
    serialized = model_proto.SerializeToString()
    return PieceCodec(serialized), SentencePieceProcessor(model_proto=serialized)


def load_precompiled_charsmap(rule_name: str) -> bytes:
    serialized = SentencePieceNormalizer(rule_name=rule_name).serialized_model_proto()
    return proto.ModelProto.FromString(serialized).normalizer_spec.precompiled_charsmap


def build_serialized_model(model_type: int, scores: dict[str, float]) -> bytes:
    model = proto.ModelProto()
    model.trainer_spec.model_type = model_type
    model.trainer_spec.byte_fallback = True
    piece_cls = model.SentencePiece
    model.pieces.add(piece="<unk>", type=piece_cls.UNKNOWN)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece_cls.BYTE)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return model.SerializeToString()


@settings(max_examples=300, deadline=None, derandomize=True)
@given(TEXTS)
def test_encoding_matches_sentencepiece_and_round_trips(codec, original, text):
    ids, parity = codec.encode([text])
    assert ids.to_pylist() == [original.encode(text)]
    assert parity == [True]
    assert codec.decode(ids) == [text.replace("▁", " ")]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.integers(3, 31_999) | st.integers(120, 258), max_size=12))
def test_decoding_matches_sentencepiece(codec, original, ids):
    ids = [original.piece_to_id("▁the"), *ids]
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))) == [original.decode(ids)]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.text(NORMALIZATION_CHARS, max_size=12) | TEXTS)
def test_charsmap_normalization_matches_sentencepiece(with_character_map, text):
    codec, reference = with_character_map
    ids, parity = codec.encode([text])
    assert (ids.to_pylist(), parity) == ([reference.encode(text)], [True])


def test_large_unigram_model_parity_flags_match_full_text_comparison(
    model, sample_documents
):
    unigram = parse_model(model)
    unigram.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    for rank, piece in enumerate(unigram.pieces, 1):
        piece.score = -math.log(10 * rank)
    serialized = unigram.SerializeToString()
    texts = sample_documents["text"].to_pylist()
    codec = PieceCodec(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    ids, parity = codec.encode(texts)
    assert parity == [a == b for a, b in zip(ids.to_pylist(), reference.encode(texts))]
    assert sum(parity) > 0.95 * len(texts)
    assert codec.decode(ids) == texts


def test_user_defined_pieces_are_not_normalized_split_or_merged(model):
    model_proto = parse_model(model)
    user_pieces = ["<tag>", "<tag>>", "\n\n", "①", "▁[x]"]
    model_proto.normalizer_spec.precompiled_charsmap = load_precompiled_charsmap("nfkc")
    for piece in user_pieces:
        model_proto.pieces.add(piece=piece, type=model_proto.SentencePiece.USER_DEFINED)
    serialized = model_proto.SerializeToString()
    rng = Random(0)
    fragments = [*user_pieces, *FRAGMENTS, "[x]", "<ta", ">", "②"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)]
    codec = PieceCodec(serialized)
    ids, parity = codec.encode(texts)
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=serialized).encode(
        texts
    )
    assert all(parity)
    assert codec.decode(codec.encode(["a<tag>①② [x]"])[0]) == ["a<tag>①2 [x]"]


def test_converted_tokenizer_works_standalone(model, original):
    tokenizer = build_tokenizer(parse_model(model))
    text = "  Two  spaces,\na tab\t and 🧵."
    assert tokenizer.encode(text).ids == original.encode(text)
    assert tokenizer.decode(original.encode(text)) == text


def test_unigram_model_selects_best_segmentation_with_byte_fallback():
    scores = {
        "▁": -2.0,
        "a": -3.0,
        "b": -3.0,
        "c": -3.0,
        "ab": -3.5,
        "bc": -2.5,
        "▁a": -3.0,
    }
    model = build_serialized_model(proto.TrainerSpec.UNIGRAM, scores)
    reference = SentencePieceProcessor(model_proto=model)
    codec = PieceCodec(model)
    texts = ["abc", "  cab   abé ", "", "   "]
    ids, parity = codec.encode(texts)
    assert reference.id_to_piece(ids[0].as_py()) == ["▁a", "bc"]
    assert ids.to_pylist() == reference.encode(texts)
    assert all(parity)
    assert codec.decode(ids) == ["abc", "cab abé", "", ""]


def test_parity_flag_reports_mismatch_with_sentencepiece():
    # SentencePiece breaks score ties by merging the leftmost pair, which ranked merges cannot express.
    scores = {"▁": -9.0, "a": -9.0, "b": -9.0, "c": -9.0, "bc": -1.0, "ab": -1.0}
    codec = PieceCodec(build_serialized_model(proto.TrainerSpec.BPE, scores))
    assert codec.encode(["ab bc", "ab abc"])[1] == [True, False]
    assert codec.encode(["abc"])[1] == [False]


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="word or character model"):
        parse_model(build_serialized_model(proto.TrainerSpec.WORD, {"a": 0.0}))


def test_edge_case_documents_round_trip(spark, original):
    docs = make_edge_case_documents()
    model_file = get_tokenizer_path(PIECE_MODEL)
    encoded_df = encode_pieces(make_documents_df(spark, docs), model_file)
    assert collect_sorted_rows(
        encoded_df, "doc_id", "ids", "parity", "round_trip"
    ) == sort_rows(
        (doc.doc_id, original.encode(doc.text or ""), True, True) for doc in docs
    )
    assert collect_sorted_rows(
        decode_pieces(encoded_df, model_file), "doc_id", "text"
    ) == sort_rows((doc.doc_id, doc.text or "") for doc in docs)


def test_decoding_skips_null_out_of_range_and_control_ids(spark, original):
    rows = [(1, None), (2, [None, -1, 32_000, 1, *original.encode("kept"), 2])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<long>").coalesce(1)
    decoded_df = decode_pieces(encoded_df, get_tokenizer_path(PIECE_MODEL))
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [(1, ""), (2, "kept")]


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_pieces(
            make_documents_df(spark, []), get_tokenizer_path(PIECE_MODEL)
        ).count()
        == 0
    )


def test_sample_corpus_ids_match_full_text_encoding(
    spark, sample_corpus, sample_documents, original
):
    result = (
        queries.sentence_piece_ids(spark, sample_corpus).toArrow().sort_by("doc_id")
    )
    texts = sample_documents.sort_by("doc_id")["text"].to_pylist()
    assert result["ids"].to_pylist() == original.encode(texts)
    assert all(result["parity"].to_pylist()) and all(result["round_trip"].to_pylist())
