"""Convert a SentencePiece model to a Hugging Face ``tokenizers`` tokenizer."""

from sentencepiece import sentencepiece_model_pb2 as proto
from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "\u2581"


def parse_model(serialized: bytes) -> "proto.ModelProto":
    """Parse the contents of a ``.model`` file, raising ``ValueError`` for unsupported options."""
    model = proto.ModelProto.FromString(serialized)
    trainer = model.trainer_spec
    unsupported = {
        "a word or character model": trainer.model_type
        not in (trainer.UNIGRAM, trainer.BPE),
        "the marker after words": trainer.treat_whitespace_as_suffix,
        "unescaped white space": not model.normalizer_spec.escape_whitespaces,
        "a denormaliser": bool(model.denormalizer_spec.precompiled_charsmap),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(
            f"cannot rebuild a SentencePiece model with {', '.join(found)}"
        )
    return model


def build_tokenizer(model: "proto.ModelProto") -> Tokenizer:
    """Build a tokenizer with the model's normalizer, space marker, scores and byte fallback."""
    is_unigram = model.trainer_spec.model_type == model.trainer_spec.UNIGRAM
    tokenizer = Tokenizer(
        _build_unigram_model(model) if is_unigram else _build_bpe_model(model)
    )
    tokenizer.normalizer = build_normalizer(model.normalizer_spec)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
        SPACE_MARKER, prepend_scheme="never", split=False
    )
    steps = [
        decoders.Replace(SPACE_MARKER, " "),
        decoders.ByteFallback(),
        decoders.Fuse(),
    ]
    if model.normalizer_spec.add_dummy_prefix:
        steps.append(decoders.Strip(" ", left=1))
    tokenizer.decoder = decoders.Sequence(steps)
    return tokenizer


def build_encoder(model: "proto.ModelProto") -> Tokenizer:
    """Build a tokenizer for already normalized text that keeps user-defined pieces intact."""
    tokenizer = build_tokenizer(model)
    tokenizer.normalizer = None
    if pieces := get_user_defined_pieces(model):
        tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
        tokenizer.add_tokens([AddedToken(piece, normalized=True) for piece in pieces])
    return tokenizer


def get_user_defined_pieces(model: "proto.ModelProto") -> list[str]:
    """Return user-defined pieces (e.g. markup tags), which are never normalized, split or merged."""
    return [piece.piece for piece in model.pieces if piece.type == piece.USER_DEFINED]


def get_piece_bytes(model: "proto.ModelProto") -> list[bytes]:
    """Return the decoded bytes of each piece, indexed by token ID."""

    def decode_piece(piece: "proto.ModelProto.SentencePiece") -> bytes:
        match piece.type:
            case piece.BYTE:
                return bytes.fromhex(piece.piece.removeprefix("<0x").removesuffix(">"))
            case piece.CONTROL:
                return b""
            case piece.UNKNOWN:
                return model.trainer_spec.unk_surface.encode()
        return piece.piece.replace(SPACE_MARKER, " ").encode()

    return [decode_piece(piece) for piece in model.pieces]


def build_normalizer(spec: "proto.NormalizerSpec") -> normalizers.Normalizer:
    """Build a normalizer with the character map, extra-space removal and dummy prefix, if enabled."""
    steps = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps.append(normalizers.Replace(Regex(" {2,}"), " "))
        steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""))
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    return normalizers.Sequence(steps)


def _build_unigram_model(model: "proto.ModelProto") -> models.Unigram:
    """Build a Unigram model from the piece scores.

    Control and byte pieces score below all normal pieces because their names must not match
    literal text.
    """
    min_score = min(piece.score for piece in model.pieces)
    penalty_score = (min_score - 10) * max(len(piece.piece) for piece in model.pieces)
    scores = [
        (p.piece, p.score if p.type == p.NORMAL else penalty_score)
        for p in model.pieces
    ]
    return models.Unigram(
        scores, _get_unknown_id(model), model.trainer_spec.byte_fallback
    )


def _build_bpe_model(model: "proto.ModelProto") -> models.BPE:
    """Build a BPE model, deriving its merge rules from the vocabulary.

    Any two pieces that concatenate to a third form a merge, ranked by the merged piece's score.
    SentencePiece breaks ties by choosing the leftmost pair. Ranking longer left pieces first has
    the same effect in runs of spaces, where such ties occur.
    """
    scores = {
        piece.piece: piece.score for piece in model.pieces if piece.type == piece.NORMAL
    }
    merges = [
        (piece[:split_index], piece[split_index:])
        for piece in scores
        for split_index in range(1, len(piece))
        if piece[:split_index] in scores and piece[split_index:] in scores
    ]
    merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
    return models.BPE(
        {piece.piece: token_id for token_id, piece in enumerate(model.pieces)},
        merges,
        unk_token=model.pieces[_get_unknown_id(model)].piece,
        fuse_unk=True,
        byte_fallback=model.trainer_spec.byte_fallback,
    )


def _get_unknown_id(model: "proto.ModelProto") -> int:
    return next(
        token_id
        for token_id, piece in enumerate(model.pieces)
        if piece.type == piece.UNKNOWN
    )
