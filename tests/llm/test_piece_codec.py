import random
import struct
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.piece_codec import SentencePieceCodec
from tallyhouse.llm.piece_model import UNKNOWN, UNKNOWN_PENALTY, SentencePieceModel
from tallyhouse.llm.tokens import resolve_tokenizer_path
from tallyhouse.operators.frames import literal_frame
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text

# Appending these bytes to a model file sets its type to unigram, so SentencePiece runs its own Viterbi segmentation.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


def make_model_bytes(scores: dict[str, float]) -> bytes:
    """Serialize a model containing <unk> and the given pieces, with default normalization."""

    def serialize_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        body = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(body), body)

    return serialize_piece("<unk>", 0, UNKNOWN) + b"".join(
        serialize_piece(*entry) for entry in scores.items()
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    scores=st.dictionaries(
        st.text("abc", min_size=1, max_size=4),
        st.integers(-9, -1),
        min_size=1,
        max_size=12,
    ),
    text=st.text("abcd", max_size=10),
)
def test_segmentation_is_optimal(scores, text):
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY

    def compute_best_score(suffix: str) -> float:
        candidates = [
            score + compute_best_score(suffix[len(piece) :])
            for piece, score in scores.items()
            if suffix.startswith(piece)
        ]
        return (
            max(
                candidates
                + (
                    []
                    if suffix[0] in scores
                    else [unknown_score + compute_best_score(suffix[1:])]
                )
            )
            if suffix
            else 0
        )

    model = SentencePieceModel(make_model_bytes(scores))
    ids = model.best_ids(text)
    assert sum(
        model.scores[i] if i else unknown_score for i in ids
    ) == compute_best_score(text)
    for piece_id in ids:
        assert not piece_id or text.startswith(model.texts[piece_id])
        text = text[len(model.texts[piece_id]) if piece_id else 1 :]
    assert not text


def test_ids_match_sentencepiece_and_round_trip(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    reference = SentencePieceProcessor(model_file=path)
    rng = random.Random(1)
    pieces = [
        reference.id_to_piece(rng.randrange(259, 32_000)).replace("▁", " ")
        for _ in range(10_000)
    ]
    char_runs = [rng.choice(" -=*.a\n") * rng.randint(1, 40) for _ in range(500)]
    texts = [
        "Hello,   world!\r\n\t<s> <0x41>",
        "  两个空格 𝔘 ",
        "".join(pieces),
        "".join(char_runs),
        "a literal ▁ mark",
    ]
    rows = [
        *enumerate([*texts, generate_text(rng, 200_000), "a" * 100_000]),
        *EDGE_CASE_ROWS,
    ]

    codec = SentencePieceCodec(spark, path)
    encoded_df = create_documents_df(spark, rows).select(
        "text", codec.encode("text").alias("ids")
    )
    actual = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert len(actual) == len(rows)
    for text, ids, decoded in actual:
        assert decoded == (text or "") == reference.decode(ids)
        assert "▁" in decoded or ids == reference.encode(decoded)


def test_unigram_score_matches_sentencepiece():
    serialized = (
        Path(resolve_tokenizer_path("piece_bpe_32k.model")).read_bytes()
        + UNIGRAM_TRAINER_SPEC
    )
    reference = SentencePieceProcessor(model_proto=serialized)
    model = SentencePieceModel(serialized)
    text = generate_text(random.Random(2), 100)
    ids = model.best_ids(model.normalized(text))
    assert reference.decode(ids) == text
    assert sum(map(reference.get_score, ids)) == sum(
        map(reference.get_score, reference.encode(text))
    )


def test_model_with_normalization_and_no_byte_fallback(spark, tmp_path):
    (tmp_path / "small.model").write_bytes(
        make_model_bytes({"▁": -3, "▁ab": -1, "a": -2, "b": -2})
    )
    codec = SentencePieceCodec(spark, str(tmp_path / "small.model"))
    ids = codec.encode("text")
    actual = (
        create_documents_df(spark, [(1, "  ab   b? ")])
        .select(ids, codec.decode(ids))
        .first()
    )
    assert tuple(actual) == ([2, 1, 4, 0], "ab b ⁇ ")


def test_handles_edge_case_ids_and_empty_input(spark):
    codec = SentencePieceCodec(spark, resolve_tokenizer_path("piece_bpe_32k.model"))
    ids_df = literal_frame(
        spark,
        [(None,), ([],), ([1, None, -5, 99_999, 2],), ([3 + 0xFF],)],
        "ids array<int>",
    )
    assert [text for (text,) in ids_df.select(codec.decode("ids")).collect()] == [
        "",
        "",
        "",
        "\ufffd",
    ]
    assert create_documents_df(spark, []).select(codec.encode("text")).collect() == []
