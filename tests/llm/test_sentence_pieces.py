"""Tests for lattice-based tokenization: parity with SentencePiece and encode/decode round trips."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from hoopmart.llm.piece_lattice import segment_words
from hoopmart.llm.piece_model import PieceModel
from hoopmart.llm.sentence_pieces import MAX_WORD_CHARS, decode, encode
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_docs_df,
    generate_text,
    make_partitioned_df,
)
from tests.support.compare import get_physical_plan, sorted_values, values

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  leading, and trailing  ",
    "tabs\tand\r\nline ends;\r\n\x00",
    "<s> </s> <unk> <0x41> are only text",
    "日本語のテキスト, русский, 🙂🙃, ﬁ ①, é",
    "3.14159 1234567890",
    *(
        f"{char * count}x"
        for char in " -=a"
        for count in (2, 3, 15, 16, 17, 31, 33, 100)
    ),
]


def concatenate_random_pieces(model, count):
    """Build texts by joining random pieces without separators, to maximize competing merges."""
    rng = random.Random(3)
    pieces = model.pieces["piece"].to_pylist()
    vocabularies = (pieces[: rng.choice([500, 30_000])] for _ in range(count))
    texts = ("".join(rng.choices(vocabulary, k=30)) for vocabulary in vocabularies)
    return [text.replace("▁", rng.choice(["", " "])) for text in texts]


def make_edited_model(model, path, edit_fn):
    proto = ModelProto.FromString(model.serialized)
    edit_fn(proto)
    path.write_bytes(proto.SerializeToString())
    return PieceModel.load(str(path))


def assert_encoding_matches_sentencepiece(spark, model, texts, **options):
    encoded = encode(make_docs_df(spark, enumerate(texts)), model, **options)
    rows = sorted_values(decode(encoded, model), "doc_id", "ids", "text")
    expected = SentencePieceProcessor(model_proto=model.serialized).encode(texts)
    assert rows == list(zip(range(len(texts)), expected, texts, strict=True))


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, piece_model):
    texts = [
        *EDGE_CASE_TEXTS,
        *concatenate_random_pieces(piece_model, 300),
        *(generate_text(1, 300, lang) for lang in SYLLABLES),
    ]
    assert_encoding_matches_sentencepiece(spark, piece_model, texts, block_bytes=4096)


def test_unigram_ids_match_sentencepiece(spark, piece_model, tmp_path):
    def convert_to_unigram(proto):
        # Synthetic scores are multiples of 1/1024 so that floating-point sums are exact.
        rng = random.Random(5)
        proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece in proto.pieces:
            piece.score = -rng.randrange(1024, 16384) / 1024

    unigram = make_edited_model(
        piece_model, tmp_path / "unigram.model", convert_to_unigram
    )
    texts = [
        *EDGE_CASE_TEXTS[:7],
        *(generate_text(seed, 30, lang) for lang in SYLLABLES for seed in range(10)),
    ]
    assert_encoding_matches_sentencepiece(spark, unigram, texts)


def test_applies_model_normalization_settings(spark, piece_model, tmp_path):
    def enable_whitespace_trimming(proto):
        proto.normalizer_spec.remove_extra_whitespaces = True

    model = make_edited_model(
        piece_model, tmp_path / "trimming.model", enable_whitespace_trimming
    )
    decoded = decode(
        encode(make_docs_df(spark, [(1, "  far   apart "), (2, "  ")]), model), model
    )
    assert sorted_values(decoded, "doc_id", "text") == [(1, "far apart"), (2, "")]


def test_preserves_null_rows_duplicates_and_extra_columns(spark, piece_model):
    docs = make_docs_df(
        spark, [(None, "the"), (1, None), (2, "the"), (2, "the"), (2, "of")]
    )
    encoded = encode(
        docs.selectExpr("*", "0 AS ids", "now() AS `seen.at`"), piece_model
    )
    the_ids, of_ids = SentencePieceProcessor(model_proto=piece_model.serialized).encode(
        ["the", "of"]
    )
    expected = [(None, the_ids), (1, []), (2, the_ids), (2, the_ids), (2, of_ids)]
    assert sorted_values(encoded, "doc_id", "ids") == expected
    assert_conflicting_columns_preserved(encoded)
    assert decode(encode(make_docs_df(spark, []), piece_model), piece_model).isEmpty()


def test_long_texts_and_oversized_words_round_trip(spark, piece_model):
    texts = ["a" * (3 * MAX_WORD_CHARS + 5), generate_text(2, 100) * 2_000]
    decoded = decode(
        encode(make_docs_df(spark, enumerate(texts)), piece_model), piece_model
    )
    assert sorted_values(decoded, "doc_id", "text") == list(enumerate(texts))


def test_decode_handles_null_control_and_invalid_ids(spark, piece_model):
    incomplete_utf8_id = piece_model.byte_ids[0xC3]
    rows = enumerate(
        [None, [], [1, 272, 2], [None], [-1], [10**6], [incomplete_utf8_id]]
    )
    decoded = decode(
        make_partitioned_df(spark, "no int, ids array<int>", rows), piece_model
    )
    assert [text for _, text in sorted_values(decoded, "no", "text")] == [
        "",
        "",
        "the",
        *"�" * 4,
    ]


def test_segmentation_does_not_shuffle_lattice_edges(spark, piece_model):
    words = make_partitioned_df(spark, "word string", [("lattice",)]).repartition(
        2, "word"
    )
    segmented = segment_words(words, piece_model)
    assert get_physical_plan(segmented).count("Arguments: hashpartitioning") == 1
    assert "Python" not in get_physical_plan(segmented) and len(values(segmented)) == 1


def test_rejects_model_without_byte_fallback(piece_model, tmp_path):
    def disable_byte_fallback(proto):
        proto.trainer_spec.byte_fallback = False

    with pytest.raises(ValueError, match="byte fallback"):
        make_edited_model(piece_model, tmp_path / "lossy.model", disable_byte_fallback)
