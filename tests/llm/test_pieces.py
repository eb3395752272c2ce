"""Tests that the unigram encoder finds the optimal segmentation and that decoding round-trips."""

import math
import random
import struct
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from dockhop.llm import pieces, queries
from dockhop.llm.pieces import PieceModel, decode_pieces, encode_pieces
from dockhop.llm.trie import DoubleArrayTrie
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_rows


@cache
def public_model() -> PieceModel:
    return PieceModel.load(queries.get_tokenizer_path(queries.PIECE_MODEL))


def serialize_unigram_model(model: PieceModel) -> bytes:
    """Serialize the public vocabulary with the model's log scores as a SentencePiece protobuf."""
    processor = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(id_: int) -> bytes:
        piece_type = (
            1
            + processor.is_unknown(id_)
            + 2 * processor.is_control(id_)
            + 5 * processor.is_byte(id_)
        )
        score_and_type = struct.pack(
            "<BfBB", 2 << 3 | 5, model.scores[id_], 3 << 3, piece_type
        )
        return encode_field(
            1, encode_field(1, processor.id_to_piece(id_).encode()) + score_and_type
        )

    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    keep_spaces = b"\x20\x00"
    serialized_pieces = b"".join(map(serialize_piece, range(len(processor))))
    return (
        serialized_pieces
        + encode_field(2, unigram_with_byte_fallback)
        + encode_field(3, keep_spaces)
    )


@given(st.sets(st.binary(min_size=1, max_size=3), max_size=40), st.data())
@settings(deadline=None)
def test_trie_matches_exactly_its_keys(keys, data):
    values = {key: i for i, key in enumerate(keys)}
    text = b"".join(
        data.draw(st.lists(st.sampled_from([b"\0", b"\xff", *sorted(keys)])))
    )
    starts = np.arange(len(text))
    matches = DoubleArrayTrie.of(values).matches(
        np.frombuffer(text, np.uint8), starts, np.full(len(text), len(text))
    )
    spans = (
        (start, end) for start in starts for end in range(start + 1, len(text) + 1)
    )
    expected = [(a, b, values[text[a:b]]) for a, b in spans if text[a:b] in keys]
    assert sorted(zip(*matches)) == expected


@given(
    st.dictionaries(
        st.text("aé▁", min_size=1, max_size=4), st.integers(-9, -1), max_size=12
    ),
    st.lists(st.text("aéz ", max_size=10), min_size=1, max_size=4),
)
@settings(deadline=None, max_examples=200)
def test_segmentation_is_optimal(vocabulary, texts):
    model = PieceModel.of(
        [*vocabulary, *range(256)], [*vocabulary.values(), *[0] * 256]
    )

    def best_score(suffix: str) -> float:
        candidates = [
            (len(piece), vocabulary[piece])
            for piece in vocabulary
            if suffix.startswith(piece)
        ]
        if suffix and suffix[0] not in vocabulary:
            candidates.append((1, model.fallback_score))
        return max(
            (score + best_score(suffix[length:]) for length, score in candidates),
            default=0,
        )

    def token_score(id_: int) -> float:
        byte = id_ - len(vocabulary)
        return (
            model.scores[id_]
            if byte < 0
            else model.fallback_score * (byte & 0xC0 != 0x80)
        )

    encoded = model.encode(pa.array(texts))
    assert model.decode(encoded).to_pylist() == texts
    for text, ids in zip(texts, encoded.to_pylist()):
        assert sum(map(token_score, ids)) == best_score(
            f" {text}".replace(" ", "▁") if text else ""
        )


@given(st.lists(st.text(), min_size=1))
@settings(deadline=None)
def test_arbitrary_text_round_trips(texts):
    assert (
        public_model().decode(public_model().encode(pa.array(texts))).to_pylist()
        == texts
    )


def test_query_matches_sentencepiece_library(spark, small_dir, tmp_path):
    model = public_model()
    processor = SentencePieceProcessor(model_proto=serialize_unigram_model(model))
    actual = rows(
        queries.piece_encoding(spark, small_dir), "doc_id", "ids", "round_trip"
    )
    docs = sorted(corpus.sample(small_dir, "documents", "doc_id", "text"))
    expected = processor.encode([text for _, text in docs])
    assert len(actual) == len(docs) and all(round_trip for _, _, round_trip in actual)
    # SentencePiece sums scores in single precision, so it may break near-ties differently.
    for (_, ids, _), expected_ids in zip(actual, expected):
        assert -1e-6 < model.scores[ids].sum() - model.scores[expected_ids].sum() < 0.05
    assert sum(
        ids == expected_ids for (_, ids, _), expected_ids in zip(actual, expected)
    ) > 0.8 * len(actual)

    (tmp_path / "unigram.model").write_bytes(serialize_unigram_model(model))
    reloaded = PieceModel.load(str(tmp_path / "unigram.model"))
    np.testing.assert_allclose(reloaded.scores, model.scores, rtol=1e-6)


def test_loading_unigram_model_preserves_integer_scores(tmp_path):
    rounded_model = replace(public_model(), scores=public_model().scores.round())
    (tmp_path / "whole.model").write_bytes(serialize_unigram_model(rounded_model))
    assert np.array_equal(
        PieceModel.load(str(tmp_path / "whole.model")).scores, rounded_model.scores
    )


def test_invalid_utf8_is_encoded_but_does_not_round_trip(spark):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    (row,) = (
        encode_pieces(invalid_df, public_model(), verify=True).drop("text").collect()
    )
    assert row.n_byte_ids == 1 and not row.round_trip


def test_merge_ranks_are_converted_to_a_probability_distribution():
    scores = public_model().scores
    assert math.isclose(np.exp(scores[scores < 0]).sum(), 1)


def test_edge_case_rows_round_trip(spark):
    df = corpus.with_extra_columns(
        corpus.documents(spark, EDGE_CASE_DOCUMENTS), "ids", "encoded"
    )
    decoded_df = decode_pieces(
        encode_pieces(df, public_model()).drop("text"), public_model()
    )
    expected = [
        (doc_id, text or "", "encoded") for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert rows(decoded_df, "doc_id", "text", "encoded") == sort_rows(expected)


def test_duplicate_texts_in_a_batch_match_individual_encoding(spark):
    texts = ["one text", "one text", None, "another 𝄞", "", "one text", "another 𝄞"]
    df = corpus.documents(spark, list(enumerate(texts))).coalesce(1)
    actual = rows(
        encode_pieces(df, public_model(), verify=True), "doc_id", "ids", "round_trip"
    )
    expected_ids = (
        public_model().encode(pa.array([text or ""]))[0].as_py() for text in texts
    )
    assert actual == [(doc_id, ids, True) for doc_id, ids in enumerate(expected_ids)]


def test_decodes_edge_case_ids(spark):
    model = public_model()
    word_ids = model.encode(pa.array(["word"]))[0].as_py()
    lead_byte_id = int(model.byte_ids[0xC3])
    id_rows = [
        (0, None),
        (1, []),
        (2, [1, *word_ids, None, -5, 10**6, 2]),
        (3, [lead_byte_id]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(id_rows, "id int, ids array<long>"), model
    )
    assert rows(decoded_df, "id", "text") == [(0, ""), (1, ""), (2, "word"), (3, "�")]


def test_empty_table(spark):
    encoded_df = encode_pieces(corpus.documents(spark, []), public_model(), verify=True)
    assert decode_pieces(encoded_df, public_model()).collect() == []


def test_rejects_vocabulary_without_byte_fallback():
    with pytest.raises(ValueError, match="256 bytes"):
        PieceModel.of(["a"], [-1.0])


@pytest.mark.parametrize(
    "fewest_in_step", [1, 10**9], ids=["all in step", "each alone"]
)
def test_vectorized_and_sequential_encoding_produce_same_ids(
    monkeypatch, fewest_in_step
):
    rng = random.Random(0)
    alphabets = ("a", "ab", "eé𝄞")
    texts = [
        "".join(rng.choices(letters, k=9 * n))
        for letters in alphabets
        for n in range(40)
    ]
    expected = public_model().encode(pa.array(texts))
    monkeypatch.setattr(pieces, "_FEWEST_IN_STEP", fewest_in_step)
    assert public_model().encode(pa.array(texts)).equals(expected)


def test_million_character_text_without_split_points_round_trips():
    texts = pa.array(["a" * 1_000_000, "and a few words"])
    ids = public_model().encode(texts)
    assert public_model().decode(ids).equals(texts) and len(ids[0]) <= 250_001
