"""Test streaming Viterbi encoding against the SentencePiece library and for exact round trips."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from casetrail.llm.piece_codec import PieceCodec, encode_documents
from casetrail.llm.piece_model import (
    Lattice,
    BpeMergeScorer,
    read_piece_model,
    resolve_tokenizer_path,
)
from casetrail.llm.queries import PIECE_MODEL
from casetrail.llm.viterbi import StreamingViterbi
from tests.llm.support import EDGE_CASE_ROWS, make_documents, prose
from tests.support import assert_same_rows, collect_sorted_rows

CHARACTERS = st.characters(codec="utf-8", exclude_characters="▁")
TEXTS = st.lists(st.text(CHARACTERS) | st.text("thein -=", max_size=150), max_size=8)


@pytest.fixture(scope="module")
def codec(piece_model) -> PieceCodec:
    return PieceCodec(piece_model)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(PIECE_MODEL)))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_bpe_encoding_matches_sentencepiece(codec, library, texts):
    ids = codec.encode_batch(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode_batch(ids).cast(pa.string()).to_pylist() == texts


def test_unigram_model_selects_most_likely_pieces(tmp_path):
    """Reuse the default vocabulary, replacing its ranks with Zipfian log-probabilities."""
    proto = ModelProto.FromString(resolve_tokenizer_path(PIECE_MODEL).read_bytes())
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.normalizer_spec.remove_extra_whitespaces = True
    for rank, piece in enumerate(proto.pieces):
        piece.score = -math.log(rank + 10)
    (path := tmp_path / "unigram.model").write_bytes(proto.SerializeToString())

    model = read_piece_model(path)
    texts = [prose(1), prose(2).replace(" ", ""), "  a   b 🦭 ", ""]
    actual = PieceCodec(model).encode_batch(pa.array(texts)).to_pylist()
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert [sorted(ids) for ids in actual] == [sorted(ids) for ids in expected]


def test_preserves_user_defined_symbols_and_merges_unknown_characters(tmp_path):
    """Reuse the default vocabulary, with byte fallback disabled and user-defined symbols added."""
    proto = ModelProto.FromString(resolve_tokenizer_path(PIECE_MODEL).read_bytes())
    piece_types, proto.trainer_spec.byte_fallback = ModelProto.SentencePiece, False
    for piece in proto.pieces:
        piece.type = (
            piece_types.CONTROL if piece.type == piece_types.BYTE else piece.type
        )
    for symbol in ("<sep>", "<sep><sep>", "\n\n", "▁thex"):
        proto.pieces.add(piece=symbol, type=piece_types.USER_DEFINED)
    (path := tmp_path / "symbols.model").write_bytes(proto.SerializeToString())

    parts = ["<sep>", "<se", "p>", "\n", " ", "the", "x", "🦭", "é"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=n % 20)) for n in range(500)]
    codec = PieceCodec(read_piece_model(path))
    ids = codec.encode_batch(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=str(path)).encode(texts)
    decoded = codec.decode_batch(ids).cast(pa.string()).to_pylist()
    assert all(
        actual == text
        for actual, text in zip(decoded, texts)
        if not {"🦭", "\n"} & set(text)
    )
    assert codec.encode_batch(pa.array([""])).to_pylist() == [[]]


def test_rejects_model_with_whitespace_as_suffix(tmp_path):
    proto = ModelProto(trainer_spec=TrainerSpec(treat_whitespace_as_suffix=True))
    (path := tmp_path / "ends.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="starts of words"):
        read_piece_model(path)


@pytest.mark.parametrize("repeats", [19, 400])
@pytest.mark.parametrize("part", ["international", "a" * 13])
def test_viterbi_state_is_bounded_for_long_words(piece_model, library, part, repeats):
    word = " " + part * repeats
    code_points = np.array([ord(character) for character in word], np.uint32)
    lattice = Lattice(piece_model)
    scorer = BpeMergeScorer(piece_model)
    search = StreamingViterbi(lattice, scorer, code_points, np.array([0, len(word)]))
    assert [piece for piece in search.run() if piece >= 0] == library.encode(word[1:])
    assert search.most_retained <= 5 * lattice.lengths.max()


def test_edge_case_rows_round_trip_exactly(spark, codec, library):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    encoded = encode_documents(docs, codec)
    expected = [(n, text or "") for n, text in EDGE_CASE_ROWS]
    rows = encoded.collect()
    assert all(row.round_trip and row.n_ids == len(row.ids) for row in rows)
    assert_same_rows(
        [(row.doc_id, library.decode(row.ids) or "") for row in rows], expected
    )
    assert_same_rows(
        docs.select("doc_id", codec.decode(codec.encode("text"))), expected
    )
    assert encode_documents(make_documents(spark, []), codec).collect() == []


def test_decode_handles_null_control_and_invalid_ids(spark, codec, piece_model):
    hello_id = piece_model.ids[" Hello"]
    invalid_byte_id = int(piece_model.byte_ids[0xFF])
    id_lists = [
        None,
        [],
        [1, hello_id, 2],
        [hello_id, None, -1, 10**6],
        [invalid_byte_id],
    ]
    ids_df = spark.createDataFrame(enumerate(id_lists), "n int, ids array<int>")
    decoded = [
        text for _, text in collect_sorted_rows(ids_df.select("n", codec.decode("ids")))
    ]
    assert decoded == ["", "", "Hello", "Hello" + " ⁇ " * 3, "�"]
