"""Piece ids and counts against the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from scadalake.llm import sentencepiece_codec, token_counts
from scadalake.llm.pieces import Pieces
from tests.llm.samples import SCHEMA, odd_texts


@pytest.fixture(scope="module", params=["merges", "unigram"])
def model(request) -> bytes:
    """The vocabulary file as it is, and with its pieces read as a unigram model."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(file.read())
    if request.param == "unigram":
        proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
        # Runs of spaces have scores so low that sums with them are rounded away.
        for piece in proto.pieces:
            piece.score = max(piece.score, -40_000)
    return proto.SerializeToString()


def texts() -> list[str]:
    draw = random.Random(5)
    spaces = [" " * k + end for k in range(20) for end in ("", "the", "é")]
    mixed = ["".join(draw.choices("ab eé  thin\n日🎉", k=draw.randint(1, 40))) for _ in range(1500)]
    return ["", "Hello  world", "\x00\x01", "ab" * 100, *spaces, *mixed]


def test_ids_and_counts_match_the_library(model):
    pieces, library = Pieces.parse(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = library.encode(texts(), num_threads=1)
    encoded = sentencepiece_codec.encode_texts(sentencepiece_codec.WordIds(pieces), pa.array(texts()))
    assert encoded.to_pylist() == expected
    assert sentencepiece_codec.decode_ids(pieces, encoded).to_pylist() == texts()
    counted = token_counts.count_pieces(token_counts.WordCounts(pieces), pa.array(texts()))
    assert counted.to_pylist() == [len(ids) for ids in expected]


def test_columns_with_odd_texts(spark, model):
    pieces = Pieces.parse(model)
    docs = sentencepiece_codec.encode(spark.createDataFrame(odd_texts(), SCHEMA), pieces, ids="ids")
    assert docs.columns == ["doc_id", "text", "lang", "key", "size", "ids"]
    rows = docs.select("text", "ids", sentencepiece_codec.decode(F.col("ids"), pieces).alias("back"), token_counts.token_count(F.col("text"), pieces).alias("n"))
    for row in rows.collect():
        assert row.back == (row.text or "")
        assert row.n == len(row.ids)


def test_ids_without_a_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = Pieces.parse(file.read())
    broken = pa.array([[-5, 10**9, None], None, [], [int(pieces.byte_ids[0xFF])]], pa.list_(pa.int32()))
    assert sentencepiece_codec.decode_ids(pieces, broken).to_pylist() == ["", "", "", "�"]


def test_models_with_user_defined_pieces_are_refused(model):
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    proto.pieces.add(piece="<|sep|>", type=sentencepiece_model_pb2.ModelProto.SentencePiece.USER_DEFINED)
    with pytest.raises(ValueError, match="user-defined"):
        Pieces.parse(proto.SerializeToString())
