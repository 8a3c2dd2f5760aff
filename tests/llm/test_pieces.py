"""Piece ids against the tokenizer library's own encoder, and back to the text."""

import os

import pytest
from sentencepiece import SentencePieceProcessor

from evidentia.llm.pieces import Vocabulary, decode_column, encode_documents
from tests.llm import brute

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer model in TOKENIZER_DIR")

ODD = [" ", "  a   b", "日本語 梦 😀", "a\n\n\tb\x00c", "https://www.example.com/a?b=c", "    " * 30 + "z", "aaaaaaaaab" * 300, "representations of IllegalArgument"]


def test_same_ids_as_the_library_and_exact_round_trip(spark):
    texts = brute.corpus(3) + ODD
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int").repartition(2)
    encoded = encode_documents(docs, MODEL)
    model = SentencePieceProcessor(model_file=MODEL)
    rows = encoded.select("doc_id", "pieces", decode_column("pieces", Vocabulary.load(MODEL)).alias("back")).collect()
    assert {r.doc_id: r.pieces for r in rows} == {i: model.encode(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.back for r in rows} == {i: t or "" for i, t in enumerate(texts)}


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), MODEL).collect() == []
