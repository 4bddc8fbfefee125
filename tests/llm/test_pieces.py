"""Encoding against the sentencepiece library's own search for the best pieces, and round trips."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from posada.llm import pieces
from tests.llm.rows import documents, with_clashing_columns

TEXTS = ["Hello world", "", " two  spaces   inside ", "straße, año, 日本語 😀", "tab\tand\nline", "a" * 3000, "the▁mark",
         "￿\x00odd", "the of and to in " * 2000, "    ", " "]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_best_total_score_equals_the_library(model_path):
    with open(model_path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    vocabulary = pieces.load(model_path)
    encoder = pieces.Encoder(vocabulary)
    total = lambda ids: sum(vocabulary.scores[i] or 0.0 for i in ids)
    for text in ["Hello world", " two  spaces   inside", "straße, año", "the of and to in " * 50, "unbelievable tokenization"]:
        got, want = encoder.encode(text), library.encode(text)
        assert total(got) == pytest.approx(total(want)), text


def test_round_trip(spark, model_path, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 2)
    vocabulary = pieces.load(model_path)
    docs = with_clashing_columns(documents(spark, [*TEXTS, None]), "token_ids", "exact")
    encoded = pieces.encode_documents(docs, vocabulary)
    rows = encoded.orderBy("doc_id").collect()
    assert all(r.exact and r.n_tokens == len(r.token_ids) for r in rows)
    decoded = pieces.decode_documents(encoded, vocabulary).orderBy("doc_id").collect()
    assert [r.text for r in decoded] == [*TEXTS, ""]
    assert pieces.encode_documents(docs.limit(0), vocabulary).count() == 0
