"""Token ids and decoded texts, against the tokenizer's own library. All texts are made up for the tests."""

import os
import random

import pytest
import sentencepiece

from caseflow.llm import piece_encoding
from caseflow.llm.token_counts import model_bytes


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=model_bytes())


def odd_texts():
    random.seed(5)
    pieces = ["the ", "un", "believ", "able", "  ", "\n", "\t", "é", "梦", "🦜", "▁", "<s>", "<0x41>", "​", "\x00", "aaaa", "1234", "\r\n", "ß", "http://", ".example"]
    yield from ["", " ", "  ", "▁", "\n", " a", "<unk>", "a" * 5_000, " " * 300, "word " * 3_000, "�"]
    for _ in range(1_500):
        yield "".join(random.choice(pieces) for _ in range(random.randint(1, 40)))


def test_ids_and_texts_equal_the_library(library, spark):
    found = list(odd_texts())
    docs = spark.createDataFrame([*enumerate(found), (None, None)], "doc_id long, text string").selectExpr("*", "1 AS token_ids")
    encoded = piece_encoding.encode_pieces(docs)
    rows = piece_encoding.decode_pieces(encoded).collect()
    assert len(rows) == len(found) + 1
    for row in rows:
        ids = library.encode(found[row.doc_id] if row.doc_id is not None else "")
        assert row.token_ids == ids and row.decoded_text == library.decode(ids)
    assert encoded.limit(0).count() == piece_encoding.encode_pieces(docs.limit(0)).count() == 0


def test_any_ids_decode_as_in_the_library(library):
    random.seed(6)
    codec = piece_encoding.piece_codec(model_bytes())
    for _ in range(3_000):
        ids = [random.choice([random.randrange(260), random.randrange(library.vocab_size())]) for _ in range(random.randint(0, 12))]
        assert codec.decode(ids) == library.decode(ids), ids


def test_texts_of_the_tables(library, spark, data_root):
    for name in ("odd", "sf0.001"):
        docs = spark.read.parquet(os.path.join(data_root, name, "documents.parquet"))
        encoded = piece_encoding.encode_pieces(docs, key="text")
        for row in encoded.collect():
            assert row.token_ids == library.encode(row.doc_id or "")
