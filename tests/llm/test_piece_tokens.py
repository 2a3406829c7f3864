"""SentencePiece ids and texts against the sentencepiece library. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from pvpsettle.llm.piece_tokens import PieceTokens, decode_ids, encode_texts, pack
from pvpsettle.llm.queries import PIECE_VOCABULARY
from pvpsettle.llm.token_records import tokenizer_file

LETTERS = " ▁\n\t.,ab the<>s/éü中文字😀́A\x00in  ﻿\r你好 ing"


@pytest.fixture(scope="module")
def tokens():
    return PieceTokens(tokenizer_file(PIECE_VOCABULARY))


def test_ids_and_texts_equal_the_library(tokens):
    draw, library = random.Random(1), tokens.library
    texts = ["".join(draw.choices(LETTERS, k=draw.choice([0, 1, 2, 3, 9, 30, 80]))) for _ in range(5_000)]
    texts += ["", " ", "▁", "<s>", "<0x41>", "a" * 50_000, "中文字" * 9_000, " " * 40_001, "in the " * 20_000]
    wanted = library.encode(texts, add_bos=True, add_eos=True)
    found = tokens.encode(texts)
    assert found == list(map(pack, wanted))
    assert list(map(tokens.decode, found)) == library.decode(wanted)


def test_any_ids_decode_as_in_the_library(tokens):
    draw = random.Random(2)
    for _ in range(5_000):
        ids = [draw.choice([draw.randrange(32_000), draw.randrange(3, 259), draw.randrange(3, 259), 0, 1, 2, 259])
               for _ in range(draw.randrange(8))]
        assert tokens.decode(pack(ids)) == tokens.library.decode(ids), ids


def test_a_difference_from_the_library_stops_the_job(tokens, monkeypatch):
    monkeypatch.setattr(tokens, "merge_short", lambda parts: [b"\0\0\0\0" for _ in parts])
    with pytest.raises(ValueError, match="differ"):
        tokens.encode(["Never seen before, surely"])


def test_round_trip_of_a_table(spark, tokens):
    rows = [(1, "One and one.", "x"), (1, "One and one.", "x"), (2, None, None), (3, "", "x"), (4, "é\n\n  ü", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    model = tokenizer_file(PIECE_VOCABULARY)
    encoded = encode_texts(docs, model)
    assert encoded.columns == ["doc_id", "ids", "n_tokens"]
    assert sorted(encoded.where("n_tokens = 2").toPandas()["doc_id"]) == [2, 3]
    assert sorted(map(tuple, decode_ids(encoded.drop("n_tokens"), model).collect())) == sorted((i, text or "") for i, text, _ in rows)
    empty = encode_texts(docs.where(F.lit(False)), model)
    assert empty.count() == decode_ids(empty, model).count() == 0
