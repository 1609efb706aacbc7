"""Piece encoding against the sentencepiece library, over made-up texts."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from careflow.llm.pieces import decode_pieces, default_model, encode_pieces

ODD = [
    None, "", " ", "  x ", "\n\n \tx\r\n", "日本語 né\x00 😀", "▁▁ ▁a", "<s> </s><0x0A>", "a" * 3000, "=" * 777 + "x",
    " " * 5000 + "the", "thecatprovidesprice" * 400, "provider" * 300, *(" " * k + "the" for k in range(10, 50)),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model())


def made_up_texts(library):
    rng = random.Random(4)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(300, 20000, 7)]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(200))) for _ in range(200)]
    texts += ["".join(rng.choices(pieces, k=400)).replace(" ", "") for _ in range(40)]  # long words
    return texts + ["".join(rng.choices(alphabet, k=200)) for alphabet in ("ab ", " \n-=*#at", "erin") for _ in range(60)]


def test_ids_and_texts_are_those_of_the_library(spark, library):
    texts = ODD + made_up_texts(library)
    docs = spark.createDataFrame([(k // 2, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = encode_pieces(docs, decoded=True).collect()
    assert sorted(map(tuple, decode_pieces(encode_pieces(docs)).collect()), key=repr) == sorted(map(tuple, rows), key=repr)
    expected = [library.encode(t or "", add_bos=True, add_eos=True) for t in texts]
    key = lambda row: (row[0], row[1], row[2])
    want = [(k // 2, np.array(ids, "<u4").tobytes(), library.decode(ids)) for k, ids in enumerate(expected)]
    assert sorted(((r.doc_id, bytes(r.ids), r.text) for r in rows), key=key) == sorted(want, key=key)


def test_ids_in_any_order(spark, library):
    rng = random.Random(5)
    lists = [rng.choices([0, 1, 2, 3, 68, 260, 300, 28705, 1000], k=rng.randrange(6)) for _ in range(300)]
    rows = [(k, bytearray(np.array(ids, "<u4").tobytes())) for k, ids in enumerate(lists)]
    found = decode_pieces(spark.createDataFrame([*rows, (-1, None)], "doc_id long, ids binary")).collect()
    assert {r.doc_id: r.text for r in found} == {-1: None} | {k: library.decode(ids) for k, ids in enumerate(lists)}


def test_no_documents(spark):
    assert decode_pieces(encode_pieces(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
