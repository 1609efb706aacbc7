"""Token files and packing against the tokenizer itself, over made-up texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from careflow.llm import tokens
from careflow.llm.packing import CAPACITY, cut, pack_documents
from careflow.llm.token_files import read_token_files, token_file_digest, write_token_files
from careflow.llm.tokens import default_tokenizer, encoder

ODD = [None, "", " \n\t ", "a", "It's 42km…", "<|endoftext|> x<|endoftext|>y", "é ́a", "a\x1cb c", "x y z", "ΑΣ Σ", "the " * 9000]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["the", "Of", "straße", "né", "don't", "12,5", "x" * 40, "—", "日本語", "ok!"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 30, 300, 2500]))) for _ in range(90)]
    return [(7 * k - 50, t) for k, t in enumerate(ODD + texts)]


@pytest.fixture(scope="module")
def expected(rows):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}


@pytest.fixture()
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, offset int, ids string")


def test_files_hold_the_ids_in_document_order(spark, docs, expected, scratch):
    path = os.path.join(scratch, "ids")
    write_token_files(docs.repartition(5), path)
    found = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    assert {i: r.ids for i, r in found.items()} == expected
    before = 0
    digest = {r.doc_id: r for r in token_file_digest(spark, path).collect()}
    for i in sorted(expected):
        crc = zlib.crc32(np.array(expected[i], "<u4").tobytes())
        assert tuple(digest[i]) == (i, before, len(expected[i]), crc) and found[i].start == before
        before += len(expected[i])


def test_files_without_rows(spark, scratch):
    path = os.path.join(scratch, "ids")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path)
    assert token_file_digest(spark, path).count() == 0


def test_words_have_the_ids_of_the_tokenizer():
    """Made-up words of letters, marks, digits and blanks that normalising, splitting or grouping could treat apart."""
    rng = random.Random(5)
    signs = [chr(c) for c in range(1, 0x180)] + ["\u0301", "\u0338", "\u2028", "\u3000", "Σ", "ﬁ", "語", "🙂", "'s", "'LL", "<|endoftext|>"]
    letters = [s for s in signs if s.isalpha()]
    texts = [letter + "###" for letter in letters] + ["".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(3000)]
    texts += [" ".join("".join(rng.choices(letters, k=5)) + rng.choice(["", ",", "'", "|", "&|&"]) for _ in range(40)) for _ in range(300)]
    ids, starts = encoder(default_tokenizer()).encode(pa.array(texts))
    found = [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    assert found == [[*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts]


def test_a_batch_looks_up_each_word_once(monkeypatch):
    asked = []

    class Asked(tokens.Places):
        def __getitem__(self, word):
            asked.append(word)
            return super().__getitem__(word)

    monkeypatch.setattr(tokens, "Places", Asked)
    words = tokens.WordEncoder(lambda new: tokens.lists([[len(word)] if word else [] for word in new]))
    ids, starts = words.encode(pa.array(["a bb a", None, "bb a ccc a"]))
    assert ids.tolist() == [1, 2, 1, 2, 2, 2, 1, 3, 1, 2] and starts.tolist() == [0, 4, 5, 10]
    assert sorted(asked) == ["", "a", "bb", "ccc"]


def check_packing(pieces, expected):
    """Every id once, sequences gapless and within the capacity; returns the share of padding."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert by_doc.keys() == expected.keys()
    for i, own in by_doc.items():
        own.sort(key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == expected[i]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(expected[i])}
    room = used = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        size = sum(p.length for p in own)
        assert size <= CAPACITY
        used += size
        room += size if size & (size - 1) == 0 else CAPACITY
    return 1 - used / room


def test_packing_keeps_every_id_once(docs, expected):
    assert check_packing(pack_documents(docs.repartition(3)).collect(), expected) < 0.02


def test_packing_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_cuts_add_up():
    assert all(sum(cut(n)) == n and all(0 < p <= CAPACITY for p in cut(n)) for n in range(1, 9000))
