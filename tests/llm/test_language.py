"""Language identification on made-up texts."""

import random

import numpy as np
import pytest

from careflow.llm.byte_net import FILTERS, WIDTHS, WINDOW, ByteNet, windows
from careflow.llm.language import identify_languages, keep_known_languages, learn_languages

SYLLABLES = {"xa": ["ka", "lo", "mi", "té"], "xb": ["str", "ung", "öl", "wer"], "untaught": ["qua", "jev", "pyx", "dho"]}


def made_up(lang, words, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    rows = [(k, made_up(lang, rng.choice([5, 40, 300]), rng), lang) for k, lang in enumerate(["xa", "xb"] * 60)]
    return spark.createDataFrame([*rows, (900, "no label here", None), (901, None, "xa"), (902, "", "xb")], "doc_id long, text string, lang string")


def test_held_out_texts_are_recognised(spark, labelled):
    net, rng = learn_languages(labelled), random.Random(9)
    new = [(k, made_up(lang, 60, rng), lang) for k, lang in enumerate(["xa", "xb"] * 20)]
    odd = [(100, None, "und"), (101, "", "und"), (102, "12 $$ !", "und"), (103, made_up("xb", 9, rng).upper(), "xb"), (104, made_up("xa", 20000, rng), "xa")]
    docs = spark.createDataFrame([(*r, 7.0) for r in new + odd], "doc_id long, text string, truth string, score double")
    found = identify_languages(docs, net, ["doc_id", "truth", "score"]).collect()
    assert len(found) == 45 and all(r.lang_pred == r.truth and 0 <= r.score <= 1 for r in found)
    assert all(r.score == 0 for r in found if r.lang_pred == "und")


def test_only_texts_without_a_language_go(spark, labelled):
    kept = keep_known_languages(labelled)
    assert kept.columns == labelled.columns
    assert {r.doc_id for r in kept.collect()} >= set(range(120)) and kept.filter("doc_id in (901, 902)").count() == 0


def test_texts_in_other_languages_go(spark, labelled):
    rng = random.Random(5)
    half = lambda: made_up("xa", 30, rng) + " " + made_up("xb", 30, rng)
    rows = [(1000 + k, made_up("untaught", 60, rng), None) for k in range(20)] + [(2000 + k, half(), None) for k in range(20)]
    noisy = lambda text: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz #%&*1234") if rng.random() < 0.15 else c for c in text)
    rows += [(3000 + k, noisy(made_up("xa", 60, rng)), None) for k in range(20)]
    rows += [(1020, "Это текст на языке, которого здесь никто не знает, и он довольно длинный.", None)]
    kept = {r.doc_id for r in keep_known_languages(labelled.union(spark.createDataFrame(rows, labelled.schema))).collect()}
    assert kept >= {*range(120), *range(2000, 2020), *range(3000, 3020)} and not kept & set(range(1000, 1021))


def test_without_labels_or_rows(spark, labelled):
    none = labelled.limit(0)
    net = learn_languages(none)
    assert {r.lang_pred for r in identify_languages(labelled, net, ["doc_id"]).collect()} == {"und"}
    assert keep_known_languages(none).count() == 0 and identify_languages(none, learn_languages(labelled), ["doc_id"]).count() == 0


def test_windows_cover_every_byte_once():
    texts = [b"a" * 10, b"", b"b" * WINDOW, b"c" * (2 * WINDOW + 1)]
    seen, bounds, sizes = windows(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert bounds.tolist() == [0, 1, 1, 2, 5] and sizes.tolist() == [10, WINDOW, WINDOW, WINDOW, 1]
    assert (seen[0] > 0).sum() == 10 and set(seen[1][:WINDOW]) == {ord("b")} and seen[1][WINDOW] == 0


def test_convolution_equals_sliding_each_filter_by_hand():
    rng = np.random.default_rng(3)
    tables = [rng.normal(0, 1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
    net = ByteNet(["xa", "xb"], tables, rng.normal(0, 1, (FILTERS * len(WIDTHS), 2)).astype(np.float32), np.array([0.5, 0], np.float32))
    raw = [rng.integers(0, 128, size).astype(np.uint8).tobytes() for size in (1, 3, WINDOW, WINDOW + 1, 700)]
    seen, _, _ = windows(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    pooled = [
        [max(sum(table[k, row[at + k], f] for k in range(len(table))) for at in range(WINDOW)) for table in tables for f in range(FILTERS)]
        for row in seen
    ]
    assert np.allclose(net.responses(seen), pooled, atol=1e-4) and np.allclose(net.located(seen)[0], pooled, atol=1e-4)
    odds = np.exp(np.maximum(pooled, 0) @ net.dense + net.bias)
    assert np.allclose(net.probabilities(seen), odds / odds.sum(axis=1, keepdims=True), atol=1e-4)
