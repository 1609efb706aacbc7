"""Periodic runs against a search that tries every period at every word."""

import hashlib
import random

from careflow.llm.repeats import collapse_runs, repeat_report


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        first = 0
        while first < len(words) - period:
            last = first
            while last < len(words) - period and words[last] == words[last + period]:
                last += 1
            if last - first + period >= max(24, 3 * period):
                found.setdefault((first, last - first + period), period)
            first = last + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in dropped)


def made_up_words(rng):
    """Blocks of few different words, many of them repeated, also blocks that repeat a part of themselves."""
    words, kinds, size = [], rng.choice([1, 2, 3, 40]), rng.choice([0, 30, 200, 400])
    while len(words) < size:
        block = [f"w{rng.randrange(kinds)}" for _ in range(rng.choice([1, 2, 5, 9, 16, 17, 33, 60]))]
        words += (block * rng.choice([1, 1, 2]) + block[: rng.choice([0, 20])]) * rng.choice([1, 1, 2, 3, 4, 8])
    return words


def test_runs_are_those_of_a_full_search(spark):
    rng = random.Random(6)
    texts = [made_up_words(rng) for _ in range(600)] + [[], ["x"], ["same"] * 5000]
    docs = spark.createDataFrame([(k, " \t".join(w), 1) for k, w in enumerate(texts)], "doc_id long, text string, runs int")
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.text) for r in collapse_runs(docs).collect()}
    expected = {k: all_runs(words) for k, words in enumerate(texts)}
    assert sum(map(len, expected.values())) > 300
    assert found == {k: (runs, without_repeats(texts[k], runs)) for k, runs in expected.items()}


def test_report_names_the_run_with_the_most_periods(spark):
    text = " ".join(["a b c"] * 9 + ["x"] + ["p q"] * 20 + ["y"] + ["q p"] * 20)
    rows = spark.createDataFrame([(1, text), (1, text), (2, None), (3, " \n ")], "doc_id long, text string")
    first, second, *empty = sorted(repeat_report(rows).collect())
    assert first == second and tuple(first)[:6] == (1, 3, 28, 40, 2, 20000)
    assert first.runs_sha256 == hashlib.sha256(b"0,27,3\n28,40,2\n69,40,2\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b c x p q y q p").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert [tuple(r) for r in empty] == [(k, 0, None, None, None, None, nothing, nothing) for k in (2, 3)]


def test_no_documents(spark):
    assert repeat_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
