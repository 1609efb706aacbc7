"""Near-copy groups against a brute-force join over made-up texts."""

import random
import re

import numpy as np
import pytest

from careflow.llm import near_copies, signature_tree
from careflow.llm.near_copies import near_copy_groups
from careflow.llm.signature_tree import linked_pairs


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """doc_id -> (set size, smallest doc_id its links lead to), comparing all pairs."""
    sets = [(i, shingle_set(t)) for i, t in rows]
    root = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i]) for i, s in sets}


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    line = " ".join(rng.choices(words, k=12))
    rows, families = [], [rng.choices(words, k=n) for n in (6, 9, 30, 60, 120, 200)]
    for k in range(150):
        text = list(rng.choice(families)) if k % 3 else rng.choices(words, k=rng.choice([1, 4, 5, 20, 80]))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((rng.randrange(10**9) * 200 + k, ("\n" if k % 2 else " ").join(text) + (f" {line}" if k % 5 == 0 else "")))
    odd = [None, "", " \t\n", "One", "ONE", "one ", "Ünï çode ünï çode ünï", "ÜNÏ çode ünï çode ünï", "a b c d", "a b c d e"]
    return rows + [(-1 - k, t) for k, t in enumerate(odd)]


@pytest.mark.parametrize("chunk_sets", [2048, 7])
def test_groups_match_brute_force(spark, monkeypatch, chunk_sets):
    monkeypatch.setattr(near_copies, "CHUNK_SETS", chunk_sets)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, component_id int, hub string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(spark, docs).collect()}
    assert found == brute_force(rows)


def test_no_rows(spark):
    assert near_copy_groups(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, near_copy_groups(spark, docs).collect())) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]


def test_one_copy_stays(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(5, text), (3, text + " end"), (9, text), (9, text), (4, "other words"), (4, "other words"), (None, text), (7, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, first string")
    kept = near_copies.keep_one_copy(spark, docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.first) for r in kept.collect()) == [(i, "x") for i in ["3", "4", "7", "8", "None"]]


@pytest.mark.parametrize("slice_pairs", [1 << 16, 5])
def test_labels_join_links_of_all_parts(monkeypatch, slice_pairs):
    monkeypatch.setattr(signature_tree, "SLICE_PAIRS", slice_pairs)
    chain = [np.arange(k, k + 40) for k in range(0, 300, 2)]
    labels = signature_tree.spanning_labels(len(chain) + 1, linked_pairs([*chain, np.array([999])], None, 80))
    assert labels.tolist() == [0] * len(chain) + [len(chain)]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_tree_traversal_finds_every_pair(percent):
    rng = np.random.default_rng(3)
    bases = [rng.choice(5000, size=n, replace=False) for n in (1, 3, 20, 90)]
    sets = []
    for k in range(130):
        base = bases[k % 4]
        kept = base[rng.random(len(base)) > rng.choice([0, 0.05, 0.2])]
        sets.append(np.unique(np.concatenate([kept, rng.choice(5000, size=rng.integers(1, 4))])))
    flags = rng.random(len(sets)) < 0.4
    like = lambda a, b: 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
    pairs = {(i, j) for i in range(130) for j in range(i) if like(sets[i], sets[j])}
    listed = lambda right: {(max(p), min(p)) for part in linked_pairs(sets, right, percent) for p in zip(*part)}
    found, across = listed(None), listed(flags)
    assert found == pairs and across == {(i, j) for i, j in pairs if flags[i] != flags[j]}
