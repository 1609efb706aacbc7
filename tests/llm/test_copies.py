"""Benchmark copies and fingerprints on made-up texts."""

import random

from pyspark.sql import functions as F

from careflow.llm.decontamination import contaminated_documents, drop_contaminated
from careflow.llm.fingerprints import BINS, fingerprint, likeness

ITEM = "Maria buys 12 apples at 3 dollars each and walks 4 km to the old market where Maria sells 12 apples."


def test_copies_with_other_values_are_found(spark):
    rows = [
        (1, "Intro text. " + ITEM + " More."),
        (2, "Intro. " + ITEM.replace("Maria", "Peter").replace("12", "57").replace("km", "miles")),
        (3, "Intro. " + ITEM.replace("12", "57", 1)),  # one value became two
        (4, ITEM.upper()),
        (5, "Someone buys 12 apples at 3 dollars each"),
        (6, None), (7, ""), (8, "Why is the sky so blue?"), (9, "so why is the sky so blue?"), (None, ITEM), (1, "clean text under the same id"),
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, words int")
    benchmark = spark.createDataFrame([(1, ITEM, 0), (1, ITEM, 0), (2, "why is the sky so blue", 0), (3, None, 0), (4, "", 0)], "item_id long, text string, at int")
    found = {r.doc_id: r["items"] for r in contaminated_documents(docs, benchmark).collect()}
    assert found == {1: "1", 2: "1", 4: "1", 8: "2", 9: "2", None: "1"}
    left = drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["1", "3", "5", "6", "7"]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows) and contaminated_documents(docs.limit(0), benchmark).count() == 0


def copies(spark, items, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contaminated_documents(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    return {r.doc_id: r["items"] for r in found}


def test_names_that_open_short_sentences(spark):
    items = ["Tom has 5 apples. Tom gives 2 to Anna. How many apples does Tom have?", "Tom has 5 apples. He eats 2. Then Anna takes 1. How many are left?"]
    other = [t.replace("Tom", "Ben").replace("5", "7").replace("2", "3").replace("Anna", "Lisa") for t in items]
    mixed = other[0].replace("Ben", "Max", 1)  # one name became two
    assert copies(spark, items, [f"Some text. {t} More text." for t in [*other, mixed]]) == {0: "0", 1: "1"}


def test_items_with_a_common_instruction(spark):
    rng = random.Random(9)
    ask = "Read the following passage with care and then choose the best answer from those below."
    tails = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(12)).capitalize() for _ in range(60)]
    items = [f"{ask} {tail}" for tail in tails] + [f"{ask} {tails[0]}"] + [f"{ask} What is {k} and {k * k} in words?" for k in range(10, 20)]
    texts = [f"Some text. {ask} Other words follow."] * 30 + [f"Some text. {items[7]} More.", f"So {tails[9][:40]}", f"{ask} What is 5 and 7 in words?"]
    found = copies(spark, items, texts)
    assert found == {30: "7", 32: ",".join(map(str, range(61, 71)))}  # the last ten items are one template


def test_short_items_and_items_full_of_numbers(spark):
    items = [
        "Add 12, 15, 18, 21, 24, 27 and 30 and then halve the result.", "Who wrote the novel War and Peace?", "Sort these: 9 4 7 1 8 3 2 6 5 0 11 14 12 13",
        "Halve the sum of 2, 4, 6, 8, 10, 12, 14, 16, 18 and 20.", "Define entropy.",
    ]
    texts = [f"Some text. {t} More text." for t in items]
    texts += ["We add 1, 2, 3. " + items[0].replace("1", "4"), "Who wrote the novel?", "Sort these: 1 2 3 4 5 6 7 8 9 10 11 12 13 14", "define entropy"]
    assert copies(spark, items, texts) == {0: "0", 1: "1", 2: "2", 3: "3", 5: "0", 8: "4"}


def test_likeness_is_near_the_shared_share(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(900)]
    a = rng.choices(words, k=600)
    shingles = lambda t: {tuple(t[i : i + 5]) for i in range(len(t) - 4)}
    pairs = [(a, a[: 600 - cut] + rng.choices(words, k=cut)) for cut in (0, 30, 100, 200, 400, 600)]
    rows = [(" ".join(x), " ".join(y), len(shingles(x) & shingles(y)) / len(shingles(x) | shingles(y))) for x, y in pairs]
    rows += [("one two", "ONE  two", 1.0), ("one two", "one three", 0.0), (None, "", 1.0), ("", "text", 0.0)]
    df = spark.createDataFrame(rows, "a string, b string, truth double").withColumns({"p": fingerprint(F.col("a")), "q": fingerprint(F.col("b"))})
    found = df.withColumn("near", likeness(F.col("p"), F.col("q"))).collect()
    assert all(abs(r.near - r.truth) < 0.12 for r in found) and {len(r.p) for r in found} == {0, BINS}
    assert all(r.near == 1 for r in found if r.truth == 1)
