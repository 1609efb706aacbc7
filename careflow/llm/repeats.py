"""Periodic runs of words, such as a phrase or a passage that a text repeats over and over.

A run of period q stands q words apart from itself, so it shows as a diagonal: a
stretch of words that equal those q words later. Of a run of at least three periods and 24
words, that stretch holds a whole block of k words that starts at a multiple of k,
where k is the power of two with k <= q < 2k, or 8 for shorter periods. So these
blocks are the seeds: each is looked for between k and 2k words later in its text.
Every pair found is extended to both sides. Seeds on a diagonal that an earlier
one of the same lag has covered are skipped.

Grams of k words are numbered exactly, from the numbers of their halves. Grams that occur once
drop out at once, so that text without repeats costs little.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.tokens import Places

#: What counts as a run: this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: The shortest seeds. A run of a period below twice this holds one, because its diagonal has at least 16 words.
SEED_WORDS = 8
#: Texts are searched this many at a time.
SLICE_ROWS = 500
_WORD = re.compile("[^ \t-\r]+")


def _numbered(keys: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Number the grams that start at ``at`` by their keys; those that occur once get numbers from ``size`` on."""
    numbers = np.arange(size, 2 * size)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = counts[inverse] > 1
    numbers[at[repeated]] = inverse[repeated]
    return numbers


def gram_levels(words: np.ndarray) -> list[np.ndarray]:
    """The numbers of the grams of 1, 2, 4, ... words from every place, as long as some gram repeats."""
    size = len(words)
    levels, width = [_numbered(words, np.arange(size), size)], 1
    while width < size:
        last = levels[-1]
        both = np.flatnonzero((last[:-width] < size) & (last[width:] < size))
        if not len(both):
            break
        levels.append(_numbered(last[both] * size + last[both + width], both, size))
        width *= 2
    return levels


def _seeds(levels: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of repeated blocks, each with the lag of one more occurrence."""
    size = len(levels[0])
    for level in range(SEED_WORDS.bit_length() - 1, len(levels)):
        grams, width = levels[level], 1 << level
        blocks = np.flatnonzero(grams[::width] < size) * width
        lags = np.arange(1 if width == SEED_WORDS else width, 2 * width)
        step = max(1, (1 << 22) // width)
        for part in (blocks[k : k + step] for k in range(0, len(blocks), step)):
            later = np.minimum(part[:, None] + lags, size - 1)
            block, lag = np.nonzero((grams[later] == grams[part][:, None]) & (later > part[:, None]))
            yield part[block], lags[lag]


def _diagonals(levels: list[np.ndarray], at: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last place around ``at`` whose words equal those ``lag`` later."""
    first, last, end = at.copy(), at.copy(), len(levels[0]) - 1
    for level in range(len(levels) - 1, -1, -1):
        grams, width = levels[level], 1 << level
        last += width * (grams[np.minimum(last, end)] == grams[np.minimum(last + lag, end)]) * (last + lag <= end)
        before = np.maximum(first - width, 0)
        first -= width * ((grams[before] == grams[before + lag]) & (first >= width))
    return first, last


def find_runs(words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """All runs as rows of start, length and period, by start and period.

    ``words`` numbers the words of some texts so that words of different texts never
    have equal numbers; ``text_of`` says which text each stands in.
    """
    levels = gram_levels(words)
    at, lag = (np.concatenate(parts) for parts in zip((np.zeros(0, int), np.zeros(0, int)), *_seeds(levels), strict=True))
    order = np.lexsort((at, lag, text_of[at]))
    at, lag = at[order], lag[order]
    found = [np.zeros((0, 3), np.int64)]
    while len(at):
        # The first open seed of each lag in each text is extended; it covers the seeds up to its diagonal's end.
        new = np.append(True, (lag[1:] != lag[:-1]) | (text_of[at[1:]] != text_of[at[:-1]]))
        first, last = _diagonals(levels, at[new], lag[new])
        found.append(np.column_stack([first, last - first + lag[new], lag[new]]))
        open_ = at >= last[np.cumsum(new) - 1]
        at, lag = at[open_], lag[open_]
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    # Multiples of a period cover the same stretch; the smallest comes first.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Runs of all texts, how many each text has, and the texts without what they repeat."""
    places, words = Places(), [_WORD.findall(text or "") for text in texts]
    counts = [len(row) for row in words]
    starts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    text_of = np.repeat(np.arange(len(texts)), counts)
    numbers = np.fromiter((places[word] for row in words for word in row), np.int64, starts[-1])
    runs = find_runs(text_of * len(places) + numbers, text_of)
    change = np.zeros(starts[-1] + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    of = text_of[runs[:, 0]]
    runs[:, 0] -= starts[of]
    collapsed = [" ".join(compress(row, kept[a : a + len(row)])) for row, a in zip(words, starts, strict=False)]
    return runs, np.bincount(of, minlength=len(texts)), collapsed


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text of ``docs`` (doc_id, text) and cut each down to one period.

    Words are separated by blanks, tabs and line breaks and numbered from 0. A run is a
    stretch of words with smallest period q that no neighbouring word extends, of at least
    ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods. Returned are doc_id, runs (start,
    length and period of each, by start and period) and text: the words that no run
    holds after its first period, joined by one blank. A null text has no words.
    Repeated rows come back as often as they are given; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(row, SLICE_ROWS)
                runs, counts, texts = _search(part.column("text").to_pylist())
                fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
                bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(bounds, fields), pa.array(texts, pa.string())],
                    ["doc_id", "runs", "text"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    )


def repeat_report(docs: DataFrame) -> DataFrame:
    """What every text of ``docs`` (doc_id, text) repeats, see ``collapse_runs``.

    Returns the number of runs, start, length and period of the run with the most periods
    (of equals the first, then the shortest period; null without a run), that number
    times 1000, and SHA-256 digests of all runs and of the collapsed text.
    """
    found = collapse_runs(docs)
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.reduce("runs", F.try_element_at("runs", F.lit(1)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", F.when(F.size("runs") > 0, best)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col("best")[name].alias(name) for name in ("start", "length", "period")),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
