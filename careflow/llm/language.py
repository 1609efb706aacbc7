"""Language identification of whole texts with a byte convolutional network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from careflow.llm.byte_net import WINDOW, ByteNet, fold_case, train, windows
from careflow.llm.wordhash import text_blocks

#: The network learns from at most this many text windows of each language.
SAMPLE_WINDOWS = 1000
#: The language of a text without letters.
UNDETERMINED = "und"
#: The class of texts in none of the known languages; no language code has a blank.
OTHER = "no known language"
#: A text is in no known language if that class has at least this probability. Mixed and noisy texts stay below.
SURELY_OTHER = 0.5


def _strange_windows(seen: np.ndarray) -> np.ndarray:
    """Windows in no language: the given ones with the letters of each in another order, or replaced by others.

    Blanks, digits and marks stay, so that only the letters tell them from the given ones.
    """
    rng = np.random.default_rng(2)
    strange = seen.copy()
    for k, window in enumerate(strange):
        letters = np.flatnonzero((window >= 128) | (window >= ord("a")) & (window <= ord("z")))
        if k % 3 == 2:  # other scripts are bytes from 128 on
            window[letters] = rng.integers(128, 256, 256, dtype=np.uint8)[window[letters]]
        elif k % 3:
            window[letters] = rng.permutation(window[letters])
        else:  # each letter always becomes the same other one, as words of a language repeat
            window[letters] = np.concatenate([np.arange(97), 97 + rng.permutation(26), np.arange(123, 256)])[window[letters]]
    return strange


def _noisy_windows(seen: np.ndarray) -> np.ndarray:
    """The given windows with up to two fifths of their bytes replaced at random; they are still in their language."""
    rng = np.random.default_rng(3)
    hit = (rng.random(seen.shape) < rng.uniform(0, 0.4, (len(seen), 1))) & (seen > 0)
    return np.where(hit, rng.integers(32, 127, seen.shape, dtype=np.uint8), seen)


def learn_languages(labelled: DataFrame, sample_windows: int = SAMPLE_WINDOWS, other: bool = False) -> ByteNet:
    """Train a network on ``labelled`` (text, lang).

    Every text offers one window from a place that depends only on the text, so
    copies count once. At most ``sample_windows`` of a language are used. Rows
    without a language or a letter teach nothing. With no rows left, the network
    knows no language. With ``other``, it also learns the class ``OTHER``.
    """
    counts = dict(map(tuple, labelled.filter("lang is not null").groupBy("lang").count().collect()))
    if not counts:
        return train(np.zeros((0, 1), np.uint8), np.zeros(0, np.int64), [])
    # A draw by text hash first, so that no task has to order all texts of a language.
    draws = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 8 * sample_windows / n))))
    drawn = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 20)) < draws[F.col("lang")] * (1 << 20)
    room = F.greatest(F.char_length("text") - WINDOW, F.lit(0)) + 1
    offered = (
        labelled.filter(F.col("lang").isNotNull() & drawn & F.col("text").rlike(r"\p{L}"))
        .select("lang", F.substring("text", F.pmod(F.xxhash64("text"), room).cast("int") + 1, F.lit(WINDOW)).alias("part"))
        .distinct()
    )
    by_language = Window.partitionBy("lang").orderBy(F.xxhash64("part"), "part")
    sample = offered.withColumn("n", F.row_number().over(by_language)).filter(F.col("n") <= sample_windows)
    rows = sorted(map(tuple, sample.select("lang", "part").collect()))  # bounded by languages and sample_windows
    labels = sorted({lang for lang, _ in rows})
    encoded = [part.encode()[:WINDOW] for _, part in rows]
    offsets = np.concatenate([[0], np.cumsum([len(e) for e in encoded])]).astype(np.int64)
    seen, _, _ = windows(np.frombuffer(b"".join(encoded), np.uint8), offsets)
    classes = np.array([labels.index(lang) for lang, _ in rows], dtype=np.int64)
    if other and labels:
        strange = np.full(len(seen), len(labels))
        seen = np.concatenate([seen, fold_case(_noisy_windows(seen).ravel()).reshape(seen.shape), _strange_windows(seen)])
        classes = np.concatenate([classes, classes, strange])
        labels = [*labels, OTHER]
    return train(seen, classes, labels)


def _best_languages(net: ByteNet, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The most probable class of each text, as its number, and its probability."""
    found, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
    for _, raw, offsets in text_blocks(texts):
        seen, bounds, size = windows(raw, offsets)
        # A text's probabilities are those of its windows, weighted by their bytes.
        weighted = np.zeros((len(seen) + 1, len(net.labels)))
        np.cumsum(net.probabilities(seen) * size[:, None], axis=0, out=weighted[1:])
        share = (weighted[bounds[1:]] - weighted[bounds[:-1]]) / np.maximum(np.diff(offsets), 1)[:, None]
        best = share.argmax(axis=1)
        found.append(best)
        scores.append(share[np.arange(len(best)), best])
    return np.concatenate(found), np.concatenate(scores)


def _predict(net: ByteNet, kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = _best_languages(net, batch.column("__text"))
            known = batch.column("__letters").to_numpy(zero_copy_only=False)
            names = np.array(net.labels, dtype=object)[best]
            names[~known] = UNDETERMINED
            score = np.where(known, np.clip(scores, 0, 1), 0.0)
            columns = [batch.column(f"__{k}") for k in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(score)], [*kept, "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, net: ByteNet, keep: list[str]) -> DataFrame:
    """Return the columns ``keep`` of ``docs`` with lang_pred and score (0 to 1) for every row.

    Whole texts are read, window by window. A text that is null or has no letter is
    ``und`` with score 0, as is every text if the network knows no language.
    Columns of ``docs`` named lang_pred or score give way to the new ones.
    """
    keep = [c for c in keep if c not in ("lang_pred", "score")]
    if not net.labels:
        return docs.select(*keep, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    fields = [docs.schema[c] for c in keep]
    schema = StructType([*fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("__letters")
    given = docs.select(*(F.col(c).alias(f"__{k}") for k, c in enumerate(keep)), F.col("text").alias("__text"), letters)
    return given.mapInArrow(_predict(net, keep), schema)


def keep_known_languages(docs: DataFrame, surely_other: float = SURELY_OTHER) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that its labels (column lang) teach.

    Dropped are texts without a letter and those in other languages or none. Mixed
    and noisy texts stay. If no row has a language, all texts with a letter stay.
    """
    net = learn_languages(docs, other=True)
    lettered = docs.filter(F.col("text").rlike(r"\p{L}"))
    if not net.labels:
        return lettered

    def known(texts: pa.Array) -> pa.Array:
        best, scores = _best_languages(net, texts)
        return pa.array((best != net.labels.index(OTHER)) | (scores < surely_other))

    # Only the texts go to Python, and only the verdicts come back.
    return lettered.filter(F.arrow_udf(known, "boolean")("text"))
