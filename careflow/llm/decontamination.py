"""Benchmark decontamination: find copied benchmark items, also with changed numbers, names and units.

Numbers, names and units become typed placeholders, so a question asked with other
values keeps its windows. A window has eight words, or more until it holds enough that
are no placeholders. Document windows meet benchmark windows in a hash join. Windows in
line with each other form a passage. It counts as a copy if it is long enough and its
values changed consistently: one value of the item always became the same value in the
document. Items too short or too bare for such windows are searched for word for word.

Many items may share an instruction or an opening. A passage therefore needs a window that
is the item's own. The windows that it shares with many items only add to a passage
found that way, so that a document with the instruction alone meets no item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.byte_net import fold_case
from careflow.llm.wordhash import mix, run_hashes, span_hashes, text_blocks, word_spans
from careflow.session import scratch_dir

WINDOW_WORDS = 8
#: Each window goes on until it has as many words that aren't placeholders.
LEAST_PLAIN = 4
#: A passage of this many words in line is a copy, or a whole item if that is shorter.
PASSAGE_WORDS = 13
#: A window is an item's own if at most this many templates hold it, or none of its windows is in fewer.
OWN_TEMPLATES = 3
#: Words after a number that are units.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers kilometres "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ml l liter liters litre litres gallon gallons "
    "s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros usd eur gbp percent degrees mph kmh km/h m/s"
).split()
#: A fixed-size filter of benchmark windows drops almost all other document windows before the join.
FILTER_BITS = 23

NUMBER, NAME, UNIT = (mix(np.array([k], np.uint64))[0] for k in (1, 2, 3))
_BYTES = np.arange(256)
_PLAIN = (_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_STOP = np.isin(_BYTES, np.frombuffer(b".!?:\n", np.uint8))

#: How windows are read: capitals inside a sentence are names, all capitals are, or word for word.
#: A capital that opens a sentence may be a name or not, so both readings are compared.
INNER_NAMES, ALL_NAMES, LITERAL = range(3)
WINDOWS = "form int, hash long, at int, end int, slots array<long>"


def _unit_hashes() -> np.ndarray:
    raw = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return span_hashes(raw, *word_spans(raw, np.array([0, len(raw)]))[:2])


def canonical_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every word: its hash without punctuation; its placeholder or 0 if names are plain words; whether it is a name
    inside a sentence, and anywhere; first word of each row."""
    first, last, _ = word_spans(raw, offsets)
    core = np.append(np.flatnonzero(_PLAIN[raw]), len(raw))
    first, last = core[np.searchsorted(core, first)], core[np.searchsorted(core, last) - 1] + 1
    inside = first < last  # words of punctuation alone drop out
    first, last = first[inside], last[inside]
    words = span_hashes(fold_case(raw), first, last)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[raw])])
    number = digits[last] > digits[first]
    ended = np.concatenate([[0], np.cumsum(_STOP[raw])])
    starts = np.searchsorted(first, offsets)
    before = np.concatenate([[0], last[:-1]])[: len(first)]
    opens = ended[first] > ended[before]
    opens[starts[:-1][starts[:-1] < len(first)]] = True
    padded = np.append(raw, np.zeros(4, np.uint8))
    accented = (padded[:-1] == 0xC3) & (padded[1:] >= 0x80) & (padded[1:] <= 0x9E)
    capital = accented | _CAPITAL[padded[:-1]]
    second = first + 1 + accented[first]
    shouted = capital[second] & (second < last)
    name = capital[first] & ~shouted & ~number
    unit = np.isin(words, _unit_hashes())
    unit[1:] &= number[:-1]
    unit[:1] = False
    return words, np.select([number, unit], [NUMBER, UNIT], np.uint64(0)), name & ~opens, name, starts


def _template_runs(plain: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of all windows: the shortest from each word on, and up to each word, with enough (plain) words.

    A row with fewer words than a window is one window.
    """
    sizes, words = np.diff(starts), np.arange(len(plain))
    row = np.repeat(np.arange(len(sizes)), sizes)
    places, before = np.flatnonzero(plain), np.concatenate([[0], np.cumsum(plain)])
    far = np.full(LEAST_PLAIN, len(plain) + WINDOW_WORDS)
    end = np.maximum(words + WINDOW_WORDS, np.concatenate([places, far])[before[:-1] + LEAST_PLAIN - 1] + 1)
    onward = end <= starts[row + 1]
    begin = np.concatenate([np.full(LEAST_PLAIN, -1), places])[before[1:]]
    back = (begin >= starts[row]) & (begin < words + 1 - WINDOW_WORDS)
    short = np.flatnonzero((sizes < WINDOW_WORDS) & (before[starts[1:]] - before[starts[:-1]] >= LEAST_PLAIN))
    return np.concatenate([words[onward], begin[back], starts[short]]), np.concatenate([end[onward], words[back] + 1, starts[short + 1]])


def _literal_runs(sizes: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of all runs of ``length`` words. Very short ones only count as a whole row."""
    room = np.where(sizes >= length if length >= LEAST_PLAIN else sizes == length, sizes - length + 1, 0)
    begin = np.repeat(starts[:-1] - np.cumsum(room) + room, room) + np.arange(room.sum())
    return begin, begin + length


def _windows(texts: pa.Array, search: tuple[np.ndarray, list[int]] | None) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield (row of each window, windows) of all texts: of benchmark items, or what ``search`` (see ``_search_for``) lets through."""
    for row, raw, offsets in text_blocks(texts):
        words, values, inner, anywhere, starts = canonical_words(raw, offsets)
        sizes = np.diff(starts)
        found = []
        # Text in capitals or lower case shows no names, so items are also searched for with their names as plain words.
        readings = [(INNER_NAMES, inner), (ALL_NAMES, anywhere)] + ([(INNER_NAMES, np.zeros_like(inner))] if search is None else [])
        for form, name in readings:
            canonical = np.where(values > 0, values, np.where(name, NAME, words))
            slot = (values > 0) | name
            found.append((form, canonical, slot, *_template_runs(~slot, starts)))
        if search is None:
            plain = np.concatenate([[0], np.cumsum((values == 0) & ~inner)])
            bare = (sizes < WINDOW_WORDS) | (plain[starts[1:]] - plain[starts[:-1]] < LEAST_PLAIN)
            lengths = np.where(bare, np.minimum(sizes, PASSAGE_WORDS), 0)
        for length in np.unique(lengths[lengths > 0]) if search is None else search[1]:
            of = sizes if search is not None else np.where(lengths == length, sizes, 0)
            found.append((LITERAL, words, np.zeros(len(words), bool), *_literal_runs(of, starts, int(length))))
        for form, canonical, slot, begin, end in found:
            hashes = run_hashes(canonical, begin, end)
            if search is not None:
                kept = np.flatnonzero(search[0][(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
                hashes, begin, end = hashes[kept], begin[kept], end[kept]
            rows = np.searchsorted(starts, begin, side="right") - 1
            changed = [words[b:e][slot[b:e]].view(np.int64) for b, e in zip(begin, end, strict=True)]
            columns = [
                pa.array(np.full(len(begin), form), pa.int32()), pa.array(hashes.view(np.int64)), pa.array(begin - starts[rows], pa.int32()),
                pa.array(end - starts[rows], pa.int32()), pa.array(changed, pa.list_(pa.int64())),
            ]
            yield row + rows, pa.RecordBatch.from_arrays(columns, ["form", "hash", "at", "end", "slots"])


def _all_windows(rows: DataFrame, search: tuple[np.ndarray, list[int]] | None = None) -> DataFrame:
    """All windows of ``rows`` (key, text): key, form, hash, first and end word, and the values of its placeholders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, windows in _windows(batch.column("text"), search):
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(row)), *windows.columns], ["key", *windows.schema.names])

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, {WINDOWS}")


def _search_for(windows: DataFrame) -> tuple[np.ndarray, list[int]]:
    """Which leading bits occur among the hashes, and the lengths of literal windows.

    At most 2**FILTER_BITS values for each of a few lengths reach the driver.
    """
    lead = F.shiftrightunsigned("hash", 64 - FILTER_BITS).cast("int").alias("lead")
    length = F.when(F.col("form") == LITERAL, F.col("end") - F.col("item_at")).otherwise(0).alias("length")
    found = windows.select(lead, length).distinct().toArrow()
    known = np.zeros(1 << FILTER_BITS, dtype=bool)
    known[found.column("lead").to_numpy()] = True
    return known, sorted({n for n in found.column("length").unique().to_pylist() if n})


def _words_in_line(spans: Column) -> Column:
    """How many words a passage has, from its windows (at, end). A break costs as many words as windows overlap."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(WINDOW_WORDS - 1).alias("words"))

    def add(total: Column, span: Column) -> Column:
        new = F.when(span["at"] < total["reach"], F.greatest(span["end"] - total["reach"], F.lit(0)))
        return F.struct(
            F.greatest(total["reach"], span["end"]).alias("reach"),
            (total["words"] + F.coalesce(new, span["end"] - span["at"] - WINDOW_WORDS + 1)).alias("words"),
        )

    return F.aggregate(F.array_sort(spans), start, add, lambda total: total["words"])


def _written(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows from files, so that Python reads the texts behind them once."""
    path = scratch_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """All windows of the benchmark, with ``own``: whether few templates hold them."""
    items = benchmark.select(F.struct("item_id").alias("key"), "text").distinct()
    windows = _all_windows(items).distinct().select(
        F.col("key.item_id").alias("item_id"), "form", "hash", F.col("at").alias("item_at"), "end", F.col("slots").alias("item_slots")
    )
    # Items that differ only in their values are one template.
    item = Window.partitionBy("item_id", "form")
    named = windows.withColumn("template", F.bit_xor("hash").over(item))
    held = named.groupBy("form", "hash").agg(F.count_distinct("template").alias("templates"))
    own = (F.col("templates") <= OWN_TEMPLATES) | (F.col("templates") == F.min("templates").over(item))
    return windows.join(held, ["form", "hash"]).withColumn("own", own).drop("templates")


def copied_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return doc_id, text_key, item_id and words for each benchmark item that a document copies.

    ``docs`` (doc_id, text) are searched whole for ``benchmark`` (item_id, text). ``words`` is the
    length of the longest copied passage, ``text_key`` a hash of the document's text. An item
    with fewer than four words counts only where it is a whole document. Null and
    empty texts match nothing. Repeated rows count once, other columns are ignored.
    """
    items = _written(_item_windows(benchmark), "item-windows")
    lengths = items.groupBy("item_id").agg(F.max("end").alias("item_words"))
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("key"), "text")
    known = items.select("form", "hash").distinct()
    seen = _written(_all_windows(keyed, _search_for(items)).join(known, ["form", "hash"]), "copied-windows")
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    pair = ["key", "item_id", "form", "shift", "at", "end", "item_slots", "slots"]
    items = items.drop("end")
    own = seen.join(items.filter("own"), ["form", "hash"]).select("*", shift).select(pair)
    # The other windows of these passages have their places in the document.
    placed = own.select("key", "item_id", "form", "shift").distinct().join(items.filter("not own"), ["item_id", "form"])
    shared = placed.withColumn("at", F.col("item_at") + F.col("shift")).join(seen, ["key", "form", "hash", "at"]).select(pair)
    passages = own.unionByName(shared).groupBy("key", "item_id", "form", "shift").agg(
        _words_in_line(F.collect_set(F.struct("at", "end"))).alias("words"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("changes"),
    )
    consistent = F.size("changes") == F.size(F.array_distinct("changes.item_slots"))
    copies = passages.join(lengths, "item_id").filter(
        consistent & (F.col("words") >= F.least(F.lit(PASSAGE_WORDS), F.col("item_words")))
    )
    return copies.groupBy("key", "item_id").agg(F.max("words").alias("words")).select("key.*", "item_id", "words")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return doc_id, items (comma-joined item ids) and words of every document that copies a benchmark item."""
    return copied_items(docs, benchmark).groupBy("doc_id").agg(
        F.array_join(F.array_sort(F.collect_set("item_id")).cast("array<string>"), ",").alias("items"), F.max("words").alias("words")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that copy no benchmark item, with all their columns."""
    copies = copied_items(docs, benchmark).select(F.col("doc_id").alias("__id"), "text_key").distinct()
    same = docs["doc_id"].eqNullSafe(copies["__id"]) & (F.xxhash64(docs["text"]) == copies["text_key"])
    return docs.join(copies, same, "left_anti")
