"""Near-copy groups: an exact Jaccard join of documents on word shingles.

Documents with equal shingle sets are one set from the start. The other links are
found in two steps, neither of which ever holds all pairs of a group:

1. Blocking. Put all shingles in one global order. Two sets that reach the
   similarity must share one of their first ``n - ceil(s * n) + 1`` shingles. The
   order starts with the rarest, so almost every document's first shingles occur
   nowhere else and it drops out. Only a fixed share of the hash range needs
   its frequencies counted. It holds the first shingles of almost any set; a set
   with too few shingles there also posts its next ones, so no link is lost.
2. Joining. Sets that share such a shingle meet in the block of the smallest of
   them. Each block is joined by signature trees (see ``signature_tree``). A large
   block is dealt out as pairs of chunks of bounded size.

The join compares whole sets, so links are exact up to 64-bit hash collisions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.llm.sieve import sieve
from careflow.llm.signature_tree import linked_pairs, spanning_labels
from careflow.llm.wordhash import distinct_by_row, shingles, span_hashes, text_blocks, word_spans
from careflow.operators.graph import connected_components
from careflow.session import scratch_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Shingles below this hash have their frequencies counted.
COUNTED_BELOW = int(0.32 * 2**63)
#: A chunk of a block ends at this many shingles or sets.
CHUNK_SHINGLES, CHUNK_SETS = 1 << 18, 2048


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield (first row, sorted distinct 63-bit shingle hashes of each row from there)."""
    for row, raw, offsets in text_blocks(texts):
        first, last, word_starts = word_spans(raw, offsets)
        hashes, bounds = shingles(span_hashes(raw, first, last), word_starts, width)
        yield row, distinct_by_row((hashes >> np.uint64(1)).view(np.int64), bounds)


def _prefix(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many first shingles decide whether a set can have a partner."""
    return sizes - -(-percent * sizes // 100) + 1


def _set_key(tokens: np.ndarray) -> int:
    """A hash of a whole set."""
    x = tokens.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    return int((x * np.uint64(0xBF58476D1CE4E5B9)).sum(dtype=np.uint64) >> np.uint64(1))


def _posted(tokens: np.ndarray, percent: int) -> np.ndarray:
    counted = int(np.searchsorted(tokens, COUNTED_BELOW))
    return tokens[: max(counted, int(_prefix(np.int64(len(tokens)), percent)))]


def _describe(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column("text"), width):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                        pa.array([len(_posted(s, percent)) if len(s) else 0 for s in sets], pa.int64()),
                    ],
                    ["doc_id", "n_shingles", "set_key", "n_posted"],
                )

    return run


def _post(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in shingle_sets(batch.column("text"), width):
                sets = [s for s in sets if len(s)]
                if sets:
                    posted = [_posted(s, percent) for s in sets]
                    keys = np.repeat([_set_key(s) for s in sets], [len(p) for p in posted])
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(posted)), pa.array(keys)], ["token", "set_key"])

    return run


def _load(width: int, wanted: Callable[[pa.Array], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted(batch.column("id_hash"))))
            for row, sets in shingle_sets(batch.column("text"), width):
                bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(sets)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(sets)), tokens], ["doc_id", "tokens"])

    return run


def _join(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id").combine_chunks()
        ids = table.column("doc_id").to_numpy()
        tokens = table.column("tokens").chunk(0)
        values, offsets = tokens.values.to_numpy(), tokens.offsets.to_numpy()
        sets = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        one, other = table.column("chunk_a")[0].as_py(), table.column("chunk_b")[0].as_py()
        right = None if one == other else table.column("chunk").to_numpy() == other
        label = spanning_labels(len(ids), linked_pairs(sets, right, percent))
        moved = label != np.arange(len(ids))
        return pa.table({"u": ids[moved], "v": ids[label[moved]]})

    return run


def _blocks(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """One row for each set and chunk pair it takes part in: doc_id, blocks."""
    by_token, by_set = Window.partitionBy("token"), Window.partitionBy("set_key")

    def several(rows: DataFrame) -> DataFrame:
        """Rows whose token occurs in at least two sets; hub is the smallest of them."""
        hub, last = F.min("set_key").over(by_token), F.max("set_key").over(by_token)
        return rows.withColumns({"hub": hub, "last": last}).filter("hub != last")

    shared = (
        several(postings.withColumn("frequency", F.count("*").over(by_token)))
        .dropDuplicates(["token", "set_key"])
        .select("token", "set_key", F.when(F.col("token") < COUNTED_BELOW, F.col("frequency")).alias("frequency"))
    )
    # Shingles that no other set posts come first in the order and use up most of the prefix.
    n = F.col("n_shingles")
    prefix = n - F.ceil(n * percent / 100) + 1
    first = (
        shared.join(sets, "set_key")
        .withColumn("left", prefix - F.col("n_posted") + F.count("*").over(by_set))
        .filter("left > 0")
        .withColumn("rank", F.row_number().over(by_set.orderBy(F.col("frequency").asc_nulls_last(), "token")))
        .filter("rank <= left")
    )
    members = several(first).select("hub", "set_key", "doc_id", "n_shingles").distinct()
    in_block = Window.partitionBy("hub").orderBy("n_shingles", "set_key")
    chunked = members.withColumn(
        "chunk",
        F.floor(F.sum("n_shingles").over(in_block.rowsBetween(Window.unboundedPreceding, 0)) / CHUNK_SHINGLES)
        + F.floor(F.row_number().over(in_block) / CHUNK_SETS),
    ).withColumn("chunks", F.max("chunk").over(Window.partitionBy("hub")))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("chunks")),
        lambda other: F.struct(
            "hub", F.least("chunk", other).alias("chunk_a"), F.greatest("chunk", other).alias("chunk_b"), "chunk"
        ),
    )
    return chunked.groupBy("doc_id").agg(F.flatten(F.collect_list(pairs)).alias("blocks"))


def _written(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    path = scratch_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def near_copy_groups(
    spark: SparkSession, docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Two documents link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` %. ``component_id`` is the smallest doc_id that
    links lead to. A text with fewer words is one shingle. Null, empty and
    blank texts have no shingles and stay alone. Repeated rows come back as often
    as they are given; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    described = docs.mapInArrow(_describe(width, percent), "doc_id long, n_shingles long, set_key long, n_posted long")
    described = _written(spark, described, "shingle-sets")
    sets = described.filter("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("n_posted").alias("n_posted")
    )
    postings = docs.select("text").mapInArrow(_post(width, percent), "token long, set_key long")
    blocks = _written(spark, _blocks(postings, sets, percent), "blocks")
    # Most documents are in no block and drop out before the join.
    wanted = _load(width, sieve(blocks.select("doc_id")))
    loaded = docs.select("doc_id", F.xxhash64("doc_id").alias("id_hash"), "text").mapInArrow(wanted, "doc_id long, tokens array<long>")
    loaded = loaded.join(blocks, "doc_id")
    links = (
        loaded.select("doc_id", "tokens", F.explode("blocks").alias("block"))
        .select("doc_id", "tokens", "block.*")
        .groupBy("hub", "chunk_a", "chunk_b")
        .applyInArrow(_join(percent), "u long, v long")
    )
    merged = connected_components(links)
    groups = sets.join(merged, sets["doc_id"] == merged["node"], "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id")
    )
    return described.join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the document with the smallest doc_id stays.

    Of equal rows one stays, as do all texts without words. Rows without a doc_id stay
    once for each text, because they can't be told to belong to a group.
    """
    groups = near_copy_groups(spark, docs)
    by_id = groups.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("rows"))
    # The few documents to judge, from files, so that Spark knows whether it can broadcast them. Else it moves the texts.
    judged = _written(spark, by_id.filter("first != doc_id or rows > 1"), "near-copies")
    single = docs.filter("doc_id is not null").join(judged.select("doc_id"), "doc_id", "left_anti")
    repeated = docs.join(judged.filter("first = doc_id").select("doc_id"), "doc_id", "left_semi")
    others = repeated.unionByName(docs.filter("doc_id is null")).dropDuplicates(["doc_id", "text"])
    return single.select(docs.columns).unionByName(others.select(docs.columns))
