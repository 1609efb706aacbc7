"""Token-id files: ORC stripes of run-length encoded ids in ascending document order.

Each file covers a range of document ids, so a reader finds a document by file and
stripe statistics, the row index and a Bloom filter, and separate tasks can read
separate stripes. ``offset`` counts the ids before a document in its file; the
files' totals turn it into the position in the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.llm.tokens import default_tokenizer, encoder

SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.create.index": "true",
    "orc.row.index.stride": "2000",
    "compression": "zstd",
    "maxRecordsPerFile": "0",  # offsets count from the start of a file
}
#: Texts are encoded this many at a time.
SLICE_ROWS = 500
#: The positions of at most this many files are sent to every task, which then moves no ids.
BROADCAST_FILES = 100_000


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the token ids of every row of ``docs`` (doc_id, text) to a new folder ``path``.

    A null or empty text is its end id alone. Repeated ids stand side by side,
    ordered by text. Other columns are ignored. No rows give files without rows.
    """
    tokenizer = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            for row in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(row, SLICE_ROWS)
                ids, starts = encoder(tokenizer).encode(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(before + starts[:-1]),
                        pa.array(np.diff(starts)),
                        pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids)),
                    ],
                    ["doc_id", "offset", "n_tokens", "ids"],
                )
                before += int(starts[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder: doc_id, start (ids of all documents before it), n_tokens, ids."""
    rows = spark.read.schema(SCHEMA).orc(path).withColumn("file", F.col("_metadata.file_path"))
    files = rows.groupBy("file").agg(
        F.min("doc_id").alias("first"), F.max(F.col("offset") + F.col("n_tokens")).alias("total")
    )
    # One row for each file, so this window stays small.
    earlier = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    if len(rows.inputFiles()) <= BROADCAST_FILES:
        bases = F.broadcast(bases)
    return rows.join(bases, "file").select("doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids")


def _checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        raw, ends = memoryview(ids.values.to_numpy().astype("<u4")).cast("B"), ids.offsets.to_numpy() * 4
        sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        columns = [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends) // 4, pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_digest(spark: SparkSession, path: str) -> DataFrame:
    """Position, length and CRC-32 (of little-endian 32-bit ids) of every document in a folder."""
    read = read_token_files(spark, path).select("doc_id", "start", "ids")
    return read.mapInArrow(_checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
