"""Harmonic packing: documents cut and packed into sequences of at most 4096 tokens.

Pieces fall into classes by the reciprocal of the share of a sequence they need: of
class k, exactly k pieces fill a sequence. A document gives whole sequences first,
then halves, quarters and so on down to ``SMALLEST_CUT``, which fit without any
padding. What is left of it joins the class k with ``capacity // k`` at least its
length. Every partition fills its own sequences, so nothing is shuffled.

At its end a partition holds fewer than k pieces of each class. These are laid end
to end and cut at the capacity, and the last rest is cut into powers of two, which
need no padding either.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from careflow.llm.tokens import default_tokenizer, encoder

CAPACITY = 4096
SMALLEST_CUT = 256
#: Texts are encoded this many at a time.
SLICE_ROWS = 500

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

Piece = tuple[int, int, int, np.ndarray]  # doc_id, start, doc_tokens, ids


def cut(length: int) -> list[int]:
    """The lengths a document is cut into, in order."""
    pieces, size = [CAPACITY] * (length // CAPACITY), CAPACITY // 2
    rest = length % CAPACITY
    while size >= SMALLEST_CUT:
        if rest >= size:
            pieces.append(size)
            rest -= size
        size //= 2
    return pieces + [rest] * (rest > 0)


class Packer:
    """Fills one partition's sequences."""

    def __init__(self, partition: int) -> None:
        self._next_sequence = partition << 33
        self._waiting: dict[int, list[Piece]] = defaultdict(list)
        self._done: list[tuple] = []

    def _close(self, pieces: list[Piece]) -> None:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            self._done.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, self._next_sequence, offset))
            offset += len(ids)
        self._next_sequence += 1

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Cut a document and close the sequences that it completes."""
        start = 0
        for length in cut(len(ids)):
            per_sequence = CAPACITY // length
            waiting = self._waiting[per_sequence]
            waiting.append((doc_id, start, len(ids), ids[start : start + length]))
            if len(waiting) == per_sequence:
                self._close(self._waiting.pop(per_sequence))
            start += length

    def finish(self) -> None:
        """Pack the pieces of all unfilled classes without padding."""
        left = deque(piece for _, pieces in sorted(self._waiting.items()) for piece in pieces)
        self._waiting.clear()
        total = sum(len(ids) for *_, ids in left)
        ends = [CAPACITY] * (total // CAPACITY) + [1 << b for b in range(12, -1, -1) if (total % CAPACITY) >> b & 1]
        for room in ends:
            sequence = []
            while room:
                doc_id, start, doc_tokens, ids = left.popleft()
                sequence.append((doc_id, start, doc_tokens, ids[:room]))
                if len(ids) > room:
                    left.appendleft((doc_id, start + room, doc_tokens, ids[room:]))
                room -= min(room, len(ids))
            self._close(sequence)

    def take(self) -> pa.RecordBatch:
        """The pieces of all sequences closed since the last call."""
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        columns = list(zip(*self._done, strict=True)) or [[]] * len(names)
        self._done = []
        kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into token sequences.

    Returns one row for each piece of a document: ``start`` counts the document's
    tokens before it, ``ids`` holds its token ids as little-endian 32-bit integers,
    ``doc_tokens`` is the document's length with its end id, ``sequence_id`` and
    ``offset`` say where the piece stands. Every token is in exactly one piece.
    A null or empty text is its end id alone. Repeated rows are packed as often as
    they are given; other columns are ignored. No rows give no sequences.
    """
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId())
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for row in range(0, len(doc_ids), SLICE_ROWS):
                ids, starts = encoder(path).encode(batch.column("text").slice(row, SLICE_ROWS))
                for k, doc_id in enumerate(doc_ids[row : row + SLICE_ROWS]):
                    packer.add(doc_id, ids[starts[k] : starts[k + 1]])
                yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
