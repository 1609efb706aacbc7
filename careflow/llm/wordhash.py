"""Vectorised word and shingle hashes over a column of texts.

Everything works on the UTF-8 bytes of many texts at once, so a batch costs a
few numpy passes and no Python loop over words. Words are runs of bytes other
than space and the control characters 9 to 13; A-Z are lower-cased. Hashes are
64 bits wide: among ten billion distinct shingles, some pair is expected to
collide about three times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about this many bytes, or one text if longer.
BLOCK_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets into them); null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        yield row, raw[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of each row (one more entry than rows)."""
    blank = _BLANK[raw]
    starts = ~blank
    starts[1:] &= blank[:-1]
    ends = ~blank
    ends[:-1] &= blank[1:]
    # A text also ends the word at its last byte, even if the next text starts without a blank.
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(raw))]
    starts[inner] = ~blank[inner]
    ends[inner - 1] = ~blank[inner - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return first, last, np.searchsorted(first, offsets)


def span_hashes(raw: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of the lower-cased bytes of every span; equal bytes have equal hashes anywhere."""
    size = len(raw) + 1
    sums = np.zeros(size, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[_LOWER[raw]] * _power_table(_BASE, size)[: size - 1], out=sums[1:])
    return mix((sums[last] - sums[first]) * _power_table(_BASE_INVERSE, size)[first])


def run_hashes(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of every run of words; runs may overlap and have any length."""
    size = len(words) + 1
    sums = np.zeros(size, dtype=np.uint64)
    np.cumsum(words * _power_table(_BASE, size)[: size - 1], out=sums[1:])
    return mix((sums[last] - sums[first]) * _power_table(_BASE_INVERSE, size)[first])


def shingles(words: np.ndarray, row_starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the first one of each row.

    A row with fewer words has its whole sequence as its one shingle; a row
    without words has none.
    """
    counts = np.diff(row_starts)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    rows = np.repeat(np.arange(len(counts)), sizes)
    at = np.arange(bounds[-1]) - bounds[:-1][rows] + row_starts[:-1][rows]
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        total += padded[at + k] * np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 2**64))
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        short = words[row_starts[row] : row_starts[row + 1]]
        factors = np.array([pow(0xD6E8FEB86659FD93, k + 1, 2**64) for k in range(len(short))], np.uint64)
        total[bounds[row]] = (short * factors).sum(dtype=np.uint64) + np.uint64(len(short))
    return mix(total), bounds


def distinct_by_row(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of every row."""
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
