"""Document fingerprints by one-permutation MinHash.

Each shingle is hashed once and falls into one of ``BINS`` bins; a bin keeps its
smallest hash. An empty bin borrows from a full one, chosen by a hash of its own
number (optimal densification), so all bins can be compared. Only four bits of each bin are
stored, as one hexadecimal digit. Unequal bins then agree by chance once in 16
times, which ``likeness`` takes off again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from careflow.llm.wordhash import mix, shingles, span_hashes, text_blocks, word_spans

SHINGLE_WORDS = 5
BINS = 256
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def minima(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hash of each row and bin, and which bins have one."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    least = np.full((len(bounds) - 1) * BINS, 2**64 - 1, dtype=np.uint64)
    place = rows * BINS + (hashes % np.uint64(BINS)).astype(np.int64)
    np.minimum.at(least, place, hashes // np.uint64(BINS))
    full = np.zeros(len(least), dtype=bool)
    full[place] = True
    return least.reshape(-1, BINS), full.reshape(-1, BINS)


def densify(least: np.ndarray, full: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first full one in a fixed random order of its own."""
    filled = least.copy()
    rows, bins = np.nonzero(~full & full.any(axis=1)[:, None])
    attempt = 0
    while len(rows):
        source = (mix(np.arange(BINS, dtype=np.uint64) + np.uint64((attempt + 1) << 32)) % np.uint64(BINS)).astype(np.int64)[bins]
        found = full[rows, source]
        filled[rows[found], bins[found]] = least[rows[found], source[found]]
        rows, bins, attempt = rows[~found], bins[~found], attempt + 1
    return filled


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """The fingerprint of every text; empty for texts without words."""
    parts = []
    for _, raw, offsets in text_blocks(texts):
        first, last, word_starts = word_spans(raw, offsets)
        hashes, bounds = shingles(span_hashes(raw, first, last), word_starts, SHINGLE_WORDS)
        least, full = minima(hashes, bounds)
        digits = _DIGITS[(mix(densify(least, full)) & np.uint64(15)).astype(np.int64)]
        names = digits.view(f"S{BINS}")[:, 0].astype(object)
        parts.append(np.where(np.diff(bounds) > 0, names, b""))
    return pa.array(np.concatenate(parts) if parts else [], pa.binary()).cast(pa.string())


def compare(a: pa.Array, b: pa.Array) -> pa.Array:
    """The estimated Jaccard similarity of the texts behind two columns of fingerprints."""
    one, other = (np.array(x.fill_null("").to_pylist(), dtype=f"S{BINS}") for x in (a, b))
    agree = (one.view(np.uint8).reshape(-1, BINS) == other.view(np.uint8).reshape(-1, BINS)).mean(axis=1)
    chance = 1 / 16
    return pa.array(np.clip((agree - chance) / (1 - chance), 0, 1))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text's five-word shingles: ``BINS`` hexadecimal digits.

    Equal texts have equal fingerprints. A text with fewer words is one shingle; one
    that is null, empty or blank has the empty fingerprint.
    """
    return arrow_udf(fingerprint_texts, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1. Two empty ones are alike."""
    return arrow_udf(compare, "double")(a, b)
