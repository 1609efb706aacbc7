"""A sieve for joins: drops rows without a partner before they are shuffled.

A join of whole texts with some keys moves every text, though most have no
partner. The sieve is a bitmap of hashed keys with a fixed largest size, which every task
gets. It lets all partners through and few others; the join behind it stays exact.
With too many keys for its size it only lets more rows through.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sieve has 16 bits for each key, and at most 2**MOST_BITS (8 MiB).
MOST_BITS = 26


def sieve(keys: DataFrame) -> Callable[[pa.Array], np.ndarray]:
    """Return a test that Python tasks put to ``xxhash64`` of a value: can it be among ``keys`` (one column)? Null counts as a value."""
    hashed = keys.select(F.xxhash64(keys.columns[0]).alias("hash"))
    bits = min(MOST_BITS, max(10, int(16 * hashed.count()).bit_length()))
    place = F.shiftrightunsigned("hash", 64 - bits)
    words = hashed.groupBy(F.shiftrightunsigned(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - bits}) & 63 as int))")).alias("held")
    )
    found = words.toArrow()  # at most 2**(MOST_BITS - 6) rows
    bitmap = np.zeros(1 << (bits - 6), dtype=np.int64)
    bitmap[found.column("word").to_numpy()] = found.column("held").to_numpy()

    def test(hashes: pa.Array) -> np.ndarray:
        at = hashes.to_numpy().view(np.uint64) >> np.uint64(64 - bits)
        held = bitmap.view(np.uint64)[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))
        return (held & np.uint64(1)).astype(bool)

    return test
