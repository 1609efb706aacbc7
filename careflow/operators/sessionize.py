"""Gap-based episodes over ordered rows, without gathering a key into one task.

A row opens a new episode when its start is more than ``gap`` days after the
largest end seen among the key's earlier rows.  That needs a running maximum
in row order.  A window partitioned by the key alone would sort a busy key's
rows in one task, so the scan is done in two levels instead:

1. Rows are range-partitioned on (key, order columns); a busy key spreads
   over many partitions ("chunks").  Running values are computed per
   (key, chunk), which is bounded by the partition size.
2. Each chunk's total (maximum end, number of new episodes) is carried over
   the key's earlier chunks with a window over the small per-chunk table.

Combining the two gives the exact key-wide running values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "__chunk"


def _chunked(df: DataFrame, key: str, order: Sequence[str], chunks: int | None) -> DataFrame:
    n = chunks or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = df.repartitionByRange(int(n), key, *order)
    return ranged.withColumn(CHUNK, F.spark_partition_id())


def episodes(
    df: DataFrame,
    *,
    key: str,
    order: Sequence[str],
    start: str,
    end: str,
    gap_days: int,
    chunks: int | None = None,
) -> DataFrame:
    """Adds ``episode_no``, ``episode_start`` and ``episode_visits``.

    ``df`` must hold distinct rows and ``order`` must order a key's rows
    totally.  ``end`` may be null; the start is used then.
    """
    rows = _chunked(df, key, order, chunks).withColumn(
        "_e", F.coalesce(F.col(end), F.col(start))
    )
    before = Window.partitionBy(key, CHUNK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    through = Window.partitionBy(key, CHUNK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    chunk_before = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(
        Window.unboundedPreceding, -1
    )

    # Largest end among all earlier rows of the key.
    rows = rows.withColumn("_local_max", F.max("_e").over(before))
    chunk_max = rows.groupBy(key, CHUNK).agg(F.max("_e").alias("_chunk_max"))
    chunk_max = chunk_max.select(
        key, CHUNK, F.max("_chunk_max").over(chunk_before).alias("_carried_max")
    )
    rows = rows.join(chunk_max, [key, CHUNK])
    prev_end = F.greatest(F.col("_local_max"), F.col("_carried_max"))
    rows = rows.withColumn(
        "_new",
        F.when(
            prev_end.isNull() | (F.col(start) > F.date_add(prev_end, gap_days)), 1
        ).otherwise(0),
    )

    # Episode number: running count of episode openings.
    rows = rows.withColumn("_local_no", F.sum("_new").over(through))
    chunk_no = rows.groupBy(key, CHUNK).agg(F.sum("_new").alias("_chunk_new"))
    chunk_no = chunk_no.select(
        key, CHUNK, F.coalesce(F.sum("_chunk_new").over(chunk_before), F.lit(0)).alias("_carried_no")
    )
    rows = rows.join(chunk_no, [key, CHUNK]).withColumn(
        "episode_no", (F.col("_local_no") + F.col("_carried_no")).cast("int")
    )

    stats = rows.groupBy(key, "episode_no").agg(
        F.min(start).alias("episode_start"), F.count(F.lit(1)).alias("episode_visits")
    )
    return rows.join(stats, [key, "episode_no"]).drop(
        CHUNK, "_e", "_local_max", "_carried_max", "_new", "_local_no", "_carried_no"
    )
