"""Band joins: pair rows whose dates lie within a window of each other.

A band join is an equi-join on the entity key plus a date range.  Joining on
the key alone puts every row of a busy entity (a frequent visitor, or all
rows with a missing key) into one task, and the pairs inside it grow
quadratically.  Here the later side is cut into fixed date buckets as wide as
the window, and each earlier row is copied to the (at most two) buckets its
window touches.  The equi-join key becomes (key, bucket), so a busy entity is
spread over as many tasks as it has buckets, and the exact range test runs as
the join's residual condition.  Each pair is produced exactly once, because a
later row sits in one bucket only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.operators.joins import key_match

BUCKET = "__bucket"


def _epoch_day(c: Column) -> Column:
    return F.unix_date(c)


def band_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    left_date: str,
    right_date: str,
    low: int,
    high: int,
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Inner join of rows with equal keys and ``right_date`` within
    ``[left_date + low, left_date + high]`` (both inclusive, in days).

    Column names of the two sides must not overlap.  A null date never
    pairs.  ``condition`` adds a further residual test.
    """
    if high < low:
        raise ValueError("window end precedes its start")
    width = high - low + 1
    first = F.floor((_epoch_day(F.col(left_date)) + low) / width)
    last = F.floor((_epoch_day(F.col(left_date)) + high) / width)
    lhs = left.filter(F.col(left_date).isNotNull()).withColumn(
        BUCKET, F.explode(F.sequence(first, last))
    )
    rhs = right.filter(F.col(right_date).isNotNull()).withColumn(
        BUCKET + "_r", F.floor(_epoch_day(F.col(right_date)) / width)
    )
    cond = (
        key_match(F.col(left_key), F.col(right_key), null_safe)
        & (F.col(BUCKET) == F.col(BUCKET + "_r"))
        & (F.col(right_date) >= F.date_add(F.col(left_date), low))
        & (F.col(right_date) <= F.date_add(F.col(left_date), high))
    )
    if condition is not None:
        cond = cond & condition
    return lhs.join(rhs, cond, "inner").drop(BUCKET, BUCKET + "_r")


def _band_existence(
    how: str,
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    left_date: str,
    right_date: str,
    low: int,
    high: int,
    null_safe: bool,
    condition: Column | None,
) -> DataFrame:
    """Semi or anti join on the band.

    Here the right side's distinct (key, date) pairs are copied to the buckets,
    so each left row stays single and is decided by its first partner.
    """
    if high < low:
        raise ValueError("window end precedes its start")
    width = high - low + 1
    if condition is not None:
        right = right.filter(condition)
    day = _epoch_day(F.col(right_date))
    partners = (
        right.filter(F.col(right_date).isNotNull())
        .select(right_key, right_date)
        .distinct()
        .withColumn(
            BUCKET, F.explode(F.sequence(F.floor((day - high) / width), F.floor((day - low) / width)))
        )
    )
    cond = (
        key_match(F.col(left_key), F.col(right_key), null_safe)
        & (F.floor(_epoch_day(F.col(left_date)) / width) == F.col(BUCKET))
        & (F.col(right_date) >= F.date_add(F.col(left_date), low))
        & (F.col(right_date) <= F.date_add(F.col(left_date), high))
    )
    return left.distinct().join(partners, cond, how)


def band_semi(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    left_date: str,
    right_date: str,
    low: int,
    high: int,
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Distinct rows of ``left`` having at least one band partner.

    ``condition`` says which rows of ``right`` count.
    """
    return _band_existence(
        "left_semi", left, right, left_key=left_key, right_key=right_key, left_date=left_date,
        right_date=right_date, low=low, high=high, null_safe=null_safe, condition=condition,
    )


def band_anti(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    left_date: str,
    right_date: str,
    low: int,
    high: int,
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Distinct rows of ``left`` with no band partner; a row without a date has none."""
    return _band_existence(
        "left_anti", left, right, left_key=left_key, right_key=right_key, left_date=left_date,
        right_date=right_date, low=low, high=high, null_safe=null_safe, condition=condition,
    )
