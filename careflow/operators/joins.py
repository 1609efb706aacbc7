"""Keyed joins where missing keys may match each other."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIGHT_SUFFIX = "__r"


def key_match(left: Column, right: Column, null_safe: bool) -> Column:
    return left.eqNullSafe(right) if null_safe else left == right


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Joins on same-named keys, optionally treating null as equal to null.

    The right side's keys are renamed before the join, so the two inputs may
    share lineage without ambiguous column references.  The result keeps the
    left side's key columns (for a right join, the right side's values fill
    them where the left has no row).
    """
    renamed = right.select(
        *[F.col(c).alias(c + RIGHT_SUFFIX) if c in keys else F.col(c) for c in right.columns]
    )
    cond = reduce(
        lambda a, b: a & b,
        [key_match(F.col(k), F.col(k + RIGHT_SUFFIX), null_safe) for k in keys],
    )
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    if how in ("right", "right_outer", "rightouter", "full", "outer", "full_outer", "fullouter"):
        joined = joined.withColumns(
            {k: F.coalesce(F.col(k), F.col(k + RIGHT_SUFFIX)) for k in keys}
        )
    return joined.drop(*[k + RIGHT_SUFFIX for k in keys])
