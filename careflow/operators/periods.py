"""Periods: intervals of a key joined where they overlap.

An interval opens a new period when it starts after every earlier interval of its key
has ended. The running latest end is taken within each month of starts and then carried over
the key's earlier months, so a busy key is spread over as many groups as it has months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.functions.dates import month_start
from careflow.operators.joins import join_on_keys


def with_period_start(rows: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Adds ``period_start``, the start of the period that each closed interval [start, end] belongs to.

    Intervals that share an instant, directly or through others, form one period. A null
    end is still open and reaches everything later. Null keys are equal. ``start`` must not be null.
    """
    month = [*keys, "_month"]
    earlier = lambda by, order: Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # An open end is later than any other.
    dated = rows.withColumns({"_month": month_start(F.to_date(start)), "_end": F.struct(F.col(end).isNull().alias("open"), F.col(end).alias("at"))})
    ends = dated.groupBy(*month).agg(F.max("_end").alias("_end"))
    carried = ends.select(*month, F.max("_end").over(earlier(keys, "_month")).alias("_carried_end"))
    latest = F.greatest(F.max("_end").over(earlier(month, start)), F.col("_carried_end"))
    opens = F.col("_latest").isNull() | (~F.col("_latest.open") & (F.col(start) > F.col("_latest.at")))
    opened = join_on_keys(dated, carried, month).withColumn("_latest", latest).withColumn("_opened", F.when(opens, F.col(start)))

    last = opened.groupBy(*month).agg(F.max("_opened").alias("_last"))
    before = last.select(*month, F.max("_last").over(earlier(keys, "_month")).alias("_carried_start"))
    so_far = F.max("_opened").over(Window.partitionBy(*month).orderBy(start))
    found = join_on_keys(opened, before, month).withColumn("period_start", F.coalesce(so_far, F.col("_carried_start")))
    return found.select(*rows.columns, "period_start")
