"""Date expressions: feed date parsing, day gaps and report months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from careflow.functions.text import ColumnOrName, _col

# Month/day/year with 1-2 digit month and day and a 2- or 4-digit year.
MDY_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$"
# Year-month-day with 1-2 digit month and day.
YMD_DASH_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
# Compact yyyymmdd.
YMD_COMPACT_PATTERN = r"^(\d{4})(\d{2})(\d{2})$"
# Two-digit years below this value mean 20xx, the rest 19xx.
TWO_DIGIT_YEAR_PIVOT = 69


def _from_parts(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws(
        "-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0")
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def _mdy(c: Column) -> Column:
    parts = F.split(c, "/")
    y = parts.getItem(2)
    short_year = y.cast("int")
    year = F.when(
        F.length(y) == 2,
        F.when(short_year < TWO_DIGIT_YEAR_PIVOT, short_year + 2000)
        .otherwise(short_year + 1900)
        .cast("string"),
    ).otherwise(y)
    return F.when(c.rlike(MDY_PATTERN), _from_parts(year, parts.getItem(0), parts.getItem(1)))


def _ymd(c: Column) -> Column:
    parts = F.split(c, "-")
    dash = _from_parts(parts.getItem(0), parts.getItem(1), parts.getItem(2))
    compact = _from_parts(F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return (
        F.when(c.rlike(YMD_DASH_PATTERN), dash)
        .when(c.rlike(YMD_COMPACT_PATTERN), compact)
    )


def parse_feed_date(c: ColumnOrName) -> Column:
    """Visit date from the feed's mixed-format text, null when unreadable.

    A slash anywhere selects month/day/year; anything else is read as
    year-month-day, dashed or compact.  Extra text (such as a time of day) or
    an impossible calendar date gives null.
    """
    src = _col(c)
    return F.when(src.contains("/"), _mdy(src)).otherwise(_ymd(src))


def days_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole days from ``earlier`` to ``later``."""
    return F.datediff(_col(later), _col(earlier))


def month_start(c: ColumnOrName) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def complete_month(c: ColumnOrName, before: dt.date) -> Column:
    """The date's month if it starts before ``before``, else null."""
    m = month_start(c)
    return F.when(m < F.lit(before), m)


def at_midnight(c: ColumnOrName) -> Column:
    """A date as a timestamp without time zone at 00:00."""
    return _col(c).cast("timestamp_ntz")
