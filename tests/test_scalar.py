"""Code-set membership and feed date parsing on listed cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from careflow.config import BROAD_CODE_SET, NARROW_CODE_SET
from careflow.functions.codesets import in_code_set
from careflow.functions.dates import parse_feed_date
from careflow.functions.text import normalized_code

CODES = [
    ("F03.90", True, True), ("F10.10", True, False), ("F17.210", False, False),
    ("F19.10", True, False), ("F32.9", True, True), ("f32.9", True, True),
    ("F70", False, False), ("F84.0", True, True), ("F88", True, True),
    ("F89", False, False), ("F98.8", True, True), ("F99", True, True),
    ("T14.91XA", True, True), ("T39.1X2", True, False), ("T39.1X2A", False, False),
    ("T43.221", True, False), ("T50.904", True, False), ("T50.905", False, False),
    ("X78.9XXA", True, True), ("X83.8XXA", True, True), ("R45.851", True, True),
    ("R45.85", False, False), ("Z91.52", True, True), (" F32.9 ", True, True),
    ("T14X91", False, False),
]

DATES = [
    ("1/5/2026", dt.date(2026, 1, 5)), ("01/05/2026", dt.date(2026, 1, 5)),
    ("1/5/26", dt.date(2026, 1, 5)), ("2026-01-05", dt.date(2026, 1, 5)),
    ("2026-1-5", dt.date(2026, 1, 5)), ("20260105", dt.date(2026, 1, 5)),
    ("2026/01/05", None), ("01-05-2026", None), ("2/30/2026", None),
    ("2026-01-05 10:00:00", None), ("unknown", None), (None, None),
    ("1/5/69", dt.date(1969, 1, 5)), ("1/5/68", dt.date(2068, 1, 5)),
    ("13/1/2026", None), ("2026-02-29", None), ("2024-02-29", dt.date(2024, 2, 29)),
    ("20261301", None), ("1/5/202", None),
]


def test_code_sets(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in CODES], "code string")
    code = normalized_code("code")
    got = df.select(
        "code", in_code_set(code, BROAD_CODE_SET).alias("b"), in_code_set(code, NARROW_CODE_SET).alias("n")
    ).collect()
    assert [(r.code, r.b, r.n) for r in got] == CODES


def test_null_code_never_qualifies(spark):
    df = spark.createDataFrame([(None,)], "code string")
    assert df.select(in_code_set(normalized_code("code"), BROAD_CODE_SET)).first()[0] is False


@pytest.mark.parametrize("text,expected", DATES)
def test_feed_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_feed_date("t")).first()[0] == expected
