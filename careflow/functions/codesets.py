"""Diagnosis code-set membership tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careflow.config import CodeSetRules
from careflow.functions.text import ColumnOrName, _col


def in_code_set(code: ColumnOrName, rules: CodeSetRules) -> Column:
    """True when a normalised code matches a pattern or an exact code."""
    c = _col(code)
    test = c.isin(list(rules.exact)) if rules.exact else F.lit(False)
    for pattern in rules.patterns:
        test = test | c.rlike(pattern)
    return c.isNotNull() & test
