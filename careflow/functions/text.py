"""Text comparisons, cleaning and rule-based labelling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: ColumnOrName) -> Column:
    """Upper-cased text without trailing spaces, for collation-like tests."""
    return F.upper(F.rtrim(_col(c)))


def fold_value(value: str) -> str:
    return value.rstrip(" ").upper()


def equals_folded(c: ColumnOrName, value: str) -> Column:
    """``c = value`` ignoring case and trailing spaces; null stays null."""
    return folded(c) == F.lit(fold_value(value))


def in_folded(c: ColumnOrName, values: Iterable[str]) -> Column:
    """``c IN (values)`` ignoring case and trailing spaces."""
    return folded(c).isin([fold_value(v) for v in values])


# Characters treated as white space around a value.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_space(c: ColumnOrName) -> Column:
    """Removes surrounding white space (blanks, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def clean_field(c: ColumnOrName, missing: Sequence[str] = ("", "NA")) -> Column:
    """Trimmed text, with the feed's missing-value spellings turned into null."""
    t = trim_space(c)
    return F.when(t.isin(list(missing)), F.lit(None).cast("string")).otherwise(t)


def normalized_code(c: ColumnOrName) -> Column:
    """Diagnosis code upper-cased with surrounding white space removed."""
    return F.upper(trim_space(c))


def collapse_space(c: ColumnOrName) -> Column:
    """Upper-cased, trimmed, inner runs of white space reduced to one blank."""
    return F.upper(F.regexp_replace(trim_space(c), r"\s+", " "))


def label_by_rules(
    c: ColumnOrName,
    rules: Sequence[tuple[str, str]],
    *,
    case_sensitive: bool,
    null_label: str | None = None,
) -> Column:
    """Label of the first substring rule the text contains, else null.

    With ``null_label`` a null input gets that label instead of null.
    """
    src = _col(c)
    probe = src if case_sensitive else F.lower(src)
    expr = None
    if null_label is not None:
        expr = F.when(src.isNull(), F.lit(null_label))
    for needle, label in rules:
        test = probe.contains(needle if case_sensitive else needle.lower())
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    if expr is None:
        return F.lit(None).cast("string")
    return expr.otherwise(F.lit(None).cast("string"))


def recode(c: ColumnOrName, pairs: Sequence[tuple[str, str]]) -> Column:
    """Exact relabelling of listed values; other values and null pass."""
    src = _col(c)
    expr = src
    for old, new in reversed(pairs):
        expr = F.when(src == F.lit(old), F.lit(new)).otherwise(expr)
    return expr


def mark_listed(c: ColumnOrName, listed: Sequence[str], mark: str) -> Column:
    """Prefixes ``mark`` to values in ``listed``; null stays null."""
    src = _col(c)
    if not listed:
        return src
    return F.when(src.isin(list(listed)), F.concat(F.lit(mark), src)).otherwise(src)
