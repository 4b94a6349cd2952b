"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Only U+0020 counts as a space for blank tests, trimming and padding checks.
SPACE = " "

# A date written exactly as four digits, dash, two digits, dash, two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_of(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: ColumnLike) -> Column:
    """Remove U+0020 spaces at both ends; tabs and no-break spaces stay."""
    return F.trim(col_of(c), F.lit(SPACE))


def is_blank(c: ColumnLike) -> Column:
    """True for NULL, the empty string or U+0020 spaces only; never NULL itself."""
    return F.coalesce(strip_spaces(col_of(c).cast("string")), F.lit("")) == F.lit("")


def is_padded(c: ColumnLike) -> Column:
    """True for a non-blank value with a leading or trailing U+0020 space."""
    c = col_of(c)
    return (~is_blank(c)) & (c.startswith(SPACE) | c.endswith(SPACE))


def blank_to_null(c: ColumnLike) -> Column:
    c = col_of(c)
    return F.when(~is_blank(c), c)


def iso_date(c: ColumnLike) -> Column:
    """The date written as YYYY-MM-DD (surrounding spaces allowed), else NULL.

    Impossible dates such as 2024-02-30, other layouts and words give NULL
    instead of failing the query under ANSI mode.
    """
    s = strip_spaces(col_of(c))
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def normal_name(c: ColumnLike) -> Column:
    """Trim U+0020 at both ends, collapse runs of U+0020 and lower-case by Unicode rules."""
    return F.lower(F.regexp_replace(strip_spaces(col_of(c)), " {2,}", " "))


def canonical_status(c: ColumnLike) -> Column:
    """Status trimmed of U+0020 and lower-cased, for comparing against the standard list."""
    return F.lower(strip_spaces(col_of(c)))


def link_target(c: ColumnLike) -> tuple[Column, Column]:
    """Split a successor link ``<drawing_number>:<revision>`` at its last ':'.

    Returns ``(target_number, target_revision)``.  Without a ':' the whole value
    is the number and the revision is NULL.
    """
    c = col_of(c)
    pos = F.length(c) - F.locate(":", F.reverse(c)) + 1
    has_colon = F.locate(":", c) > 0
    number = F.when(has_colon, c.substr(F.lit(1), pos - 1)).otherwise(c)
    revision = F.when(has_colon, c.substr(pos + 1, F.length(c)))
    return number, revision


def utc_date(ts: ColumnLike) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))
