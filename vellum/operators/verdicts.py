"""Data-quality verdicts: missing required fields and duplicate keys.

``flag_rows`` gives every row at most one reason, in this order:

1. ``missing_<column>`` for the first blank required column;
2. the duplicate label when the row is not the first of its key group;
3. NULL (clean) otherwise.

A key group holds all rows whose key columns are exactly equal (NULL equals
NULL; case and spaces matter), rows already flagged missing included, so a
row without a client that sorts first still makes its valid twin a duplicate.

How the first row of a group is found, and why
----------------------------------------------
A window ``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row
of a key to one task.  One key (or a block of exact copies) may hold a large
share of a big table, and adaptive execution cannot split a window group.

Instead, keys are counted first, which shuffles hashes of the keys alone, and a
filter of bounded size tells every task which keys are repeated.  Rows whose key
comes once need nothing more and are never shuffled.  Those of repeated keys, a
small part of a healthy input, are grouped into distinct rows with their counts,
and ``min(struct(order...))`` gives the first of each key; both aggregates are
computed partially on the map side, so a block of copies costs one row per map
task in the shuffle.  The first row is clean once, and all else are duplicates.

Verdicts thus follow from the values of the rows and how often they come.  They
don't depend on how the input is split, so any DataFrame may be given: a file
scan, a shuffled table or a join.  The input is read three times; give a written
table where reading it is costly.

Where rows came in before, their keys may be given too (``earlier``).  Keys that come
again go into the same filter, for which hashes alone are shuffled, or nothing where
the new rows are few.  Rows with such a key are then handled as those of repeated keys,
none of them as the first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.columns import is_blank, iso_date
from vellum.operators.ranks import repeat_rows, split_by_key
from vellum.schema import EXPORT_COLUMNS, KEY_COLUMNS, REQUIRED_COLUMNS

ISSUE = "dq_issue"
DUPLICATE_LABEL = "duplicate_drawing_revision"

_FIRST = "_vellum_first"
_VERDICTS = "_vellum_verdicts"
_TIMES = "_vellum_times"


def default_order(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Order inside a key group: landing time, source file, then the export columns.

    Columns a table lacks are skipped; any further columns follow in table order,
    so rows still tied are identical.
    """
    lead = [c for c in ["landed_at", "source_file"] + EXPORT_COLUMNS if c in df.columns]
    rest = [c for c in df.columns if c not in lead]
    return lead + rest


def missing_issue(required: Sequence[str]) -> Column:
    """Reason for the first blank required column, or NULL."""
    expr = None
    for c in required:
        cond = is_blank(c)
        expr = F.when(cond, F.lit(f"missing_{c}")) if expr is None else expr.when(cond, F.lit(f"missing_{c}"))
    return expr if expr is not None else F.lit(None).cast("string")


def flag_rows(
    df: DataFrame,
    required: Sequence[str] = tuple(REQUIRED_COLUMNS),
    keys: Sequence[str] = tuple(KEY_COLUMNS),
    order_by: Sequence[str] | None = None,
    duplicate_label: str = DUPLICATE_LABEL,
    prefer_valid: bool = False,
    issue_col: str = ISSUE,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add ``issue_col`` with each row's verdict; every input row is kept once.

    ``order_by`` orders rows inside a key group (ascending, NULL first); by
    default :func:`default_order`.  Rows that it leaves tied are ordered by the
    other columns.  With ``prefer_valid`` rows without a missing field rank
    before flagged ones.  ``earlier`` has the keys (columns ``keys``, repeats allowed) of rows
    that came before all of ``df``, so no row with one of them is the first.
    """
    for reserved in (issue_col, _FIRST, _VERDICTS, _TIMES):
        if reserved in df.columns:
            raise ValueError(f"input already has a column named {reserved!r}")
    keys = list(keys)
    order = list(order_by) if order_by is not None else default_order(df, keys)
    order += [c for c in df.columns if c not in order]
    rows = df.withColumn(issue_col, missing_issue(required))

    # A blank first required column decides the verdict, whatever the rank.
    unranked = is_blank(required[0]) if required and required[0] in keys else F.lit(False)
    named = [F.col(k).alias(f"_vellum_k{i}") for i, k in enumerate(keys)]
    same_key = [F.col(k).eqNullSafe(F.col(f"_vellum_k{i}")) for i, k in enumerate(keys)]
    groups = split_by_key(rows, keys, left_out=unranked, known=None if earlier is None else earlier.select(*keys))

    place = F.struct(*([F.col(issue_col).isNotNull().alias("flagged")] if prefer_valid else []), *[F.col(c) for c in order])
    # The count keeps the grouping in this branch too, so that both branches share its shuffle.
    firsts = groups.repeated.groupBy(*named).agg(F.min(place).alias(_FIRST), F.sum(groups.count).alias("_vellum_rows")).where("_vellum_rows > 0")
    if groups.known is not None:
        firsts = firsts.join(groups.known, same_key, "left_anti")

    n, issue = F.col(groups.count), F.col(issue_col)
    verdict = lambda times, reason: F.struct(times.cast("bigint").alias(_TIMES), reason.alias(issue_col))
    copy = F.coalesce(issue, F.lit(duplicate_label))
    verdicts = F.when(place.eqNullSafe(F.col(_FIRST)), F.array(verdict(F.lit(1), issue), verdict(n - 1, copy))).otherwise(F.array(verdict(n, copy)))
    judged = groups.repeated.join(firsts, same_key, "inner" if groups.known is None else "left").withColumn(_VERDICTS, verdicts)
    return groups.single.unionByName(repeat_rows(judged.select(*df.columns, F.inline(_VERDICTS)), _TIMES))


def clean_rows(flagged: DataFrame, issue_col: str = ISSUE) -> DataFrame:
    """Rows with no reason, without the verdict column."""
    return flagged.where(F.col(issue_col).isNull()).drop(issue_col)


def quarantined_rows(flagged: DataFrame, issue_col: str = ISSUE) -> DataFrame:
    """Rows with a reason, keeping it."""
    return flagged.where(F.col(issue_col).isNotNull())


def add_date_parts(df: DataFrame, date_col: str = "issued_date", prefix: str = "issued", grain: str = "month") -> DataFrame:
    """Add ``<prefix>_year`` and ``<prefix>_month`` (and ``_day`` for grain 'day') as int.

    Parts come from the date written YYYY-MM-DD; anything else gives NULL parts
    and the row stays as it is.
    """
    d = iso_date(date_col)
    out = df.withColumn(f"{prefix}_year", F.year(d)).withColumn(f"{prefix}_month", F.month(d))
    if grain == "day":
        out = out.withColumn(f"{prefix}_day", F.dayofmonth(d))
    return out


def published_rows(raw: DataFrame, **flag_options) -> DataFrame:
    """The rows a passing cleaning run publishes: clean rows with their issue year and month."""
    return add_date_parts(clean_rows(flag_rows(raw, **flag_options)))
