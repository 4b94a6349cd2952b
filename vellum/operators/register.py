"""The drawing register: one row per real revision, with standard keys, dates, statuses and ids.

Senders write the same revision in different ways: other letter case, doubled
spaces, dates in three layouts, names that differ from the master tables by
case alone.  ``conform_register`` brings published rows to one form and merges
those that then name the same revision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.columns import blank_to_null, normal_name, strip_spaces
from vellum.operators.verdicts import default_order
from vellum.schema import KEY_COLUMNS, STANDARD_STATUSES

TEXT_COLUMNS = ["project_code", "drawing_title", "drawing_type", "material", "sheet_size"]
ENGINEER_COLUMNS = ["drawn_by", "checked_by", "approved_by"]
DATE_COLUMNS = ["issued_date", "approved_date"]
# How senders write dates: the layout, and what a date in that layout looks like.
DATE_LAYOUTS = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "yyyy/MM/dd": r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z",
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
}


def normal_text(c: str) -> Column:
    """``c`` without outer spaces and with single inner ones; NULL if blank."""
    return blank_to_null(F.regexp_replace(strip_spaces(c), " {2,}", " "))


def any_date(c: str) -> Column:
    """The valid date that ``c`` writes in one of the known layouts, else NULL."""
    text = strip_spaces(c)
    return F.coalesce(*[F.when(text.rlike(shape), F.try_to_date(text, layout)) for layout, shape in DATE_LAYOUTS.items()])


def standard_status(c: str) -> Column:
    """The standard status that ``c`` names, whatever its case and spacing, else NULL."""
    return F.coalesce(*[F.when(normal_name(c) == s.lower(), F.lit(s)) for s in STANDARD_STATUSES])


def _with_id(rows: DataFrame, master: DataFrame, name: str, id_col: str, raw: str, out: str) -> DataFrame:
    """Add ``out``: the least id of ``master`` whose name has the normal form of ``raw``."""
    ids = master.groupBy(normal_name(name).alias("_name")).agg(F.min(id_col).alias(out)).where("_name != ''")
    return rows.join(ids, normal_name(raw) == F.col("_name"), "left").drop("_name")


def conform_register(published: DataFrame, clients: DataFrame, engineers: DataFrame) -> DataFrame:
    """One row per revision in standard form, with ``source_rows``, the published rows merged into it.

    Rows are one revision if number and revision are equal in normal form and
    upper case, NULL revisions included.  The first of them by landing order
    gives the other columns.  The aggregate runs in every task before the
    shuffle, so a key with many spellings costs one row per task.
    """
    order = default_order(published, KEY_COLUMNS)
    keys = [F.upper(normal_text(k)).alias(f"_{k}") for k in KEY_COLUMNS]
    merged = published.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_first"), F.count(F.lit(1)).alias("source_rows"))
    rows = merged.select(*[f"_{k}" for k in KEY_COLUMNS], "source_rows", *[F.col("_first")[c].alias(c) for c in order if c not in KEY_COLUMNS])
    rows = _with_id(rows, clients, "client_name", "client_id", "client_name", "_client")
    for c in ENGINEER_COLUMNS:
        rows = _with_id(rows, engineers, "display_name", "engineer_id", c, f"_{c}")
    return rows.select(
        *[F.col(f"_{k}").alias(k) for k in KEY_COLUMNS],
        F.col("_client").alias("client_id"),
        *[normal_text(c).alias(c) for c in TEXT_COLUMNS],
        standard_status("status").alias("status"),
        *[any_date(c).alias(c) for c in DATE_COLUMNS],
        *[F.col(f"_{c}").alias(f"{c}_id") for c in ENGINEER_COLUMNS],
        "source_rows",
    )
