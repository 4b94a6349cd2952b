"""Correcting what was published: later issues, withdrawn files and what a merge altered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.columns import is_blank
from vellum.operators.ranks import split_by_match
from vellum.operators.verdicts import DUPLICATE_LABEL, ISSUE, clean_rows, default_order, flag_rows
from vellum.schema import EXPORT_COLUMNS, KEY_COLUMNS

ISSUES = "issues"
CHANGED_COLUMNS = "changed_columns"
REPLACED = "_vellum_replaced"


def same_key(keys: Sequence[str], prefix: str = "_k") -> list[Column]:
    """Join condition between ``keys`` and their copies named by :func:`named_keys`; NULL equals NULL."""
    return [F.col(k).eqNullSafe(F.col(f"{prefix}{i}")) for i, k in enumerate(keys)]


def named_keys(keys: Sequence[str], prefix: str = "_k") -> list[Column]:
    return [F.col(k).alias(f"{prefix}{i}") for i, k in enumerate(keys)]


def differing_columns(before: str, after: str, columns: Sequence[str] = tuple(EXPORT_COLUMNS)) -> Column:
    """Names of the columns whose values differ between two struct columns, in the order given."""
    return F.array_compact(F.array(*[F.when(~F.col(f"{before}.{c}").eqNullSafe(F.col(f"{after}.{c}")), F.lit(c)) for c in columns]))


def latest_issues(published: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Each published row's last issue, with the number of issues and what it changes.

    A row's other issues are the quarantined duplicates of its key, so only those are
    grouped, partially in each task, and joined with the published rows that may have
    some.  ``_vellum_replaced`` holds the published row where another one takes its
    place, else NULL.
    """
    order = default_order(quarantined.drop(ISSUE), KEY_COLUMNS)
    duplicates = quarantined.where(F.col(ISSUE) == DUPLICATE_LABEL)
    again = duplicates.groupBy(*named_keys(KEY_COLUMNS)).agg(F.max(F.struct(*order)).alias("_again"), F.count(F.lit(1)).alias("_copies"))
    several, single = split_by_match(published.select(*KEY_COLUMNS, F.struct(*order).alias("_before")), KEY_COLUMNS, duplicates)
    rows = several.join(again, same_key(KEY_COLUMNS), "left").unionByName(single, allowMissingColumns=True)
    rows = rows.withColumn("_last", F.greatest("_before", "_again"))
    return rows.select(
        *[F.col(f"_last.{c}").alias(c) for c in quarantined.columns if c != ISSUE],
        (F.coalesce("_copies", F.lit(0)) + 1).alias(ISSUES),
        differing_columns("_before", "_last").alias(CHANGED_COLUMNS),
        F.when(~F.col("_last").eqNullSafe(F.col("_before")), F.col("_before")).alias(REPLACED),
    )


def freed_rows(published: DataFrame, quarantined: DataFrame, files: DataFrame) -> DataFrame:
    """Quarantined rows that are clean once all rows of ``files`` are gone.

    Only keys that a withdrawn row shares and that no remaining published row holds
    can have such rows.  All their remaining rows are judged anew, so one without a
    client that sorts first still holds its valid twins back.
    """
    by_file = lambda rows, how: rows.join(files.select("source_file"), "source_file", how)
    keys = lambda rows: rows.where(~is_blank(KEY_COLUMNS[0])).select(*named_keys(KEY_COLUMNS))
    withdrawn = keys(by_file(published, "left_semi")).union(keys(by_file(quarantined, "left_semi"))).distinct()
    vacant = withdrawn.join(by_file(published, "left_anti").select(*KEY_COLUMNS), same_key(KEY_COLUMNS), "left_anti")
    waiting = by_file(quarantined, "left_anti").select(*[c for c in quarantined.columns if c != ISSUE])
    return clean_rows(flag_rows(waiting.join(vacant, same_key(KEY_COLUMNS), "left_semi")))


def altered_revisions(before: DataFrame, after: DataFrame, removals: DataFrame, change_col: str) -> DataFrame:
    """One row for each revision of ``before`` that ``after`` lacks or holds with other values.

    ``change_col`` of ``after`` says which change a row got last; ``removals`` names
    the change that removed a key.
    """
    # Most rows are the same in both, which hashes of 128 bits show; only the others are compared whole.
    content = lambda salt: F.xxhash64(F.lit(salt), *[part for c in EXPORT_COLUMNS for part in (F.col(c), F.col(c).isNull())])
    kept = after.select(*named_keys(KEY_COLUMNS), content(0).alias("_new0"), content(1).alias("_new1"))
    held = before.select(*KEY_COLUMNS, content(0).alias("_old0"), content(1).alias("_old1"))
    differing = held.join(kept, [*same_key(KEY_COLUMNS), F.col("_old0") == F.col("_new0"), F.col("_old1") == F.col("_new1")], "left_anti")
    before, after = (split_by_match(rows, KEY_COLUMNS, differing)[0] for rows in (before, after))
    old = before.select(*KEY_COLUMNS, F.struct(*EXPORT_COLUMNS).alias("_old"))
    new = after.select(*named_keys(KEY_COLUMNS), F.struct(*EXPORT_COLUMNS).alias("_new"), F.col(change_col).alias("_applied"))
    gone = removals.groupBy(*named_keys(KEY_COLUMNS, "_r")).agg(F.max("change_id").alias("_removal"))
    rows = old.join(new, same_key(KEY_COLUMNS), "left").where(~F.col("_new").eqNullSafe(F.col("_old"))).join(gone, same_key(KEY_COLUMNS, "_r"), "left")
    removed = F.col("_new").isNull()
    return rows.select(
        *KEY_COLUMNS,
        F.when(removed, "removed").otherwise("changed").alias("change"),
        F.when(~removed, differing_columns("_old", "_new")).alias(CHANGED_COLUMNS),
        F.when(removed, F.col("_removal")).otherwise(F.col("_applied")).alias("change_id"),
    )
