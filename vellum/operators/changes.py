"""The revision change feed: deduplication, merging into published rows, history and sessions.

A change row names a revision by ``(drawing_number, revision)`` and carries the
revision's status and approval values after the change (``op`` U), or withdraws
the revision (``op`` D).  Changes can be delivered twice and arrive out of
order, so every operator here orders changes by when they happened
(``changed_at``, then ``change_id``), never by arrival.

The winner per revision is ``max(struct(changed_at, change_id, ...))`` grouped
by key: a partial aggregate, so a revision with many changes costs one row per
map task in the shuffle.  Winners are unique per key, which makes the merge
join with the (also key-unique) published rows free of skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.columns import utc_date
from vellum.operators.ranks import split_by_match
from vellum.schema import CHANGE_VALUE_COLUMNS, KEY_COLUMNS

LAST_CHANGE_ID = "last_change_id"
LAST_CHANGED_AT = "last_changed_at"
DELETED = "deleted"

# Idle minutes that a working session outlasts; changes exactly this far apart are in one session.
SESSION_GAP_MINUTES = 30


def dedupe_changes(feed: DataFrame) -> DataFrame:
    """One row per change_id; redelivered copies are identical, so any copy serves."""
    return feed.dropDuplicates(["change_id"])


def latest_changes(changes: DataFrame, keys: Sequence[str] = tuple(KEY_COLUMNS)) -> DataFrame:
    """The winning change of each key: greatest changed_at, ties by greatest change_id."""
    keys = list(keys)
    win = F.max(F.struct("changed_at", "change_id", "op", *CHANGE_VALUE_COLUMNS)).alias("_w")
    return changes.groupBy(*keys).agg(win).select(*keys, "_w.*")


def is_newer_change(w_at: Column, w_id: Column, cur_at: Column, cur_id: Column) -> Column:
    """True when change (w_at, w_id) happened after the applied one (or none was applied)."""
    return w_id.isNotNull() & (cur_id.isNull() | (w_at > cur_at) | ((w_at == cur_at) & (w_id > cur_id)))


def apply_changes(current: DataFrame, winners: DataFrame, keys: Sequence[str] = tuple(KEY_COLUMNS)) -> DataFrame:
    """Merge winning changes into key-unique ``current`` rows.

    A winner applies only when it happened after the change already applied to
    the row (kept in ``last_changed_at`` and ``last_change_id``), so applying
    the same or an older feed again changes nothing.  A newer 'U' sets the five
    value columns, NULLs included.  A newer 'D' removes the row; where ``current``
    has the column ``deleted``, the row stays as it was and is marked there, so
    that a still newer 'U' that arrives later brings it back.  Rows with no newer
    change keep their values.  Changes for absent keys add nothing.  Only rows that
    may have a change are shuffled.
    """
    keys = list(keys)
    cur = current
    for name, kind in ((LAST_CHANGE_ID, "bigint"), (LAST_CHANGED_AT, "timestamp")):
        if name not in cur.columns:
            cur = cur.withColumn(name, F.lit(None).cast(kind))
    w = winners.select(*keys, F.struct("op", "changed_at", "change_id", *CHANGE_VALUE_COLUMNS).alias("_w"))
    newer = is_newer_change(F.col("_w.changed_at"), F.col("_w.change_id"), F.col(LAST_CHANGED_AT), F.col(LAST_CHANGE_ID))
    changed, unchanged = split_by_match(cur, keys, winners)
    joined = changed.join(w, keys, "left").withColumn("_newer", newer)
    removed = F.coalesce(F.col("_w.op") == F.lit("D"), F.lit(False))
    values = {c: F.when(F.col("_newer") & ~removed, F.col(f"_w.{c}")).otherwise(F.col(c)) for c in CHANGE_VALUE_COLUMNS}
    values[LAST_CHANGE_ID] = F.when(F.col("_newer"), F.col("_w.change_id")).otherwise(F.col(LAST_CHANGE_ID))
    values[LAST_CHANGED_AT] = F.when(F.col("_newer"), F.col("_w.changed_at")).otherwise(F.col(LAST_CHANGED_AT))
    if DELETED in cur.columns:
        values[DELETED] = F.when(F.col("_newer"), removed).otherwise(F.col(DELETED))
    else:
        joined = joined.where(~(F.col("_newer") & removed))
    return joined.select(*[values[c].alias(c) if c in values else F.col(c) for c in cur.columns]).unionByName(unchanged)


def unmatched_changes(changes: DataFrame, current: DataFrame, keys: Sequence[str] = tuple(KEY_COLUMNS)) -> DataFrame:
    """Changes whose key names no current row; they are reported, never added."""
    keys = list(keys)
    return changes.join(current.select(*keys).distinct(), keys, "left_anti")


def status_history(published: DataFrame, changes: DataFrame, keys: Sequence[str] = tuple(KEY_COLUMNS)) -> DataFrame:
    """Dated versions of each published revision: the published row, then one per change.

    Version 0 is the published row, valid from its landing time.  Each change
    on the key, in (changed_at, change_id) order, adds a version valid from its
    changed_at; a 'D' gives a deleted version with NULL values.  valid_to is
    the next version's valid_from.
    """
    keys = list(keys)
    base = published.select(
        *keys,
        F.lit(0).alias("_kind"),
        *[F.col(c) for c in CHANGE_VALUE_COLUMNS],
        F.lit(False).alias("deleted"),
        F.col("landed_at").alias("valid_from"),
        F.lit(None).cast("bigint").alias("_id"),
    )
    published_keys = published.select(*keys)
    on_published = changes.join(published_keys, keys, "left_semi")
    is_delete = F.col("op") == F.lit("D")
    versions = on_published.select(
        *keys,
        F.lit(1).alias("_kind"),
        *[F.when(~is_delete, F.col(c)).alias(c) for c in CHANGE_VALUE_COLUMNS],
        is_delete.alias("deleted"),
        F.col("changed_at").alias("valid_from"),
        F.col("change_id").alias("_id"),
    )
    w = Window.partitionBy(*keys).orderBy("_kind", "valid_from", "_id")
    nxt = F.lead("valid_from").over(w)
    return base.unionByName(versions).select(
        *keys,
        (F.row_number().over(w) - 1).cast("int").alias("version"),
        *CHANGE_VALUE_COLUMNS,
        "deleted",
        "valid_from",
        nxt.alias("valid_to"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_current"),
    )


def month_end_counts(history: DataFrame, keys: Sequence[str] = tuple(KEY_COLUMNS)) -> DataFrame:
    """Revisions in each status at every month end, from the versions of :func:`status_history`.

    A version holds from its ``valid_from`` until a later version's.  It adds one
    to its status in the month where it begins and takes one away where it ends,
    so only these changes per month and status are shuffled, not a row for each
    revision and month.  Running totals of them are the counts.
    """
    later = Window.partitionBy(*keys).orderBy("version").rowsBetween(1, Window.unboundedFollowing)
    month = lambda ts: F.year(utc_date(ts)) * 12 + F.month(utc_date(ts)) - 1
    spans = history.withColumn("_until", F.first("valid_from", ignorenulls=True).over(later)).select(
        "status", "deleted", month("valid_from").alias("_from"), month("_until").alias("_to")
    )
    counted = ~F.col("deleted") & (F.col("_to").isNull() | (F.col("_to") > F.col("_from")))
    begins = F.struct(F.col("_from").alias("month"), F.when(counted, 1).otherwise(0).alias("change"))
    ends = F.struct(F.col("_to").alias("month"), F.when(counted, -1).otherwise(0).alias("change"))
    steps = (
        spans.where(F.col("_from").isNotNull())
        .select("status", F.explode(F.array(begins, ends)).alias("_step"))
        .where("_step.month IS NOT NULL")
        .groupBy("status", F.col("_step.month").alias("month"))
        .agg(F.sum("_step.change").alias("change"))
    )
    # From here on there is one row per status and month.
    by_month = Window.partitionBy("status").orderBy("month")
    last = F.max("month").over(Window.partitionBy())
    totals = steps.select(
        "status",
        "month",
        F.sum("change").over(by_month).alias("revisions"),
        F.coalesce(F.lead("month").over(by_month) - 1, last).alias("_through"),
    )
    held = totals.where("revisions > 0").select("status", "revisions", F.explode(F.sequence("month", "_through")).alias("month"))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return held.select(F.last_day(first_day).alias("month_end"), "status", "revisions")


def _session_number(previous_end: Column, start: Column, gap_minutes: int, order: Window) -> Column:
    """Running number of the session that a row is in, from where the row before it ended."""
    idle = F.unix_micros(start) - F.unix_micros(previous_end)
    return F.sum(F.when(idle <= gap_minutes * 60_000_000, 0).otherwise(1)).over(order)


def change_sessions(changes: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Working sessions per engineer: changes more than ``gap_minutes`` idle minutes apart start a new one.

    Changes are cut into sessions day by day, so an account that makes most of
    all changes is spread over as many groups as it has days.  Only the days'
    sessions, a few rows each, are then ordered per account to join those that
    run on past midnight.
    """
    rows = changes.where(F.col("changed_by").isNotNull()).select("changed_by", "changed_at", *KEY_COLUMNS)
    rows = rows.withColumn("_day", utc_date("changed_at"))
    in_day = Window.partitionBy("changed_by", "_day").orderBy("changed_at")
    rows = rows.withColumn("_before", F.lag("changed_at").over(in_day))
    rows = rows.withColumn("_part", _session_number(F.col("_before"), F.col("changed_at"), gap_minutes, in_day)).drop("_before")

    part = ["changed_by", "_day", "_part"]
    parts = rows.groupBy(*part).agg(F.min("changed_at").alias("_start"), F.max("changed_at").alias("_end"))
    in_account = Window.partitionBy("changed_by").orderBy("_start")
    parts = parts.withColumn("_before", F.lag("_end").over(in_account))
    parts = parts.withColumn("_session", _session_number(F.col("_before"), F.col("_start"), gap_minutes, in_account))

    sessions = rows.join(parts.select(*part, "_session"), part).groupBy("changed_by", "_session").agg(
        F.min("changed_at").alias("session_start"),
        F.max("changed_at").alias("session_end"),
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct(*KEY_COLUMNS).alias("revisions"),
    )
    return sessions.drop("_session")
