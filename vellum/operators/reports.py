"""Reports over raw and published drawing revisions.

Every report is one DataFrame plan of scans, projections, aggregations, joins and
windows.  Aggregations are computed partially in every task before the shuffle,
so a hot key (one client or status holding a large share of rows) costs one row
per task, not one task for all its rows.  Small dimension tables (clients,
engineers, the file manifest) are joined with plain equi-joins: adaptive
execution broadcasts them when their measured size is under the broadcast
threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.columns import (
    blank_to_null,
    canonical_status,
    is_blank,
    is_padded,
    iso_date,
    link_target,
    normal_name,
    strip_spaces,
    utc_date,
)
from vellum.operators.ranks import split_by_key
from vellum.operators.verdicts import ISSUE
from vellum.schema import EXPORT_COLUMNS, PER_DRAWING_ATTRIBUTES, STANDARD_STATUSES

APPROVED_STATUSES = ["Approved", "Superseded"]
OPEN_STATUSES = ["Draft", "Pending Approval"]
ROLES = ["drawn_by", "checked_by", "approved_by"]


def _count() -> Column:
    return F.count(F.lit(1))


# --------------------------------------------------------------------------- clients


def client_keys(clients: DataFrame) -> DataFrame:
    """Normal form of each master client name and its client_id (the least when forms collide)."""
    return clients.groupBy(normal_name("client_name").alias("_norm")).agg(F.min("client_id").alias("client_id"))


def with_client_id(rows: DataFrame, clients: DataFrame, name_col: str = "client_name") -> DataFrame:
    """Add ``client_id`` of the master client whose name has the same normal form, else NULL."""
    keys = client_keys(clients)
    joined = rows.withColumn("_norm", normal_name(name_col)).join(keys, "_norm", "left")
    return joined.drop("_norm")


def client_name_resolution(raw: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per distinct non-blank raw client name with its row count and matched client_id."""
    names = raw.where(~is_blank("client_name")).groupBy(F.col("client_name").alias("raw_name")).agg(_count().alias("rows"))
    return with_client_id(names, clients, "raw_name").select("raw_name", "rows", "client_id")


def top_clients(published: DataFrame, clients: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` canonical clients with the most published revisions, ties by client_id."""
    per_client = (
        with_client_id(published, clients)
        .where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(_count().alias("revisions"), F.count_distinct("drawing_number").alias("drawings"))
    )
    top = per_client.orderBy(F.col("revisions").desc(), F.col("client_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("revisions").desc(), F.col("client_id"))))
    names = clients.select("client_id", "client_name")
    return ranked.join(names, "client_id", "left").select(
        F.col("rank").cast("int"), "client_id", "client_name", "revisions", "drawings"
    )


def client_status_pivot(published: DataFrame, clients: DataFrame) -> DataFrame:
    """Published revisions per canonical client counted under each standard status, other and total."""
    mapped = with_client_id(published, clients).where(F.col("client_id").isNotNull())
    status = canonical_status("status")
    aggs = []
    for s in STANDARD_STATUSES:
        aggs.append(F.count(F.when(status == F.lit(s.lower()), F.lit(1))).alias(s.lower().replace(" ", "_")))
    known = F.coalesce(status.isin([s.lower() for s in STANDARD_STATUSES]), F.lit(False))
    aggs.append(F.count(F.when(~known, F.lit(1))).alias("other"))
    aggs.append(_count().alias("total"))
    return mapped.groupBy("client_id").agg(*aggs)


def client_project_rollup(published: DataFrame) -> DataFrame:
    """Revisions and distinct drawings rolled up client > project > drawing type, with a grand total."""
    rolled = published.rollup("client_name", "project_code", "drawing_type").agg(
        _count().alias("revisions"),
        F.count_distinct("drawing_number").alias("drawings"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0).cast("int")
    )
    return rolled.select(level.alias("level"), "client_name", "project_code", "drawing_type", "revisions", "drawings")


# --------------------------------------------------------------------------- approvals


def approval_days(published: DataFrame) -> DataFrame:
    """Approved or superseded rows with valid issue and approval dates, with ``days`` between them."""
    issued, approved = iso_date("issued_date"), iso_date("approved_date")
    return (
        published.where(F.col("status").isin(APPROVED_STATUSES))
        .where(issued.isNotNull() & approved.isNotNull())
        .withColumn("days", F.datediff(approved, issued))
    )


def days_to_approval_per_client(published: DataFrame) -> DataFrame:
    return approval_days(published).groupBy("client_name").agg(
        _count().alias("approvals"),
        F.avg("days").alias("avg_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
    )


# Rank error of percentile_approx is at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approval_turnaround_quantiles(published: DataFrame) -> DataFrame:
    """Exact approval counts and approximate median and 90th percentile of days per type and issue year.

    ``percentile_approx`` keeps a mergeable sketch per group in every task, so
    no group's values are ever gathered in one place.
    """
    return approval_days(published).groupBy("drawing_type", F.year(iso_date("issued_date")).alias("issued_year")).agg(
        _count().alias("approvals"),
        F.percentile_approx("days", 0.5, QUANTILE_ACCURACY).cast("int").alias("p50_days"),
        F.percentile_approx("days", 0.9, QUANTILE_ACCURACY).cast("int").alias("p90_days"),
    )


# --------------------------------------------------------------------------- sketches

# log2 of the HyperLogLog register count.  Groups of up to a few thousand distinct
# values stay in the sketch's exact coupon mode; larger ones have a relative
# standard error of about 0.4%.
HLL_LG_K = 16


def approx_distinct_drawings_by_client_month(raw: DataFrame) -> DataFrame:
    """Estimated distinct drawings per raw client name and issue month, from mergeable HLL sketches."""
    d = iso_date("issued_date")
    rows = raw.where(~is_blank("drawing_number") & ~is_blank("client_name") & d.isNotNull())
    sketches = rows.groupBy("client_name", F.year(d).alias("issued_year"), F.month(d).alias("issued_month")).agg(
        F.hll_sketch_agg("drawing_number", HLL_LG_K).alias("_sketch")
    )
    return sketches.select(
        "client_name", "issued_year", "issued_month", F.hll_sketch_estimate("_sketch").alias("drawings_estimate")
    )


def heavy_project_codes(raw: DataFrame, share: float = 0.001) -> DataFrame:
    """Project codes holding more than ``share`` of all raw rows, with their row counts.

    Counts are exact (partial aggregation keeps the shuffle to one row per code
    and task); the total is a scalar subquery over the same scan.
    """
    total = raw.select(_count()).scalar()
    counts = raw.where(F.col("project_code").isNotNull()).groupBy("project_code").agg(_count().alias("rows_estimate"))
    return counts.where(F.col("rows_estimate") > total * F.lit(share))


# --------------------------------------------------------------------------- drawings


def current_revisions(published: DataFrame) -> DataFrame:
    """The greatest published revision of each drawing (NULL lowest) and the drawing's revision count."""
    best = F.max(F.struct("revision", "status", "issued_date", "client_name"))
    return published.groupBy("drawing_number").agg(best.alias("_cur"), _count().alias("revision_count")).select(
        "drawing_number",
        F.col("_cur.revision").alias("revision"),
        F.col("_cur.status").alias("status"),
        F.col("_cur.issued_date").alias("issued_date"),
        F.col("_cur.client_name").alias("client_name"),
        "revision_count",
    )


def open_revisions_aging(published: DataFrame, as_of: dt.date) -> DataFrame:
    """Current revisions still Draft or Pending Approval, with their age on ``as_of`` and an age bucket."""
    cur = current_revisions(published)
    d = iso_date("issued_date")
    day = F.lit(as_of).cast("date")
    age = F.datediff(day, d)
    bucket = F.when(age <= 30, "0-30").when(age <= 90, "31-90").otherwise(">90")
    return cur.where(F.col("status").isin(OPEN_STATUSES) & d.isNotNull() & (d <= day)).select(
        "drawing_number", "revision", "status", "client_name", age.cast("int").alias("age_days"), bucket.alias("bucket")
    )


def broken_successor_links(published: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Published rows whose successor link names no published revision, with the reason."""
    number, revision = link_target("superseded_by")
    links = published.where(~is_blank("superseded_by")).select(
        "drawing_number", "revision", "superseded_by", number.alias("_tn"), revision.alias("_tr")
    )
    keys = published.select(F.col("drawing_number").alias("_tn"), F.col("revision").alias("_tr"))
    dangling = links.join(keys, ["_tn", "_tr"], "left_anti")
    bad_keys = quarantined.select(F.col("drawing_number").alias("_tn"), F.col("revision").alias("_tr")).distinct()
    bad_keys = bad_keys.withColumn("_q", F.lit(True))
    reason = (
        F.when(F.locate(":", F.col("superseded_by")) == 0, "malformed").when(F.col("_q"), "quarantined").otherwise("absent")
    )
    return dangling.join(bad_keys, ["_tn", "_tr"], "left").select(
        "drawing_number", "revision", "superseded_by", reason.alias("reason")
    )


def _by_revision(order_nulls_first: bool = True) -> Window:
    order = F.col("revision").asc_nulls_first() if order_nulls_first else F.col("revision").asc()
    return Window.partitionBy("drawing_number").orderBy(order)


def link_successor_revisions(published: DataFrame) -> DataFrame:
    """Successor links derived from revision order, whether each row is latest, and agreement with superseded_by."""
    w = _by_revision()
    nxt = F.lead("revision").over(w)
    derived = F.when(nxt.isNotNull(), F.concat(F.col("drawing_number"), F.lit(":"), nxt))
    is_latest = F.lead(F.lit(1)).over(w).isNull()
    out = published.select("drawing_number", "revision", "superseded_by", derived.alias("derived_successor"), is_latest.alias("is_latest"))
    agrees = blank_to_null("superseded_by").eqNullSafe(F.col("derived_successor"))
    return out.select("drawing_number", "revision", "derived_successor", "is_latest", agrees.alias("agrees"))


def revision_cycle_time_by_type(published: DataFrame) -> DataFrame:
    """Days between consecutive dated revisions of each drawing, summarised per type of the later revision."""
    d = iso_date("issued_date")
    dated = published.where(d.isNotNull()).select("drawing_number", "revision", "drawing_type", d.alias("_d"))
    gap = F.datediff(F.col("_d"), F.lag("_d").over(_by_revision()))
    gaps = dated.select("drawing_type", gap.alias("gap")).where(F.col("gap").isNotNull())
    return gaps.groupBy("drawing_type").agg(
        _count().alias("gaps"),
        F.avg("gap").alias("avg_gap"),
        F.min("gap").cast("int").alias("min_gap"),
        F.max("gap").cast("int").alias("max_gap"),
    )


def drawing_rule_violations(published: DataFrame) -> DataFrame:
    """One row per (drawing_number, revision, rule) for each drawing rule the row breaks."""
    w = _by_revision()
    issued, approved = iso_date("issued_date"), iso_date("approved_date")
    status = F.col("status")
    approved_like = F.coalesce(status.isin(APPROVED_STATUSES), F.lit(False))
    later_exists = F.max("revision").over(Window.partitionBy("drawing_number")) > F.col("revision")
    prev_issued = F.lag(issued).over(w)
    window_days = F.datediff(approved, issued)
    rules = [
        ("checker_is_author", ~is_blank("drawn_by") & ~is_blank("checked_by") & (F.col("drawn_by") == F.col("checked_by"))),
        ("early_status", F.coalesce(status.isin(OPEN_STATUSES), F.lit(False)) & F.coalesce(later_exists, F.lit(False))),
        (
            "approval_fields",
            F.when(approved_like, is_blank("approved_by") | is_blank("approved_date")).otherwise(
                ~is_blank("approved_by") | ~is_blank("approved_date")
            ),
        ),
        ("approval_window", issued.isNotNull() & approved.isNotNull() & ((window_days < 1) | (window_days > 14))),
        ("date_order", issued.isNotNull() & prev_issued.isNotNull() & (issued <= prev_issued)),
        ("bad_date", ~is_blank("issued_date") & issued.isNull()),
    ]
    broken = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    per_row = published.select("drawing_number", "revision", broken.alias("_broken"))
    return per_row.select("drawing_number", "revision", F.explode("_broken").alias("rule"))


def drawing_attribute_conflicts(published: DataFrame, attributes: Sequence[str] = tuple(PER_DRAWING_ATTRIBUTES)) -> DataFrame:
    """Drawings whose per-drawing attributes take more than one value (NULL counts) across revisions.

    The (drawing, attribute, value) triples are made distinct first, so only
    distinct values, never whole revision histories, reach the final grouping.
    """
    long = published.unpivot("drawing_number", list(attributes), "attribute", "value")
    distinct = long.distinct()
    return (
        distinct.groupBy("drawing_number", "attribute")
        .agg(_count().alias("distinct_values"), F.array_sort(F.collect_list("value")).alias("values"))
        .where(F.col("distinct_values") > 1)
    )


def revision_gap_report(published: DataFrame) -> DataFrame:
    """Drawings whose single-letter revisions are not a gap-free run from A, with the missing letters."""
    letters = published.where(F.col("revision").rlike(r"^[A-Z]\z"))
    per = letters.groupBy("drawing_number").agg(
        F.max("revision").alias("last_revision"), F.collect_set("revision").alias("_present")
    )
    expected = F.transform(F.sequence(F.lit(65), F.ascii("last_revision")), lambda x: F.char(x))
    missing = F.array_sort(F.array_except(expected, F.col("_present")))
    return per.select("drawing_number", "last_revision", missing.alias("missing")).where(F.size("missing") > 0)


def project_code_spread(published: DataFrame) -> DataFrame:
    d = iso_date("issued_date")
    return (
        published.where(~is_blank("project_code"))
        .groupBy("project_code")
        .agg(
            F.count_distinct("drawing_number").alias("drawings"),
            F.count_distinct(blank_to_null("client_name")).alias("clients"),
            F.min(d).alias("first_issued"),
            F.max(d).alias("last_issued"),
        )
    )


def reviewer_workload(published: DataFrame, engineers: DataFrame) -> DataFrame:
    """Drawn, checked and approved counts per engineer name and issue month, with the roster id."""
    dated = published.where(F.col("issued_year").isNotNull())
    long = dated.unpivot(["issued_year", "issued_month"], ROLES, "role", "engineer_name").where(~is_blank("engineer_name"))
    counts = long.groupBy("engineer_name", "issued_year", "issued_month").agg(
        *[F.count(F.when(F.col("role") == F.lit(r), F.lit(1))).alias(r.split("_")[0]) for r in ROLES]
    )
    roster = engineers.select(F.col("display_name").alias("engineer_name"), "engineer_id")
    return counts.join(roster, "engineer_name", "left").select(
        "engineer_name", "engineer_id", "issued_year", "issued_month", "drawn", "checked", "approved"
    )


def unknown_engineer_names(raw: DataFrame, engineers: DataFrame) -> DataFrame:
    """Engineer names per role that match no roster entry, and whether case or outer spaces are the only difference."""
    long = raw.unpivot([], ROLES, "role", "raw_value").where(~is_blank("raw_value"))
    counts = long.groupBy("role", "raw_value").agg(_count().alias("rows"))
    exact = engineers.select(F.col("display_name").alias("raw_value"))
    unknown = counts.join(exact, "raw_value", "left_anti")
    folded = engineers.select(F.lower(strip_spaces("display_name")).alias("_fold")).distinct().withColumn("case_only", F.lit(True))
    return unknown.join(folded, F.lower(strip_spaces(unknown["raw_value"])) == folded["_fold"], "left").select(
        "role", "raw_value", "rows", F.coalesce(F.col("case_only"), F.lit(False)).alias("case_only")
    )


# --------------------------------------------------------------------------- raw profile


def duplicate_key_report(raw: DataFrame) -> DataFrame:
    """Every repeated exact (drawing_number, revision) key: copies, files and distinct payloads.

    Repeated keys are found on the key columns alone; only their rows are compared.
    """
    keys = ["drawing_number", "revision"]
    groups = split_by_key(raw.where(~is_blank("drawing_number")), keys)
    return (
        groups.repeated.groupBy(*keys)
        .agg(
            F.sum(groups.count).alias("rows"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct(F.struct(*EXPORT_COLUMNS)).alias("variants"),
        )
        .where("rows > 1")
        .withColumn("exact_copies", F.col("variants") == 1)
    )


def column_blank_profile(raw: DataFrame, columns: Sequence[str] = tuple(EXPORT_COLUMNS)) -> DataFrame:
    """NULL, blank, padded and distinct counts per export column.

    Columns are unpivoted into (column, value) pairs and counted per distinct
    value first, so every statistic, the exact distinct count included, comes
    from one two-level aggregation.
    """
    long = raw.unpivot([], list(columns), "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(_count().alias("n"))
    v = F.col("value")
    found = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(v.isNotNull() & is_blank(v), F.col("n"))), F.lit(0)).alias("blanks"),
        F.coalesce(F.sum(F.when(is_padded(v), F.col("n"))), F.lit(0)).alias("padded"),
        F.count(v).alias("distinct_values"),
    )
    # From the list of columns, so that an empty table has its rows too.
    names = raw.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "nulls", "blanks", "padded", "distinct_values")]
    return names.join(found, "column_name", "left").select("column_name", *counts)


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Landing lag after issue per UTC landing month, with counts of early and very late rows."""
    d = iso_date("issued_date")
    landed = utc_date("landed_at")
    lag = F.datediff(landed, d)
    rows = raw.where(d.isNotNull()).select(F.year(landed).alias("landed_year"), F.month(landed).alias("landed_month"), lag.alias("lag"))
    return rows.groupBy("landed_year", "landed_month").agg(
        _count().alias("rows"),
        F.count(F.when(F.col("lag") < 0, F.lit(1))).alias("negative"),
        F.count(F.when(F.col("lag") > 30, F.lit(1))).alias("late_30"),
        F.count(F.when(F.col("lag") > 180, F.lit(1))).alias("late_180"),
        F.max("lag").cast("int").alias("max_lag"),
    )


def quarantine_reason_trend(flagged: DataFrame) -> DataFrame:
    """Quarantined rows per UTC landing month and reason, and their share of that month's rows."""
    landed = utc_date("landed_at")
    per = flagged.groupBy(F.year(landed).alias("landed_year"), F.month(landed).alias("landed_month"), ISSUE).agg(
        _count().alias("rows")
    )
    month_total = F.sum("rows").over(Window.partitionBy("landed_year", "landed_month"))
    return (
        per.withColumn("share", F.col("rows") / month_total)
        .where(F.col(ISSUE).isNotNull())
        .select("landed_year", "landed_month", ISSUE, "rows", "share")
    )


def dq_rate_by_file(flagged: DataFrame, manifest: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Bad-row rate per source file with the gate applied per file, and the sending system."""
    per = flagged.groupBy("source_file").agg(_count().alias("total"), F.count(ISSUE).alias("bad"))
    senders = manifest.select(F.col("file_path").alias("source_file"), "uploader")
    rate = F.col("bad") / F.col("total")
    return per.join(senders, "source_file", "left").select(
        "source_file", "uploader", "total", "bad", rate.alias("bad_rate"), (rate <= F.lit(threshold)).alias("passed")
    )


def sender_quality_trend(flagged: DataFrame, manifest: DataFrame) -> DataFrame:
    """Bad-row rate per sending system and UTC landing month, with the rate of its month before.

    Rows are counted per file before senders are looked up.  Files that the
    manifest lacks, or names without a sender, form one group.
    """
    landed = utc_date("landed_at")
    per_file = flagged.groupBy("source_file", F.year(landed).alias("landed_year"), F.month(landed).alias("landed_month")).agg(
        _count().alias("total"), F.count(ISSUE).alias("bad")
    )
    senders = manifest.groupBy(F.col("file_path").alias("source_file")).agg(F.min_by("uploader", "file_id").alias("uploader"))
    per_month = (
        per_file.join(senders, "source_file", "left")
        .groupBy("uploader", "landed_year", "landed_month")
        .agg(F.sum("total").alias("total"), F.sum("bad").alias("bad"))
        .withColumn("bad_rate", F.col("bad") / F.col("total"))
    )
    months = Window.partitionBy("uploader").orderBy("landed_year", "landed_month")
    return per_month.withColumn("previous_rate", F.lag("bad_rate").over(months))


def reconcile_landed_files(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Declared against actual rows per manifest file, plus files that arrived without a manifest row."""
    actual = raw.groupBy(F.col("source_file").alias("file_path")).agg(_count().alias("_actual"))
    m = manifest.select("file_id", "file_path", "declared_rows", F.lit(True).alias("_listed"))
    joined = m.join(actual, "file_path", "full_outer")
    rows = F.coalesce(F.col("_actual"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(F.col("declared_rows").isNull(), "unknown")
        .when(rows == F.col("declared_rows"), "match")
        .when(rows < F.col("declared_rows"), "short")
        .otherwise("over")
    )
    return joined.select("file_id", "file_path", "declared_rows", rows.alias("actual_rows"), status.alias("status"))


def validate_file_headers(manifest: DataFrame, expected: Sequence[str] = tuple(EXPORT_COLUMNS)) -> DataFrame:
    """Landed files whose header differs from the export columns: missing, unexpected or reordered names."""
    names = F.split(F.col("header"), ",", -1)
    want = F.array(*[F.lit(c) for c in expected])
    missing = F.filter(want, lambda x: ~F.array_contains(names, x))
    extra = F.filter(names, lambda x: ~F.array_contains(want, x))
    problem = (
        F.when(F.size(missing) > 0, "missing_columns")
        .when(F.size(extra) > 0, "unexpected_columns")
        .when(~(names == want), "column_order")
    )
    detail = F.when(F.size(missing) > 0, F.array_join(missing, ",")).when(F.size(extra) > 0, F.array_join(extra, ","))
    return manifest.select("file_path", problem.alias("problem"), detail.alias("detail")).where(F.col("problem").isNotNull())
