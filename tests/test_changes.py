"""Change-feed jobs against plain SQL, and the in-place merge's rerun and edge behaviour."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vellum.operators import changes as C
from vellum.plans import changes
from vellum.testing import assert_same_rows, multiset


@pytest.mark.parametrize(
    "name,sql",
    [
        ("dedupe_change_feed", changes.DEDUPED_CHANGES_SQL),
        ("upsert_revision_updates", changes.MERGED_REVISIONS_SQL),
        ("revision_status_history", changes.STATUS_HISTORY_SQL),
        ("engineer_change_sessions", changes.CHANGE_SESSIONS_SQL),
        ("month_end_status_counts", changes.MONTH_END_STATUS_SQL),
    ],
)
def test_change_jobs_match_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(changes, name)(spark, sf001), sf001, sql)


def test_merge_rerun_changes_nothing(spark, sf001):
    from vellum.plans.cleaning import _config, _raw
    from vellum.plans.curation import run_curation
    from vellum.sources import tables

    config = _config(spark, "merge-twice", register=False)
    run_curation(spark, _raw(spark, sf001), config)
    feed = C.dedupe_changes(tables.revision_updates(spark, sf001))
    rejects, removed = config.publication_path + "-rejects", config.publication_path + "-removed"
    changes.merge_into_publication(spark, config, feed, rejects, removed)
    rejected = spark.read.parquet(rejects).count()
    first = multiset([tuple(r) for r in changes.read_merged_publication(spark, config.publication_path).collect()])
    changes.merge_into_publication(spark, config, feed, rejects, removed)
    second = multiset([tuple(r) for r in changes.read_merged_publication(spark, config.publication_path).collect()])
    assert first == second
    assert spark.read.parquet(removed).count() > 0
    assert spark.read.parquet(rejects).count() == rejected > 0


def test_older_change_never_overwrites(spark):
    t0 = dt.datetime(2025, 1, 1, 12, 0)
    current = spark.createDataFrame(
        [("D1", "A", "Approved", None, None, None, None, 7, t0)],
        "drawing_number string, revision string, status string, approved_by string, approved_date string, "
        "client_name string, superseded_by string, last_change_id bigint, last_changed_at timestamp",
    )
    # A late change that happened before the applied one, and a same-time change with a lower id.
    feed = spark.createDataFrame(
        [
            (3, "D1", "A", "D", t0 - dt.timedelta(hours=1), t0, "X", None, None, None, None, None),
            (5, "D1", "A", "U", t0, t0, "X", "Rejected", None, None, None, None),
        ],
        "change_id bigint, drawing_number string, revision string, op string, changed_at timestamp, "
        "received_at timestamp, changed_by string, status string, approved_by string, approved_date string, "
        "client_name string, superseded_by string",
    )
    out = C.apply_changes(current, C.latest_changes(feed)).collect()
    assert [(r.status, r.last_change_id) for r in out] == [("Approved", 7)]


def test_sessions_split_only_beyond_thirty_minutes(spark):
    t0 = dt.datetime(2025, 1, 1, 9, 0)
    rows = [
        (1, "D1", "A", t0, "E. One"),
        (2, "D1", "B", t0 + dt.timedelta(minutes=30), "E. One"),
        (3, "D2", "A", t0 + dt.timedelta(minutes=60, microseconds=1), "E. One"),
        (4, "D2", "A", t0, None),
    ]
    df = spark.createDataFrame(rows, "change_id bigint, drawing_number string, revision string, changed_at timestamp, changed_by string")
    got = sorted((r.session_start, r.changes, r.revisions) for r in C.change_sessions(df).collect())
    assert got == [(t0, 2, 2), (t0 + dt.timedelta(minutes=60, microseconds=1), 1, 1)]


def test_month_ends_between_versions_are_counted(spark):
    day = dt.datetime
    rows = [
        ("D1", "A", 0, "Draft", False, day(2025, 1, 10)),
        ("D1", "A", 1, "Approved", False, day(2025, 4, 1)),  # midnight: counts from the end of April
        ("D2", "A", 0, "Draft", False, day(2025, 3, 5)),  # landed after its own change, which stays the last version
        ("D2", "A", 1, None, True, day(2025, 2, 5)),
        ("D3", "A", 0, None, False, day(2025, 4, 2)),
    ]
    history = spark.createDataFrame(rows, "drawing_number string, revision string, version int, status string, deleted boolean, valid_from timestamp")
    got = {(r.month_end, r.status, r.revisions) for r in C.month_end_counts(history).collect()}
    end = dt.date
    assert got == {
        (end(2025, 1, 31), "Draft", 1),
        (end(2025, 2, 28), "Draft", 1),
        (end(2025, 3, 31), "Draft", 1),
        (end(2025, 4, 30), "Approved", 1),
        (end(2025, 4, 30), None, 1),
    }


def test_sessions_run_on_past_midnight(spark):
    # One busy account; its night shift crosses midnight without a break.
    late = dt.datetime(2025, 1, 1, 23, 50)
    times = [late, late + dt.timedelta(minutes=20), late + dt.timedelta(minutes=45), late + dt.timedelta(minutes=90)]
    rows = [(i, "D1", "AABC"[i], t, "E. One") for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "change_id bigint, drawing_number string, revision string, changed_at timestamp, changed_by string")
    got = sorted((r.session_start, r.session_end, r.changes, r.revisions) for r in C.change_sessions(df).collect())
    assert got == [(times[0], times[2], 3, 2), (times[3], times[3], 1, 1)]


def test_rows_without_a_change_are_not_shuffled(spark):
    values = [f"'old' AS {c}" for c in C.CHANGE_VALUE_COLUMNS]
    current = spark.range(0, 400, 1, 4).selectExpr("'D' || id AS drawing_number", "IF(id % 2 = 0, 'A', 'B') AS revision", *values)
    current = current.withColumn("read_by", F.spark_partition_id())
    t0 = dt.datetime(2025, 1, 1)
    winners = spark.createDataFrame(
        [("D4", "A", "U", t0, 1, *["new"] * 5), ("D5", "B", "D", t0, 2, *[None] * 5), ("D6", "B", "U", t0, 3, *["new"] * 5)],
        "drawing_number string, revision string, op string, changed_at timestamp, change_id bigint, " + ", ".join(f"{c} string" for c in C.CHANGE_VALUE_COLUMNS),
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more changes than a task can hold
    try:
        merged = C.apply_changes(current, winners).withColumn("written_by", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(merged) == 399 and [r.drawing_number for r in merged if r.status == "new"] == ["D4"]
    assert len({(r.read_by, r.written_by) for r in merged if r.status == "old"}) <= 4 + 1  # D6 B may be looked up
