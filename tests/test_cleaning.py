"""The cleaning run's verdicts, metrics and outputs against plain SQL and edge rows."""

import datetime as dt
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vellum.operators import metrics as M
from vellum.operators.register import conform_register
from vellum.operators.verdicts import clean_rows, flag_rows, quarantined_rows
from vellum.plans import cleaning
from vellum.plans.curation import stage_flagged
from vellum.schema import RAW_SCHEMA
from vellum.sources import publication, tables
from vellum.testing import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flagged_rows_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(cleaning.flag_drawing_revisions(spark, path), path, cleaning.FLAGGED_ROWS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_run_metrics_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(cleaning.drawing_run_metrics(spark, path), path, cleaning.RUN_METRICS_SQL)


def test_monthly_counts_match_sql(spark, sf001):
    df = cleaning.monthly_revisions_by_status(spark, sf001)
    assert_same_rows(df, sf001, cleaning.MONTHLY_REVISIONS_BY_STATUS_SQL)


def _row(**values):
    base = {f.name: None for f in RAW_SCHEMA.fields}
    base.update(source_file="f1.csv", landed_at=dt.datetime(2025, 1, 1))
    base.update(values)
    return tuple(base[f.name] for f in RAW_SCHEMA.fields)


def test_edge_rows(spark):
    rows = [
        _row(drawing_number="D1", revision="A", client_name="C"),
        _row(drawing_number="D1", revision="A", client_name="C"),  # exact copy
        _row(drawing_number="D1 ", revision="A", client_name="C"),  # trailing space: another key
        _row(drawing_number="   ", revision="A", client_name="C"),  # spaces only: blank
        _row(drawing_number="\tD2", revision="A", client_name="\t"),  # tab is not blank
        _row(drawing_number="D3", revision=None, client_name=""),  # missing client, first of its key
        _row(drawing_number="D3", revision=None, client_name="C", landed_at=dt.datetime(2025, 2, 1)),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    got = sorted(((r.drawing_number, r.revision, r.dq_issue) for r in flag_rows(df).collect()), key=repr)
    assert got == sorted(
        [
            ("D1", "A", None),
            ("D1", "A", "duplicate_drawing_revision"),
            ("D1 ", "A", None),
            ("   ", "A", "missing_drawing_number"),
            ("\tD2", "A", None),
            ("D3", None, "missing_client_name"),
            ("D3", None, "duplicate_drawing_revision"),
        ],
        key=repr,
    )
    flagged = flag_rows(df)
    assert clean_rows(flagged).count() + quarantined_rows(flagged).count() == len(rows)


def test_metrics_on_empty_input(spark):
    df = spark.createDataFrame([], RAW_SCHEMA)
    row = M.run_summary(flag_rows(df)).first()
    assert (row.total_count, row.bad_count, row.bad_rate, row.passed) == (0, 0, 0.0, True)


def test_alert_percent_rounds_half_to_even():
    metrics = M.RunMetrics(32, 1, 1, 0, 0, 1 / 32, True)
    subject, message = M.alert_message(metrics, "q/path")
    assert subject == "Drawing metadata pipeline - data quality issues found"
    assert message == (
        "Data quality check flagged 1 of 32 records (3.12%) in this pipeline run.\n"
        "Quarantined records written to: q/path\nPlease review."
    )
    assert M.alert_message(M.RunMetrics(5, 0, 0, 0, 0, 0.0, True), "q") is None


def test_gate_passes_at_exactly_ten_percent():
    M.check_gate(M.RunMetrics(10, 1, 1, 0, 0, 0.1, True))
    with pytest.raises(M.QualityGateError):
        M.check_gate(M.RunMetrics(9, 1, 1, 0, 0, 1 / 9, False))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_register_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(cleaning.conform_drawing_register(spark, path), path, cleaning.DRAWING_REGISTER_SQL)


def test_register_merges_spellings_of_a_revision(spark):
    rows = [
        _row(drawing_number=" d1", revision="a", client_name="ACME  Works", status="approved ", issued_date="03/02/2025", landed_at=dt.datetime(2025, 2, 1)),
        _row(drawing_number="D1", revision="A", client_name="Other", status="Draft", landed_at=dt.datetime(2025, 3, 1)),
        _row(drawing_number="D1", revision=None, client_name="Nobody", status="lost", issued_date="2025/02/30"),
    ]
    clients = spark.createDataFrame([(7, "Acme Works"), (4, "acme works"), (1, None), (2, " ")], "client_id bigint, client_name string")
    engineers = spark.createDataFrame([], "engineer_id bigint, display_name string")
    got = conform_register(spark.createDataFrame(rows, RAW_SCHEMA), clients, engineers).collect()
    assert {(r.drawing_number, r.revision, r.client_id, r.status, r.issued_date, r.source_rows) for r in got} == {
        ("D1", "A", 4, "Approved", dt.date(2025, 2, 3), 2),
        ("D1", None, None, None, None, 1),
    }


def test_staging_leaves_no_shuffle_files(spark, sf001):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [Path(str(d)) for d in manager.localDirsString()]
    shuffles = lambda: {f for d in folders for f in d.glob("*/shuffle_*.data")}
    before = shuffles()
    staged, _ = stage_flagged(spark, flag_rows(tables.drawing_revisions(spark, sf001)))
    deadline = time.monotonic() + 10
    while shuffles() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffles() - before and staged.count() > 0
