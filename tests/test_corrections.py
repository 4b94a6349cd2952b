"""Corrections of a publication, against plain SQL and small tables with odd rows."""

import datetime as dt

import pytest

from vellum.operators.corrections import altered_revisions
from vellum.operators.verdicts import flag_rows
from vellum.plans import corrections
from vellum.plans.cleaning import _config
from vellum.plans.curation import run_curation
from vellum.plans.repairs import read_quarantine
from vellum.schema import EXPORT_COLUMNS, KEY_COLUMNS, PUBLISHED_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from vellum.sources import publication
from vellum.testing import assert_same_rows, multiset

JOBS = {
    corrections.promote_reissued_revisions: corrections.LATEST_ISSUES_SQL,
    corrections.withdraw_landed_files: corrections.PUBLISHED_WITHOUT_FAILING_SQL,
    corrections.review_and_undo_merge: corrections.ALTERED_REVISIONS_SQL,
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_match_sql(spark, request, job, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), path, JOBS[job])


def _row(number, revision, client, file, day, issued="2025-03-04", status="Draft"):
    values = {f.name: None for f in RAW_SCHEMA.fields}
    values.update(drawing_number=number, revision=revision, client_name=client, status=status, issued_date=issued, source_file=file, landed_at=dt.datetime(2025, 4, day))
    return tuple(values[f.name] for f in RAW_SCHEMA.fields)


ROWS = [
    _row("D1", "A", "Acme", "f1", 1),
    _row("D1", "A", "Acme", "f1", 1),  # an exact copy
    _row("D1", "A", "Acme", "f2", 2, issued="2025-05-01", status="Approved"),  # a later issue, in another month
    _row("D1", "A", " ", "f3", 3),  # no client: never an issue
    _row("D2", None, None, "f1", 1),  # holds its valid twin back
    _row("D2", None, "Acme", "f2", 2),
    _row("D3", "B", "Acme", "f2", 2),
    _row("D3", "B", "Acme", "f3", 3, issued="no date"),
    _row("D3", "B", "Acme", "f3", 3, issued="no date"),
    _row(None, "A", "Acme", "f2", 2),
    _row("  ", "A", None, "f3", 3),
]


@pytest.fixture()
def cleaned(spark, request):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    config = _config(spark, "corrections", table="t" + str(abs(hash(request.node.name))), threshold=1.0, allow_empty=True)
    run_curation(spark, raw, config)
    return raw, config


def _rows(df):
    return multiset([tuple(r) for r in df.collect()])


def _stores(spark, config):
    published = publication.read_curated(spark, config.publication_path).select(*PUBLISHED_COLUMNS)
    assert _rows(spark.table(f"{config.database}.{config.table}").select(*PUBLISHED_COLUMNS)) == _rows(published)
    return _rows(published.select(*RAW_COLUMNS)), _rows(read_quarantine(spark, RAW_SCHEMA, config))


def _expected(spark, rows):
    flagged = flag_rows(spark.createDataFrame(rows, RAW_SCHEMA))
    return _rows(flagged.where("dq_issue IS NULL").drop("dq_issue")), _rows(flagged.where("dq_issue IS NOT NULL"))


def test_last_issue_takes_the_published_rows_place(spark, cleaned):
    raw, config = cleaned
    result = {(r.drawing_number, r.revision): r for r in corrections.promote_reissues(spark, RAW_SCHEMA, config).collect()}
    first, other = result["D1", "A"], result["D3", "B"]
    assert (first.status, first.issued_month, first.issues, first.changed_columns) == ("Approved", 5, 3, ["status", "issued_date"])
    assert (other.issued_month, other.issues, other.changed_columns) == (None, 3, ["issued_date"])
    published, quarantined = _stores(spark, config)
    assert sum(published.values()) == len(result) == 2
    assert sum(published.values()) + sum(quarantined.values()) == len(ROWS)
    again = corrections.promote_reissues(spark, RAW_SCHEMA, config).collect()
    assert all(r.changed_columns == [] and r.issues == 3 for r in again)
    assert _stores(spark, config) == (published, quarantined)


@pytest.mark.parametrize("steps", [[["f1"]], [["f1", "f2"]], [["f2"], ["f1"]], [["f1"], ["f1"]], [["unknown"]], [[]], [["f1", "f2", "f3"]]], ids=str)
def test_withdrawn_files_leave_no_trace(spark, cleaned, steps):
    _, config = cleaned
    for files in steps:
        corrections.withdraw_files(spark, RAW_SCHEMA, config, spark.createDataFrame([(f,) for f in files], "source_file string"))
    gone = {f for files in steps for f in files}
    file = RAW_COLUMNS.index("source_file")
    assert _stores(spark, config) == _expected(spark, [r for r in ROWS if r[file] not in gone])


def test_an_undone_version_gives_back_its_rows(spark, cleaned):
    _, config = cleaned
    before = _stores(spark, config)
    held = publication.read_curated(spark, config.publication_path)
    publication.replace_rows(spark, config.publication_path, held.where("drawing_number = 'D1'"), held.limit(0), KEY_COLUMNS)
    assert publication.read_curated(spark, config.publication_path).count() == 1
    corrections.undo_version(spark, config, 1)
    corrections.undo_version(spark, config, 1)
    assert _stores(spark, config) == before


def test_a_value_that_moves_to_an_empty_column_is_an_alteration(spark):
    columns = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    row = lambda number, **values: tuple({"drawing_number": number, "revision": "A", **values}.get(c) for c in EXPORT_COLUMNS)
    before = spark.createDataFrame([row("D1", drawn_by="X"), row("D2", drawn_by="X"), row("D3")], columns)
    after = spark.createDataFrame([(*row("D1", checked_by="X"), 7), (*row("D2", drawn_by="X"), 8)], f"{columns}, change bigint")
    removals = spark.createDataFrame([("D3", "A", 9)], "drawing_number string, revision string, change_id bigint")
    found = altered_revisions(before, after, removals, "change").collect()
    assert sorted(map(tuple, found), key=str) == [("D1", "A", "changed", ["drawn_by", "checked_by"], 7), ("D3", "A", "removed", None, 9)]
