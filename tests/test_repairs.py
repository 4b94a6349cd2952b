"""Rows released from the quarantine, against plain SQL and small tables with odd rows."""

import datetime as dt

import pytest

from vellum.plans import repairs
from vellum.plans.cleaning import _config
from vellum.plans.curation import run_curation
from vellum.schema import RAW_SCHEMA
from vellum.sources import publication
from vellum.testing import assert_same_rows, multiset


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_released_rows_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(repairs.repair_quarantined_revisions(spark, path), path, repairs.RELEASED_ROWS_SQL)


def _row(number, revision, client, link=None, day=1):
    values = {f.name: None for f in RAW_SCHEMA.fields}
    values.update(drawing_number=number, revision=revision, client_name=client, superseded_by=link, issued_date="2025-03-04", source_file="f.csv", landed_at=dt.datetime(2025, 4, day))
    return tuple(values[f.name] for f in RAW_SCHEMA.fields)


def test_each_key_is_released_once_and_nothing_is_lost(spark):
    rows = [
        _row("D1", "A", "Acme"),
        _row("", "B", "Acme", "D1:C"),  # number from the link
        _row("", "B", "Acme", "D1:C"),  # its copy stays
        _row(None, "C", " ", "D1:D"),  # number, then client from the drawing
        _row("  ", "A", "Acme", "D1:B"),  # published already
        _row(None, "A", "Acme", " :B"),  # the link names no drawing
        _row(None, "A", "Acme", "D9"),  # no ':' in the link
        _row("D2", "A", None),  # two clients named for D2
        _row("D2", "B", "Acme"),
        _row("D2", "C", "acme"),
        _row("D3", None, None, day=2),  # a missing revision is a key of its own
        _row("D3", "B", "Acme"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    config = _config(spark, "repairs", table="revisions_repair_test", threshold=1.0)
    run_curation(spark, raw, config)
    before = repairs.read_quarantine(spark, RAW_SCHEMA, config).count()
    released = repairs.release_repaired_rows(spark, raw, config)
    assert {(r.drawing_number, r.revision, r.client_name, r.number_repaired, r.client_repaired) for r in released.collect()} == {
        ("D1", "B", "Acme", True, False),
        ("D1", "C", "Acme", True, True),
        ("D3", None, "Acme", False, True),
    }
    assert publication.read_curated(spark, config.publication_path).count() == 4 + 3
    assert spark.table("drawings.revisions_repair_test").where("issued_month = 3").count() == 7
    left = repairs.read_quarantine(spark, RAW_SCHEMA, config)
    assert left.count() == before - 3 and left.where("dq_issue IS NULL").count() == 0
    stays = multiset([tuple(r) for r in left.collect()])
    assert repairs.release_repaired_rows(spark, raw, config).count() == 0
    again = repairs.read_quarantine(spark, RAW_SCHEMA, config)
    assert multiset([tuple(r) for r in again.collect()]) == stays


