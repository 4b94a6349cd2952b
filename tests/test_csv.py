"""CSV files: header checks, exports, and the cleaning run that starts from them."""

import os
import tempfile

import pytest

from vellum.operators.metrics import QualityGateError
from vellum.plans import cleaning, reports
from vellum.plans.curation import curate_or_keep, run_curation
from vellum.schema import EXPORT_COLUMNS, RAW_SCHEMA
from vellum.sources import csv_files, publication
from vellum.testing import assert_same_rows


def _landing(header: str) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(os.path.join(root, "source_file=a.csv"))
    with open(os.path.join(root, "source_file=a.csv", "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n" + ",".join("D1" for _ in EXPORT_COLUMNS) + "\n")
    return root


def test_header_must_match_in_case_and_order(spark):
    names = list(EXPORT_COLUMNS)
    assert csv_files.read_raw_csv(spark, _landing(",".join(names))).count() == 1
    for wrong in (",".join(names).upper(), ",".join([names[1], names[0], *names[2:]])):
        with pytest.raises(Exception, match="part-0.csv"):
            csv_files.read_raw_csv(spark, _landing(wrong)).collect()


def test_exports_read_null_and_empty_text_as_null(spark):
    df = spark.createDataFrame([(1, ""), (2, None), (3, " x ")], "n int, s string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export")
    assert sorted(tuple(r) for r in csv_files.export_result(df, path).collect()) == [(1, None), (2, None), (3, " x ")]


def test_cleaning_from_csv_matches_sql(spark, sf01):
    assert_same_rows(cleaning.curate_landed_csv(spark, sf01), sf01, cleaning.PUBLISHED_CSV_ROWS_SQL)


def test_failed_gate_publishes_no_rows_and_keeps_the_old_files(spark, sf01):
    config = cleaning._config(spark, "kept", register=False)
    raw = cleaning._raw(spark, sf01)
    run_curation(spark, raw, config)
    before = publication.read_curated(spark, config.publication_path).count()
    bad = spark.createDataFrame([tuple(None for _ in RAW_SCHEMA.fields)], RAW_SCHEMA)
    assert curate_or_keep(spark, bad, config).count() == 0
    with pytest.raises(QualityGateError, match="quarantine"):
        run_curation(spark, bad, config)
    assert publication.read_curated(spark, config.publication_path).count() == before > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sender_trend_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(reports.sender_quality_trend(spark, path), path, reports.SENDER_QUALITY_TREND_SQL)


def test_blank_profile_of_an_empty_table_has_every_column(spark):
    from vellum.operators.reports import column_blank_profile

    rows = column_blank_profile(spark.createDataFrame([], RAW_SCHEMA)).collect()
    assert [r.column_name for r in sorted(rows, key=lambda r: EXPORT_COLUMNS.index(r.column_name))] == list(EXPORT_COLUMNS)
    assert {r.rows for r in rows} == {0}
