"""Report jobs against plain SQL over the same tables, on the small and the odd tables."""

import pytest

from vellum.plans import reports
from vellum.testing import assert_same_rows

REPORTS = [
    ("client_name_resolution", reports.CLIENT_NAME_RESOLUTION_SQL),
    ("top_clients_by_revisions", reports.TOP_CLIENTS_SQL),
    ("client_status_pivot", reports.CLIENT_STATUS_PIVOT_SQL),
    ("client_project_rollup", reports.CLIENT_PROJECT_ROLLUP_SQL),
    ("days_to_approval_per_client", reports.DAYS_TO_APPROVAL_SQL),
    ("heavy_project_codes", reports.HEAVY_PROJECT_CODES_SQL),
    ("current_revision_per_drawing", reports.CURRENT_REVISION_SQL),
    ("open_revisions_aging", reports.OPEN_REVISIONS_AGING_SQL),
    ("broken_successor_links", reports.BROKEN_SUCCESSOR_LINKS_SQL),
    ("link_successor_revisions", reports.LINK_SUCCESSOR_SQL),
    ("revision_cycle_time_by_type", reports.REVISION_CYCLE_TIME_SQL),
    ("drawing_rule_violations", reports.DRAWING_RULE_VIOLATIONS_SQL),
    ("drawing_attribute_conflicts", reports.DRAWING_ATTRIBUTE_CONFLICTS_SQL),
    ("revision_gap_report", reports.REVISION_GAP_SQL),
    ("project_code_spread", reports.PROJECT_CODE_SPREAD_SQL),
    ("reviewer_workload_by_month", reports.REVIEWER_WORKLOAD_SQL),
    ("unknown_engineer_names", reports.UNKNOWN_ENGINEER_NAMES_SQL),
    ("duplicate_key_report", reports.DUPLICATE_KEY_REPORT_SQL),
    ("column_blank_profile", reports.COLUMN_BLANK_PROFILE_SQL),
    ("late_arrival_report", reports.LATE_ARRIVAL_SQL),
    ("quarantine_reason_trend", reports.QUARANTINE_REASON_TREND_SQL),
    ("dq_rate_by_file", reports.DQ_RATE_BY_FILE_SQL),
    ("reconcile_landed_files", reports.RECONCILE_LANDED_FILES_SQL),
    ("validate_file_headers", reports.VALIDATE_FILE_HEADERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", REPORTS, ids=[n for n, _ in REPORTS])
def test_report_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(reports, name)(spark, path), path, sql)


def test_quantiles_within_rank_error(spark, sf001):
    """Each returned quantile is a value whose rank lies within 1% of q times n."""
    from pyspark.sql import functions as F

    from vellum.functions.columns import iso_date
    from vellum.operators import reports as R

    published = reports._published(spark, sf001)
    days = R.approval_days(published).select("drawing_type", F.year(iso_date("issued_date")).alias("y"), "days")
    groups = {}
    for row in days.collect():
        groups.setdefault((row["drawing_type"], row["y"]), []).append(row["days"])
    result = reports.approval_turnaround_quantiles(spark, sf001).collect()
    assert len(result) == len(groups)
    for row in result:
        values = sorted(groups[(row["drawing_type"], row["issued_year"])])
        n = len(values)
        assert row["approvals"] == n
        for q, v in ((0.5, row["p50_days"]), (0.9, row["p90_days"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n)


def test_distinct_estimates_close(spark, sf001):
    from pyspark.sql import functions as F

    from vellum.functions.columns import is_blank, iso_date
    from vellum.sources import tables

    raw = tables.drawing_revisions(spark, sf001)
    d = iso_date("issued_date")
    exact = (
        raw.where(~is_blank("drawing_number") & ~is_blank("client_name") & d.isNotNull())
        .groupBy("client_name", F.year(d).alias("issued_year"), F.month(d).alias("issued_month"))
        .agg(F.count_distinct("drawing_number").alias("exact"))
    )
    est = reports.approx_distinct_drawings_by_client_month(spark, sf001)
    joined = exact.join(est, ["client_name", "issued_year", "issued_month"], "full_outer").collect()
    for row in joined:
        assert row["exact"] is not None and row["drawings_estimate"] is not None
        if row["exact"] > 1000:
            assert abs(row["drawings_estimate"] - row["exact"]) <= 0.05 * row["exact"]
        else:
            assert abs(row["drawings_estimate"] - row["exact"]) <= 3
