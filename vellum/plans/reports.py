"""Report jobs over a folder of landed drawing tables.

Each job takes ``(spark, folder)`` and returns a DataFrame.  "Published rows" are
the rows a cleaning run publishes (clean verdict, issue year and month added),
computed as a plan without writing, so reports never wait for or depend on a
publication on disk.

The ``*_SQL`` constants state each report in plain SQL over the landed tables,
for checking the jobs against an independent engine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vellum.operators import reports as R
from vellum.operators.verdicts import add_date_parts, clean_rows, flag_rows, quarantined_rows
from vellum.plans.cleaning import FLAGGED_ROWS_SQL, PUBLISHED_ROWS_SQL, QUARANTINED_ROWS_SQL, _ISO
from vellum.schema import EXPORT_COLUMNS, PER_DRAWING_ATTRIBUTES, STANDARD_STATUSES
from vellum.sources import tables

DEFAULT_AS_OF = dt.date(2026, 12, 31)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.drawing_revisions(spark, folder)


def _published(spark: SparkSession, folder: str) -> DataFrame:
    return add_date_parts(clean_rows(flag_rows(_raw(spark, folder))))


def client_name_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw client names, their row counts and the master client they resolve to."""
    return R.client_name_resolution(_raw(spark, folder), tables.client_accounts(spark, folder))


def top_clients_by_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten canonical clients with the most published revisions."""
    return R.top_clients(_published(spark, folder), tables.client_accounts(spark, folder))


def client_status_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Published revisions per canonical client under each standard status."""
    return R.client_status_pivot(_published(spark, folder), tables.client_accounts(spark, folder))


def client_project_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revision counts rolled up client > project > drawing type."""
    return R.client_project_rollup(_published(spark, folder))


def days_to_approval_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """Average and extreme days from issue to approval per client."""
    return R.days_to_approval_per_client(_published(spark, folder))


def approval_turnaround_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of approval days per drawing type and issue year."""
    return R.approval_turnaround_quantiles(_published(spark, folder))


def approx_distinct_drawings_by_client_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct drawings per raw client name and issue month."""
    return R.approx_distinct_drawings_by_client_month(_raw(spark, folder))


def heavy_project_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Project codes holding more than 0.1% of raw rows."""
    return R.heavy_project_codes(_raw(spark, folder))


def current_revision_per_drawing(spark: SparkSession, folder: str) -> DataFrame:
    """The current published revision of each drawing."""
    return R.current_revisions(_published(spark, folder))


def open_revisions_aging(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current revisions awaiting a decision and how long they have waited on ``as_of``."""
    return R.open_revisions_aging(_published(spark, folder), as_of)


def broken_successor_links(spark: SparkSession, folder: str) -> DataFrame:
    """Published revisions whose successor link names no published revision."""
    flagged = flag_rows(_raw(spark, folder))
    return R.broken_successor_links(add_date_parts(clean_rows(flagged)), quarantined_rows(flagged))


def link_successor_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Successor links derived from revision order, checked against superseded_by."""
    return R.link_successor_revisions(_published(spark, folder))


def revision_cycle_time_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Days between consecutive revisions, per drawing type."""
    return R.revision_cycle_time_by_type(_published(spark, folder))


def drawing_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Published revisions breaking the drawing rules the cleaning job does not enforce."""
    return R.drawing_rule_violations(_published(spark, folder))


def drawing_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Drawings whose per-drawing attributes differ between revisions."""
    return R.drawing_attribute_conflicts(_published(spark, folder))


def revision_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Drawings whose revision letters have gaps."""
    return R.revision_gap_report(_published(spark, folder))


def project_code_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Issue-date span, drawings and clients per project code."""
    return R.project_code_spread(_published(spark, folder))


def reviewer_workload_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Drawing, checking and approval work per engineer per issue month."""
    return R.reviewer_workload(_published(spark, folder), tables.engineers(spark, folder))


def unknown_engineer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Engineer names on drawings that match no roster entry."""
    return R.unknown_engineer_names(_raw(spark, folder), tables.engineers(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every repeated raw key with its copies, files and payload variants."""
    return R.duplicate_key_report(_raw(spark, folder))


def column_blank_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, blank, padded and distinct counts per export column."""
    return R.column_blank_profile(_raw(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lag after issue per landing month."""
    return R.late_arrival_report(_raw(spark, folder))


def quarantine_reason_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per landing month and reason."""
    return R.quarantine_reason_trend(flag_rows(_raw(spark, folder)))


def dq_rate_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Bad-row rate and per-file gate for every source file."""
    return R.dq_rate_by_file(flag_rows(_raw(spark, folder)), tables.landed_files(spark, folder))


def sender_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Bad-row rate per sending system and landing month, next to the month before."""
    return R.sender_quality_trend(flag_rows(_raw(spark, folder)), tables.landed_files(spark, folder))


def reconcile_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against actual rows per landed file."""
    return R.reconcile_landed_files(_raw(spark, folder), tables.landed_files(spark, folder))


def validate_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose header differs from the export columns."""
    return R.validate_file_headers(tables.landed_files(spark, folder))


# --------------------------------------------------------------------------- checking SQL


def _blank(c: str) -> str:
    return f"(coalesce(trim({c}, ' '), '') = '')"


def _norm(c: str) -> str:
    return f"lower(regexp_replace(trim({c}, ' '), ' {{2,}}', ' ', 'g'))"


def _iso(c: str) -> str:
    return _ISO.format(c=c)


_P = f"({PUBLISHED_ROWS_SQL})"
_F = f"({FLAGGED_ROWS_SQL})"
_Q = f"({QUARANTINED_ROWS_SQL})"
_KEYS = f"(SELECT {_norm('client_name')} AS norm, min(client_id) AS client_id FROM client_accounts GROUP BY 1)"
_LAST_COLON = "(length(superseded_by) - strpos(reverse(superseded_by), ':'))"

CLIENT_NAME_RESOLUTION_SQL = f"""
SELECT r.client_name AS raw_name, count(*)::BIGINT AS rows, any_value(k.client_id) AS client_id
FROM drawing_revisions r LEFT JOIN {_KEYS} k ON {_norm('r.client_name')} = k.norm
WHERE NOT {_blank('r.client_name')} GROUP BY r.client_name
"""

TOP_CLIENTS_SQL = f"""
WITH a AS (
  SELECT k.client_id, count(*) AS revisions, count(DISTINCT p.drawing_number) AS drawings
  FROM {_P} p JOIN {_KEYS} k ON {_norm('p.client_name')} = k.norm GROUP BY k.client_id),
r AS (SELECT row_number() OVER (ORDER BY revisions DESC, client_id) AS rank, * FROM a)
SELECT rank::INT AS rank, r.client_id, c.client_name, revisions::BIGINT AS revisions, drawings::BIGINT AS drawings
FROM r JOIN client_accounts c USING (client_id) WHERE rank <= 10
"""

CLIENT_STATUS_PIVOT_SQL = f"""
SELECT k.client_id,
  {", ".join(f"count(*) FILTER (WHERE lower(trim(status, ' ')) = '{s.lower()}')::BIGINT AS {s.lower().replace(' ', '_')}" for s in STANDARD_STATUSES)},
  count(*) FILTER (WHERE status IS NULL OR lower(trim(status, ' ')) NOT IN ({", ".join(f"'{s.lower()}'" for s in STANDARD_STATUSES)}))::BIGINT AS other,
  count(*)::BIGINT AS total
FROM {_P} p JOIN {_KEYS} k ON {_norm('p.client_name')} = k.norm GROUP BY k.client_id
"""

CLIENT_PROJECT_ROLLUP_SQL = f"""
WITH p AS (SELECT * FROM {_P})
SELECT 3 AS level, client_name, project_code, drawing_type, count(*)::BIGINT AS revisions, count(DISTINCT drawing_number)::BIGINT AS drawings FROM p GROUP BY client_name, project_code, drawing_type
UNION ALL SELECT 2, client_name, project_code, NULL, count(*), count(DISTINCT drawing_number) FROM p GROUP BY client_name, project_code
UNION ALL SELECT 1, client_name, NULL, NULL, count(*), count(DISTINCT drawing_number) FROM p GROUP BY client_name
UNION ALL SELECT 0, NULL, NULL, NULL, count(*), count(DISTINCT drawing_number) FROM p
"""

_APPROVAL_DAYS = f"""
(SELECT *, date_diff('day', {_iso('issued_date')}, {_iso('approved_date')}) AS days FROM {_P}
 WHERE status IN ('Approved', 'Superseded') AND {_iso('issued_date')} IS NOT NULL AND {_iso('approved_date')} IS NOT NULL)
"""

DAYS_TO_APPROVAL_SQL = f"""
SELECT client_name, count(*)::BIGINT AS approvals, avg(days)::DOUBLE AS avg_days, min(days)::INT AS min_days, max(days)::INT AS max_days
FROM {_APPROVAL_DAYS} GROUP BY client_name
"""

HEAVY_PROJECT_CODES_SQL = """
SELECT project_code, count(*)::BIGINT AS rows_estimate FROM drawing_revisions WHERE project_code IS NOT NULL
GROUP BY project_code HAVING count(*) > 0.001 * (SELECT count(*) FROM drawing_revisions)
"""

CURRENT_REVISION_SQL = f"""
SELECT drawing_number, revision, status, issued_date, client_name, revision_count FROM (
  SELECT *, row_number() OVER (PARTITION BY drawing_number ORDER BY revision DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY drawing_number)::BIGINT AS revision_count FROM {_P}) WHERE rn = 1
"""

OPEN_REVISIONS_AGING_SQL = f"""
SELECT drawing_number, revision, status, client_name, age_days,
       CASE WHEN age_days <= 30 THEN '0-30' WHEN age_days <= 90 THEN '31-90' ELSE '>90' END AS bucket
FROM (SELECT *, date_diff('day', {_iso('issued_date')}, DATE '{DEFAULT_AS_OF.isoformat()}')::INT AS age_days FROM ({CURRENT_REVISION_SQL}))
WHERE status IN ('Draft', 'Pending Approval') AND {_iso('issued_date')} IS NOT NULL
  AND {_iso('issued_date')} <= DATE '{DEFAULT_AS_OF.isoformat()}'
"""

BROKEN_SUCCESSOR_LINKS_SQL = f"""
WITH p AS (SELECT * FROM {_P}), q AS (SELECT * FROM {_Q}),
l AS (SELECT drawing_number, revision, superseded_by,
        CASE WHEN strpos(superseded_by, ':') = 0 THEN superseded_by ELSE substr(superseded_by, 1, {_LAST_COLON}) END AS tn,
        CASE WHEN strpos(superseded_by, ':') > 0 THEN substr(superseded_by, {_LAST_COLON} + 2) END AS tr
      FROM p WHERE NOT {_blank('superseded_by')})
SELECT drawing_number, revision, superseded_by,
  CASE WHEN strpos(superseded_by, ':') = 0 THEN 'malformed'
       WHEN EXISTS (SELECT 1 FROM q WHERE q.drawing_number = l.tn AND q.revision = l.tr) THEN 'quarantined'
       ELSE 'absent' END AS reason
FROM l WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.drawing_number = l.tn AND p.revision = l.tr)
"""

LINK_SUCCESSOR_SQL = f"""
SELECT drawing_number, revision, derived_successor, is_latest,
       (CASE WHEN {_blank('superseded_by')} THEN NULL ELSE superseded_by END) IS NOT DISTINCT FROM derived_successor AS agrees
FROM (SELECT *, CASE WHEN nxt IS NOT NULL THEN drawing_number || ':' || nxt END AS derived_successor FROM (
  SELECT *, lead(revision) OVER w AS nxt, row_number() OVER w = count(*) OVER (PARTITION BY drawing_number) AS is_latest
  FROM {_P} WINDOW w AS (PARTITION BY drawing_number ORDER BY revision ASC NULLS FIRST)))
"""

REVISION_CYCLE_TIME_SQL = f"""
SELECT drawing_type, count(*)::BIGINT AS gaps, avg(gap)::DOUBLE AS avg_gap, min(gap)::INT AS min_gap, max(gap)::INT AS max_gap
FROM (SELECT drawing_type, date_diff('day', lag(d) OVER (PARTITION BY drawing_number ORDER BY revision ASC NULLS FIRST), d) AS gap
      FROM (SELECT *, {_iso('issued_date')} AS d FROM {_P}) WHERE d IS NOT NULL)
WHERE gap IS NOT NULL GROUP BY drawing_type
"""

DRAWING_RULE_VIOLATIONS_SQL = f"""
WITH p AS (SELECT *, {_iso('issued_date')} AS di, {_iso('approved_date')} AS da,
             lag({_iso('issued_date')}) OVER (PARTITION BY drawing_number ORDER BY revision ASC NULLS FIRST) AS dp,
             max(revision) OVER (PARTITION BY drawing_number) AS maxrev FROM {_P})
SELECT drawing_number, revision, 'checker_is_author' AS rule FROM p
  WHERE NOT {_blank('drawn_by')} AND NOT {_blank('checked_by')} AND drawn_by = checked_by
UNION ALL SELECT drawing_number, revision, 'early_status' FROM p
  WHERE status IN ('Draft', 'Pending Approval') AND maxrev > revision
UNION ALL SELECT drawing_number, revision, 'approval_fields' FROM p
  WHERE CASE WHEN status IN ('Approved', 'Superseded') THEN {_blank('approved_by')} OR {_blank('approved_date')}
             ELSE NOT {_blank('approved_by')} OR NOT {_blank('approved_date')} END
UNION ALL SELECT drawing_number, revision, 'approval_window' FROM p
  WHERE di IS NOT NULL AND da IS NOT NULL AND date_diff('day', di, da) NOT BETWEEN 1 AND 14
UNION ALL SELECT drawing_number, revision, 'date_order' FROM p WHERE di IS NOT NULL AND dp IS NOT NULL AND di <= dp
UNION ALL SELECT drawing_number, revision, 'bad_date' FROM p WHERE NOT {_blank('issued_date')} AND di IS NULL
"""

_ATTRIBUTE_ROWS = " UNION ALL ".join(
    f"SELECT drawing_number, '{a}' AS attribute, {a} AS value FROM {_P}" for a in PER_DRAWING_ATTRIBUTES
)

DRAWING_ATTRIBUTE_CONFLICTS_SQL = f"""
SELECT drawing_number, attribute, (count(DISTINCT value) + max((value IS NULL)::INT))::BIGINT AS distinct_values,
       coalesce(list(DISTINCT value ORDER BY value) FILTER (WHERE value IS NOT NULL), []) AS values
FROM ({_ATTRIBUTE_ROWS}) GROUP BY drawing_number, attribute
HAVING count(DISTINCT value) + max((value IS NULL)::INT) > 1
"""

REVISION_GAP_SQL = f"""
SELECT drawing_number, last_revision, missing FROM (
  SELECT drawing_number, last_revision,
         [chr(x::INT) for x in range(65, ascii(last_revision) + 1) if NOT list_contains(present, chr(x::INT))] AS missing
  FROM (SELECT drawing_number, max(revision) AS last_revision, list(revision) AS present FROM {_P}
        WHERE regexp_full_match(revision, '[A-Z]') GROUP BY drawing_number))
WHERE len(missing) > 0
"""

PROJECT_CODE_SPREAD_SQL = f"""
SELECT project_code, count(DISTINCT drawing_number)::BIGINT AS drawings,
       count(DISTINCT CASE WHEN NOT {_blank('client_name')} THEN client_name END)::BIGINT AS clients,
       min({_iso('issued_date')}) AS first_issued, max({_iso('issued_date')}) AS last_issued
FROM {_P} WHERE NOT {_blank('project_code')} GROUP BY project_code
"""

REVIEWER_WORKLOAD_SQL = f"""
WITH p AS (SELECT * FROM {_P} WHERE issued_year IS NOT NULL),
l AS (SELECT drawn_by AS name, 'drawn' AS role, issued_year, issued_month FROM p
      UNION ALL SELECT checked_by, 'checked', issued_year, issued_month FROM p
      UNION ALL SELECT approved_by, 'approved', issued_year, issued_month FROM p)
SELECT l.name AS engineer_name, e.engineer_id, issued_year, issued_month,
       count(*) FILTER (WHERE role = 'drawn')::BIGINT AS drawn,
       count(*) FILTER (WHERE role = 'checked')::BIGINT AS checked,
       count(*) FILTER (WHERE role = 'approved')::BIGINT AS approved
FROM l LEFT JOIN engineers e ON e.display_name = l.name
WHERE NOT {_blank('l.name')} GROUP BY l.name, e.engineer_id, issued_year, issued_month
"""

UNKNOWN_ENGINEER_NAMES_SQL = f"""
WITH l AS (SELECT 'drawn_by' AS role, drawn_by AS v FROM drawing_revisions
           UNION ALL SELECT 'checked_by', checked_by FROM drawing_revisions
           UNION ALL SELECT 'approved_by', approved_by FROM drawing_revisions),
u AS (SELECT role, v, count(*)::BIGINT AS rows FROM l
      WHERE NOT {_blank('v')} AND v NOT IN (SELECT display_name FROM engineers) GROUP BY role, v)
SELECT role, v AS raw_value, rows,
       EXISTS (SELECT 1 FROM engineers e WHERE lower(trim(e.display_name, ' ')) = lower(trim(u.v, ' '))) AS case_only
FROM u
"""

DUPLICATE_KEY_REPORT_SQL = f"""
SELECT drawing_number, revision, count(*)::BIGINT AS rows, count(DISTINCT source_file)::BIGINT AS files,
       count(DISTINCT ({", ".join(EXPORT_COLUMNS)}))::BIGINT AS variants,
       count(DISTINCT ({", ".join(EXPORT_COLUMNS)})) = 1 AS exact_copies
FROM drawing_revisions WHERE NOT {_blank('drawing_number')}
GROUP BY drawing_number, revision HAVING count(*) > 1
"""

COLUMN_BLANK_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '')::BIGINT AS blanks,
  count(*) FILTER (WHERE trim({c}, ' ') <> '' AND ({c} LIKE ' %' OR {c} LIKE '% '))::BIGINT AS padded,
  count(DISTINCT {c})::BIGINT AS distinct_values FROM drawing_revisions"""
    for c in EXPORT_COLUMNS
)

LATE_ARRIVAL_SQL = f"""
SELECT year(landed)::INT AS landed_year, month(landed)::INT AS landed_month, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS negative, count(*) FILTER (WHERE lag > 30)::BIGINT AS late_30,
       count(*) FILTER (WHERE lag > 180)::BIGINT AS late_180, max(lag)::INT AS max_lag
FROM (SELECT landed_at::DATE AS landed, date_diff('day', {_iso('issued_date')}, landed_at::DATE) AS lag
      FROM drawing_revisions WHERE {_iso('issued_date')} IS NOT NULL)
GROUP BY ALL
"""

QUARANTINE_REASON_TREND_SQL = f"""
WITH f AS (SELECT year(landed_at::DATE)::INT AS y, month(landed_at::DATE)::INT AS m, dq_issue FROM {_F}),
t AS (SELECT y, m, count(*) AS n FROM f GROUP BY y, m)
SELECT f.y AS landed_year, f.m AS landed_month, dq_issue, count(*)::BIGINT AS rows, (count(*) / any_value(t.n))::DOUBLE AS share
FROM f JOIN t USING (y, m) WHERE dq_issue IS NOT NULL GROUP BY f.y, f.m, dq_issue
"""

DQ_RATE_BY_FILE_SQL = f"""
SELECT source_file, l.uploader, total, bad, bad::DOUBLE / total AS bad_rate, bad::DOUBLE / total <= 0.10 AS passed
FROM (SELECT source_file, count(*)::BIGINT AS total, count(dq_issue)::BIGINT AS bad FROM {_F} GROUP BY source_file) f
LEFT JOIN landed_files l ON l.file_path = f.source_file
"""

SENDER_QUALITY_TREND_SQL = f"""
WITH s AS (SELECT file_path, arg_min_null(uploader, file_id) AS uploader FROM landed_files GROUP BY file_path),
m AS (SELECT s.uploader, year(landed_at)::INT AS landed_year, month(landed_at)::INT AS landed_month,
             count(*)::BIGINT AS total, count(dq_issue)::BIGINT AS bad
      FROM {_F} f LEFT JOIN s ON s.file_path = f.source_file GROUP BY ALL)
SELECT *, bad::DOUBLE / total AS bad_rate,
       lag(bad::DOUBLE / total) OVER (PARTITION BY uploader ORDER BY landed_year, landed_month) AS previous_rate
FROM m
"""

RECONCILE_LANDED_FILES_SQL = """
WITH a AS (SELECT source_file, count(*)::BIGINT AS n FROM drawing_revisions GROUP BY source_file)
SELECT l.file_id, l.file_path, l.declared_rows, coalesce(a.n, 0)::BIGINT AS actual_rows,
       CASE WHEN l.declared_rows IS NULL THEN 'unknown' WHEN coalesce(a.n, 0) = l.declared_rows THEN 'match'
            WHEN coalesce(a.n, 0) < l.declared_rows THEN 'short' ELSE 'over' END AS status
FROM landed_files l LEFT JOIN a ON a.source_file = l.file_path
UNION ALL
SELECT NULL, a.source_file, NULL, a.n, 'unlisted' FROM a WHERE a.source_file NOT IN (SELECT file_path FROM landed_files)
"""

_EXPECTED = "[" + ", ".join(f"'{c}'" for c in EXPORT_COLUMNS) + "]"

VALIDATE_FILE_HEADERS_SQL = f"""
SELECT file_path, problem, detail FROM (
  SELECT file_path,
    CASE WHEN len(missing) > 0 THEN 'missing_columns' WHEN len(extra) > 0 THEN 'unexpected_columns'
         WHEN names <> {_EXPECTED} THEN 'column_order' END AS problem,
    CASE WHEN len(missing) > 0 THEN array_to_string(missing, ',') WHEN len(extra) > 0 THEN array_to_string(extra, ',') END AS detail
  FROM (SELECT file_path, names,
          [x for x in {_EXPECTED} if NOT list_contains(names, x)] AS missing,
          [x for x in names if NOT list_contains({_EXPECTED}, x)] AS extra
        FROM (SELECT file_path, string_split(header, ',') AS names FROM landed_files)))
WHERE problem IS NOT NULL
"""
