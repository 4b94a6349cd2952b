"""Jobs of the cleaning run over a folder of landed tables.

Each job takes ``(spark, folder)`` where ``folder`` holds ``drawing_revisions.parquet``
and the other landed tables, and returns a DataFrame.  Jobs that write put their
outputs in a new folder under the session's shared checkpoint folder.

The ``*_SQL`` constants state the same results in plain SQL over the landed
tables, for checking the jobs against an independent engine.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import metrics as M
from vellum.operators.register import DATE_COLUMNS, ENGINEER_COLUMNS, TEXT_COLUMNS, conform_register
from vellum.operators.verdicts import add_date_parts, clean_rows, flag_rows, quarantined_rows
from vellum.plans.curation import CurationConfig, curate_or_keep, run_curation
from vellum.schema import DATE_PART_COLUMNS, EXPORT_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, STANDARD_STATUSES
from vellum.session import work_path
from vellum.sources import catalog, csv_files, publication, tables

log = logging.getLogger("vellum.cleaning")

_ORDER = ", ".join(f"{c} NULLS FIRST" for c in ["landed_at", "source_file"] + EXPORT_COLUMNS)
_BLANK_NUMBER = "coalesce(trim(drawing_number, ' '), '') = ''"
_BLANK_CLIENT = "coalesce(trim(client_name, ' '), '') = ''"
_ISO = "CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(trim({c}, ' '), '%Y-%m-%d')::DATE END"

# Every raw row with its verdict: missing number, missing client, duplicate key, or NULL.
FLAGGED_ROWS_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)},
       CASE WHEN {_BLANK_NUMBER} THEN 'missing_drawing_number'
            WHEN {_BLANK_CLIENT} THEN 'missing_client_name'
            WHEN rn > 1 THEN 'duplicate_drawing_revision' END AS dq_issue
FROM (SELECT *, row_number() OVER (PARTITION BY drawing_number, revision ORDER BY {_ORDER}) AS rn
      FROM drawing_revisions)
"""

# The rows a passing run publishes, with the issue year and month as int.
PUBLISHED_ROWS_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)},
       year({_ISO.format(c="issued_date")})::INT AS issued_year,
       month({_ISO.format(c="issued_date")})::INT AS issued_month
FROM ({FLAGGED_ROWS_SQL}) WHERE dq_issue IS NULL
"""

# The quarantined rows with their reason.
QUARANTINED_ROWS_SQL = f"SELECT * FROM ({FLAGGED_ROWS_SQL}) WHERE dq_issue IS NOT NULL"

# One-row run summary.
RUN_METRICS_SQL = f"""
SELECT count(*)::BIGINT AS total_count,
       count(dq_issue)::BIGINT AS bad_count,
       count(*) FILTER (WHERE dq_issue = 'missing_drawing_number')::BIGINT AS missing_number_count,
       count(*) FILTER (WHERE dq_issue = 'missing_client_name')::BIGINT AS missing_client_count,
       count(*) FILTER (WHERE dq_issue = 'duplicate_drawing_revision')::BIGINT AS duplicate_count,
       coalesce(count(dq_issue)::DOUBLE / nullif(count(*), 0), 0.0) AS bad_rate,
       coalesce(count(dq_issue)::DOUBLE / nullif(count(*), 0), 0.0) <= 0.10 AS passed
FROM ({FLAGGED_ROWS_SQL})
"""

# Published revisions per issue month and status.
MONTHLY_REVISIONS_BY_STATUS_SQL = f"""
SELECT issued_year, issued_month, status, count(*)::BIGINT AS revisions
FROM ({PUBLISHED_ROWS_SQL}) GROUP BY ALL
"""

# Rows per listed partition of the registered table.
PARTITION_ROW_COUNTS_SQL = f"""
SELECT issued_year, issued_month, count(*)::BIGINT AS row_count
FROM ({PUBLISHED_ROWS_SQL}) GROUP BY ALL
"""

# Partition counts and sizes at year, month and day grain.
PARTITION_PROFILE_SQL = f"""
WITH d AS (SELECT {_ISO.format(c="issued_date")} AS d FROM ({PUBLISHED_ROWS_SQL})),
g AS (
  SELECT 'year' AS grain, year(d) AS k1, NULL AS k2, NULL AS k3, count(*) AS n FROM d GROUP BY year(d)
  UNION ALL SELECT 'month', year(d), month(d), NULL, count(*) FROM d GROUP BY year(d), month(d)
  UNION ALL SELECT 'day', year(d), month(d), day(d), count(*) FROM d GROUP BY year(d), month(d), day(d))
SELECT grain, count(*)::BIGINT AS partitions, min(n)::BIGINT AS min_rows, max(n)::BIGINT AS max_rows,
       avg(n)::DOUBLE AS avg_rows
FROM g GROUP BY grain
"""

# Files and rows per partition after compaction: one file each.
COMPACTED_PARTITIONS_SQL = f"""
SELECT issued_year, issued_month, 1::BIGINT AS files, count(*)::BIGINT AS rows
FROM ({PUBLISHED_ROWS_SQL}) GROUP BY ALL
"""

# Rows landed per source file.
LANDED_FILE_ROWS_SQL = "SELECT source_file, count(*)::BIGINT AS rows FROM drawing_revisions GROUP BY source_file"

# Landed export columns read back from CSV: empty text reads as NULL.
RAW_CSV_ROWS_SQL = (
    "SELECT "
    + ", ".join(f"nullif({c}, '') AS {c}" for c in EXPORT_COLUMNS)
    + ", source_file FROM drawing_revisions"
)

# Rows published from landed CSV files: empty fields are NULL, and the manifest tells when a file landed.
PUBLISHED_CSV_ROWS_SQL = f"""
WITH arrived AS (SELECT file_path AS source_file, min(landed_at) AS landed_at FROM landed_files GROUP BY file_path),
as_read AS (SELECT r.*, landed_at FROM ({RAW_CSV_ROWS_SQL}) r LEFT JOIN arrived USING (source_file))
{PUBLISHED_ROWS_SQL.replace("FROM drawing_revisions", "FROM as_read")}
"""

DEFAULT_REPUBLISH_MONTHS = ((2025, 3), (2025, 11))

# Published rows of the months chosen for republishing.
REPUBLISHED_MONTHS_SQL = (
    f"SELECT * FROM ({PUBLISHED_ROWS_SQL}) WHERE "
    + " OR ".join(f"(issued_year = {y} AND issued_month = {m})" for y, m in DEFAULT_REPUBLISH_MONTHS)
)


def _normal(c: str) -> str:
    return f"nullif(regexp_replace(trim({c}, ' '), ' {{2,}}', ' ', 'g'), '')"


def _any_date(c: str) -> str:
    layouts = {"[0-9]{4}-[0-9]{2}-[0-9]{2}": "%Y-%m-%d", "[0-9]{4}/[0-9]{2}/[0-9]{2}": "%Y/%m/%d", "[0-9]{2}/[0-9]{2}/[0-9]{4}": "%d/%m/%Y"}
    return "CASE " + " ".join(f"WHEN regexp_full_match(trim({c}, ' '), '{p}') THEN try_strptime(trim({c}, ' '), '{f}')::DATE" for p, f in layouts.items()) + " END"


def _master_id(table: str, name: str, id_col: str, c: str) -> str:
    return f"(SELECT min({id_col}) FROM {table} m WHERE lower({_normal('m.' + name)}) = lower({_normal('r.' + c)}))"


# The drawing register: published rows in standard form, one for each real revision.
DRAWING_REGISTER_SQL = f"""
WITH r AS (
  SELECT *, upper({_normal("drawing_number")}) AS number, upper({_normal("revision")}) AS letter,
         row_number() OVER (PARTITION BY number, letter ORDER BY {_ORDER}) AS rn, count(*) OVER (PARTITION BY number, letter) AS source_rows
  FROM ({PUBLISHED_ROWS_SQL}))
SELECT number AS drawing_number, letter AS revision, {_master_id("client_accounts", "client_name", "client_id", "client_name")} AS client_id,
       {", ".join(f"{_normal(c)} AS {c}" for c in TEXT_COLUMNS)},
       CASE lower({_normal("status")}) {" ".join(f"WHEN '{s.lower()}' THEN '{s}'" for s in STANDARD_STATUSES)} END AS status,
       {", ".join(f"{_any_date(c)} AS {c}" for c in DATE_COLUMNS)},
       {", ".join(f"{_master_id('engineers', 'display_name', 'engineer_id', c)} AS {c}_id" for c in ENGINEER_COLUMNS)},
       source_rows::BIGINT AS source_rows
FROM r WHERE rn = 1
"""


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.drawing_revisions(spark, folder)


def _config(spark: SparkSession, name: str, **options) -> CurationConfig:
    root = work_path(spark, name)
    return CurationConfig(publication_path=f"{root}/curated", quarantine_path=f"{root}/quarantine", **options)


def flag_drawing_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw revision row with its verdict in ``dq_issue``."""
    return flag_rows(_raw(spark, folder))


def published_drawing_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The rows a cleaning run publishes, computed without writing (the gate is not applied)."""
    return add_date_parts(clean_rows(flag_rows(_raw(spark, folder))))


def quarantine_drawing_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job and return its quarantine, read back from the CSV files."""
    config = _config(spark, "quarantine", register=False)
    try:
        run_curation(spark, _raw(spark, folder), config)
    except (M.QualityGateError, M.EmptyInputError) as err:
        log.warning("run did not publish: %s", err)
    from pyspark.sql import types as T

    schema = T.StructType(RAW_SCHEMA.fields + [T.StructField("dq_issue", T.StringType(), True)])
    return csv_files.read_csv(spark, config.quarantine_path, schema)


def drawing_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Run summary: total, bad and per-reason counts, bad rate and the 10% gate outcome."""
    return M.run_summary(flag_rows(_raw(spark, folder)))


def drawing_quality_alert(spark: SparkSession, folder: str, quarantine_path: str = "quarantine/drawings") -> DataFrame:
    """The alert a cleaning run sends when any row is bad."""
    return M.quality_alert(spark, M.run_summary(flag_rows(_raw(spark, folder))), quarantine_path)


def curate_drawing_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleaning run; returns the rows it published, none if the gate fails."""
    return curate_or_keep(spark, _raw(spark, folder), _config(spark, "curate"))


def monthly_revisions_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Published revisions per issue month and status."""
    pub = published_drawing_revisions(spark, folder)
    return pub.groupBy("issued_year", "issued_month", "status").agg(F.count(F.lit(1)).alias("revisions"))


def register_curated_drawings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, register the table (twice, to show it is idempotent) and list its partitions with row counts."""
    config = _config(spark, "register", database="drawings", table="revisions_registered")
    result = run_curation(spark, _raw(spark, folder), config)
    catalog.register_table(spark, config.database, config.table, config.publication_path)
    log.info("registered %s", result.table)
    return catalog.partition_row_counts(spark, config.database, config.table)


def read_curated_drawings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, then read the publication back with partition discovery."""
    config = _config(spark, "read", register=False)
    run_curation(spark, _raw(spark, folder), config)
    return publication.read_curated(spark, config.publication_path).select(*RAW_COLUMNS, *DATE_PART_COLUMNS)


def curated_partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Partition count and rows per partition at year, month and day grain."""
    from vellum.operators.layout import partition_profile

    return partition_profile(published_drawing_revisions(spark, folder))


def compact_curated_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, compact each month partition into one file, and report files and rows per partition."""
    config = _config(spark, "compact", register=False)
    run_curation(spark, _raw(spark, folder), config)
    publication.compact_partitions(spark, config.publication_path)
    return publication.partition_file_counts(spark, config.publication_path)


def republish_months(spark: SparkSession, folder: str, months=DEFAULT_REPUBLISH_MONTHS) -> DataFrame:
    """Publish, then re-clean and replace only the chosen month partitions; return those partitions."""
    from vellum.plans.curation import republish

    config = _config(spark, "republish")
    raw = _raw(spark, folder)
    run_curation(spark, raw, config)
    republish(spark, raw, config, months)
    pub = publication.read_curated(spark, config.publication_path)
    chosen = None
    for y, m in months:
        cond = (F.col("issued_year") == y) & (F.col("issued_month") == m)
        chosen = cond if chosen is None else chosen | cond
    return pub.where(chosen).select(*RAW_COLUMNS, *DATE_PART_COLUMNS)


def land_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw rows as one CSV file per source file; report rows written per file."""
    root = work_path(spark, "landing")
    csv_files.land_raw_csv(_raw(spark, folder), root)
    return csv_files.landed_file_counts(spark, root)


def read_raw_drawings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw rows as CSV and read them back with the fixed export schema."""
    root = work_path(spark, "landing")
    csv_files.land_raw_csv(_raw(spark, folder), root)
    return csv_files.read_raw_csv(spark, root)


def curate_landed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleaning run on CSV files: land the raw rows, read the files, clean and publish them."""
    root = work_path(spark, "landing")
    csv_files.land_raw_csv(_raw(spark, folder), root)
    return curate_or_keep(spark, read_landed_csv(spark, root, tables.landed_files(spark, folder)), _config(spark, "curate-csv", table="revisions_from_csv"))


def read_landed_csv(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """Landed export files as raw rows, with the landing time that ``manifest`` gives their file."""
    arrived = manifest.groupBy(F.col("file_path").alias("source_file")).agg(F.min("landed_at").alias("landed_at"))
    return csv_files.read_raw_csv(spark, root).join(arrived, "source_file", "left").select(*RAW_COLUMNS)


def conform_drawing_register(spark: SparkSession, folder: str) -> DataFrame:
    """Write the drawing register as Parquet, register it as ``drawings.register`` and read that table."""
    published = clean_rows(flag_rows(_raw(spark, folder)))
    register = conform_register(published, tables.client_accounts(spark, folder), tables.engineers(spark, folder))
    path = work_path(spark, "register")
    register.write.parquet(path)
    return spark.table(catalog.register_files(spark, "drawings", "register", path))


def export_query_result(spark: SparkSession, folder: str) -> DataFrame:
    """Store the monthly status counts as CSV in a disposable folder and read them back."""
    return csv_files.export_result(monthly_revisions_by_status(spark, folder), work_path(spark, "export"))
