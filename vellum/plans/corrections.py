"""Jobs that correct a publication and its quarantine after the fact.

Each changes the publication in one step, then the quarantine, then the SQL table's
partitions.  A stop between the first two leaves rows that moved in both places;
running the correction on a fresh cleaning run mends that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.operators import changes as C
from vellum.operators.corrections import CHANGED_COLUMNS, ISSUES, REPLACED, altered_revisions, freed_rows, latest_issues
from vellum.operators.reports import dq_rate_by_file
from vellum.operators.verdicts import DUPLICATE_LABEL, ISSUE, add_date_parts
from vellum.plans.changes import _WINNERS, merge_into_publication
from vellum.plans.cleaning import _BLANK_CLIENT, _ISO, _ORDER, PUBLISHED_ROWS_SQL, _config, _raw
from vellum.plans.curation import CurationConfig, drop_path, run_curation, stage_rows
from vellum.plans.repairs import read_quarantine
from vellum.plans.reports import DQ_RATE_BY_FILE_SQL
from vellum.schema import CHANGE_VALUE_COLUMNS, EXPORT_COLUMNS, KEY_COLUMNS, PUBLISHED_COLUMNS, RAW_COLUMNS
from vellum.sources import catalog, csv_files, publication, tables


def _sync(spark: SparkSession, config: CurationConfig) -> None:
    if config.register:
        catalog.sync_partitions(spark, config.database, config.table, config.publication_path, config.partition_by)


# --------------------------------------------------------------------------- later issues


def promote_reissues(spark: SparkSession, schema: T.StructType, config: CurationConfig) -> DataFrame:
    """Publish the last issue of each revision that was exported again after the published one.

    ``schema`` is that of the cleaned rows.  Replaced rows go to the quarantine as
    duplicates, and the promoted ones leave it.  A second run changes nothing.

    Returns every published row as it is afterwards, with its number of issues and the
    columns that differ from the row published before, read from a written copy.
    """
    columns = schema.names
    quarantined, copy = stage_rows(spark, read_quarantine(spark, schema, config), "quarantined")
    try:
        issues, _ = stage_rows(spark, latest_issues(publication.read_curated(spark, config.publication_path, config.partition_by), quarantined), "issues")
        promoted = issues.where(F.col(REPLACED).isNotNull())
        rows = add_date_parts(promoted.select(*columns), config.date_col)
        publication.replace_rows(spark, config.publication_path, promoted, rows, KEY_COLUMNS, config.partition_by)
        duplicate = F.lit(DUPLICATE_LABEL).alias(ISSUE)
        left = quarantined.exceptAll(promoted.select(*columns, duplicate))
        replaced = promoted.select(*[F.col(f"{REPLACED}.{c}").alias(c) for c in columns], duplicate)
        csv_files.write_quarantine(left.unionByName(replaced), config.quarantine_path)
    finally:
        drop_path(spark, copy)
    _sync(spark, config)
    return add_date_parts(issues.drop(REPLACED), config.date_col)


def promote_reissued_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and publish whatever the share of bad rows, then publish each revision's last issue."""
    config = _config(spark, "promote", table="revisions_promoted", threshold=1.0, allow_empty=True)
    raw = _raw(spark, folder)
    run_curation(spark, raw, config)
    return promote_reissues(spark, raw.schema, config).select(*PUBLISHED_COLUMNS, ISSUES, CHANGED_COLUMNS)


# --------------------------------------------------------------------------- withdrawn files


def failing_files(spark: SparkSession, schema: T.StructType, config: CurationConfig, manifest: DataFrame) -> DataFrame:
    """Files whose share of bad rows fails the gate, counted in the publication and the quarantine."""
    published = publication.read_curated(spark, config.publication_path, config.partition_by)
    verdicts = published.select("source_file", F.lit(None).cast("string").alias(ISSUE)).union(read_quarantine(spark, schema, config).select("source_file", ISSUE))
    return dq_rate_by_file(verdicts, manifest).where(~F.col("passed")).select("source_file").distinct()


def withdraw_files(spark: SparkSession, schema: T.StructType, config: CurationConfig, files: DataFrame) -> None:
    """Leave publication and quarantine as if ``files`` (their ``source_file`` values) had never landed.

    Rows that were duplicates only of withdrawn ones are published.  Files without rows change nothing.
    """
    chosen, chosen_copy = stage_rows(spark, files.select("source_file").distinct(), "withdrawn-files")
    quarantined, copy = stage_rows(spark, read_quarantine(spark, schema, config), "quarantined")
    published = publication.read_curated(spark, config.publication_path, config.partition_by)
    freed, freed_copy = stage_rows(spark, freed_rows(published, quarantined, chosen), "freed")
    try:
        withdrawn = published.join(chosen, "source_file", "left_semi")
        publication.replace_rows(spark, config.publication_path, withdrawn, add_date_parts(freed, config.date_col), KEY_COLUMNS, config.partition_by)
        left = quarantined.join(chosen, "source_file", "left_anti").select(*quarantined.columns)
        csv_files.write_quarantine(left.exceptAll(freed.select(*schema.names, F.lit(DUPLICATE_LABEL).alias(ISSUE))), config.quarantine_path)
    finally:
        for path in (chosen_copy, copy, freed_copy):
            drop_path(spark, path)
    _sync(spark, config)


def withdraw_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and publish everything, then withdraw the files that fail the gate by themselves."""
    config = _config(spark, "withdraw", table="revisions_withdrawn", threshold=1.0, allow_empty=True)
    raw = _raw(spark, folder)
    run_curation(spark, raw, config)
    withdraw_files(spark, raw.schema, config, failing_files(spark, raw.schema, config, tables.landed_files(spark, folder)))
    return publication.read_curated(spark, config.publication_path).select(*PUBLISHED_COLUMNS)


# --------------------------------------------------------------------------- merges


def undo_version(spark: SparkSession, config: CurationConfig, number: int) -> None:
    """Go back to version ``number`` of the publication, for its SQL table too.

    The table keeps columns that a later version added; they read NULL.
    """
    publication.restore_version(spark, config.publication_path, number)
    _sync(spark, config)


def review_and_undo_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into a new publication, list what that altered, and return to the version before.

    Only partitions that the merge rewrote are read.  The listing stays readable
    afterwards, as no version's files are deleted.
    """
    config = _config(spark, "review", table="revisions_reviewed", threshold=1.0, allow_empty=True)
    run_curation(spark, _raw(spark, folder), config)
    before = publication.current_version(spark, config.publication_path).number
    root = config.publication_path.rsplit("/", 1)[0]
    merge_into_publication(spark, config, C.dedupe_changes(tables.revision_updates(spark, folder)), f"{root}/rejects", f"{root}/removed")
    after = publication.current_version(spark, config.publication_path).number
    old, new = publication.read_differing(spark, config.publication_path, before, after)
    if C.LAST_CHANGE_ID not in new.columns:
        new = new.withColumn(C.LAST_CHANGE_ID, F.lit(None).cast("bigint"))
    altered = altered_revisions(old, new, spark.read.parquet(f"{root}/removed"), C.LAST_CHANGE_ID)
    undo_version(spark, config, before)
    return altered


# --------------------------------------------------------------------------- checking SQL


def _differing(before: str, after: str, columns=EXPORT_COLUMNS) -> str:
    names = ", ".join(f"CASE WHEN {before}.{c} IS DISTINCT FROM {after}.{c} THEN '{c}' END" for c in columns)
    return f"list_filter([{names}], lambda x: x IS NOT NULL)"


# The last issue of each published revision, with what it changes.
LATEST_ISSUES_SQL = f"""
WITH p AS ({PUBLISHED_ROWS_SQL}),
i AS (SELECT *, row_number() OVER (PARTITION BY drawing_number, revision ORDER BY {_ORDER}) AS place,
             count(*) OVER (PARTITION BY drawing_number, revision) AS issues
      FROM drawing_revisions WHERE NOT {_BLANK_CLIENT})
SELECT {", ".join(f"i.{c}" for c in RAW_COLUMNS)}, year({_ISO.format(c="i.issued_date")})::INT AS issued_year,
       month({_ISO.format(c="i.issued_date")})::INT AS issued_month, issues::BIGINT AS issues, {_differing("p", "i")} AS changed_columns
FROM p JOIN i ON p.drawing_number = i.drawing_number AND p.revision IS NOT DISTINCT FROM i.revision AND place = issues
"""

# Published rows as if the files that fail the gate had never landed.
PUBLISHED_WITHOUT_FAILING_SQL = f"""
WITH kept AS (SELECT * FROM drawing_revisions WHERE source_file NOT IN (SELECT source_file FROM ({DQ_RATE_BY_FILE_SQL}) WHERE NOT passed))
{PUBLISHED_ROWS_SQL.replace("FROM drawing_revisions", "FROM kept")}
"""

# Published revisions that the latest change removes or gives other values.
ALTERED_REVISIONS_SQL = f"""
SELECT p.drawing_number, p.revision, CASE WHEN op = 'D' THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN op <> 'D' THEN {_differing("p", "w", [c for c in EXPORT_COLUMNS if c in CHANGE_VALUE_COLUMNS])} END AS changed_columns, change_id
FROM ({PUBLISHED_ROWS_SQL}) p JOIN {_WINNERS} w ON p.drawing_number = w.drawing_number AND p.revision = w.revision
WHERE op = 'D' OR {" OR ".join(f"p.{c} IS DISTINCT FROM w.{c}" for c in CHANGE_VALUE_COLUMNS)}
"""
