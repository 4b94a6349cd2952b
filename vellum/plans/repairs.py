"""Releasing repairable rows from the quarantine into the publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vellum.operators.repairs import CLIENT_REPAIRED, NUMBER_REPAIRED, ORIGINAL, releasable_rows, repair_rows
from vellum.operators.verdicts import ISSUE, add_date_parts
from vellum.plans.cleaning import _BLANK_CLIENT, _BLANK_NUMBER, _ORDER, FLAGGED_ROWS_SQL, _config, _raw
from vellum.plans.curation import CurationConfig, drop_path, run_curation, stage_rows
from vellum.schema import KEY_COLUMNS, RAW_COLUMNS
from vellum.sources import catalog, csv_files, publication


def read_quarantine(spark: SparkSession, schema: T.StructType, config: CurationConfig) -> DataFrame:
    """The quarantine of a run over rows of ``schema``, with their reason."""
    return csv_files.read_csv(spark, config.quarantine_path, T.StructType([*schema.fields, T.StructField(ISSUE, T.StringType())]))


def release_repaired_rows(spark: SparkSession, raw: DataFrame, config: CurationConfig) -> DataFrame:
    """Repair the quarantine of an earlier run over ``raw`` and publish what can be released.

    Released rows join their month partitions, all in one step, and then leave the
    quarantine; the other rows stay there as they were, with their reason.  A
    second run releases nothing, as the keys are published by then.  A stop
    between the two steps leaves released rows in both places.

    Returns the released rows with ``number_repaired`` and ``client_repaired``,
    read from a written copy in the shared work folder.
    """
    quarantined, copy = stage_rows(spark, read_quarantine(spark, raw.schema, config), "quarantined")
    published = publication.read_curated(spark, config.publication_path, config.partition_by)
    released, _ = stage_rows(spark, releasable_rows(repair_rows(quarantined, raw), published.select(*KEY_COLUMNS)), "released")
    try:
        rows = add_date_parts(released.select(*raw.columns), config.date_col)
        publication.add_rows(rows, config.publication_path, config.partition_by)
        csv_files.write_quarantine(quarantined.exceptAll(released.select(f"{ORIGINAL}.*")), config.quarantine_path)
    finally:
        drop_path(spark, copy)
    if config.register:
        catalog.sync_partitions(spark, config.database, config.table, config.publication_path, config.partition_by)
    return released.select(*raw.columns, NUMBER_REPAIRED, CLIENT_REPAIRED)


def repair_quarantined_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and publish whatever the share of bad rows, then release those that can be repaired."""
    config = _config(spark, "repair", table="revisions_repaired", threshold=1.0, allow_empty=True)
    run_curation(spark, _raw(spark, folder), config)
    return release_repaired_rows(spark, _raw(spark, folder), config)


_LINKED_NUMBER = "CASE WHEN contains(superseded_by, ':') THEN left(superseded_by, length(superseded_by) - strpos(reverse(superseded_by), ':')) END"

# Rows released from the quarantine: the first of each repaired key that is not published.
RELEASED_ROWS_SQL = f"""
WITH flagged AS ({FLAGGED_ROWS_SQL}),
linked AS (
  SELECT * REPLACE (CASE WHEN number_repaired THEN linked ELSE drawing_number END AS drawing_number)
  FROM (SELECT *, {_BLANK_NUMBER} AND coalesce(trim(linked, ' '), '') <> '' AS number_repaired
        FROM (SELECT *, {_LINKED_NUMBER} AS linked FROM flagged WHERE dq_issue IS NOT NULL))),
clients AS (SELECT drawing_number AS number, min(client_name) AS client FROM drawing_revisions
            WHERE NOT {_BLANK_CLIENT} GROUP BY drawing_number HAVING count(DISTINCT client_name) = 1),
repaired AS (
  SELECT linked.* REPLACE (CASE WHEN {_BLANK_CLIENT} THEN coalesce(client, client_name) ELSE client_name END AS client_name),
         {_BLANK_CLIENT} AND client IS NOT NULL AND NOT {_BLANK_NUMBER} AS client_repaired
  FROM linked LEFT JOIN clients ON drawing_number = number)
SELECT {", ".join(RAW_COLUMNS)}, number_repaired, client_repaired
FROM (SELECT *, row_number() OVER (PARTITION BY drawing_number, revision ORDER BY {_ORDER}, number_repaired, client_repaired) AS place
      FROM repaired r
      WHERE NOT {_BLANK_NUMBER} AND NOT {_BLANK_CLIENT}
        AND NOT EXISTS (SELECT 1 FROM flagged p WHERE p.dq_issue IS NULL AND p.drawing_number = r.drawing_number
                        AND p.revision IS NOT DISTINCT FROM r.revision))
WHERE place = 1
"""
