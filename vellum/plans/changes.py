"""Change-feed jobs over a folder of landed tables.

``upsert_revision_updates`` runs the cleaning job into a fresh work folder, then
merges the deduplicated feed into that publication in place: only the month
partitions that hold a changed revision are rewritten, changes for unknown
revisions go to a rejects folder, and running the merge again with the same
feed leaves the publication as it is.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.operators import changes as C
from vellum.operators.metrics import EmptyInputError, QualityGateError
from vellum.plans.cleaning import PUBLISHED_ROWS_SQL, _config, _raw
from vellum.plans.curation import CurationConfig, drop_path, run_curation, stage_rows
from vellum.schema import CHANGE_VALUE_COLUMNS, EXPORT_COLUMNS, KEY_COLUMNS
from vellum.sources import catalog, publication, tables
from vellum.streaming.batches import path_exists

log = logging.getLogger("vellum.changes")

MERGED_COLUMNS = EXPORT_COLUMNS + [C.LAST_CHANGE_ID]


@dataclass(frozen=True)
class MergeResult:
    rewritten_partitions: int
    rejects_path: str


def read_merged_publication(spark: SparkSession, path: str) -> DataFrame:
    """The publication with the merge columns, which are NULL where no merge has touched a row yet."""
    rows = publication.read_curated(spark, path)
    return rows if C.LAST_CHANGE_ID in rows.columns else rows.withColumn(C.LAST_CHANGE_ID, F.lit(None).cast("bigint"))


def merge_into_publication(
    spark: SparkSession,
    config: CurationConfig,
    changes: DataFrame,
    rejects_path: str,
    removed_path: str,
    keys: Sequence[str] = tuple(KEY_COLUMNS),
) -> MergeResult:
    """Merge deduplicated ``changes`` into the publication of ``config``, rewriting only affected partitions.

    The winning change of each revision is worked out and written once.  All
    partitions that hold a changed revision are replaced in one step; those that
    the merge empties vanish with it.

    Changes that name no revision go to ``rejects_path``.  Keys that a merge
    removes are added to ``removed_path``, so that a later merge doesn't take
    their changes for those of unknown revisions.
    """
    keys = list(keys)
    winners, winners_path = stage_rows(spark, C.latest_changes(changes, keys), "winners")
    try:
        published = publication.read_curated(spark, config.publication_path, config.partition_by).select(*keys)
        known = published
        if path_exists(spark, removed_path):
            known = known.unionByName(spark.read.parquet(removed_path).select(*keys))
        C.unmatched_changes(changes, known, keys).write.mode("overwrite").parquet(rejects_path)
        # Before the rows go: a merge that stops in between finds them again.
        winners.where("op = 'D'").select(*keys, "change_id").join(published, keys, "left_semi").write.mode("append").parquet(removed_path)
        rewritten = publication.update_rows(spark, config.publication_path, winners, keys, lambda rows: C.apply_changes(rows, winners, keys), config.partition_by)
    finally:
        drop_path(spark, winners_path)
    if config.register and rewritten:
        catalog.sync_partitions(spark, config.database, config.table, config.publication_path, config.partition_by)
    return MergeResult(rewritten, rejects_path)


def dedupe_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One row per change_id of the change feed."""
    return C.dedupe_changes(tables.revision_updates(spark, folder))


def upsert_revision_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, merge the change feed into the publication in place, and return the merged rows.

    If the cleaning run publishes nothing, there is nothing to merge into and no row comes back.
    """
    config = _config(spark, "upsert", table="revisions_merged")
    try:
        run_curation(spark, _raw(spark, folder), config)
    except (QualityGateError, EmptyInputError) as err:
        log.warning("run did not publish: %s", err)
        return spark.createDataFrame([], T.StructType([*[T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS], T.StructField(C.LAST_CHANGE_ID, T.LongType())]))
    feed = C.dedupe_changes(tables.revision_updates(spark, folder))
    root = config.publication_path.rsplit("/", 1)[0]
    result = merge_into_publication(spark, config, feed, f"{root}/rejects", f"{root}/removed")
    log.info("merge rewrote %d partitions", result.rewritten_partitions)
    return read_merged_publication(spark, config.publication_path).select(*MERGED_COLUMNS)


def revision_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated status and approval versions of every published revision."""
    from vellum.plans.reports import _published

    feed = C.dedupe_changes(tables.revision_updates(spark, folder))
    return C.status_history(_published(spark, folder), feed)


def month_end_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions in each status at every month end, to see whether the approval backlog grows."""
    return C.month_end_counts(revision_status_history(spark, folder))


def engineer_change_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each engineer's changes grouped into sessions split by more than 30 idle minutes."""
    return C.change_sessions(C.dedupe_changes(tables.revision_updates(spark, folder)))


# --------------------------------------------------------------------------- checking SQL

_P = f"({PUBLISHED_ROWS_SQL})"
_C = "(SELECT DISTINCT * FROM revision_updates)"

DEDUPED_CHANGES_SQL = "SELECT DISTINCT * FROM revision_updates"

_WINNERS = f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY drawing_number, revision
                ORDER BY changed_at DESC, change_id DESC) AS rn FROM {_C}) WHERE rn = 1)"""

MERGED_REVISIONS_SQL = f"""
SELECT {", ".join(f"CASE WHEN w.change_id IS NOT NULL THEN w.{c} ELSE p.{c} END AS {c}" if c in CHANGE_VALUE_COLUMNS else f"p.{c}" for c in EXPORT_COLUMNS)},
       w.change_id AS last_change_id
FROM {_P} p LEFT JOIN {_WINNERS} w ON p.drawing_number = w.drawing_number AND p.revision = w.revision
WHERE w.op IS DISTINCT FROM 'D'
"""

_VALUES = ", ".join(CHANGE_VALUE_COLUMNS)

STATUS_HISTORY_SQL = f"""
WITH p AS (SELECT * FROM {_P}),
v AS (SELECT drawing_number, revision, 0 AS kind, {_VALUES}, false AS deleted, landed_at AS valid_from, NULL::BIGINT AS cid FROM p
      UNION ALL
      SELECT c.drawing_number, c.revision, 1, {", ".join(f"CASE WHEN op = 'D' THEN NULL ELSE c.{x} END" for x in CHANGE_VALUE_COLUMNS)},
             op = 'D', changed_at, change_id
      FROM {_C} c WHERE EXISTS (SELECT 1 FROM p WHERE p.drawing_number = c.drawing_number AND p.revision = c.revision))
SELECT drawing_number, revision, (row_number() OVER w - 1)::INT AS version, {_VALUES}, deleted, valid_from,
       lead(valid_from) OVER w AS valid_to,
       row_number() OVER w = count(*) OVER (PARTITION BY drawing_number, revision) AS is_current
FROM v WINDOW w AS (PARTITION BY drawing_number, revision ORDER BY kind, valid_from, cid)
"""

# Each month end with every revision's last version before it.
MONTH_END_STATUS_SQL = f"""
WITH h AS ({STATUS_HISTORY_SQL}),
m AS (SELECT unnest(generate_series(date_trunc('month', min(valid_from)) + INTERVAL 1 MONTH,
                                    date_trunc('month', max(valid_from)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS midnight FROM h),
s AS (SELECT midnight, drawing_number, revision, max(version) AS version FROM m JOIN h ON h.valid_from < midnight GROUP BY ALL)
SELECT (midnight - INTERVAL 1 DAY)::DATE AS month_end, status, count(*)::BIGINT AS revisions
FROM s JOIN h ON h.version = s.version AND h.drawing_number = s.drawing_number AND h.revision IS NOT DISTINCT FROM s.revision
WHERE NOT deleted GROUP BY ALL
"""

CHANGE_SESSIONS_SQL = f"""
WITH c AS (SELECT * FROM {_C} WHERE changed_by IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(changed_at) OVER o IS NULL OR changed_at - lag(changed_at) OVER o > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS brk
      FROM c WINDOW o AS (PARTITION BY changed_by ORDER BY changed_at, change_id)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY changed_by ORDER BY changed_at, change_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT changed_by, min(changed_at) AS session_start, max(changed_at) AS session_end, count(*)::BIGINT AS changes,
       count(DISTINCT (drawing_number, revision))::BIGINT AS revisions
FROM s GROUP BY changed_by, sid
"""
