"""Deleting everything that is held on given clients."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators.purge import drawing_owners, remaining_rows, rows_per_client
from vellum.plans.cleaning import _BLANK_CLIENT, _BLANK_NUMBER, FLAGGED_ROWS_SQL
from vellum.plans.curation import CurationConfig, drop_path, run_curation, stage_rows
from vellum.plans.repairs import read_quarantine
from vellum.plans.reports import _KEYS, _norm
from vellum.session import work_path
from vellum.sources import catalog, csv_files, publication, tables


@dataclass(frozen=True)
class Stores:
    """The four places that hold rows on clients, all under ``root``."""

    root: str
    table: str

    @property
    def landed(self) -> str:
        return f"{self.root}/landed"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def config(self) -> CurationConfig:
        return CurationConfig(f"{self.root}/curated", f"{self.root}/quarantine", table=self.table, threshold=1.0, allow_empty=True)

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        landed = spark.read.parquet(self.landed)
        return {
            "landed": landed,
            "publication": publication.read_curated(spark, self.config.publication_path),
            "quarantine": read_quarantine(spark, landed.schema, self.config),
            "changes": spark.read.parquet(self.changes),
        }


def fill_stores(spark: SparkSession, landed: DataFrame, changes: DataFrame, stores: Stores) -> None:
    """Copy the landed rows and the change feed, and clean and publish the landed rows."""
    landed.write.parquet(stores.landed)
    changes.write.parquet(stores.changes)
    run_curation(spark, spark.read.parquet(stores.landed), stores.config)


def purge_clients(spark: SparkSession, stores: Stores, clients: DataFrame, chosen: DataFrame, purged: Stores) -> DataFrame:
    """Write all rows of ``stores`` that belong to no ``chosen`` client to ``purged`` and point the SQL table there.

    As nothing is deleted in place, no old file or earlier version in ``purged`` can
    hold such a row, and a stop leaves ``stores`` whole.  Deleting ``stores``
    afterwards is up to the caller.  Returns the rows left out, per client and
    store, read from a written copy.
    """
    held = stores.read(spark)
    owners, owners_copy = stage_rows(spark, drawing_owners(held["landed"], clients), "drawing-owners")
    try:
        counts, _ = stage_rows(spark, rows_per_client(held, clients, owners, chosen), "purged-counts")
        left = {name: remaining_rows(rows, clients, owners, chosen) for name, rows in held.items()}
        left["landed"].write.parquet(purged.landed)
        left["changes"].write.parquet(purged.changes)
        csv_files.write_quarantine(left["quarantine"], purged.config.quarantine_path)
        publication.write_curated(left["publication"], purged.config.publication_path)
    finally:
        drop_path(spark, owners_copy)
    catalog.register_table(spark, purged.config.database, purged.table, purged.config.publication_path)
    return counts


def purge_client_data(spark: SparkSession, folder: str, client_ids: Collection[int] | None = None) -> DataFrame:
    """Delete all rows on the given clients, by default those that are no longer active.

    The landed tables stay as they are: the purge works on copies that this job
    makes, and the copies that still held the clients' rows are deleted at the end.
    """
    clients = tables.client_accounts(spark, folder)
    chosen = clients.where(~F.col("active")) if client_ids is None else clients.where(F.col("client_id").isin(list(client_ids)))
    root = work_path(spark, "purge")
    stores, purged = Stores(f"{root}/before", "revisions_purged"), Stores(f"{root}/after", "revisions_purged")
    fill_stores(spark, tables.drawing_revisions(spark, folder), tables.revision_updates(spark, folder), stores)
    counts = purge_clients(spark, stores, clients, chosen.select("client_id"), purged)
    drop_path(spark, stores.root)
    return counts


# Rows per inactive client in each store.
INACTIVE_CLIENT_ROWS_SQL = f"""
WITH k AS {_KEYS},
flagged AS ({FLAGGED_ROWS_SQL}),
owners AS (SELECT drawing_number AS number, min(client_id) AS owner
           FROM drawing_revisions LEFT JOIN k ON {_norm("client_name")} = norm
           WHERE NOT {_BLANK_NUMBER} AND NOT {_BLANK_CLIENT}
           GROUP BY ALL HAVING count(DISTINCT client_id) = 1 AND count(client_id) = count(*)),
held AS (SELECT 'landed' AS store, drawing_number, client_name FROM flagged
         UNION ALL SELECT CASE WHEN dq_issue IS NULL THEN 'publication' ELSE 'quarantine' END, drawing_number, client_name FROM flagged
         UNION ALL SELECT 'changes', drawing_number, client_name FROM revision_updates),
owned AS (SELECT store, CASE WHEN {_BLANK_CLIENT} THEN owner ELSE client_id END AS client_id
          FROM held LEFT JOIN owners ON drawing_number = number LEFT JOIN k ON {_norm("client_name")} = norm)
SELECT a.client_id, s.store, count(o.store)::BIGINT AS deleted
FROM client_accounts a CROSS JOIN (SELECT unnest(['landed', 'publication', 'quarantine', 'changes']) AS store) s
LEFT JOIN owned o ON o.client_id = a.client_id AND o.store = s.store
WHERE NOT active GROUP BY ALL
"""
