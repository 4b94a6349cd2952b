"""Repairing quarantined revisions from what other data says about them.

A row without a drawing number may still name its drawing in its successor link,
and a row without a client belongs to the client that all other rows of its
drawing name.  Nothing is guessed: where the link is missing or several clients
are named, the row stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.columns import is_blank, link_target
from vellum.operators.verdicts import ISSUE, default_order
from vellum.schema import KEY_COLUMNS

NUMBER_REPAIRED = "number_repaired"
CLIENT_REPAIRED = "client_repaired"
ORIGINAL = "_vellum_original"


def repair_rows(quarantined: DataFrame, raw: DataFrame) -> DataFrame:
    """``quarantined`` with blank numbers and clients filled in where they are known.

    Adds ``number_repaired`` and ``client_repaired``, and keeps the row as it was
    in a struct column for finding it in the quarantine again.  Clients are looked
    up only for drawings that need one, from all ``raw`` rows with exactly their number.
    """
    number, _ = link_target("superseded_by")
    found = is_blank("drawing_number") & F.coalesce(F.locate(":", "superseded_by") > 0, F.lit(False)) & ~is_blank(number)
    rows = quarantined.withColumn(ORIGINAL, F.struct(*quarantined.columns)).withColumn(NUMBER_REPAIRED, found)
    rows = rows.withColumn("drawing_number", F.when(found, number).otherwise(F.col("drawing_number")))

    lacking = rows.where(is_blank("client_name") & ~is_blank("drawing_number")).select("drawing_number").distinct()
    named = raw.where(~is_blank("client_name")).join(lacking, "drawing_number", "left_semi")
    clients = named.groupBy("drawing_number").agg(F.min("client_name").alias("_first"), F.max("client_name").alias("_last"))
    clients = clients.where(F.col("_first") == F.col("_last")).select(F.col("drawing_number").alias("_number"), F.col("_first").alias("_client"))
    rows = rows.join(clients, is_blank("client_name") & (F.col("drawing_number") == F.col("_number")), "left")
    rows = rows.withColumn(CLIENT_REPAIRED, F.col("_client").isNotNull())
    return rows.withColumn("client_name", F.coalesce("_client", "client_name")).drop("_number", "_client")


def releasable_rows(repaired: DataFrame, published_keys: DataFrame) -> DataFrame:
    """One row for each complete key that is not published yet: the first in landing order.

    Equal rows are released once; of rows that only the repair made equal, the one
    that needed less of it goes first.
    """
    complete = repaired.where(~is_blank("drawing_number") & ~is_blank("client_name"))
    known = published_keys.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(KEY_COLUMNS)])
    new = complete.join(known, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(KEY_COLUMNS)], "left_anti")
    columns = [c for c in repaired.columns if c not in (ISSUE, ORIGINAL, NUMBER_REPAIRED, CLIENT_REPAIRED)]
    order = [*default_order(complete.select(*columns), KEY_COLUMNS), NUMBER_REPAIRED, CLIENT_REPAIRED, ORIGINAL]
    first = new.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(KEY_COLUMNS)]).agg(F.min(F.struct(*order)).alias("_row"))
    return first.select(*[F.col(f"_row.{c}").alias(c) for c in [*columns, NUMBER_REPAIRED, CLIENT_REPAIRED, ORIGINAL]])
