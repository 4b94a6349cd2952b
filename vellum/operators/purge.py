"""Finding and taking out all rows that belong to given clients.

A row belongs to the client that its name means.  A row without a client name
belongs to the one that all named rows of its drawing mean, if there is just one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.columns import is_blank
from vellum.operators.reports import with_client_id

_OWNER = "_vellum_owner"


def drawing_owners(landed: DataFrame, clients: DataFrame) -> DataFrame:
    """``drawing_number`` and the client that every named row of that drawing means; other drawings are left out."""
    named = landed.where(~is_blank("drawing_number") & ~is_blank("client_name")).select("drawing_number", "client_name")
    per = with_client_id(named, clients).groupBy("drawing_number").agg(
        F.min("client_id").alias(_OWNER), F.max("client_id").alias("_last"), F.count("client_id").alias("_known"), F.count(F.lit(1)).alias("_named")
    )
    return per.where((F.col(_OWNER) == F.col("_last")) & (F.col("_known") == F.col("_named"))).select("drawing_number", _OWNER)


def owned_rows(rows: DataFrame, clients: DataFrame, owners: DataFrame) -> DataFrame:
    """``rows`` with the client that each belongs to in ``_vellum_owner``; only rows without a name look up their drawing."""
    named = with_client_id(rows.where(~is_blank("client_name")), clients).withColumnRenamed("client_id", _OWNER)
    unnamed = rows.where(is_blank("client_name")).join(owners, "drawing_number", "left")
    return named.select(*rows.columns, _OWNER).unionByName(unnamed.select(*rows.columns, _OWNER))


def remaining_rows(rows: DataFrame, clients: DataFrame, owners: DataFrame, chosen: DataFrame) -> DataFrame:
    """``rows`` without those that belong to a client in ``chosen`` (column ``client_id``)."""
    return owned_rows(rows, clients, owners).join(chosen.select(F.col("client_id").alias(_OWNER)), _OWNER, "left_anti").select(*rows.columns)


def rows_per_client(stores: Mapping[str, DataFrame], clients: DataFrame, owners: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows that each store holds on each client in ``chosen``, zeros included."""
    counts = None
    for name, rows in stores.items():
        held = owned_rows(rows, clients, owners).groupBy(F.col(_OWNER).alias("client_id")).agg(F.count(F.lit(1)).alias("deleted"))
        held = held.withColumn("store", F.lit(name))
        counts = held if counts is None else counts.unionByName(held)
    asked = chosen.select("client_id").distinct().withColumn("store", F.explode(F.array(*[F.lit(name) for name in stores])))
    return asked.join(counts, ["client_id", "store"], "left").select("client_id", "store", F.coalesce("deleted", F.lit(0)).alias("deleted"))
