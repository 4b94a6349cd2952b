"""Catalog registration of the publication and its partition list.

The table is external: each of its partitions points at the folder that the
publication's current version names, and no file is moved.  A table that exists
is changed in place, never dropped, so a reader always finds it.  Partitions
change one after another; readers who need all months of one version read the
publication itself (``publication.read_curated``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.schema import DATE_PART_COLUMNS
from vellum.sources import publication

# Table properties that say which version of which publication the table shows.
_PATH = "publication.path"
_VERSION = "publication.version"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{_quote(database)}.{_quote(table)}"


def _ddl_columns(fields: Sequence[T.StructField]) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in fields)


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(spark: SparkSession, database: str, table: str, path: str, partition_by: Sequence[str] = tuple(DATE_PART_COLUMNS)) -> str:
    """Make the table show the publication at ``path``; create it and its database if absent.

    Registering again gives the same table.  An existing table gets the
    publication's new columns; columns that the publication lacks read NULL.  A
    column of another type is an error, as such a table can't be changed in place.
    """
    version = publication.current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing is published at {path}")
    name = qualified(database, table)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    if not spark.catalog.tableExists(f"{database}.{table}"):
        spark.sql(
            f"CREATE TABLE {name} ({_ddl_columns(version.schema.fields)}) USING parquet "
            f"PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)}) LOCATION {_text(path)}"
        )
    sync_partitions(spark, database, table, path, partition_by)
    return f"{database}.{table}"


def sync_partitions(spark: SparkSession, database: str, table: str, path: str, partition_by: Sequence[str] = tuple(DATE_PART_COLUMNS)) -> None:
    """Bring columns and partitions in line with the current version at ``path``: add new, move replaced, drop vanished ones.

    The table remembers which version it shows, so only partitions that differ are touched.
    """
    version, name = publication.current_version(spark, path), qualified(database, table)
    has = {f.name: f.dataType for f in spark.table(f"{database}.{table}").schema.fields}
    other = [f.name for f in version.schema.fields if has.get(f.name, f.dataType) != f.dataType]
    if other:
        raise ValueError(f"{database}.{table} has other types for {', '.join(other)}; register the publication under another name")
    added = [f for f in version.schema.fields if f.name not in has]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_ddl_columns(added)})")

    shown = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    old = {}
    if shown.get(_PATH) == path and shown.get(_VERSION, "").isdigit():
        old = publication.read_version(spark, path, int(shown[_VERSION])).by_partition()
    elif shown.get(_PATH) is not None:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_text(path)}")
    wanted = version.by_partition()
    listed = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    location = lambda partition: f"{_spec(partition)} LOCATION {_text(path.rstrip('/') + '/' + wanted[partition])}"
    new, gone = sorted(wanted.keys() - listed), sorted(listed - wanted.keys())
    if new:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(location(p) for p in new)}")
    for p in sorted(wanted.keys() & listed):
        if old.get(p) != wanted[p]:
            spark.sql(f"ALTER TABLE {name} {_spec(p)} SET {location(p).removeprefix(_spec(p)).strip()}")
    if gone:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(_spec(p) for p in gone)}")
    # Last, so that a sync that was stopped is done again.
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({_text(_PATH)} = {_text(path)}, {_text(_VERSION)} = '{version.number}')")


def _spec(partition: str) -> str:
    """``PARTITION (...)`` for a partition named as its folder is."""
    pairs = [part.split("=", 1) for part in partition.split("/")]
    return "PARTITION (" + ", ".join(f"{_quote(c)} = {'NULL' if v == publication.DEFAULT_PARTITION else v}" for c, v in pairs) + ")"


def register_files(spark: SparkSession, database: str, table: str, path: str) -> str:
    """Create or replace an unpartitioned external table over the Parquet files at ``path``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")
    spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet")
    return f"{database}.{table}"


def listed_partitions(spark: SparkSession, database: str, table: str, partition_by: Sequence[str] = tuple(DATE_PART_COLUMNS)) -> DataFrame:
    """The catalog's partition list as typed columns; the default partition gives NULL."""
    parts = spark.sql(f"SHOW PARTITIONS {qualified(database, table)}")
    cols = []
    for c in partition_by:
        text = F.regexp_extract(F.col("partition"), rf"(?:^|/){c}=([^/]*)", 1)
        cols.append(text.try_cast("int").alias(c))
    return parts.select(*cols)


def partition_row_counts(spark: SparkSession, database: str, table: str, partition_by: Sequence[str] = tuple(DATE_PART_COLUMNS)) -> DataFrame:
    """One row per listed partition with the number of rows the table returns for it."""
    listed = listed_partitions(spark, database, table, partition_by)
    counts = spark.table(f"{database}.{table}").groupBy(*partition_by).agg(F.count(F.lit(1)).alias("row_count"))
    cond = [listed[c].eqNullSafe(counts[c]) for c in partition_by]
    return listed.join(counts, cond, "left").select(
        *[listed[c] for c in partition_by], F.coalesce(counts["row_count"], F.lit(0)).alias("row_count")
    )
