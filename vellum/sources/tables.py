"""Readers for the landed drawing tables stored as Parquet.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder.  The
readers only name a file; selecting columns and filtering later lets Catalyst
prune the scan and push predicates into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def drawing_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw revision rows: 15 export columns as text, plus source_file and landed_at."""
    return read_table(spark, folder, "drawing_revisions")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of landed export files."""
    return read_table(spark, folder, "landed_files")


def revision_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Change feed from the document system."""
    return read_table(spark, folder, "revision_updates")


def client_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Client master."""
    return read_table(spark, folder, "client_accounts")


def engineers(spark: SparkSession, folder: str) -> DataFrame:
    """Engineer roster."""
    return read_table(spark, folder, "engineers")
