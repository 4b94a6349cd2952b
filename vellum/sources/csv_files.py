"""CSV sinks and sources of the raw zone, the quarantine and query exports.

Every CSV sink keeps values exactly: Spark's CSV writer trims surrounding spaces
unless told not to.  NULL is written as an empty field and empty text as ``""``,
so the two read back apart; landed export files write both as an empty field.  Quotes inside
values are doubled (``escape='"'``), the convention of Python's ``csv`` module
and of the export files, and timestamps keep their microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.schema import EXPORT_COLUMNS, EXPORT_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# A quoted empty field ("") reads as this marker and then as empty text, while an
# unquoted empty field reads as NULL.
_EMPTY_MARK = "\u0000"

# Options shared by every CSV sink and source of the library.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str) -> None:
    """Replace ``path`` with ``df`` as CSV with a header, values untrimmed."""
    writer = df.write.mode("overwrite").options(**{**CSV_OPTIONS, **options})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, enforce_header: bool = True) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a fixed schema and no type inference.

    With ``enforce_header`` every file's header must name the schema's data
    columns in order, and a line with the wrong number of fields fails the read.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).schema(schema)
    if enforce_header:
        reader = reader.option("enforceSchema", "false").option("mode", "FAILFAST")
    df = reader.csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_quarantine(quarantined: DataFrame, path: str) -> None:
    """Replace the quarantine with the bad rows and their reason, even when there are none."""
    write_csv(quarantined, path)


def land_raw_csv(rows: DataFrame, root: str, file_col: str = "source_file", columns: Sequence[str] = tuple(EXPORT_COLUMNS)) -> None:
    """Land rows in the raw zone: one CSV file with header per distinct ``file_col``.

    Files go to ``root/<file_col>=<value>/``.  Rows are hash-partitioned by file,
    so all rows of a file are written by one task into one file while the files
    themselves spread over the cluster.
    """
    (
        rows.select(*[F.col(c) for c in columns], F.col(file_col))
        .repartition(F.col(file_col))
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("emptyValue", "")
        .partitionBy(file_col)
        .csv(root)
    )


def _check_header_case(spark: SparkSession, root: str) -> None:
    """Raise for a file whose header names the export columns in other letter case, which Spark's own check lets pass."""
    header = ",".join(EXPORT_COLUMNS)
    lines = spark.read.option("recursiveFileLookup", "true").text(root)
    line = F.translate("value", '"\ufeff', "")
    wrong = lines.where((F.lower(line) == header) & (line != header)).select("_metadata.file_path").first()
    if wrong is not None:
        raise ValueError(f"{wrong[0]}: the header differs from the export columns in letter case")


def read_raw_csv(spark: SparkSession, root: str, file_col: str = "source_file") -> DataFrame:
    """Read landed export files: 15 text columns bound by header name, plus the file they came from.

    A file whose header is not exactly the 15 export names in order, or a line
    with the wrong field count, stops the read with an error naming the file.
    """
    _check_header_case(spark, root)
    schema = T.StructType(EXPORT_SCHEMA.fields + [T.StructField(file_col, T.StringType(), True)])
    return read_csv(spark, root, schema).select(*EXPORT_COLUMNS, file_col)


def landed_file_counts(spark: SparkSession, root: str, file_col: str = "source_file") -> DataFrame:
    """Rows written per landed file, counted from the files themselves."""
    return read_raw_csv(spark, root, file_col).groupBy(file_col).agg(F.count(F.lit(1)).alias("rows"))


def export_result(df: DataFrame, path: str) -> DataFrame:
    """Store a query result as CSV with header at ``path``, replacing it, and return it read back.

    NULL and empty text are both written as an empty field and read back as NULL.
    """
    write_csv(df, path, emptyValue="")
    return read_csv(df.sparkSession, path, df.schema)
