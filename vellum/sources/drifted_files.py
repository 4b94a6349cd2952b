"""Export files whose headers rename, move or lack columns, read into the export schema.

A header name means the export column that it equals after trimming spaces, in any
letter case and with spaces for underscores.  Names that mean no export column are
skipped, and export columns that no name means are NULL.  Files that can't be read
without guessing are set aside whole: two names mean one column, or none means the
drawing number.

Headers come from the manifest of landed files, so the files themselves are read once.
Fields are read by position and then picked by what the file's header says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.functions.columns import strip_spaces
from vellum.schema import EXPORT_COLUMNS, EXPORT_HEADER
from vellum.sources.csv_files import CSV_OPTIONS

SET_ASIDE = "reason"
_MEANINGS = "_vellum_meanings"


def header_meanings(header: Column) -> Column:
    """For each name of a header line, the name in the form that export columns have."""
    return F.transform(F.split(header, ",", -1), lambda name: F.lower(F.replace(strip_spaces(name), F.lit(" "), F.lit("_"))))


def file_headers(manifest: DataFrame) -> DataFrame:
    """Each listed file's header, that of the least ``file_id`` if it is listed several times, and why it is set aside, if so."""
    files = manifest.groupBy(F.col("file_path").alias("source_file")).agg(F.min(F.struct("file_id", "header")).alias("_first"))
    files = files.select("source_file", header_meanings(F.coalesce("_first.header", F.lit(EXPORT_HEADER))).alias(_MEANINGS))
    times = lambda column: F.size(F.filter(_MEANINGS, lambda name: name == column))
    twice = F.concat_ws(", ", *[F.when(times(c) > 1, F.lit(c)) for c in EXPORT_COLUMNS])
    reason = F.when(twice != "", F.concat(F.lit("several names mean "), twice)).when(times("drawing_number") == 0, F.lit("no name means drawing_number"))
    return files.withColumn(SET_ASIDE, reason)


def set_aside_files(manifest: DataFrame) -> DataFrame:
    """The listed files that :func:`read_drifted_csv` gives no rows of, each with its reason."""
    return file_headers(manifest).where(F.col(SET_ASIDE).isNotNull()).select("source_file", SET_ASIDE)


def read_drifted_csv(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """One row per data line of the files under ``root/source_file=<path>/``: the export columns and ``source_file``.

    Values are text, kept exactly; empty fields are NULL.  Files that the manifest
    doesn't list are taken to have the export header.
    """
    headers = file_headers(manifest)
    widest = headers.agg(F.max(F.size(_MEANINGS))).first()[0] or 0
    fields = [f"_c{i}" for i in range(max(widest, len(EXPORT_COLUMNS)))]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*fields, "source_file"]])
    # Without a check of the header, Spark skips it and binds the fields by position.
    lines = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "true").schema(schema).csv(root)
    lines = lines.join(headers, "source_file", "left").where(F.col(SET_ASIDE).isNull())
    lines = lines.withColumn(_MEANINGS, F.coalesce(_MEANINGS, F.array(*[F.lit(c) for c in EXPORT_COLUMNS])))
    place = lambda column: F.array_position(_MEANINGS, column)
    value = lambda column: F.nullif(F.get(F.array(*fields), (place(column) - 1).cast("int")), F.lit(""))
    return lines.select(*[value(c).alias(c) for c in EXPORT_COLUMNS], "source_file")
