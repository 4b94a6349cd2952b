"""Landed files whose bad-row mix or size departs from what their sender usually delivers.

Each file of the manifest gets its row count and its rates of the three
verdicts (missing drawing number, missing client, duplicate key).  Each sender
(``uploader``) gets a baseline from all its files: the median and the median
absolute deviation (MAD) of every measure, from ``percentile_approx``.  Those
are sketches merged across tasks, so a sender with a third of all files costs
no more shuffle than any other.  A file's departure on a measure is its
modified z-score ``(x - median) / (1.4826 * MAD)``, with the scale floored so
that a sender whose files are all alike still tolerates small changes: one
percentage point for rates, and a tenth of a log step for the size, measured
as ``ln(1 + rows)``.  A score above 3.5 in absolute value flags the file.

Files of a sender with fewer than ``min_files`` files are judged by the baseline
of all files.  A file whose declared row count differs from the rows that
arrived is always flagged; an undeclared count is unknown, not a difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.operators.verdicts import DUPLICATE_LABEL, ISSUE

Z_LIMIT = 3.5
MAD_TO_SIGMA = 1.4826
RATE_FLOOR = 0.01
SIZE_FLOOR = 0.1
MIN_FILES = 5
ALL_SENDERS = "\0all"

_MEASURES = {
    "bad_rate": RATE_FLOOR,
    "missing_number_rate": RATE_FLOOR,
    "missing_client_rate": RATE_FLOOR,
    "duplicate_rate": RATE_FLOOR,
    "log_rows": SIZE_FLOOR,
}


def file_measures(flagged: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows and verdict rates per manifest file; files without rows get zeros."""
    issue = F.col(ISSUE)
    per_file = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(issue).alias("bad"),
        F.count(F.when(issue == "missing_drawing_number", F.lit(1))).alias("missing_number"),
        F.count(F.when(issue == "missing_client_name", F.lit(1))).alias("missing_client"),
        F.count(F.when(issue == DUPLICATE_LABEL, F.lit(1))).alias("duplicates"),
    )
    files = manifest.select("file_id", "file_path", "uploader", "landed_at", "declared_rows")
    joined = files.join(per_file, files["file_path"] == per_file["source_file"], "left").drop("source_file")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")

    def rate(c: str) -> Column:
        return F.coalesce(F.try_divide(F.col(c).cast("double"), rows.cast("double")), F.lit(0.0))

    return joined.select(
        "file_id",
        "file_path",
        "uploader",
        "landed_at",
        rows.alias("rows"),
        "declared_rows",
        rate("bad").alias("bad_rate"),
        rate("missing_number").alias("missing_number_rate"),
        rate("missing_client").alias("missing_client_rate"),
        rate("duplicates").alias("duplicate_rate"),
        F.log1p(rows.cast("double")).alias("log_rows"),
    )


def sender_baselines(measures: DataFrame) -> DataFrame:
    """Per sender: file count, and median and MAD of every measure."""
    medians = measures.groupBy("uploader").agg(
        F.count(F.lit(1)).alias("sender_files"),
        *[F.percentile_approx(m, 0.5).alias(f"_med_{m}") for m in _MEASURES],
    )
    deviations = measures.join(medians, "uploader").select(
        "uploader", *[F.abs(F.col(m) - F.col(f"_med_{m}")).alias(f"_dev_{m}") for m in _MEASURES]
    )
    mads = deviations.groupBy("uploader").agg(*[F.percentile_approx(f"_dev_{m}", 0.5).alias(f"_mad_{m}") for m in _MEASURES])
    return medians.join(mads, "uploader")


def file_anomalies(flagged: DataFrame, manifest: DataFrame, z_limit: float = Z_LIMIT, min_files: int = MIN_FILES) -> DataFrame:
    """Every manifest file with its measures, its sender's medians, scores and the reasons it is flagged."""
    measures = file_measures(flagged, manifest)
    # Senders with too few files to have a norm of their own are judged by that of all files.
    files = measures.groupBy("uploader").agg(F.count(F.lit(1)).alias("sender_files"))
    measures = measures.join(files.withColumnRenamed("uploader", "_sender"), F.col("uploader").eqNullSafe(F.col("_sender")))
    own = F.col("uploader").isNotNull() & (F.col("sender_files") >= min_files)
    baselines = sender_baselines(measures.where(own)).unionByName(sender_baselines(measures.withColumn("uploader", F.lit(ALL_SENDERS))))
    baselines = baselines.drop("sender_files").withColumnRenamed("uploader", "_peers")
    scored = measures.join(baselines, F.when(own, F.col("uploader")).otherwise(F.lit(ALL_SENDERS)) == F.col("_peers"))
    has_baseline = F.lit(True)
    scores, reasons = {}, []
    for m, floor in _MEASURES.items():
        scale = F.greatest(F.col(f"_mad_{m}") * F.lit(MAD_TO_SIGMA), F.lit(floor))
        scores[m] = (F.col(m) - F.col(f"_med_{m}")) / scale
    for m in ("bad_rate", "missing_number_rate", "missing_client_rate", "duplicate_rate"):
        reasons.append(F.when(has_baseline & (scores[m] > F.lit(z_limit)), F.lit(f"{m}_high")))
    reasons.append(F.when(has_baseline & (scores["log_rows"] > F.lit(z_limit)), F.lit("size_large")))
    reasons.append(F.when(has_baseline & (scores["log_rows"] < F.lit(-z_limit)), F.lit("size_small")))
    reasons.append(F.when(F.col("declared_rows") != F.col("rows"), F.lit("declared_rows_mismatch")))
    found = F.filter(F.array(*reasons), lambda r: r.isNotNull())
    mix_score = F.greatest(*[scores[m] for m in ("bad_rate", "missing_number_rate", "missing_client_rate", "duplicate_rate")])
    return scored.select(
        "file_id",
        "file_path",
        "uploader",
        "landed_at",
        "rows",
        "declared_rows",
        "bad_rate",
        "missing_number_rate",
        "missing_client_rate",
        "duplicate_rate",
        "sender_files",
        F.expm1(F.col("_med_log_rows")).alias("sender_median_rows"),
        F.col("_med_bad_rate").alias("sender_median_bad_rate"),
        F.when(has_baseline, mix_score).alias("mix_score"),
        F.when(has_baseline, scores["log_rows"]).alias("size_score"),
        (F.size(found) > 0).alias("is_anomaly"),
        found.alias("reasons"),
    )
