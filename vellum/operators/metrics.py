"""Run metrics, the quality alert and the failure gate of a cleaning run.

The counts are one aggregate over the flagged rows, computed partially in every
task; only the one-row summary reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.operators.verdicts import DUPLICATE_LABEL, ISSUE

DEFAULT_THRESHOLD = 0.10

ALERT_SUBJECT = "Drawing metadata pipeline - data quality issues found"

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("total_count", T.LongType(), False),
        T.StructField("bad_count", T.LongType(), False),
        T.StructField("missing_number_count", T.LongType(), False),
        T.StructField("missing_client_count", T.LongType(), False),
        T.StructField("duplicate_count", T.LongType(), False),
        T.StructField("bad_rate", T.DoubleType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)

ALERT_SCHEMA = T.StructType(
    [T.StructField("subject", T.StringType(), False), T.StructField("message", T.StringType(), False)]
)


def run_summary(flagged: DataFrame, threshold: float = DEFAULT_THRESHOLD, issue_col: str = ISSUE, by: Sequence[str] = ()) -> DataFrame:
    """One row: total, bad and per-reason counts, bad rate (0 for no rows) and the gate outcome.

    A global aggregate always yields exactly one row, also for an empty input.  With ``by``
    there is one for each of its values.
    """
    issue = F.col(issue_col)

    def count_of(label: str):
        return F.count(F.when(issue == F.lit(label), F.lit(1)))

    counts = flagged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count(issue).alias("bad_count"),
        count_of("missing_drawing_number").alias("missing_number_count"),
        count_of("missing_client_name").alias("missing_client_count"),
        count_of(DUPLICATE_LABEL).alias("duplicate_count"),
    )
    rate = F.coalesce(F.try_divide(F.col("bad_count").cast("double"), F.col("total_count").cast("double")), F.lit(0.0))
    return counts.withColumn("bad_rate", rate).withColumn("passed", F.col("bad_rate") <= F.lit(threshold))


@dataclass(frozen=True)
class RunMetrics:
    """The summary of one run, on the driver."""

    total_count: int
    bad_count: int
    missing_number_count: int
    missing_client_count: int
    duplicate_count: int
    bad_rate: float
    passed: bool

    @classmethod
    def collect(cls, summary: DataFrame) -> "RunMetrics":
        return cls.of(summary.first())

    @classmethod
    def of(cls, row: Row) -> "RunMetrics":
        return cls(**{f: row[f] for f in cls.__dataclass_fields__})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        values = tuple(getattr(self, f.name) for f in SUMMARY_SCHEMA.fields)
        return spark.createDataFrame([values], SUMMARY_SCHEMA)

    @property
    def percent(self) -> str:
        """The bad rate as a percentage with two decimals, rounded half to even (1/32 gives 3.12%)."""
        return f"{self.bad_rate:.2%}"

    def log_line(self) -> str:
        return (
            f"rows={self.total_count} rejected={self.bad_count} ({self.percent}): no number {self.missing_number_count}, "
            f"no client {self.missing_client_count}, repeated key {self.duplicate_count}"
        )


class QualityGateError(RuntimeError):
    """A run stopped because its bad rate is above the threshold; carries the metrics and the quarantine path."""

    def __init__(self, metrics: RunMetrics, threshold: float, quarantine_path: str | None = None):
        self.metrics = metrics
        self.threshold = threshold
        self.quarantine_path = quarantine_path
        where = f"; rejected rows are in {quarantine_path}" if quarantine_path else ""
        super().__init__(f"nothing published, limit {threshold:.2%} exceeded: {metrics.log_line()}{where}")


class EmptyInputError(RuntimeError):
    """A run was refused because its input holds no rows."""


def alert_message(metrics: RunMetrics, quarantine_path: str) -> tuple[str, str] | None:
    """Subject and message of the alert, or None when no row is bad.

    The alert is sent whenever any row is bad, below the failure threshold too.
    """
    if metrics.bad_count <= 0:
        return None
    message = "\n".join(
        [
            f"Data quality check flagged {metrics.bad_count} of {metrics.total_count} records "
            f"({metrics.percent}) in this pipeline run.",
            f"Quarantined records written to: {quarantine_path}",
            "Please review.",
        ]
    )
    return ALERT_SUBJECT, message


def quality_alert(spark: SparkSession, summary: DataFrame, quarantine_path: str) -> DataFrame:
    """The alert as a DataFrame: one row (subject, message), or none when no row is bad.

    The rate is formatted on the driver from the one-row summary, as Python rounds
    the exact binary value half to even and Java's formatter does not.
    """
    alert = alert_message(RunMetrics.collect(summary), quarantine_path)
    return spark.createDataFrame([alert] if alert else [], ALERT_SCHEMA)


def check_gate(metrics: RunMetrics, threshold: float = DEFAULT_THRESHOLD, quarantine_path: str | None = None) -> None:
    """Raise :class:`QualityGateError` when the bad rate is strictly above ``threshold``."""
    if metrics.bad_rate > threshold:
        raise QualityGateError(metrics, threshold, quarantine_path)
