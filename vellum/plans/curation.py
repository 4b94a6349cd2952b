"""The cleaning run: read, flag, quarantine, alert, gate, publish, register.

Order of side effects
---------------------
1. Log the input schema and a 5-row preview.
2. Flag every row and write the flagged rows once to a staging table in the
   shared work folder, split by verdict class.  Every later step reads that
   table, so the verdict shuffle runs once, the quarantine and the publication
   always agree, and a lost executor costs a re-read rather than a re-shuffle.
3. Count the staged verdicts (one column, partial aggregation).
4. Replace the quarantine with the bad rows, even when there are none.
5. Send one alert when any row is bad, below the threshold too.
6. Fail with the metrics when the bad rate is above the threshold; the
   previous publication stays as it was.
7. Refuse an empty input: overwriting would delete the publication.
8. Replace the whole publication with the clean rows, month-partitioned, in one step.
9. Register the table over the publication and sync its partition list.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators.metrics import (
    DEFAULT_THRESHOLD,
    EmptyInputError,
    QualityGateError,
    RunMetrics,
    alert_message,
    check_gate,
    run_summary,
)
from vellum.operators.verdicts import ISSUE, add_date_parts, flag_rows
from vellum.schema import DATE_PART_COLUMNS, KEY_COLUMNS, REQUIRED_COLUMNS
from vellum.session import hadoop_fs, shuffles_dropped, unsorted_partitions, work_path
from vellum.sources import catalog, csv_files, publication

log = logging.getLogger("vellum.curation")

Notify = Callable[[str, str], None]

_CLASS = "_vellum_clean"


@dataclass(frozen=True)
class CurationConfig:
    """Where a run reads and writes, and the rules it applies."""

    publication_path: str
    quarantine_path: str
    database: str = "drawings"
    table: str = "revisions"
    required: Sequence[str] = tuple(REQUIRED_COLUMNS)
    keys: Sequence[str] = tuple(KEY_COLUMNS)
    order_by: Sequence[str] | None = None
    date_col: str = "issued_date"
    partition_by: Sequence[str] = tuple(DATE_PART_COLUMNS)
    threshold: float = DEFAULT_THRESHOLD
    allow_empty: bool = False
    register: bool = True

    def __post_init__(self):
        a = self.publication_path.rstrip("/") + "/"
        b = self.quarantine_path.rstrip("/") + "/"
        if a.startswith(b) or b.startswith(a):
            raise ValueError("publication and quarantine paths must not overlap")


@dataclass
class RunResult:
    metrics: RunMetrics
    alert: tuple[str, str] | None
    published: bool
    table: str | None = None
    preview: list = field(default_factory=list)


def preview(df: DataFrame, n: int = 5) -> list:
    """Log the schema and ``n`` rows in no set order; return the rows."""
    log.info("input schema: %s", df.schema.simpleString())
    rows = df.limit(n).collect()
    for row in rows:
        log.info("preview: %s", row)
    return rows


def stage_flagged(spark: SparkSession, flagged: DataFrame, issue_col: str = ISSUE) -> tuple[DataFrame, str]:
    """Write the flagged rows once, split into clean and bad folders, and read them back."""
    path = work_path(spark, "flagged")
    marked = flagged.withColumn(_CLASS, F.col(issue_col).isNull())
    with shuffles_dropped(spark), unsorted_partitions(spark):
        marked.write.partitionBy(_CLASS).parquet(path)
    staged = spark.read.schema(marked.schema).parquet(path)
    return staged, path


def stage_rows(spark: SparkSession, df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` once to a new folder in the shared work area and read it back.

    Later steps read the written copy, so its lineage ends here and a lost
    executor costs a re-read of these files rather than a recomputation.
    """
    path = work_path(spark, name)
    with shuffles_dropped(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def drop_path(spark: SparkSession, path: str) -> None:
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def run_curation(spark: SparkSession, raw: DataFrame, config: CurationConfig, notify: Notify | None = None) -> RunResult:
    """Run the whole cleaning job over ``raw``; raise :class:`QualityGateError` when the gate fails."""
    for reserved in (ISSUE, _CLASS):
        if reserved in raw.columns:
            raise ValueError(f"input already has a column named {reserved!r}")
    rows = preview(raw)
    flagged = flag_rows(raw, required=config.required, keys=config.keys, order_by=config.order_by)
    staged, staging_path = stage_flagged(spark, flagged)
    try:
        metrics = RunMetrics.collect(run_summary(staged, config.threshold))
        log.info(metrics.log_line())

        bad = staged.where(~F.col(_CLASS)).drop(_CLASS)
        csv_files.write_quarantine(bad, config.quarantine_path)

        alert = alert_message(metrics, config.quarantine_path)
        if alert is not None and notify is not None:
            notify(*alert)

        check_gate(metrics, config.threshold, config.quarantine_path)
        if metrics.total_count == 0 and not config.allow_empty:
            raise EmptyInputError("the input holds no rows; refusing to replace the publication")

        clean = staged.where(F.col(_CLASS)).drop(_CLASS, ISSUE)
        clean = add_date_parts(clean, config.date_col)
        publication.write_curated(clean, config.publication_path, config.partition_by, rows=metrics.total_count - metrics.bad_count)

        table = None
        if config.register:
            table = catalog.register_table(spark, config.database, config.table, config.publication_path, config.partition_by)
        return RunResult(metrics=metrics, alert=alert, published=True, table=table, preview=rows)
    finally:
        drop_path(spark, staging_path)


def curate_or_keep(spark: SparkSession, raw: DataFrame, config: CurationConfig, notify: Notify | None = None) -> DataFrame:
    """Run the job and return the rows it published.

    A run that fails its gate, or has no input, published none; the files of the
    previous publication stay as they were.
    """
    try:
        run_curation(spark, raw, config, notify)
    except (QualityGateError, EmptyInputError) as err:
        log.warning("run did not publish: %s", err)
        return spark.createDataFrame([], add_date_parts(raw, config.date_col).schema)
    return publication.read_curated(spark, config.publication_path, config.partition_by).select(
        *raw.columns, *config.partition_by
    )


def republish(spark: SparkSession, raw: DataFrame, config: CurationConfig, months) -> None:
    """Re-clean and replace only the chosen (year, month) partitions of the publication.

    Verdicts are computed over the whole input, so duplicates across months are
    still found.  Chosen months that no longer hold clean rows are removed.
    """
    months = [tuple(int(v) for v in ym) for ym in months]
    flagged = flag_rows(raw, required=config.required, keys=config.keys, order_by=config.order_by)
    y, m = config.partition_by
    chosen = None
    for yy, mm in months:
        cond = (F.col(y) == F.lit(yy)) & (F.col(m) == F.lit(mm))
        chosen = cond if chosen is None else chosen | cond
    clean = add_date_parts(flagged.where(F.col(ISSUE).isNull()).drop(ISSUE), config.date_col)
    fresh = clean.where(chosen) if chosen is not None else clean.limit(0)
    publication.replace_partitions(fresh, config.publication_path, months, config.partition_by)
    if config.register:
        catalog.sync_partitions(spark, config.database, config.table, config.publication_path, config.partition_by)
