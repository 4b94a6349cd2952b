"""Anomaly alerts for landed files, each judged as it lands by its sender's earlier files.

Two streams run one after the other, each from its own checkpoint:

1. ``start_measuring`` reads the manifest of landed files.  Each batch flags the
   rows of its files, given the keys that earlier batches saw, and writes the row
   and bad-row counts of each file.  Only the new files' rows are read.
2. ``start_judging`` reads these counts.  Spark keeps one small state per sender:
   how many files it sent and what they held.  A file is compared with that state
   and then added to it, in order of landing.

A file's figures depend on its own rows and on earlier files, so later files,
other batch boundaries or a restart change none of them.  A batch's counts are
moved into place by one rename and never written again, and a repeated batch of the
second stream replaces what it wrote before, so each file is judged once.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vellum.operators.anomalies import MIN_FILES, RATE_FLOOR, SIZE_FLOOR, Z_LIMIT
from vellum.operators.verdicts import ISSUE
from vellum.schema import KEY_COLUMNS
from vellum.session import hadoop_fs
from vellum.streaming.batches import BATCH, in_few_tasks, read_landing, write_batch
from vellum.streaming.curation import flag_batch, keys_seen

log = logging.getLogger("vellum.streaming.file_alerts")

# What is taken for usual before a sender has a history: a share of bad rows, weighing as much as so many rows.
PRIOR_RATE = 0.05
PRIOR_ROWS = 500

MEASURES = "file_id bigint, file_path string, uploader string, landed_at timestamp, declared_rows bigint, rows bigint, bad bigint"
JUDGED = "file_id bigint, uploader string, rows bigint, bad bigint, earlier_files bigint, earlier_rows bigint, earlier_bad bigint, anomalous boolean, reasons string"

# Gives the landed rows of the files in a manifest batch.
ReadRows = Callable[[DataFrame], DataFrame]
Notify = Callable[[str, str], None]


@dataclass(frozen=True)
class FileAlertPaths:
    """Folders of one job, all under ``root``."""

    root: str

    @property
    def seen_keys(self) -> str:
        return f"{self.root}/seen_keys"

    @property
    def measures(self) -> str:
        return f"{self.root}/measures"

    @property
    def judged(self) -> str:
        return f"{self.root}/judged"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoint-{name}"


# --------------------------------------------------------------------------- counts of each file


def rows_of_files(raw: DataFrame) -> ReadRows:
    """Look up a batch's rows in ``raw`` by exact file path."""
    return lambda files: raw.join(files.select(F.col("file_path").alias("source_file")), "source_file", "left_semi").select(*raw.columns)


def _measure_batch(spark: SparkSession, files: DataFrame, batch_id: int, read_rows: ReadRows, paths: FileAlertPaths) -> None:
    target = f"{paths.measures}/batch-{batch_id:010d}"
    fs, done = hadoop_fs(spark, target)
    if fs.exists(done):
        return  # a restart repeats the last batch
    flagged = flag_batch(spark, read_rows(files), batch_id, paths.seen_keys).select("source_file", ISSUE, *KEY_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(keys_seen(in_few_tasks(flagged)), paths.seen_keys, batch_id)
        counts = flagged.groupBy(F.col("source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("rows"), F.count(ISSUE).alias("bad"))
        measured = files.join(counts, "file_path", "left").fillna(0, ["rows", "bad"])
        draft = f"{paths.root}/measured-{uuid.uuid4().hex[:12]}"
        measured.select(*[c.strip().split(" ")[0] for c in MEASURES.split(",")]).coalesce(1).write.parquet(draft)
    finally:
        flagged.unpersist()
    fs.mkdirs(done.getParent())
    fs.rename(hadoop_fs(spark, draft)[1], done)


def start_measuring(spark: SparkSession, manifest: DataFrame, read_rows: ReadRows, paths: FileAlertPaths) -> StreamingQuery:
    """Count the rows and bad rows of each file of the ``manifest`` stream."""
    writer = manifest.writeStream.option("checkpointLocation", paths.checkpoint("measures"))
    return writer.foreachBatch(lambda files, batch_id: _measure_batch(spark, files, batch_id, read_rows, paths)).trigger(availableNow=True).start()


# --------------------------------------------------------------------------- judgement by sender


@dataclass
class SenderHistory:
    """What a sender delivered so far; sizes are kept as the sum and the sum of squares of ln(1 + rows)."""

    files: int = 0
    rows: int = 0
    bad: int = 0
    size_sum: float = 0.0
    size_squares: float = 0.0

    def reasons(self, rows: int, bad: int, declared: int | None) -> list[str]:
        """Why a file with these counts departs from the history; the first file is judged by what is usual for all."""
        found = []
        if rows:
            usual = (self.bad + PRIOR_RATE * PRIOR_ROWS) / (self.rows + PRIOR_ROWS)
            spread = max(math.sqrt(usual * (1 - usual) / rows), RATE_FLOOR)
            if bad / rows > usual + Z_LIMIT * spread:
                found.append("bad_rate_high")
        if self.files >= MIN_FILES:
            mean = self.size_sum / self.files
            spread = max(math.sqrt(max(self.size_squares / self.files - mean**2, 0)), SIZE_FLOOR)
            if abs(math.log1p(rows) - mean) > Z_LIMIT * spread:
                found.append("size_large" if math.log1p(rows) > mean else "size_small")
        if declared is not None and declared != rows:
            found.append("declared_rows_mismatch")
        return found

    def add(self, rows: int, bad: int) -> None:
        size = math.log1p(rows)
        self.files, self.rows, self.bad = self.files + 1, self.rows + rows, self.bad + bad
        self.size_sum, self.size_squares = self.size_sum + size, self.size_squares + size**2


_HISTORY = "files bigint, rows bigint, bad bigint, size_sum double, size_squares double"


def _judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Judge a sender's new files in order of landing; a batch's manifest lines of one sender are held together."""
    history = SenderHistory(*state.get) if state.exists else SenderHistory()
    files = pd.concat(list(batches)).sort_values(["landed_at", "file_path"])
    judged = []
    for f in files.astype({"rows": object, "bad": object}).itertuples():
        declared = None if pd.isna(f.declared_rows) else int(f.declared_rows)
        reasons = history.reasons(f.rows, f.bad, declared)
        judged.append((f.file_id, f.uploader, f.rows, f.bad, history.files, history.rows, history.bad, bool(reasons), ",".join(reasons)))
        history.add(f.rows, f.bad)
    state.update(astuple(history))
    yield pd.DataFrame(judged, columns=[c.strip().split(" ")[0] for c in JUDGED.split(",")])


def _record_batch(judged: DataFrame, batch_id: int, paths: FileAlertPaths, notify: Notify) -> None:
    write_batch(judged, paths.judged, batch_id)
    anomalous = judged.sparkSession.read.schema(f"{JUDGED}, {BATCH} bigint").parquet(paths.judged).where((F.col(BATCH) == batch_id) & F.col("anomalous"))
    for f in anomalous.toLocalIterator():
        notify(f"Landed file {f.file_id} departs from what {f.uploader} usually sends", f"{f.rows} rows, {f.bad} bad: {f.reasons}")


def log_alert(subject: str, message: str) -> None:
    log.warning("%s: %s", subject, message)


def start_judging(spark: SparkSession, paths: FileAlertPaths, notify: Notify = log_alert) -> StreamingQuery:
    """Judge each measured file, write it with its sender's earlier figures, and send one alert for each anomalous one.

    A restart after a stop between the write and the alerts sends that batch's alerts again.
    """
    measured = read_landing(spark, f"{paths.measures}/*", spark.createDataFrame([], MEASURES).schema)
    judged = measured.groupBy("uploader").applyInPandasWithState(_judge, JUDGED, _HISTORY, "append", GroupStateTimeout.NoTimeout)
    writer = judged.writeStream.option("checkpointLocation", paths.checkpoint("judged")).outputMode("append")
    return writer.foreachBatch(lambda df, batch_id: _record_batch(df, batch_id, paths, notify)).trigger(availableNow=True).start()


def read_judged_files(spark: SparkSession, paths: FileAlertPaths) -> DataFrame:
    """All judged files."""
    return spark.read.schema(JUDGED).parquet(paths.judged).drop(BATCH)
