"""Alerts for revisions still pending when the time for their approval is over.

Two streams are read as one: landed revision rows, in landing order, and changes, as
they are received.  Each micro-batch

1. flags its rows, given the keys that earlier batches saw, and adds the clean ones that
   are pending to the table of watched revisions, with the time when each falls due;
2. adds the decisions among its changes (approved, rejected, superseded or withdrawn);
3. moves the clock on to the latest time in either stream, and writes an alert for each
   watched revision that fell due since the last batch and has no decision by then.

So a revision is looked at once, when it falls due, and the driver only gets the clock.
Spark's checkpoint holds what was read; the watched revisions, decisions and clock lie
in tables by batch, and a repeated batch replaces what it wrote.  A decision may still
arrive after the alert though it was received before it, where one stream runs ahead of
the other; readers no longer get such an alert.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vellum.functions.columns import iso_date
from vellum.operators.verdicts import ISSUE
from vellum.schema import KEY_COLUMNS
from vellum.streaming.batches import BATCH, earlier_batches, in_few_tasks, write_batch
from vellum.streaming.curation import flag_batch, keys_seen

PENDING = "Pending Approval"
DECIDED = ["Approved", "Rejected", "Superseded"]
APPROVAL_DAYS = 14

WATCHED = "drawing_number string, revision string, client_name string, issued_date date, alert_at timestamp"
DECISIONS = "drawing_number string, revision string, decided_at timestamp"


@dataclass(frozen=True)
class OverduePaths:
    """Folders of one job, all under ``root``."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def due_time(issued: Column, landed_at: Column, days: int = APPROVAL_DAYS) -> Column:
    """The midnight (UTC) that ends the last day for the approval, or the landing time if later."""
    midnight = F.timestamp_micros((F.unix_date(issued) + days + 1).cast("bigint") * 86_400_000_000)
    return F.greatest(midnight, landed_at)


def watched_revisions(clean: DataFrame, days: int = APPROVAL_DAYS) -> DataFrame:
    """Pending revisions with a valid issue date and the time when each falls due."""
    issued = iso_date("issued_date")
    pending = clean.where((F.col("status") == PENDING) & issued.isNotNull())
    return pending.select(*KEY_COLUMNS, "client_name", issued.alias("issued_date"), due_time(issued, F.col("landed_at"), days).alias("alert_at"))


def first_decisions(decisions: DataFrame) -> DataFrame:
    """When each revision was first decided on, of however many decisions and redeliveries."""
    return decisions.groupBy(*KEY_COLUMNS).agg(F.min("decided_at").alias("decided_at"))


def _undecided(due: DataFrame, decisions: DataFrame) -> DataFrame:
    """``due`` with the first decision on each revision, if it came after it fell due; others are left out."""
    first = first_decisions(decisions).select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(KEY_COLUMNS)], "decided_at")
    rows = due.join(first, [F.col(k) == F.col(f"_k{i}") for i, k in enumerate(KEY_COLUMNS)], "left")
    return rows.where(F.col("decided_at").isNull() | (F.col("decided_at") > F.col("alert_at"))).select(*due.columns, "decided_at")


def _read(spark: SparkSession, paths: OverduePaths, name: str, columns: str, batch_id: int) -> DataFrame:
    """Rows of all batches up to ``batch_id``."""
    return earlier_batches(spark, paths.table(name), batch_id + 1, spark.createDataFrame([], columns).schema)


def _watch_batch(spark: SparkSession, arrived: DataFrame, batch_id: int, paths: OverduePaths, days: int) -> None:
    rows = arrived.where("_row IS NOT NULL").select("_row.*")
    changes = arrived.where("_change IS NOT NULL").select("_change.*")
    flagged = flag_batch(spark, rows, batch_id, paths.table("seen_keys"))
    flagged = flagged.select(*KEY_COLUMNS, "client_name", "status", "issued_date", "landed_at", ISSUE).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(watched_revisions(flagged.where(F.col(ISSUE).isNull()), days), paths.table("watched"), batch_id)
        write_batch(keys_seen(in_few_tasks(flagged)), paths.table("seen_keys"), batch_id)
    finally:
        flagged.unpersist()
    decided = changes.where((F.col("op") == "D") | F.col("status").isin(DECIDED)).withColumn("decided_at", F.col("received_at"))
    write_batch(first_decisions(decided), paths.table("decisions"), batch_id)

    earlier = earlier_batches(spark, paths.table("clock"), batch_id, spark.createDataFrame([], "latest timestamp").schema)
    times = arrived.select(F.greatest("_row.landed_at", "_change.received_at").alias("latest"))
    latest_of = lambda df: df.agg(F.unix_micros(F.max("latest"))).first()[0]
    before, now = latest_of(earlier), latest_of(times)
    clock = max((t for t in (before, now) if t is not None), default=None)
    at = lambda micros: F.timestamp_micros(F.lit(micros).cast("bigint"))

    watched = _read(spark, paths, "watched", WATCHED, batch_id).where(F.col("alert_at") <= at(clock))
    due = watched if before is None else watched.where((F.col(BATCH) == batch_id) | (F.col("alert_at") > at(before)))
    alerts = _undecided(due.drop(BATCH), _read(spark, paths, "decisions", DECISIONS, batch_id))
    write_batch(alerts.drop("decided_at"), paths.table("alerts"), batch_id)
    write_batch(spark.range(1).select(at(clock).alias("latest")), paths.table("clock"), batch_id)


def start_overdue_stream(spark: SparkSession, rows: DataFrame, changes: DataFrame, paths: OverduePaths, days: int = APPROVAL_DAYS) -> StreamingQuery:
    """Watch the ``rows`` and ``changes`` streams until both are read, and write an alert for each overdue revision."""
    row, change = F.struct(*rows.columns), F.struct(*changes.columns)
    arrived = rows.select(row.alias("_row")).unionByName(changes.select(change.alias("_change")), allowMissingColumns=True)
    writer = arrived.writeStream.option("checkpointLocation", paths.table("checkpoint"))
    return writer.foreachBatch(lambda df, batch_id: _watch_batch(spark, df, batch_id, paths, days)).trigger(availableNow=True).start()


def read_overdue_alerts(spark: SparkSession, paths: OverduePaths) -> DataFrame:
    """All alerts, each with the first decision that came after it, if any."""
    last = 2**62
    alerts = _read(spark, paths, "alerts", WATCHED, last).drop(BATCH)
    return _undecided(alerts, _read(spark, paths, "decisions", DECISIONS, last))
