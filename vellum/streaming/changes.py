"""The revision change feed as a stream: daily change counts and a current-state merge.

Daily counts with a two-day watermark
-------------------------------------
The watermark is the greatest ``received_at`` seen minus two days.  Changes
arrive in ``received_at`` order, so when a change arrives the greatest time
seen is its own ``received_at``; the change is late when the UTC day of its
``changed_at`` has already closed, that is when ``received_at - 2 days`` has
reached the end of that day.  That test needs no state and does not depend on
where micro-batches begin or end.  Redelivered copies (same ``change_id``, same
``received_at``) are removed with ``dropDuplicatesWithinWatermark``, whose
state is kept only for the two-day delay.  Each batch writes its per-day kept,
delete and dropped counts; the daily result sums the finished batches.

Current-state merge
-------------------
Each batch's winning change per revision (greatest ``changed_at``, then
``change_id``) is merged into a month-partitioned state table that starts as
the published rows.  A change applies only when it happened after the change
already applied to the row, so a replayed batch, a redelivered change or a late
change with an older ``changed_at`` leaves the row as it is.  A delete keeps a
tombstone (``deleted`` true, with the deleting change's time) so that a later
update that happened after it still wins, and an older one does not.  Only the
month partitions holding a changed revision are rewritten, all in one step, so a
stop leaves the state before the batch or after it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vellum.functions.columns import utc_date
from vellum.operators import changes as C
from vellum.schema import DATE_PART_COLUMNS, EXPORT_COLUMNS, KEY_COLUMNS
from vellum.sources import publication
from vellum.streaming.batches import committed, write_batch

log = logging.getLogger("vellum.streaming.changes")

WATERMARK_DELAY = "2 days"


# --------------------------------------------------------------------------- daily counts


def late_change(received_at: str = "received_at", changed_at: str = "changed_at", delay: str = WATERMARK_DELAY) -> F.Column:
    """True when the change's day had closed when it arrived: watermark at or past the day's end."""
    day_end = F.timestamp_seconds((F.unix_date(utc_date(changed_at)) + 1).cast("bigint") * 86_400)
    watermark = F.col(received_at) - F.expr(f"INTERVAL {delay}")
    return watermark >= day_end


def daily_change_counts(changes: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Kept changes, kept deletes and dropped late changes per UTC day of ``changed_at``."""
    late = late_change(delay=delay)
    return changes.groupBy(utc_date("changed_at").alias("change_day")).agg(
        F.count(F.when(~late, F.lit(1))).alias("changes"),
        F.count(F.when(~late & (F.col("op") == F.lit("D")), F.lit(1))).alias("deletes"),
        F.count(F.when(late, F.lit(1))).alias("dropped"),
    )


@dataclass(frozen=True)
class DailyChangePaths:
    root: str

    @property
    def partials(self) -> str:
        return f"{self.root}/daily_partials"

    @property
    def counts(self) -> str:
        return f"{self.root}/batch_counts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _count_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: DailyChangePaths, delay: str) -> None:
    partial = daily_change_counts(batch, delay).persist()
    try:
        write_batch(partial.coalesce(1), paths.partials, batch_id)
        totals = partial.agg(
            F.coalesce(F.sum("changes"), F.lit(0)).cast("long").alias("changes"),
            F.coalesce(F.sum("dropped"), F.lit(0)).cast("long").alias("dropped"),
        )
        write_batch(totals.coalesce(1), paths.counts, batch_id)
    finally:
        partial.unpersist()


def start_daily_changes_stream(
    spark: SparkSession, stream: DataFrame, paths: DailyChangePaths, delay: str = WATERMARK_DELAY, available_now: bool = True
) -> StreamingQuery:
    """Start counting the change stream per day of change."""
    unique = stream.withWatermark("received_at", delay).dropDuplicatesWithinWatermark(["change_id"])
    writer = unique.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        lambda df, batch_id: _count_batch(spark, df, batch_id, paths, delay)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_changes(spark: SparkSession, paths: DailyChangePaths) -> DataFrame:
    """Per-day totals over all finished batches."""
    partials = committed(spark, paths.partials, paths.counts)
    return partials.groupBy("change_day").agg(
        F.sum("changes").cast("long").alias("changes"),
        F.sum("deletes").cast("long").alias("deletes"),
        F.sum("dropped").cast("long").alias("dropped"),
    )


# --------------------------------------------------------------------------- current-state merge


@dataclass(frozen=True)
class StateMergePaths:
    root: str

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def counts(self) -> str:
        return f"{self.root}/batch_counts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def init_state(published: DataFrame, paths: StateMergePaths, partition_by: Sequence[str] = tuple(DATE_PART_COLUMNS)) -> None:
    """Write the starting state: the published rows, no change applied, no tombstone."""
    start = (
        published.withColumn(C.LAST_CHANGE_ID, F.lit(None).cast("long"))
        .withColumn(C.LAST_CHANGED_AT, F.lit(None).cast("timestamp"))
        .withColumn(C.DELETED, F.lit(False))
    )
    publication.write_curated(start, paths.state, partition_by, rows=published.count())


def merge_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    paths: StateMergePaths,
    partition_by: Sequence[str] = tuple(DATE_PART_COLUMNS),
    keys: Sequence[str] = tuple(KEY_COLUMNS),
) -> None:
    """Merge one batch of changes into the state; the partitions that it touches are replaced in one step."""
    changes = C.dedupe_changes(batch)
    winners = C.latest_changes(changes, keys)
    current = publication.read_curated(spark, paths.state, partition_by)
    write_batch(C.unmatched_changes(changes, current, keys), paths.rejects, batch_id)
    rewritten = publication.update_rows(spark, paths.state, winners, keys, lambda rows: C.apply_changes(rows, winners, keys), partition_by)
    counts = spark.createDataFrame([(rewritten,)], T.StructType([T.StructField("partitions", T.LongType())]))
    write_batch(counts, paths.counts, batch_id)
    log.info("batch %d: rewrote %d partitions", batch_id, rewritten)


def start_apply_updates_stream(
    spark: SparkSession, stream: DataFrame, paths: StateMergePaths, available_now: bool = True
) -> StreamingQuery:
    """Start merging the change stream into the state table."""
    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        lambda df, batch_id: merge_batch(spark, df, batch_id, paths)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current_state(spark: SparkSession, paths: StateMergePaths, partition_by: Sequence[str] = tuple(DATE_PART_COLUMNS)) -> DataFrame:
    """The live revisions of the state table: tombstones left out."""
    state = publication.read_curated(spark, paths.state, partition_by)
    return state.where(~F.col(C.DELETED)).select(*EXPORT_COLUMNS, C.LAST_CHANGE_ID)
