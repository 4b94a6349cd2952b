"""Data-quality counts of landing rows per landing hour, as a stream.

``hourly_quality`` is one aggregation that works on a static or a streaming
DataFrame.  The stream form groups by a one-hour tumbling window on
``landed_at`` behind a watermark and writes in append mode to a Parquet file
sink, so each window is written once, when the watermark has passed its end,
and the file sink's own log makes the output exactly-once across restarts.

A bounded stream (a backfill) ends with its last windows still open, as no
later row moves the watermark past them.  ``close_open_windows`` counts those
windows from the landed rows at or after the end of the last written window;
a Parquet filter on ``landed_at`` keeps that read to the tail of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vellum.functions.columns import is_blank

WINDOW = "1 hour"

QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("rows", T.LongType(), False),
        T.StructField("missing_number", T.LongType(), False),
        T.StructField("missing_client", T.LongType(), False),
    ]
)


def hourly_quality(rows: DataFrame, time_col: str = "landed_at", window: str = WINDOW) -> DataFrame:
    """Rows, blank drawing numbers and (numbered) blank clients per tumbling window; duplicates are not judged."""
    missing_number = is_blank("drawing_number")
    missing_client = ~missing_number & is_blank("client_name")
    counts = rows.groupBy(F.window(time_col, window).alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(missing_number, F.lit(1))).alias("missing_number"),
        F.count(F.when(missing_client, F.lit(1))).alias("missing_client"),
    )
    return counts.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "rows",
        "missing_number",
        "missing_client",
    )


def start_hourly_quality_stream(
    stream: DataFrame,
    output_path: str,
    checkpoint: str,
    delay: str = "0 seconds",
    time_col: str = "landed_at",
    available_now: bool = True,
) -> StreamingQuery:
    """Write complete hourly windows of ``stream`` to ``output_path`` as they close."""
    counts = hourly_quality(stream.withWatermark(time_col, delay), time_col)
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_closed_windows(spark: SparkSession, output_path: str) -> DataFrame:
    """Windows the stream has written (the file sink's log lists only committed files)."""
    return spark.read.schema(QUALITY_SCHEMA).parquet(output_path)


def close_open_windows(closed: DataFrame, landed: DataFrame, time_col: str = "landed_at") -> DataFrame:
    """Counts of the windows the stream has not written yet, from the landed rows."""
    cutoff = closed.agg(F.max("window_end")).first()[0]
    tail = landed if cutoff is None else landed.where(F.col(time_col) >= F.lit(cutoff))
    return hourly_quality(tail, time_col)


def all_windows(spark: SparkSession, output_path: str, landed: DataFrame, time_col: str = "landed_at") -> DataFrame:
    """Every window holding a row: those written by the stream plus those still open."""
    closed = read_closed_windows(spark, output_path)
    return closed.unionByName(close_open_windows(closed, landed, time_col))
