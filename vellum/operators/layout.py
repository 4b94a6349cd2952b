"""Partition layout diagnostics for choosing a partition grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.columns import iso_date

GRAINS = ("year", "month", "day")


def partition_profile(df: DataFrame, date_col: str = "issued_date") -> DataFrame:
    """Partition count and min, max and average rows per partition at year, month and day grain.

    One ``rollup`` over (year, month, date) counts every grain in a single
    aggregation; ``grouping_id`` tells the grains apart from NULL dates, which
    count as one partition at each grain.
    """
    d = iso_date(date_col)
    per_partition = (
        df.select(F.year(d).alias("y"), F.month(d).alias("m"), d.alias("d"))
        .rollup("y", "m", "d")
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    )
    grain = F.when(F.col("gid") == 3, "year").when(F.col("gid") == 1, "month").when(F.col("gid") == 0, "day")
    return (
        per_partition.where(F.col("gid") != 7)
        .groupBy(grain.alias("grain"))
        .agg(
            F.count(F.lit(1)).alias("partitions"),
            F.min("n").alias("min_rows"),
            F.max("n").alias("max_rows"),
            F.avg("n").alias("avg_rows"),
        )
    )
