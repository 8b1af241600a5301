"""Positions of rows in a global order, computed without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import cut_lineage


def ordinal_positions(df: DataFrame, order_cols: Sequence[str], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ascending order of ``order_cols``.

    The rows are range-partitioned and sorted; each row's index inside its
    partition comes from the generated id, and each partition's offset from a
    running sum over the per-partition counts, one row per partition.  Only
    that tiny table is broadcast, so no task ever holds all rows.
    """
    ordered = df.orderBy(*[F.col(c).asc() for c in order_cols]) \
        .withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    ordered = cut_lineage(ordered)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = ordered.join(F.broadcast(offsets), "_pid")
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return joined.withColumn(name, (F.col("_off") + index + 1).cast("long")).drop("_pid", "_mid", "_off")
