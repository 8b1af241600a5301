"""Running aggregates along each key's ordered sequence, safe for keys of any size.

A window partitioned by key sorts a key's whole sequence in one task.  Here
rows are instead sorted globally by (key, order) with range partitioning, so
a key holding a third of all rows spans many partitions, and each partition
holds one contiguous *chunk* of each key it touches.  A running aggregate is
then a parallel prefix scan:

1. the aggregate runs over a window partitioned by (key, chunk), bounded by a
   partition's size;
2. each chunk is summarised to one row (its total, or its last row);
3. a window over the chunk table, one row per (key, chunk), carries the
   totals of earlier chunks; it is bounded by the number of partitions;
4. rows combine their in-chunk value with the carried value by an equi-join
   on (key, chunk).

The sorted rows are checkpointed once, which fixes the chunk ids and
positions for every later use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import cut_lineage


class KeySequence:
    """Rows of ``df`` in ascending ``order`` within each ``key``, with chunk ids and positions."""

    def __init__(self, df: DataFrame, key: str, order: Sequence[Column]):
        self.key = key
        self.rows = cut_lineage(df.orderBy(F.col(key), *order)
                                .withColumn("_chunk", F.spark_partition_id())
                                .withColumn("_pos", F.monotonically_increasing_id()))

    def _in_chunk(self, frame_end: int) -> Window:
        return Window.partitionBy(self.key, "_chunk").orderBy("_pos") \
            .rowsBetween(Window.unboundedPreceding, frame_end)

    def _earlier_chunks(self) -> Window:
        return Window.partitionBy(self.key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)

    def _attach(self, rows: DataFrame, carried: DataFrame) -> DataFrame:
        return rows.join(carried, [self.key, "_chunk"], "left")

    # Each method takes ``rows``: ``self.rows`` or a frame derived from it row for row
    # (same key, ``_chunk`` and ``_pos``), and adds one column.

    def running_max(self, rows: DataFrame, col: str, name: str, inclusive: bool = True) -> DataFrame:
        """Greatest non-NULL ``col`` up to (or, exclusive, before) each row of its key."""
        inner = F.max(col).over(self._in_chunk(0 if inclusive else -1))
        totals = rows.groupBy(self.key, "_chunk").agg(F.max(col).alias("_tot"))
        carried = totals.select(self.key, "_chunk", F.max("_tot").over(self._earlier_chunks()).alias("_carry"))
        out = self._attach(rows.withColumn("_in", inner), carried)
        return out.withColumn(name, F.greatest("_in", "_carry")).drop("_in", "_carry")

    def running_sum(self, rows: DataFrame, col: str, name: str, inclusive: bool = True) -> DataFrame:
        """Sum of ``col`` up to (or before) each row of its key; NULLs count as 0."""
        value = F.coalesce(F.col(col), F.lit(0))
        inner = F.sum(value).over(self._in_chunk(0 if inclusive else -1))
        totals = rows.groupBy(self.key, "_chunk").agg(F.sum(value).alias("_tot"))
        carried = totals.select(self.key, "_chunk", F.sum("_tot").over(self._earlier_chunks()).alias("_carry"))
        out = self._attach(rows.withColumn("_in", inner), carried)
        total = F.coalesce(F.col("_in"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
        return out.withColumn(name, total).drop("_in", "_carry")

    def last_non_null_before(self, rows: DataFrame, col: str, name: str) -> DataFrame:
        """The nearest earlier non-NULL ``col`` of the same key."""
        inner = F.last(col, ignorenulls=True).over(self._in_chunk(-1))
        last_of_chunk = F.max(F.when(F.col(col).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(col).alias("v"))))
        totals = rows.groupBy(self.key, "_chunk").agg(last_of_chunk.alias("_tot"))
        carried = totals.select(self.key, "_chunk",
                                F.last("_tot", ignorenulls=True).over(self._earlier_chunks()).alias("_carry"))
        out = self._attach(rows.withColumn("_in", inner), carried)
        return out.withColumn(name, F.coalesce(F.col("_in"), F.col("_carry.v"))).drop("_in", "_carry")

    def latest(self, rows: DataFrame, cols: Sequence[str]) -> DataFrame:
        """Each of ``cols`` as last set in its key: the row's own value, else the nearest earlier non-NULL one."""
        last_of_chunk = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(c).alias("v"))))
        totals = rows.groupBy(self.key, "_chunk").agg(*[last_of_chunk(c).alias(f"_{c}_tot") for c in cols])
        carried = totals.select(self.key, "_chunk", *[F.last(f"_{c}_tot", ignorenulls=True).over(self._earlier_chunks())["v"].alias(f"_{c}_carry")
                                                      for c in cols])
        inner = rows.withColumns({c: F.last(c, ignorenulls=True).over(self._in_chunk(0)) for c in cols})
        out = self._attach(inner, carried)
        return out.withColumns({c: F.coalesce(c, f"_{c}_carry") for c in cols}).drop(*[f"_{c}_carry" for c in cols])

    def previous(self, rows: DataFrame, col: str, name: str) -> DataFrame:
        """``col`` of the previous row of the same key (NULL for a key's first row)."""
        wrapped = F.struct(F.col(col).alias("v"))
        inner = F.lag(wrapped).over(Window.partitionBy(self.key, "_chunk").orderBy("_pos"))
        last_row = F.max(F.struct(F.col("_pos").alias("p"), F.col(col).alias("v")))
        totals = rows.groupBy(self.key, "_chunk").agg(last_row.alias("_tot"))
        prev_chunk = Window.partitionBy(self.key).orderBy("_chunk")
        carried = totals.select(self.key, "_chunk", F.lag("_tot").over(prev_chunk).alias("_carry"))
        out = self._attach(rows.withColumn("_in", inner), carried)
        value = F.when(F.col("_in").isNotNull(), F.col("_in.v")).otherwise(F.col("_carry.v"))
        return out.withColumn(name, value).drop("_in", "_carry")
