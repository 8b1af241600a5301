"""Prefix-scan running aggregates against plain per-key windows, with a key spanning many chunks."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from carelake.operators.sequences import KeySequence


def test_running_aggregates_match_windows(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        hot = spark.range(4000).select(F.lit("HOT").alias("k"), F.col("id").alias("t"),
                                       F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id") % 13).alias("v"))
        cold = spark.range(300).select(F.concat(F.lit("K"), (F.col("id") % 30).cast("string")).alias("k"),
                                       F.col("id").alias("t"),
                                       F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 11).alias("v"))
        df = hot.unionByName(cold)
        seq = KeySequence(df, "k", [F.col("t")])
        assert seq.rows.filter(F.col("k") == "HOT").select("_chunk").distinct().count() > 1
        out = seq.running_max(seq.rows, "v", "mx", inclusive=False)
        out = seq.running_sum(out, "v", "sm")
        out = seq.last_non_null_before(out, "v", "ln")
        out = seq.previous(out, "v", "pv")
        w = Window.partitionBy("k").orderBy("t")
        ref = df.select("k", "t",
                        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"),
                        F.sum(F.coalesce("v", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("sm"),
                        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("ln"),
                        F.lag("v").over(w).alias("pv"))
        got = out.select("k", "t", "mx", "sm", "ln", "pv")
        assert got.count() == ref.count() == 4300
        assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
