"""A keyed Parquet table updated in place, bucket by bucket, plus a log of applied batches.

Rows are hash-partitioned into ``buckets`` folders by their key.  A merge
reads only the buckets that hold keys of the update, combines old and new
rows per key, and rewrites just those buckets with dynamic partition
overwrite; other buckets are untouched.  The merged buckets are checkpointed
before the write, because a table cannot be overwritten while it is read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.session import cut_lineage
from carelake.sources.files import path_exists


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class KeyedStore:
    """A table with one row per ``key`` (or per any row identity), stored in hash buckets."""

    def __init__(self, path: str, key: str, schema: T.StructType, buckets: int = 16):
        self.path = path.rstrip("/")
        self.key = key
        self.schema = schema
        self.buckets = buckets

    def read(self, spark: SparkSession) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField("_bucket", T.IntegerType())])
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], full)
        return spark.read.schema(full).parquet(self.path)

    def rows(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).drop("_bucket")

    def merge(self, spark: SparkSession, updates: DataFrame,
              combine: Callable[[DataFrame], DataFrame], touched_keys: DataFrame | None = None) -> DataFrame:
        """Rewrite the buckets touched by ``updates``.

        ``combine`` receives the union of the touched buckets' stored rows
        (``_new`` false) and the updates (``_new`` true), all with ``_bucket``,
        and returns the rows to keep; it must keep at least one row per touched
        bucket that had rows, as a bucket is only ever replaced, never emptied.
        ``touched_keys`` (a frame with the key column) widens the touched set
        beyond the update keys.  Returns the checkpointed rows written.
        """
        cols = self.schema.fieldNames()
        upd = updates.select(*cols).withColumn("_bucket", bucket_of(self.key, self.buckets))
        keys = upd.select(self.key)
        if touched_keys is not None:
            keys = keys.unionByName(touched_keys.select(self.key))
        touched = keys.select(bucket_of(self.key, self.buckets).alias("_bucket")).distinct()
        stored = self.read(spark).join(touched, "_bucket", "left_semi")
        both = stored.withColumn("_new", F.lit(False)).unionByName(upd.withColumn("_new", F.lit(True)))
        kept = cut_lineage(combine(both).select(*cols, "_bucket"))
        kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("_bucket").parquet(self.path)
        return kept


class AppliedLog:
    """Which batches (e.g. landing days) a job has finished, for restarts."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def applied(self, spark: SparkSession) -> set:
        if not path_exists(spark, self.path):
            return set()
        return {r[0] for r in spark.read.parquet(self.path).select("batch").distinct().collect()}

    def record(self, spark: SparkSession, batches: Sequence) -> None:
        spark.createDataFrame([(b,) for b in batches], "batch date").write.mode("append").parquet(self.path)


def landing_days(raw: DataFrame) -> list:
    """The distinct calendar days of ``landed_at``, oldest first (one row per day reaches the driver)."""
    return [r[0] for r in raw.select(F.to_date("landed_at").alias("d")).distinct().orderBy("d").collect()]
