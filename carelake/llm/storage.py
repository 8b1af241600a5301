"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelake.session import scratch_path

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared scratch folder and read it back.

    The written table cuts the lineage and outlives lost executors. Spark knows its true size,
    so later joins are planned from figures rather than guesses. The shuffle files behind it are no longer
    needed then, and go at once instead of when the driver next collects its garbage.
    """
    conf, path = df.sparkSession.conf, scratch_path(df.sparkSession, label)
    before = conf.get(REMOVE_SHUFFLES, "false")
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(REMOVE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
