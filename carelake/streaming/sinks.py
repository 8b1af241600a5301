"""Idempotent micro-batch tables and a runner for Structured Streaming jobs.

Streaming jobs here use ``foreachBatch``: each micro-batch applies the exact
batch rule of its job and writes its output into ``<table>/batch_id=<n>``
with overwrite.  Spark's checkpoint records which batches were committed; a
batch replayed after a restart overwrites its own folder instead of
appending twice, so output is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carelake.sources.files import path_exists


class BatchTable:
    """A Parquet table written one micro-batch at a time, partitioned by ``batch_id``."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        return path_exists(spark, f"{self.path}/batch_id={batch_id}/_SUCCESS")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All committed rows, or those of batches before ``before``."""
        full = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], full)
        df = spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        return df if before is None else df.filter(F.col("batch_id") < F.lit(before))


def start_catching_up(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Start to process everything available now through ``handler(batch_df, batch_id)``.

    Progress is kept in ``checkpoint``; running again resumes after the last
    committed batch.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True)
    return writer.start()


def wait_until_caught_up(*queries: StreamingQuery) -> None:
    """Wait for streams that run side by side; if one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
            if query.exception():
                raise query.exception()
    finally:
        for query in queries:
            query.stop()


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, then stop; see ``start_catching_up``."""
    wait_until_caught_up(start_catching_up(stream, handler, checkpoint, output_mode))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files at ``path``; files are taken in modification order.

    A path naming a single file streams its folder, filtered to that file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
