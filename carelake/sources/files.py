"""File sources and sinks: landed CSV, silver Parquet and CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.entities import Entity

# A quoted empty field ("") is read as this marker and turned back into '' so
# that it stays distinct from NULL, an empty unquoted field.
EMPTY_MARKER = "\u0001"

# Dialect of landed CSV files: a header row, double-quote quoting with doubled
# quotes inside, line breaks allowed inside quoted fields, spaces kept.
LANDED_CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "emptyValue": EMPTY_MARKER,
    "encoding": "UTF-8",
}

# Dialect of CSV exports: UTF-8, one header row, no index column, doubled
# quotes, spaces kept, timestamps with six fraction digits and no zone, NULL
# as an empty field and the empty string as "".
EXPORT_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
}

EXPORT_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "encoding": "UTF-8",
}


def csv_scan(spark: SparkSession, paths: str | Sequence[str], schema=None,
             infer: bool = True) -> DataFrame:
    """Read CSV files with a header; types are inferred unless a schema is given."""
    reader = spark.read.options(**LANDED_CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(paths)


def read_landed_entity(spark: SparkSession, paths: str | Sequence[str], entity: Entity) -> DataFrame:
    """Read landed CSV files of one entity with every column as text, bound by header name.

    Missing columns are NULL and extra columns are dropped.  ``source_file`` and
    ``landed_at`` come from the file's name and modification time.  All files of
    one read must share the header of the first file, as Spark's CSV source
    takes column names from it.
    """
    raw = spark.read.options(**LANDED_CSV_OPTIONS).csv(paths)
    present = set(raw.columns)
    cols = [_unmark(F.col(f"`{c}`")).alias(c) if c in present else F.lit(None).cast("string").alias(c)
            for c in entity.source_columns]
    return raw.select(
        *cols,
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )


def _unmark(text):
    return F.when(text == EMPTY_MARKER, F.lit("")).otherwise(text)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its Hadoop filesystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def replace_parquet(df: DataFrame, path: str) -> None:
    """Replace a table in full; a rerun after a stop leaves exactly one copy."""
    df.write.mode("overwrite").parquet(path)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a table as CSV in the export dialect, replacing an earlier export."""
    df.write.mode("overwrite").options(**EXPORT_CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read an export back by header name, casting each column to its declared type."""
    raw = spark.read.options(**EXPORT_READ_OPTIONS).csv(path)
    cols = []
    for c, t in types.items():
        text = _unmark(F.col(f"`{c}`"))
        cols.append((text if t == "string" else text.try_cast(t)).alias(c))
    return raw.select(*cols)
