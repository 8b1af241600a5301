"""Warehouse sources and sinks.

``catalog_truncate_load`` reloads a table of the session catalog;
``jdbc_truncate_load`` and ``warehouse_scan`` do the same against an external
database through Spark's JDBC source, which needs the database's JDBC driver
on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def catalog_truncate_load(df: DataFrame, table: str) -> DataFrame:
    """Empty a catalog table without dropping its definition, load all rows, read the count back.

    The table is created from the frame's schema on first use.  Rows are
    inserted by column name order of the stored definition, and a second run
    leaves exactly one copy.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, schema=df.schema, source="parquet")
    spark.sql(f"TRUNCATE TABLE {table}")
    stored_cols = [f.name for f in spark.table(table).schema]
    df.select(*stored_cols).write.insertInto(table)
    name = table.split(".")[-1]
    return spark.table(table).agg(F.count(F.lit(1)).alias("row_count")) \
        .select(F.lit(name).alias("table_name"), "row_count")


def jdbc_truncate_load(df: DataFrame, url: str, table: str, properties: dict[str, str],
                       num_partitions: int | None = None) -> None:
    """Empty a JDBC table (keeping its definition) and reload it; ``num_partitions`` caps connections."""
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=properties)


def warehouse_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                   partition_column: str | None = None, lower: int | None = None,
                   upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a JDBC table, split into range partitions on a numeric column when one is given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)
