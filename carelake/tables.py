"""Names and readers of the lake's input tables.

A lake root holds one Parquet dataset per table, ``<root>/<name>.parquet``.
The raw tables keep every landed field as text plus ``source_file`` and
``landed_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_PATIENTS = "raw_patients"
RAW_ENCOUNTERS = "raw_encounters"
RAW_OBSERVATIONS = "raw_observations"
LANDED_FILES = "landed_files"
AUDIT_INGESTION_LOG = "audit_ingestion_log"
AUDIT_FILE_REGISTRY = "audit_file_registry"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one lake table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))
