"""Publishing: FHIR Patient documents, CSV exports and warehouse reloads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.relational import first_n
from carelake.plans.marts import mart_database
from carelake.plans.silver import read_silver, silver_patients_of
from carelake.session import cut_lineage, scratch_path
from carelake.sources.files import read_csv_export, write_csv_export
from carelake.sources.warehouse import catalog_truncate_load
from carelake.sources.uris import file_system, storage_settings

SILVER_TABLE_NAMES = ("silver_patients", "silver_encounters", "silver_observations")


# ---------------------------------------------------------------- FHIR

def fhir_resources(patients: DataFrame, limit: int | None = None) -> DataFrame:
    """One FHIR ``Patient`` resource per silver patient, as compact JSON text.

    Keys keep the resource order; every key is written, NULL as null;
    ``source_system`` is left out.  ``limit`` keeps the first n patients by id.
    """
    pts = first_n(patients, "patient_id", limit) if limit is not None else patients
    resource = F.struct(
        F.lit("Patient").alias("resourceType"),
        F.col("patient_id").alias("id"),
        F.array(F.struct(F.array(F.col("given_name")).alias("given"),
                         F.col("family_name").alias("family"))).alias("name"),
        F.col("gender").alias("gender"),
        F.date_format("birth_date", "yyyy-MM-dd").alias("birthDate"),
        F.array(F.struct(F.col("city").alias("city"))).alias("address"))
    return pts.select("patient_id", F.to_json(resource, {"ignoreNullFields": "false"}).alias("resource"))


def write_fhir_ndjson(resources: DataFrame, path: str) -> None:
    """Write the documents as newline-delimited JSON text, replacing an earlier export."""
    resources.select("resource").write.mode("overwrite").text(path)


def write_fhir_per_patient(resources: DataFrame, folder: str) -> DataFrame:
    """Write one indented ``<patient_id>.json`` file per patient from the executors.

    A '/' in an id is written as '%2F' so that every document stays directly in
    ``folder``.  Returns one row per written file.
    """
    root, settings = folder.rstrip("/"), storage_settings(resources.sparkSession)

    def write(batches):
        import json

        import pandas as pd
        fs, base = file_system(root, settings)
        fs.create_dir(base, recursive=True)
        for pdf in batches:
            names = []
            for pid, doc in zip(pdf["patient_id"], pdf["resource"]):
                name = pid.replace("%", "%25").replace("/", "%2F") + ".json"
                text = json.dumps(json.loads(doc), indent=2, ensure_ascii=False) + "\n"
                with fs.open_output_stream(f"{base}/{name}") as fh:
                    fh.write(text.encode("utf-8"))
                names.append(name)
            yield pd.DataFrame({"file_name": names})

    written = resources.mapInPandas(write, "file_name string")
    return cut_lineage(written)


def build_fhir_patient_export(spark: SparkSession, root: str, limit: int | None = None,
                              target: str | None = None) -> DataFrame:
    """Export silver patients as FHIR NDJSON and return the documents as written."""
    target = target or scratch_path(spark, "fhir")
    write_fhir_ndjson(fhir_resources(silver_patients_of(spark, root), limit), target)
    docs = spark.read.text(target)
    return docs.select(F.get_json_object("value", "$.id").alias("patient_id"), F.col("value").alias("resource"))


# ---------------------------------------------------------------- CSV export

def export_csv_round_trip(spark: SparkSession, frames: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each table as CSV under ``target/<name>`` and read it back by header name.

    ``rows_read_back`` counts read-back rows that equal a row of the table
    (as a multiset), so it equals ``rows_written`` exactly when the export
    round-trips.
    """
    out = []
    for name, df in frames.items():
        stable = cut_lineage(df)
        path = f"{target}/{name}"
        write_csv_export(stable, path)
        types = dict(stable.dtypes)
        back = read_csv_export(spark, path, types)
        written = stable.count()
        matched = back.intersectAll(stable).count()
        out.append((name, written, matched))
    return spark.createDataFrame(out, "table_name string, rows_written long, rows_read_back long")


def build_csv_export_silver(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or scratch_path(spark, "csv_export")
    frames = dict(zip(SILVER_TABLE_NAMES, read_silver(spark, root)))
    return export_csv_round_trip(spark, frames, target)


# ---------------------------------------------------------------- warehouse

WAREHOUSE_DATABASE = "carelake_warehouse"


def build_warehouse_truncate_load(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Reload the three silver tables into warehouse tables, keeping their definitions."""
    db = database or mart_database(spark, WAREHOUSE_DATABASE)
    frames = dict(zip(SILVER_TABLE_NAMES, read_silver(spark, root)))
    counts = [catalog_truncate_load(df, f"{db}.{name}") for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), counts)
