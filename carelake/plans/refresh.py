"""The end-to-end daily run: land, register, clean, check, build and load the warehouse.

Landed files are cleaned together with the raw tables, so a record reaches the marts on the day its file lands.

Each step writes its outputs idempotently (overwrite, or ingestion of
unregistered files only) and records itself in the run's step log when it
finishes, so a run restarted after a stop skips the finished steps and
redoes at most the step that was interrupted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import tables
from carelake.operators import quality as q
from carelake.plans import checks, ingest, marts
from carelake.plans.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS
from carelake.plans.silver import clean_entity
from carelake.sources.files import path_exists, replace_parquet
from carelake.sources.warehouse import catalog_truncate_load

STEPS = ("ingest", "silver", "quality", "marts", "warehouse")
ENTITIES = {"patients": (PATIENTS, tables.RAW_PATIENTS), "encounters": (ENCOUNTERS, tables.RAW_ENCOUNTERS), "observations": (OBSERVATIONS, tables.RAW_OBSERVATIONS)}


@dataclass(frozen=True)
class RefreshLayout:
    """Where a lake's refresh keeps its outputs."""
    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])


def _done_steps(spark: SparkSession, log_path: str, run_date: dt.date) -> set[str]:
    if not path_exists(spark, log_path):
        return set()
    rows = spark.read.parquet(log_path).filter(F.col("run_date") == F.lit(run_date)).select("step").collect()
    return {r[0] for r in rows}


def _record(spark: SparkSession, log_path: str, run_date: dt.date, step: str, rows: list[tuple]) -> None:
    spark.createDataFrame([(run_date, step, name, count) for name, count in rows],
                          "run_date date, step string, table_name string, rows long") \
        .write.mode("append").parquet(log_path)


def daily_clinical_refresh(spark: SparkSession, lake_root: str, listing: DataFrame, store: ingest.AuditStore,
                           layout: RefreshLayout, run_date: dt.date, as_of: dt.datetime | None = None,
                           source_name: str = ingest.DEFAULT_SOURCE_NAME, enforce: bool = False,
                           warehouse: str | None = None) -> DataFrame:
    """Run (or resume) the refresh of ``run_date`` and return its step log.

    With ``enforce`` a failed suite ends the run after all suites were evaluated and reported, before any mart is built. The
    silver step then counts as not done, and a resumed run takes in and cleans what has landed since. With
    ``warehouse``, the name of a database, the silver tables are loaded there at the end.
    """
    log_path = layout.path("refresh_log")
    done = _done_steps(spark, log_path, run_date)
    if not {"ingest", "silver"} <= done:
        count = ingest.ingest_new_files(spark, listing, store, layout.path("bronze"), source_name, as_of).count()
        if count or "ingest" not in done:
            _record(spark, log_path, run_date, "ingest", [("landed_files", count)])
    silver_paths = {name: layout.path("silver", name) for name in ENTITIES}
    if "silver" not in done:
        for name, (entity, raw_name) in ENTITIES.items():
            landed = ingest.landed_entity_records(listing, list(entity.source_columns))
            raw = tables.read_table(spark, lake_root, raw_name)
            replace_parquet(clean_entity(raw.unionByName(landed, allowMissingColumns=True), entity), silver_paths[name])
    silver = {name: spark.read.parquet(path) for name, path in silver_paths.items()}
    pat, enc, obs = silver.values()
    if not {"silver", "quality"} <= done:
        replace_parquet(checks.silver_quality_report(pat, enc, obs), layout.path("quality_report"))
    gate = q.quality_gate(spark.read.parquet(layout.path("quality_report")))
    if enforce:
        q.enforce_gate(gate)
    if "silver" not in done:
        _record(spark, log_path, run_date, "silver", [(f"silver_{name}", df.count()) for name, df in silver.items()])
    if "quality" not in done:
        _record(spark, log_path, run_date, "quality", [(r.table_name, r.failed_checks) for r in gate.collect()])
    if "marts" not in done:
        stg_p, stg_e, stg_o = marts.stg_patients(pat), marts.stg_encounters(enc), marts.stg_observations(obs)
        built = {
            "patient_360": marts.patient_360(pat, enc, obs),
            "patient_summary": marts.patient_summary(stg_p, stg_e, stg_o),
            "provider_utilization": marts.provider_utilization(stg_e),
        }
        counts = []
        for name, df in built.items():
            replace_parquet(df, layout.path("gold", name))
            counts.append((name, spark.read.parquet(layout.path("gold", name)).count()))
        _record(spark, log_path, run_date, "marts", counts)
    if warehouse and "warehouse" not in done:
        loaded = [catalog_truncate_load(df, f"{warehouse}.silver_{name}").first() for name, df in silver.items()]
        _record(spark, log_path, run_date, "warehouse", [tuple(row) for row in loaded])
    return spark.read.parquet(log_path).filter(F.col("run_date") == F.lit(run_date))
