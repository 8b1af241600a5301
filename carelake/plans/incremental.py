"""Incremental maintenance by landing day: silver encounter upserts and the patient mart.

Landing days are applied oldest first.  Each applied day is recorded in a log
after its merge is written, so a restart skips finished days; re-applying a
day whose merge was written but not yet logged changes nothing, because both
merges are idempotent.  Stores are hash-bucketed by key and a day rewrites
only the buckets it touches.

Both merges are associative over days, so ``days_per_run`` can apply several
pending days in one merge (a catch-up after an outage) with the same final
state; with the default of one day the state after every day is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake import tables
from carelake.functions.time import micros_between
from carelake.operators.keyed_store import AppliedLog, KeyedStore, landing_days
from carelake.operators.relational import first_per_key
from carelake.plans import marts
from carelake.plans.entities import ENCOUNTERS, ENTITIES, Entity
from carelake.plans.silver import cleaned_columns, dedupe_cleaned
from carelake.session import cut_lineage, scratch_path



def _age(col: str = "landed_at"):
    """Minus the microseconds since 1970 of a wall-clock time: ascending order is newest first."""
    return -micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)


def _schema_of(entity: Entity) -> T.StructType:
    mapping = {"string": T.StringType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
               "double": T.DoubleType(), "boolean": T.BooleanType()}
    return T.StructType([T.StructField(c, mapping[entity.silver_type(c)]) for c in entity.silver_columns])


def _runs(days: list, days_per_run: int | None) -> list[list]:
    """Pending days in runs of ``days_per_run``; None applies all pending days in one catch-up run."""
    if not days:
        return []
    step = days_per_run or len(days)
    return [days[i:i + step] for i in range(0, len(days), step)]


def _rows_of_days(raw: DataFrame, days: list) -> DataFrame:
    return raw.filter(F.to_date("landed_at").isin(*days))


# ---------------------------------------------------------------- silver encounter upserts

def newest_version(cleaned: DataFrame, entity: Entity) -> DataFrame:
    """Per key, the row with the greatest landed_at; ties go to the first in silver order."""
    ranked = cleaned.withColumn("_age", _age("landed_at"))
    order = ["_age", *[c for c in entity.survivor_order if c != "landed_at"]]
    return first_per_key(ranked, [entity.key], order).drop("_age")


def upsert_silver_encounters(spark: SparkSession, raw: DataFrame, store_root: str,
                             days_per_run: int | None = 1) -> DataFrame:
    """Merge each landing day's encounter records into the stored silver table by key.

    Usable rows (non-NULL id and patient) of a day replace the stored version
    of their id when their landed_at is not older; new ids are inserted.
    """
    store = KeyedStore(f"{store_root}/silver_encounters", "encounter_id", _schema_of(ENCOUNTERS))
    log = AppliedLog(f"{store_root}/applied_days")
    done = log.applied(spark)
    pending = [d for d in landing_days(raw) if d not in done]

    def combine(both: DataFrame) -> DataFrame:
        ranked = both.withColumn("_age", _age("landed_at")) \
            .withColumn("_old", ~F.col("_new"))
        order = ["_age", "_old"]
        return first_per_key(ranked, ["encounter_id"], order).drop("_age", "_old", "_new")

    for run in _runs(pending, days_per_run):
        day_rows = cleaned_columns(_rows_of_days(raw, run), ENCOUNTERS) \
            .filter(F.col("encounter_id").isNotNull() & F.col("patient_id").isNotNull())
        store.merge(spark, newest_version(day_rows, ENCOUNTERS), combine)
        log.record(spark, run)
    return store.rows(spark)


# ---------------------------------------------------------------- incremental patient mart

SUMMARY_SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()), T.StructField("given_name", T.StringType()),
    T.StructField("family_name", T.StringType()), T.StructField("gender", T.StringType()),
    T.StructField("birth_date", T.DateType()), T.StructField("city", T.StringType()),
    T.StructField("source_system", T.StringType()), T.StructField("total_encounters", T.LongType()),
    T.StructField("first_admit_time", T.TimestampNTZType()), T.StructField("last_admit_time", T.TimestampNTZType()),
    T.StructField("total_observations", T.LongType()), T.StructField("avg_observation_value", T.DoubleType()),
    T.StructField("abnormal_observation_count", T.LongType())])


def _survivor_merge(entity: Entity):
    order = list(entity.survivor_order)

    def combine(both: DataFrame) -> DataFrame:
        return first_per_key(both.drop("_new"), [entity.key], order)
    return combine


def incremental_patient_summary(spark: SparkSession, raw: dict[str, DataFrame], store_root: str,
                                days_per_run: int | None = 1) -> DataFrame:
    """Keep the patient mart current by recomputing only patients touched by each landing day.

    For each entity the store keeps the deduplication survivor of every key
    over all rows landed so far (before the required-column filter), so the
    silver tables are always those of the rows landed so far.  A day touches
    the patients named by the old or new survivor of any key it changes; their
    mart rows are recomputed from the stores and replaced in place.
    """
    stores = {name: KeyedStore(f"{store_root}/{name}", ENTITIES[name].key, _schema_of(ENTITIES[name]))
              for name in ("patients", "encounters", "observations")}
    mart = KeyedStore(f"{store_root}/patient_summary", "patient_id", SUMMARY_SCHEMA)
    log = AppliedLog(f"{store_root}/applied_days")
    done = log.applied(spark)
    all_days = sorted(set().union(*[set(landing_days(df)) for df in raw.values()]))
    pending = [d for d in all_days if d not in done]

    for run in _runs(pending, days_per_run):
        touched = []
        for name, df in raw.items():
            entity = ENTITIES[name]
            day_best = dedupe_cleaned(cleaned_columns(_rows_of_days(df, run), entity), entity)
            store = stores[name]
            before = store.rows(spark).join(day_best.select(entity.key), entity.key, "left_semi")
            touched.append(cut_lineage(before.select("patient_id").distinct()))
            written = store.merge(spark, day_best, _survivor_merge(entity))
            touched.append(written.join(day_best.select(entity.key), entity.key, "left_semi").select("patient_id"))
        patients_touched = touched[0]
        for t in touched[1:]:
            patients_touched = patients_touched.unionByName(t)
        patients_touched = patients_touched.filter(F.col("patient_id").isNotNull()).distinct()
        pat = stores["patients"].rows(spark).filter(F.col("patient_id").isNotNull()) \
            .join(patients_touched, "patient_id", "left_semi")
        enc = stores["encounters"].rows(spark).filter(F.col("patient_id").isNotNull()) \
            .join(patients_touched, "patient_id", "left_semi")
        obs = stores["observations"].rows(spark).filter(F.col("patient_id").isNotNull()) \
            .join(patients_touched, "patient_id", "left_semi")
        fresh = marts.patient_summary(marts.stg_patients(pat), marts.stg_encounters(enc), marts.stg_observations(obs))

        def replace(both: DataFrame) -> DataFrame:
            return first_per_key(both, ["patient_id"], ["_new"], descending=True).drop("_new")

        mart.merge(spark, fresh, replace)
        log.record(spark, run)
    return mart.rows(spark)


# ---------------------------------------------------------------- jobs over a lake root

def build_upsert_silver_encounters(spark: SparkSession, root: str, days_per_run: int | None = None) -> DataFrame:
    """Replay every landing day of the lake into a fresh store (one catch-up merge by default)."""
    return upsert_silver_encounters(spark, tables.read_table(spark, root, tables.RAW_ENCOUNTERS),
                                    scratch_path(spark, "upsert_encounters"), days_per_run)


def build_incremental_patient_summary(spark: SparkSession, root: str,
                                      days_per_run: int | None = None) -> DataFrame:
    """Replay every landing day of the lake into a fresh mart (one catch-up run by default)."""
    raw = {"patients": tables.read_table(spark, root, tables.RAW_PATIENTS),
           "encounters": tables.read_table(spark, root, tables.RAW_ENCOUNTERS),
           "observations": tables.read_table(spark, root, tables.RAW_OBSERVATIONS)}
    return incremental_patient_summary(spark, raw, scratch_path(spark, "incremental_summary"), days_per_run)
