"""Staging views, the gold patient table and the patient and provider marts.

Every mart aggregates each fact table per key first and joins afterwards:
joining encounters and observations before aggregating would multiply rows.
The per-patient summaries hold one row per patient, so the final join is a
plain equi-join that adaptive execution may turn into a broadcast when the
patient table is small; nothing forces a broadcast of data that grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.time import hours_between
from carelake.operators.relational import top_k
from carelake.plans.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS
from carelake.plans.silver import (read_silver, silver_encounters_of, silver_observations_of,
                                   silver_patients_of, with_silver)
from carelake.session import checkpoint_root, scratch_path
from carelake.sources.files import replace_parquet

STG_PATIENT_COLUMNS = PATIENTS.source_columns
STG_ENCOUNTER_COLUMNS = ENCOUNTERS.source_columns
STG_OBSERVATION_COLUMNS = OBSERVATIONS.source_columns

MART_DATABASE = "carelake_marts"


def stg_patients(silver: DataFrame) -> DataFrame:
    """The seven source patient columns of silver, in source order."""
    return silver.select(*STG_PATIENT_COLUMNS)


def stg_encounters(silver: DataFrame) -> DataFrame:
    return silver.select(*STG_ENCOUNTER_COLUMNS)


def stg_observations(silver: DataFrame) -> DataFrame:
    return silver.select(*STG_OBSERVATION_COLUMNS)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a named view for SQL users and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def mart_database(spark: SparkSession, name: str = MART_DATABASE) -> str:
    """Create the mart database in shared storage if absent and return its name.

    A catalog that outlives the application keeps the location it was created
    with; the in-memory catalog starts empty, so each application gets its own
    folder and never meets files of an earlier, forgotten table.
    """
    app = spark.sparkContext.applicationId
    location = f"{checkpoint_root(spark)}/carelake/warehouse/{app}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def materialize_table(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Rebuild a mart in full as a stored table and return the stored table."""
    spark = df.sparkSession
    db = database or mart_database(spark)
    df.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.{name}")
    return spark.table(f"{db}.{name}")


def encounter_summary(encounters: DataFrame, with_admit_range: bool = True) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("total_encounters")]
    if with_admit_range:
        aggs += [F.min("admit_time").alias("first_admit_time"),
                 F.max("admit_time").alias("last_admit_time")]
    return encounters.groupBy("patient_id").agg(*aggs)


def observation_summary(observations: DataFrame, with_abnormal: bool = True) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("total_observations"),
            F.avg("observation_value").alias("avg_observation_value")]
    if with_abnormal:
        aggs.append(F.count_if(F.col("abnormal_flag")).alias("abnormal_observation_count"))
    return observations.groupBy("patient_id").agg(*aggs)


def left_join_summaries(base: DataFrame, summaries: list[DataFrame], key: str = "patient_id") -> DataFrame:
    out = base
    for s in summaries:
        out = out.join(s, on=key, how="left")
    return out


def patient_360(patients: DataFrame, encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """Every silver patient with encounter and observation counts and the mean value.

    Counts default to 0; the mean stays NULL for a patient without values.
    The mean mixes all vital signs and units, as the source mart does.
    """
    joined = left_join_summaries(
        patients,
        [encounter_summary(encounters.select("patient_id"), with_admit_range=False),
         observation_summary(observations.select("patient_id", "observation_value"),
                             with_abnormal=False)])
    return joined.select(
        *patients.columns,
        F.coalesce("total_encounters", F.lit(0)).cast("long").alias("total_encounters"),
        F.coalesce("total_observations", F.lit(0)).cast("long").alias("total_observations"),
        F.col("avg_observation_value"))


def patient_summary(stg_pat: DataFrame, stg_enc: DataFrame, stg_obs: DataFrame) -> DataFrame:
    """Patient mart over the staging views: activity counts, admission range, mean and abnormal count."""
    joined = left_join_summaries(stg_pat, [encounter_summary(stg_enc), observation_summary(stg_obs)])
    return joined.select(
        *STG_PATIENT_COLUMNS,
        F.coalesce("total_encounters", F.lit(0)).cast("long").alias("total_encounters"),
        "first_admit_time", "last_admit_time",
        F.coalesce("total_observations", F.lit(0)).cast("long").alias("total_observations"),
        "avg_observation_value",
        F.coalesce("abnormal_observation_count", F.lit(0)).cast("long")
        .alias("abnormal_observation_count"))


def provider_utilization(stg_enc: DataFrame) -> DataFrame:
    """Provider mart: encounters, exact distinct patients, type counts and mean stay in hours.

    Providers compare exactly, so case variants are separate providers.  The
    distinct count is planned as a shuffle on (provider, patient) first, which
    spreads a provider that sees most encounters across many tasks.
    """
    enc = stg_enc.filter(F.col("provider_id").isNotNull())
    return enc.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.count_distinct("patient_id").alias("total_patients_served"),
        F.count_if(F.col("encounter_type") == "inpatient").alias("inpatient_encounters"),
        F.count_if(F.col("encounter_type") == "outpatient").alias("outpatient_encounters"),
        F.count_if(F.col("encounter_type") == "emergency").alias("emergency_encounters"),
        F.avg(hours_between("admit_time", "discharge_time")).alias("avg_length_of_stay_hours"),
    )


def top_providers(utilization: DataFrame, k: int = 10) -> DataFrame:
    """The k providers who served the most distinct patients, ties by provider id."""
    ranked = top_k(utilization, [F.col("total_patients_served").desc(), F.col("provider_id").asc()], k)
    return ranked.select("rank", "provider_id", "total_patients_served", "total_encounters")


# ---------------------------------------------------------------- jobs over a lake root

def build_stg_patients(spark: SparkSession, root: str) -> DataFrame:
    """Publish the staging view of silver patients."""
    return materialize_view(stg_patients(silver_patients_of(spark, root)), "stg_patients")


def build_stg_encounters(spark: SparkSession, root: str) -> DataFrame:
    return materialize_view(stg_encounters(silver_encounters_of(spark, root)), "stg_encounters")


def build_stg_observations(spark: SparkSession, root: str) -> DataFrame:
    return materialize_view(stg_observations(silver_observations_of(spark, root)), "stg_observations")


def build_patient_360(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the gold patient table, replace it in full as Parquet, and return it."""
    pat, enc, obs = read_silver(spark, root)
    target = target or scratch_path(spark, "gold_patient_360")
    replace_parquet(patient_360(pat, enc, obs), target)
    return spark.read.parquet(target)


def staged_patient_summary(spark: SparkSession, root: str) -> DataFrame:
    pat, enc, obs = read_silver(spark, root)
    return patient_summary(stg_patients(pat), stg_encounters(enc), stg_observations(obs))


def build_patient_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the patient_summary mart table in full and return it."""
    return materialize_table(staged_patient_summary(spark, root), "patient_summary")


def staged_provider_utilization(spark: SparkSession, root: str) -> DataFrame:
    return provider_utilization(stg_encounters(silver_encounters_of(spark, root)))


def build_provider_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the provider_utilization mart table in full and return it."""
    return materialize_table(staged_provider_utilization(spark, root), "provider_utilization")


def build_top_providers_by_patients(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return top_providers(staged_provider_utilization(spark, root), k)


# ---------------------------------------------------------------- reference SQL (DuckDB)

STG_PATIENTS_SQL = with_silver(["patients"], "SELECT " + ", ".join(STG_PATIENT_COLUMNS) + " FROM silver_patients")
STG_ENCOUNTERS_SQL = with_silver(["encounters"], "SELECT " + ", ".join(STG_ENCOUNTER_COLUMNS) + " FROM silver_encounters")
STG_OBSERVATIONS_SQL = with_silver(["observations"], "SELECT " + ", ".join(STG_OBSERVATION_COLUMNS) + " FROM silver_observations")

PATIENT_360_SQL = with_silver(["patients", "encounters", "observations"], """
SELECT p.*, coalesce(e.n, 0) AS total_encounters, coalesce(o.n, 0) AS total_observations,
       o.mean AS avg_observation_value
FROM silver_patients p
LEFT JOIN (SELECT patient_id, count(*) AS n FROM silver_encounters GROUP BY patient_id) e USING (patient_id)
LEFT JOIN (SELECT patient_id, count(*) AS n, avg(observation_value) AS mean
           FROM silver_observations GROUP BY patient_id) o USING (patient_id)
""")

PATIENT_SUMMARY_SQL = with_silver(["patients", "encounters", "observations"], """
SELECT p.patient_id, p.given_name, p.family_name, p.gender, p.birth_date, p.city, p.source_system,
       coalesce(e.n, 0) AS total_encounters, e.first_admit AS first_admit_time, e.last_admit AS last_admit_time,
       coalesce(o.n, 0) AS total_observations, o.mean AS avg_observation_value,
       coalesce(o.abnormal, 0) AS abnormal_observation_count
FROM silver_patients p
LEFT JOIN (SELECT patient_id, count(*) AS n, min(admit_time) AS first_admit, max(admit_time) AS last_admit
           FROM silver_encounters GROUP BY patient_id) e USING (patient_id)
LEFT JOIN (SELECT patient_id, count(*) AS n, avg(observation_value) AS mean,
                  count(*) FILTER (WHERE abnormal_flag) AS abnormal
           FROM silver_observations GROUP BY patient_id) o USING (patient_id)
""")

PROVIDER_UTILIZATION_SQL = with_silver(["encounters"], """
SELECT provider_id, count(*) AS total_encounters, count(DISTINCT patient_id) AS total_patients_served,
       count(*) FILTER (WHERE encounter_type = 'inpatient') AS inpatient_encounters,
       count(*) FILTER (WHERE encounter_type = 'outpatient') AS outpatient_encounters,
       count(*) FILTER (WHERE encounter_type = 'emergency') AS emergency_encounters,
       avg(date_diff('microsecond', admit_time, discharge_time) / 3600000000.0) AS avg_length_of_stay_hours
FROM silver_encounters WHERE provider_id IS NOT NULL GROUP BY provider_id
""")

TOP_PROVIDERS_BY_PATIENTS_SQL = with_silver(["encounters"], """
SELECT row_number() OVER (ORDER BY total_patients_served DESC, provider_id) AS rank,
       provider_id, total_patients_served, total_encounters
FROM (SELECT provider_id, count(DISTINCT patient_id) AS total_patients_served, count(*) AS total_encounters
      FROM silver_encounters WHERE provider_id IS NOT NULL GROUP BY provider_id)
ORDER BY rank LIMIT 10
""")
