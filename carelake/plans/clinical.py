"""Clinical analytics over the silver tables.

Referential checks, vital-sign statistics, stay-length distributions and
rollups.  Each job is one declarative plan: filters reach the Parquet scan,
aggregates combine map-side, and joins between a fact table and per-key
summaries are left to adaptive execution, which splits a skewed key (a
monitored patient or a busy provider) across tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.time import MICROS_PER_DAY, add_hours, hour_start, hours_between, micros_between
from carelake.operators.relational import first_n, top_k
from carelake.operators.sequences import KeySequence
from carelake.plans.silver import silver_encounters_of, silver_observations_of, silver_patients_of, with_silver

# The four vital signs, their units and the value range the source system produces.
VITAL_CODES = ("heart_rate", "spo2", "temperature", "resp_rate")
VITAL_UNITS = {"heart_rate": "bpm", "spo2": "%", "temperature": "C", "resp_rate": "breaths/min"}
VITAL_RANGES = {"heart_rate": (50.0, 140.0), "spo2": (85.0, 100.0), "temperature": (35.5, 40.0),
                "resp_rate": (10.0, 30.0)}


def heart_rate_rule(code="observation_code", value="observation_value"):
    """True exactly for a heart rate strictly above 120; a NULL value gives false."""
    return F.coalesce((F.col(code) == "heart_rate") & (F.col(value) > 120), F.lit(False))


def _map_lit(mapping: dict) -> F.Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


# ---------------------------------------------------------------- integrity

def reversed_intervals(encounters: DataFrame) -> DataFrame:
    rev = encounters.filter(F.col("admit_time") > F.col("discharge_time"))
    return rev.select("encounter_id", "patient_id", "admit_time", "discharge_time",
                      hours_between("discharge_time", "admit_time").alias("hours_reversed"))


def abnormal_flag_mismatches(observations: DataFrame) -> DataFrame:
    out = observations.select("observation_id", "observation_code", "observation_value",
                              F.col("abnormal_flag").alias("stored_flag"),
                              heart_rate_rule().alias("computed_flag"))
    return out.filter(F.col("stored_flag").isNull() | (F.col("stored_flag") != F.col("computed_flag")))


def orphan_encounters(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    known = patients.select("patient_id")
    return encounters.join(known, on="patient_id", how="left_anti") \
        .select("encounter_id", "patient_id", "provider_id")


def orphan_observations(observations: DataFrame, encounters: DataFrame) -> DataFrame:
    known = encounters.select("encounter_id")
    obs = observations.select("observation_id", "encounter_id", "patient_id")
    unknown = obs.filter(F.col("encounter_id").isNotNull()).join(known, "encounter_id", "left_anti") \
        .withColumn("reason", F.lit("unknown_encounter"))
    missing = obs.filter(F.col("encounter_id").isNull()).withColumn("reason", F.lit("null_encounter"))
    return missing.unionByName(unknown).select("observation_id", "encounter_id", "patient_id", "reason")


def observation_patient_mismatch(observations: DataFrame, encounters: DataFrame) -> DataFrame:
    enc = encounters.select("encounter_id", F.col("patient_id").alias("encounter_patient_id"))
    obs = observations.select("observation_id", "encounter_id",
                              F.col("patient_id").alias("observation_patient_id"))
    joined = obs.join(enc, "encounter_id", "inner")
    return joined.filter(F.col("observation_patient_id") != F.col("encounter_patient_id")) \
        .select("observation_id", "encounter_id", "observation_patient_id", "encounter_patient_id")


def observations_outside_stay(observations: DataFrame, encounters: DataFrame) -> DataFrame:
    enc = encounters.filter(F.col("admit_time").isNotNull()) \
        .select("encounter_id", "admit_time", "discharge_time")
    obs = observations.filter(F.col("effective_time").isNotNull()) \
        .select("observation_id", "encounter_id", "effective_time")
    joined = obs.join(enc, "encounter_id", "inner")
    position = (F.when(F.col("effective_time") < F.col("admit_time"), F.lit("before_admit"))
                .when(F.col("discharge_time").isNotNull() & (F.col("effective_time") > F.col("discharge_time")),
                      F.lit("after_discharge")))
    return joined.withColumn("position", position).filter(F.col("position").isNotNull()) \
        .select("observation_id", "encounter_id", "effective_time", "admit_time", "discharge_time", "position")


def observation_unit_mismatch(observations: DataFrame) -> DataFrame:
    obs = observations.filter(F.col("observation_code").isin(*VITAL_CODES))
    expected = _map_lit(VITAL_UNITS)[F.col("observation_code")]
    out = obs.select("observation_id", "observation_code", "unit", expected.alias("expected_unit"),
                     "observation_value")
    return out.filter(F.col("unit").isNull() | (F.col("unit") != F.col("expected_unit")))


# ---------------------------------------------------------------- vital signs

def late_arriving_observations(observations: DataFrame, late_days: int = 7) -> DataFrame:
    obs = observations.filter(F.col("effective_time").isNotNull())
    delay = micros_between("effective_time", "landed_at")
    return obs.groupBy(F.to_date("landed_at").alias("landed_day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(delay > F.lit(late_days * MICROS_PER_DAY)).alias("late_readings"),
        F.max(hours_between("effective_time", "landed_at")).alias("max_delay_hours"))


def patient_vitals_daily(observations: DataFrame) -> DataFrame:
    obs = observations.filter(F.col("effective_time").isNotNull())
    return obs.groupBy("patient_id", F.to_date("effective_time").alias("day"), "observation_code").agg(
        F.count(F.lit(1)).alias("readings"), F.count("observation_value").alias("valued"),
        F.min("observation_value").alias("min_value"), F.max("observation_value").alias("max_value"),
        F.avg("observation_value").alias("mean_value"))


def encounter_vitals_pivot(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    code = F.col("observation_code")
    counts = observations.filter(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(
        *[F.count_if(code == c).alias(c) for c in VITAL_CODES],
        F.count_if(code.isNull() | ~code.isin(*VITAL_CODES)).alias("other_codes"))
    joined = encounters.select("encounter_id").join(counts, "encounter_id", "left")
    return joined.select("encounter_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                           for c in (*VITAL_CODES, "other_codes")])


def first_last_vitals_per_encounter(observations: DataFrame) -> DataFrame:
    obs = observations.filter(F.col("encounter_id").isNotNull() & F.col("effective_time").isNotNull()
                              & F.col("observation_value").isNotNull())
    reading = F.struct("effective_time", "observation_id", "observation_value")
    agg = obs.groupBy("encounter_id", "observation_code").agg(
        F.count(F.lit(1)).alias("readings"), F.min(reading).alias("f"), F.max(reading).alias("l"))
    return agg.select("encounter_id", "observation_code", "readings",
                      F.col("f.effective_time").alias("first_time"),
                      F.col("f.observation_value").alias("first_value"),
                      F.col("l.effective_time").alias("last_time"),
                      F.col("l.observation_value").alias("last_value"),
                      (F.col("l.observation_value") - F.col("f.observation_value")).alias("change"))


def implausible_vitals(observations: DataFrame) -> DataFrame:
    obs = observations.filter(F.col("observation_code").isin(*VITAL_CODES))
    ranges = F.create_map(*[x for c, (lo, hi) in VITAL_RANGES.items()
                            for x in (F.lit(c), F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi")))])
    rng = ranges[F.col("observation_code")]
    v = F.col("observation_value")
    agg = obs.groupBy("observation_code").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(v.isNull()).alias("null_values"),
        F.count_if(v < rng["lo"]).alias("below"), F.count_if(v > rng["hi"]).alias("above"),
        F.count(v).alias("_valued"))
    share = F.when(F.col("_valued") > 0, (F.col("below") + F.col("above")) / F.col("_valued"))
    return agg.select("observation_code", "readings", "null_values", "below", "above",
                      share.alias("share_outside"))


def vital_sign_outliers_zscore(observations: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population deviations from their code's mean.

    Per-code statistics are one row per code; they are broadcast only after
    their row count is measured.
    """
    obs = observations.filter(F.col("observation_value").isNotNull()) \
        .select("observation_id", "observation_code", "observation_value")
    stats = obs.groupBy(F.col("observation_code").alias("_code")).agg(
        F.avg("observation_value").alias("_mean"), F.stddev_pop("observation_value").alias("_sd"))
    stats = stats.filter(F.col("_sd") > 0)
    joined = obs.join(stats, on=F.col("observation_code").eqNullSafe(F.col("_code")))
    z = (F.col("observation_value") - F.col("_mean")) / F.col("_sd")
    out = joined.select("observation_id", "observation_code", "observation_value", z.alias("zscore"))
    return out.filter(F.abs("zscore") > threshold)


def top_monitored_patients(observations: DataFrame, k: int = 20) -> DataFrame:
    counts = observations.groupBy("patient_id").agg(F.count(F.lit(1)).alias("readings"),
                                                    F.count("observation_value").alias("valued"))
    ranked = top_k(counts, [F.col("readings").desc(), F.col("patient_id").asc()], k)
    return ranked.select("rank", "patient_id", "readings", "valued")


# ---------------------------------------------------------------- stays and encounters

def completed_stays(encounters: DataFrame) -> DataFrame:
    return encounters.filter(F.col("admit_time").isNotNull() & F.col("discharge_time").isNotNull()
                             & (F.col("discharge_time") >= F.col("admit_time")))


def length_of_stay_histogram(encounters: DataFrame) -> DataFrame:
    stays = completed_stays(encounters)
    bucket = F.floor(micros_between("admit_time", "discharge_time") / F.lit(MICROS_PER_DAY)).cast("long")
    return stays.groupBy("encounter_type", bucket.alias("bucket_days")).agg(
        F.count(F.lit(1)).alias("encounters"))


def monthly_encounter_trend(encounters: DataFrame) -> DataFrame:
    enc = encounters.filter(F.col("admit_time").isNotNull())
    month = F.trunc(F.to_date("admit_time"), "month")
    return enc.groupBy(month.alias("month"), "encounter_type").agg(
        F.count(F.lit(1)).alias("encounters"), F.count_distinct("patient_id").alias("patients"),
        F.avg(hours_between("admit_time", "discharge_time")).alias("mean_stay_hours"))


def patient_age_bands(patients: DataFrame, as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Completed years on ``as_of``; a 29 February birthday is reached on 1 March."""
    b = F.col("birth_date")
    on = F.lit(as_of)
    not_reached = (F.month(on) * 100 + F.dayofmonth(on)) < (F.month(b) * 100 + F.dayofmonth(b))
    age = F.year(on) - F.year(b) - F.when(not_reached, 1).otherwise(0)
    pts = patients.filter(b.isNotNull() & (b <= on))
    return pts.groupBy((F.floor(age / 10) * 10).cast("long").alias("band_start"), "gender") \
        .agg(F.count(F.lit(1)).alias("patients"))


def provider_type_rollup(encounters: DataFrame) -> DataFrame:
    """Provider-by-type counts and provider subtotals from one rollup, plus the grand total.

    The grand total is a global aggregate, so it has its row even when there
    are no encounters.
    """
    enc = encounters.filter(F.col("provider_id").isNotNull()).select("provider_id", "encounter_type", "patient_id")
    agg = enc.rollup("provider_id", "encounter_type").agg(
        F.count(F.lit(1)).alias("encounters"), F.count_distinct("patient_id").alias("patients"),
        F.grouping_id().alias("_gid")).filter(F.col("_gid") < 3)
    level = F.when(F.col("_gid") == 0, F.lit("provider_type")).otherwise(F.lit("provider"))
    levels = agg.select(level.alias("level"), "provider_id", "encounter_type", "encounters", "patients")
    total = enc.agg(F.count(F.lit(1)).alias("encounters"), F.count_distinct("patient_id").alias("patients")) \
        .select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("provider_id"),
                F.lit(None).cast("string").alias("encounter_type"), "encounters", "patients")
    return levels.unionByName(total)


# ---------------------------------------------------------------- sketches and samples

def approx_distinct_patients_per_provider(encounters: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct patients per provider: order-free, with bounded relative error."""
    enc = encounters.filter(F.col("provider_id").isNotNull())
    return enc.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.approx_count_distinct("patient_id", rsd).alias("approx_patients"))


def observation_value_quantiles(observations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile per code; rank error at most n/accuracy."""
    obs = observations.filter(F.col("observation_value").isNotNull())
    q = F.percentile_approx("observation_value", [0.5, 0.9, 0.99], accuracy)
    agg = obs.groupBy("observation_code").agg(F.count(F.lit(1)).alias("valued"), q.alias("q"))
    return agg.select("observation_code", "valued", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def observation_sample(observations: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each reading independently with probability ``fraction``.

    The draw is a hash of the seed and the observation id, so the same seed
    over the same input keeps the same rows however the input is partitioned.
    """
    u = F.xxhash64(F.lit(seed), F.col("observation_id")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    cols = ["observation_id", "patient_id", "encounter_id", "observation_code", "observation_value",
            "unit", "effective_time", "abnormal_flag"]
    return observations.filter(u < F.lit(fraction)).select(*cols)


def heavy_hitter_patients(observations: DataFrame, share: float = 0.01) -> DataFrame:
    """Patients holding at least ``share`` of all readings, with their reading counts.

    Counts are exact (a grouped count combined map-side), which meets any
    error bound; the total is one scalar.
    """
    counts = observations.groupBy("patient_id").agg(F.count(F.lit(1)).alias("est_readings"))
    total = observations.count()
    return counts.filter(F.col("est_readings") >= F.lit(share * total))


# ---------------------------------------------------------------- hourly census

def unit_hourly_census(encounters: DataFrame) -> DataFrame:
    """Stays in progress per unit and clock hour.

    Each stay adds one encounter at its first hour and takes it away after its last. It also adds one patient for the
    hours that no earlier stay of the patient in the unit covers. The sums of these changes are carried forward hour by hour,
    so stays are never expanded to their hours; only the result is.
    """
    stays = encounters.filter(F.col("hospital_unit").isNotNull() & F.col("admit_time").isNotNull()
                              & F.col("discharge_time").isNotNull()
                              & (F.col("discharge_time") > F.col("admit_time"))) \
        .select(F.struct("hospital_unit", "patient_id").alias("_guest"), hour_start("admit_time").alias("_first"),
                add_hours(hour_start(F.col("discharge_time") - F.expr("INTERVAL 1 MICROSECOND")), 1).alias("_end"))
    seq = KeySequence(stays, "_guest", [F.col("_first")])
    covered = seq.running_max(seq.rows, "_end", "_covered", inclusive=False)
    begin = F.greatest("_first", "_covered")
    is_new = (F.col("_guest.patient_id").isNotNull() & (begin < F.col("_end"))).cast("long")

    def change(hour: Column, encounters: int, patients: Column) -> Column:
        return F.struct(hour.alias("hour_start"), F.lit(encounters).cast("long").alias("encounters"), patients.alias("patients"))

    changes = covered.select(F.col("_guest.hospital_unit").alias("hospital_unit"), F.inline(F.array(
        change(F.col("_first"), 1, F.lit(0).cast("long")), change(begin, 0, is_new), change(F.col("_end"), -1, -is_new))))
    hours = changes.groupBy("hospital_unit", "hour_start").agg(F.sum("encounters").alias("encounters"), F.sum("patients").alias("patients"))
    in_order = Window.partitionBy("hospital_unit").orderBy("hour_start")  # at most one row per clock hour
    levels = hours.select("hospital_unit", "hour_start", F.lead("hour_start").over(in_order).alias("_next"),
                          *[F.sum(c).over(in_order).alias(c) for c in ("encounters", "patients")]).filter("encounters > 0")
    return levels.select("hospital_unit", F.explode(F.sequence("hour_start", add_hours("_next", -1), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"),
                         "encounters", "patients")


# ---------------------------------------------------------------- jobs over a lake root

def build_reversed_intervals(spark: SparkSession, root: str) -> DataFrame:
    return reversed_intervals(silver_encounters_of(spark, root))


def build_abnormal_flag_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return abnormal_flag_mismatches(silver_observations_of(spark, root))


def build_orphan_encounters(spark: SparkSession, root: str) -> DataFrame:
    return orphan_encounters(silver_encounters_of(spark, root), silver_patients_of(spark, root))


def build_orphan_observations(spark: SparkSession, root: str) -> DataFrame:
    return orphan_observations(silver_observations_of(spark, root), silver_encounters_of(spark, root))


def build_observation_patient_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return observation_patient_mismatch(silver_observations_of(spark, root), silver_encounters_of(spark, root))


def build_observations_outside_stay(spark: SparkSession, root: str) -> DataFrame:
    return observations_outside_stay(silver_observations_of(spark, root), silver_encounters_of(spark, root))


def build_observation_unit_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return observation_unit_mismatch(silver_observations_of(spark, root))


def build_late_arriving_observations(spark: SparkSession, root: str) -> DataFrame:
    return late_arriving_observations(silver_observations_of(spark, root))


def build_patient_vitals_daily(spark: SparkSession, root: str) -> DataFrame:
    return patient_vitals_daily(silver_observations_of(spark, root))


def build_encounter_vitals_pivot(spark: SparkSession, root: str) -> DataFrame:
    return encounter_vitals_pivot(silver_encounters_of(spark, root), silver_observations_of(spark, root))


def build_first_last_vitals_per_encounter(spark: SparkSession, root: str) -> DataFrame:
    return first_last_vitals_per_encounter(silver_observations_of(spark, root))


def build_implausible_vitals(spark: SparkSession, root: str) -> DataFrame:
    return implausible_vitals(silver_observations_of(spark, root))


def build_vital_sign_outliers_zscore(spark: SparkSession, root: str) -> DataFrame:
    return vital_sign_outliers_zscore(silver_observations_of(spark, root))


def build_top_monitored_patients(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return top_monitored_patients(silver_observations_of(spark, root), k)


def build_length_of_stay_histogram(spark: SparkSession, root: str) -> DataFrame:
    return length_of_stay_histogram(silver_encounters_of(spark, root))


def build_monthly_encounter_trend(spark: SparkSession, root: str) -> DataFrame:
    return monthly_encounter_trend(silver_encounters_of(spark, root))


def build_patient_age_bands(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    return patient_age_bands(silver_patients_of(spark, root), as_of)


def build_provider_type_rollup(spark: SparkSession, root: str) -> DataFrame:
    return provider_type_rollup(silver_encounters_of(spark, root))


def build_approx_distinct_patients_per_provider(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_patients_per_provider(silver_encounters_of(spark, root))


def build_observation_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return observation_value_quantiles(silver_observations_of(spark, root))


def build_observation_sample_by_code(spark: SparkSession, root: str, fraction: float = 0.01,
                                     seed: int = 42) -> DataFrame:
    return observation_sample(silver_observations_of(spark, root), fraction, seed)


def build_heavy_hitter_patients(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_patients(silver_observations_of(spark, root))


def build_unit_hourly_census(spark: SparkSession, root: str) -> DataFrame:
    return unit_hourly_census(silver_encounters_of(spark, root))


def build_first_n_patients(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return first_n(silver_patients_of(spark, root), "patient_id", n)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_HOURS = "date_diff('microsecond', {a}, {b}) / 3600000000.0"

REVERSED_INTERVALS_SQL = with_silver(["encounters"], f"""
SELECT encounter_id, patient_id, admit_time, discharge_time,
       {_HOURS.format(a='discharge_time', b='admit_time')} AS hours_reversed
FROM silver_encounters WHERE admit_time > discharge_time
""")

ABNORMAL_FLAG_MISMATCHES_SQL = with_silver(["observations"], """
SELECT * FROM (
  SELECT observation_id, observation_code, observation_value, abnormal_flag AS stored_flag,
         coalesce(observation_code = 'heart_rate' AND observation_value > 120, false) AS computed_flag
  FROM silver_observations)
WHERE stored_flag IS NULL OR stored_flag <> computed_flag
""")

ORPHAN_ENCOUNTERS_SQL = with_silver(["patients", "encounters"], """
SELECT encounter_id, patient_id, provider_id FROM silver_encounters e
WHERE NOT EXISTS (SELECT 1 FROM silver_patients p WHERE p.patient_id = e.patient_id)
""")

ORPHAN_OBSERVATIONS_SQL = with_silver(["encounters", "observations"], """
SELECT observation_id, encounter_id, patient_id,
       CASE WHEN encounter_id IS NULL THEN 'null_encounter' ELSE 'unknown_encounter' END AS reason
FROM silver_observations o
WHERE encounter_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM silver_encounters e WHERE e.encounter_id = o.encounter_id)
""")

OBSERVATION_PATIENT_MISMATCH_SQL = with_silver(["encounters", "observations"], """
SELECT o.observation_id, o.encounter_id, o.patient_id AS observation_patient_id,
       e.patient_id AS encounter_patient_id
FROM silver_observations o JOIN silver_encounters e ON o.encounter_id = e.encounter_id
WHERE o.patient_id <> e.patient_id
""")

OBSERVATIONS_OUTSIDE_STAY_SQL = with_silver(["encounters", "observations"], """
SELECT * FROM (
  SELECT o.observation_id, o.encounter_id, o.effective_time, e.admit_time, e.discharge_time,
         CASE WHEN o.effective_time < e.admit_time THEN 'before_admit'
              WHEN e.discharge_time IS NOT NULL AND o.effective_time > e.discharge_time THEN 'after_discharge'
         END AS position
  FROM silver_observations o JOIN silver_encounters e ON o.encounter_id = e.encounter_id
  WHERE o.effective_time IS NOT NULL AND e.admit_time IS NOT NULL)
WHERE position IS NOT NULL
""")

OBSERVATION_UNIT_MISMATCH_SQL = with_silver(["observations"], """
SELECT * FROM (
  SELECT observation_id, observation_code, unit,
         CASE observation_code WHEN 'heart_rate' THEN 'bpm' WHEN 'spo2' THEN '%'
              WHEN 'temperature' THEN 'C' WHEN 'resp_rate' THEN 'breaths/min' END AS expected_unit,
         observation_value
  FROM silver_observations WHERE observation_code IN ('heart_rate', 'spo2', 'temperature', 'resp_rate'))
WHERE unit IS NULL OR unit <> expected_unit
""")

LATE_ARRIVING_OBSERVATIONS_SQL = with_silver(["observations"], f"""
SELECT CAST(landed_at AS DATE) AS landed_day, count(*) AS readings,
       count(*) FILTER (WHERE date_diff('microsecond', effective_time, landed_at) > 7 * 86400000000) AS late_readings,
       max({_HOURS.format(a='effective_time', b='landed_at')}) AS max_delay_hours
FROM silver_observations WHERE effective_time IS NOT NULL GROUP BY 1
""")

PATIENT_VITALS_DAILY_SQL = with_silver(["observations"], """
SELECT patient_id, CAST(effective_time AS DATE) AS day, observation_code, count(*) AS readings,
       count(observation_value) AS valued, min(observation_value) AS min_value,
       max(observation_value) AS max_value, avg(observation_value) AS mean_value
FROM silver_observations WHERE effective_time IS NOT NULL GROUP BY 1, 2, 3
""")

ENCOUNTER_VITALS_PIVOT_SQL = with_silver(["encounters", "observations"], """
SELECT e.encounter_id,
       count(o.observation_id) FILTER (WHERE o.observation_code = 'heart_rate') AS heart_rate,
       count(o.observation_id) FILTER (WHERE o.observation_code = 'spo2') AS spo2,
       count(o.observation_id) FILTER (WHERE o.observation_code = 'temperature') AS temperature,
       count(o.observation_id) FILTER (WHERE o.observation_code = 'resp_rate') AS resp_rate,
       count(o.observation_id) FILTER (WHERE o.observation_code IS NULL OR o.observation_code NOT IN
             ('heart_rate', 'spo2', 'temperature', 'resp_rate')) AS other_codes
FROM silver_encounters e LEFT JOIN silver_observations o ON o.encounter_id = e.encounter_id
GROUP BY e.encounter_id
""")

FIRST_LAST_VITALS_PER_ENCOUNTER_SQL = with_silver(["observations"], """
SELECT encounter_id, observation_code, count(*) AS readings,
       arg_min(effective_time, (effective_time, observation_id)) AS first_time,
       arg_min(observation_value, (effective_time, observation_id)) AS first_value,
       arg_max(effective_time, (effective_time, observation_id)) AS last_time,
       arg_max(observation_value, (effective_time, observation_id)) AS last_value,
       arg_max(observation_value, (effective_time, observation_id))
         - arg_min(observation_value, (effective_time, observation_id)) AS change
FROM silver_observations
WHERE encounter_id IS NOT NULL AND effective_time IS NOT NULL AND observation_value IS NOT NULL
GROUP BY 1, 2
""")

IMPLAUSIBLE_VITALS_SQL = with_silver(["observations"], """
SELECT observation_code, count(*) AS readings, count(*) FILTER (WHERE observation_value IS NULL) AS null_values,
       count(*) FILTER (WHERE observation_value < lo) AS below,
       count(*) FILTER (WHERE observation_value > hi) AS above,
       CASE WHEN count(observation_value) > 0 THEN
         (count(*) FILTER (WHERE observation_value < lo) + count(*) FILTER (WHERE observation_value > hi))
         / count(observation_value) END AS share_outside
FROM silver_observations JOIN (VALUES ('heart_rate', 50.0, 140.0), ('spo2', 85.0, 100.0),
     ('temperature', 35.5, 40.0), ('resp_rate', 10.0, 30.0)) r(code, lo, hi) ON observation_code = code
GROUP BY observation_code
""")

VITAL_SIGN_OUTLIERS_ZSCORE_SQL = with_silver(["observations"], """
SELECT observation_id, observation_code, observation_value, (observation_value - m) / sd AS zscore
FROM (SELECT *, avg(observation_value) OVER (PARTITION BY observation_code) AS m,
             stddev_pop(observation_value) OVER (PARTITION BY observation_code) AS sd
      FROM silver_observations WHERE observation_value IS NOT NULL)
WHERE sd > 0 AND abs(observation_value - m) / sd > 3
""")

TOP_MONITORED_PATIENTS_SQL = with_silver(["observations"], """
SELECT row_number() OVER (ORDER BY readings DESC, patient_id) AS rank, patient_id, readings, valued
FROM (SELECT patient_id, count(*) AS readings, count(observation_value) AS valued
      FROM silver_observations GROUP BY patient_id)
ORDER BY rank LIMIT 20
""")

LENGTH_OF_STAY_HISTOGRAM_SQL = with_silver(["encounters"], """
SELECT encounter_type, CAST(floor(date_diff('microsecond', admit_time, discharge_time) / 86400000000.0) AS BIGINT)
       AS bucket_days, count(*) AS encounters
FROM silver_encounters
WHERE admit_time IS NOT NULL AND discharge_time IS NOT NULL AND discharge_time >= admit_time
GROUP BY 1, 2
""")

MONTHLY_ENCOUNTER_TREND_SQL = with_silver(["encounters"], f"""
SELECT CAST(date_trunc('month', admit_time) AS DATE) AS month, encounter_type, count(*) AS encounters,
       count(DISTINCT patient_id) AS patients,
       avg({_HOURS.format(a='admit_time', b='discharge_time')}) AS mean_stay_hours
FROM silver_encounters WHERE admit_time IS NOT NULL GROUP BY 1, 2
""")

PATIENT_AGE_BANDS_SQL = with_silver(["patients"], """
SELECT CAST(floor(age / 10) * 10 AS BIGINT) AS band_start, gender, count(*) AS patients
FROM (SELECT gender, 2026 - year(birth_date)
             - CASE WHEN 701 < month(birth_date) * 100 + day(birth_date) THEN 1 ELSE 0 END AS age
      FROM silver_patients WHERE birth_date IS NOT NULL AND birth_date <= DATE '2026-07-01')
GROUP BY 1, 2
""")

PROVIDER_TYPE_ROLLUP_SQL = with_silver(["encounters"], """
SELECT CASE grouping(provider_id, encounter_type) WHEN 0 THEN 'provider_type' WHEN 1 THEN 'provider' ELSE 'all' END
       AS level, provider_id, encounter_type, count(*) AS encounters, count(DISTINCT patient_id) AS patients
FROM silver_encounters WHERE provider_id IS NOT NULL
GROUP BY ROLLUP (provider_id, encounter_type)
""")

HEAVY_HITTER_PATIENTS_SQL = with_silver(["observations"], """
SELECT patient_id, count(*) AS est_readings FROM silver_observations GROUP BY patient_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM silver_observations)
""")

UNIT_HOURLY_CENSUS_SQL = with_silver(["encounters"], """
SELECT hospital_unit, hour_start, count(*) AS encounters, count(DISTINCT patient_id) AS patients
FROM (SELECT hospital_unit, patient_id,
             unnest(generate_series(date_trunc('hour', admit_time),
                                    date_trunc('hour', discharge_time - INTERVAL 1 MICROSECOND),
                                    INTERVAL 1 HOUR)) AS hour_start
      FROM silver_encounters
      WHERE hospital_unit IS NOT NULL AND admit_time IS NOT NULL AND discharge_time IS NOT NULL
        AND discharge_time > admit_time)
GROUP BY 1, 2
""")

FIRST_N_PATIENTS_SQL = with_silver(["patients"], "SELECT * FROM silver_patients ORDER BY patient_id LIMIT 50")
