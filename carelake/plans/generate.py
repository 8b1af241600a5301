"""Synthetic clinical tables of any size, generated as Spark jobs.

Rows come from ``spark.range``; every random choice is a hash of the seed, a
field name and the row number, so the output is the same under any
partitioning and repeatable for a given seed and ``as_of``.  Children pick
their parent by an equi-join on a drawn parent row number, so no id list is
ever collected.  Value ranges follow the landed data: four vital signs with
their units, stays of 2 to 120 hours within the last 180 days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import format_id
from carelake.functions.time import add_hours, ntz_lit

# Invented name parts and places for generated patients.
GIVEN_NAMES = ["Ada", "Ben", "Cora", "Dev", "Elin", "Faro", "Gia", "Hal", "Iris", "Jon", "Kai", "Lena",
               "Milo", "Nia", "Oren", "Pia", "Quin", "Rhea", "Sol", "Tove"]
FAMILY_NAMES = ["Stone", "Reed", "Vale", "Marsh", "Holt", "Finch", "Brook", "Lark", "Moss", "Wren",
                "Ash", "Birch", "Cole", "Dale", "Frost", "Glen"]
CITIES = ["Northport", "Southvale", "Eastwick", "Westmere", "Lakeside", "Hillcrest", "Riverton",
          "Oakridge"]
GENDERS = ["male", "female"]
SOURCE_SYSTEMS = ["ehr_a", "ehr_b", "registration_csv"]
ENCOUNTER_TYPES = ["inpatient", "outpatient", "emergency"]
HOSPITAL_UNITS = ["ICU", "Ward-A", "Ward-B", "ER", "Lab"]
PROVIDERS = 200
# Vital signs: code, unit, and the value draw (low, high, step) in tenths.
VITALS = [("heart_rate", "bpm", 500, 1400, 10), ("spo2", "%", 850, 1000, 10),
          ("temperature", "C", 355, 400, 1), ("resp_rate", "breaths/min", 100, 300, 10)]


def draw(seed: int, field: str, row: Column | str, modulus: int) -> Column:
    """A repeatable draw in [0, modulus) from the seed, a field name and a row number."""
    r = F.col(row) if isinstance(row, str) else row
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), r), F.lit(modulus))


def pick(values: list[str], seed: int, field: str, row: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (draw(seed, field, row, len(values)) + 1).cast("int"))


def generate_patients(spark: SparkSession, n: int = 1000, seed: int = 42,
                      as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Patients ``P000001`` upward with drawn names, gender, birth date (age 1 to 95), city, source."""
    rows = spark.range(n).withColumnRenamed("id", "_row")
    age_days = (draw(seed, "age", "_row", 95) + 1) * 365 + draw(seed, "age_days", "_row", 365)
    return rows.select(
        "_row",
        format_id("P", F.col("_row") + 1, 6).alias("patient_id"),
        pick(GIVEN_NAMES, seed, "given", "_row").alias("given_name"),
        pick(FAMILY_NAMES, seed, "family", "_row").alias("family_name"),
        pick(GENDERS, seed, "gender", "_row").alias("gender"),
        F.date_sub(F.lit(as_of), age_days.cast("int")).alias("birth_date"),
        pick(CITIES, seed, "city", "_row").alias("city"),
        pick(SOURCE_SYSTEMS, seed, "source", "_row").alias("source_system"))


def generate_encounters(patients: DataFrame, n: int = 3000, seed: int = 42,
                        as_of: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """Encounters ``E0000001`` upward, each of a drawn patient, provider, type and unit.

    Admission lies within the 180 days before ``as_of``; the stay lasts 2 to
    120 whole hours.  ``patients`` must carry the dense ``_row`` of the generator.
    """
    spark = patients.sparkSession
    n_patients = patients.count()
    rows = spark.range(n).withColumnRenamed("id", "_row").withColumn(
        "_parent", draw(seed, "patient", "_row", n_patients))
    parents = patients.select(F.col("_row").alias("_parent"), "patient_id")
    admit = F.timestamp_add("SECOND", -draw(seed, "admit", "_row", 180 * 86400).cast("int"),
                            ntz_lit(as_of))
    out = rows.join(parents, "_parent").select(
        "_row",
        format_id("E", F.col("_row") + 1, 7).alias("encounter_id"), "patient_id",
        format_id("DR", draw(seed, "provider", "_row", PROVIDERS) + 1, 4).alias("provider_id"),
        pick(ENCOUNTER_TYPES, seed, "type", "_row").alias("encounter_type"),
        admit.alias("admit_time"),
        pick(HOSPITAL_UNITS, seed, "unit", "_row").alias("hospital_unit"),
        (draw(seed, "stay", "_row", 119) + 2).cast("int").alias("_stay"))
    return out.select("_row", "encounter_id", "patient_id", "provider_id", "encounter_type", "admit_time",
                      add_hours("admit_time", "_stay").alias("discharge_time"), "hospital_unit")


def generate_observations(encounters: DataFrame, n: int = 10000, seed: int = 42,
                          as_of: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """Readings ``O00000001`` upward of a drawn encounter (inheriting its patient) and vital sign.

    Values follow each sign's range (temperature to one decimal); the flag is
    true only for a heart rate above 120.
    """
    spark = encounters.sparkSession
    n_enc = encounters.count()
    rows = spark.range(n).withColumnRenamed("id", "_row").withColumn(
        "_parent", draw(seed, "encounter", "_row", n_enc))
    parents = encounters.select(F.col("_row").alias("_parent"), "encounter_id", "patient_id")
    sign = draw(seed, "code", "_row", len(VITALS)).cast("int")
    code = F.element_at(F.array(*[F.lit(v[0]) for v in VITALS]), sign + 1)
    unit = F.element_at(F.array(*[F.lit(v[1]) for v in VITALS]), sign + 1)
    tenths = None
    for i, (_, _, low, high, step) in enumerate(VITALS):
        value = F.lit(low) + draw(seed, "value", "_row", (high - low) // step + 1) * F.lit(step)
        tenths = F.when(sign == i, value) if tenths is None else tenths.when(sign == i, value)
    effective = F.timestamp_add("SECOND", -draw(seed, "effective", "_row", 180 * 86400).cast("int"),
                                ntz_lit(as_of))
    out = rows.join(parents, "_parent").select(
        format_id("O", F.col("_row") + 1, 8).alias("observation_id"), "patient_id", "encounter_id",
        code.alias("observation_code"), F.bround(tenths.cast("double") / 10.0, 1).alias("observation_value"),
        unit.alias("unit"), effective.alias("effective_time"))
    flag = F.coalesce((F.col("observation_code") == "heart_rate") & (F.col("observation_value") > 120), F.lit(False))
    return out.withColumn("abnormal_flag", flag)


def generate_lake(spark: SparkSession, patients: int = 1000, encounters: int = 3000, observations: int = 10000,
                  seed: int = 42, as_of: dt.datetime = dt.datetime(2026, 7, 1)) -> dict[str, DataFrame]:
    """The three generated tables, without the generator's row numbers."""
    pat = generate_patients(spark, patients, seed, as_of.date())
    enc = generate_encounters(pat, encounters, seed, as_of)
    obs = generate_observations(enc, observations, seed, as_of)
    return {"patients": pat.drop("_row"), "encounters": enc.drop("_row"), "observations": obs}
