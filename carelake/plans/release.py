"""Release of clinical data for research without identities.

Ids become keyed codes, every patient's times move by an own number of days, and patients who could be recognised by a rare
birth decade and gender are left out. Times between events of one patient stay as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.silver import read_silver, with_silver
from carelake.session import scratch_path
from carelake.sources.files import replace_parquet

GROUP = ("birth_decade", "gender")
MAX_SHIFT_DAYS = 365


def code(value: Column, secret: str) -> Column:
    """Keyed code of an id: hexadecimal SHA-256 of the secret and the id; NULL for NULL."""
    return F.sha2(F.concat(F.lit(secret), value).cast("binary"), 256)


def shift_days(patient_id: Column, secret: str) -> Column:
    """Days by which a patient's times move back, 1 to 365, known only to who has the secret."""
    digits = F.substring(code(F.concat(patient_id, F.lit("/shift")), secret), 1, 7)
    return (F.conv(digits, 16, 10).cast("int") % MAX_SHIFT_DAYS) + 1


def moved_back(time: str, days: str = "days") -> Column:
    return F.col(time) - F.make_dt_interval(days=F.col(days))


def releasable_patients(patients: DataFrame, secret: str, k: int) -> DataFrame:
    """Patients of groups with at least ``k`` members, each with its code, birth decade, gender and shift."""
    decade = (F.floor(F.year("birth_date") / 10) * 10).cast("long")
    known = patients.select("patient_id", decade.alias("birth_decade"), "gender")
    sizes = known.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") < k)
    same = [known[c].eqNullSafe(sizes[c]) for c in GROUP]
    return known.join(sizes, same[0] & same[1], "left_anti") \
        .withColumns({"subject": code(F.col("patient_id"), secret), "days": shift_days(F.col("patient_id"), secret)})


def deidentified_extracts(patients: DataFrame, encounters: DataFrame, observations: DataFrame, secret: str, k: int) -> dict[str, DataFrame]:
    """Extracts of patients, encounters and readings that share codes and shifts.

    They hold no id, name, city, exact date or file name of the source, nor the secret. Rows of patients who are left out or unknown are left out.
    """
    who = releasable_patients(patients, secret, k)
    coded = lambda c: code(F.col(c), secret)
    return {
        "patients": who.select("subject", *GROUP),
        "encounters": encounters.join(who, "patient_id").select(
            coded("encounter_id").alias("visit"), "subject", coded("provider_id").alias("provider"), "encounter_type",
            moved_back("admit_time").alias("admit_time"), moved_back("discharge_time").alias("discharge_time"), "hospital_unit"),
        "readings": observations.join(who, "patient_id").select(
            coded("observation_id").alias("reading"), "subject", coded("encounter_id").alias("visit"), *GROUP,
            "observation_code", "observation_value", "unit", moved_back("effective_time").alias("effective_time")),
    }


def build_deidentified_readings_release(spark: SparkSession, root: str, target: str | None = None, secret: str = "change-me", k: int = 5) -> DataFrame:
    """Write the three extracts below ``target`` and return the readings as stored."""
    target = target or scratch_path(spark, "release")
    for name, extract in deidentified_extracts(*read_silver(spark, root), secret, k).items():
        replace_parquet(extract, f"{target}/{name}")
    return spark.read.parquet(f"{target}/readings")


DEIDENTIFIED_READINGS_SQL = with_silver(["patients", "observations"], """,
known AS (SELECT patient_id, CAST(10 * floor(year(birth_date) / 10) AS BIGINT) AS birth_decade, gender FROM silver_patients),
kept AS (SELECT *, 1 + CAST('0x' || substr(sha256('change-me' || patient_id || '/shift'), 1, 7) AS BIGINT) % 365 AS days
         FROM (SELECT *, count(*) OVER (PARTITION BY birth_decade, gender) AS members FROM known) WHERE members >= 5)
SELECT sha256('change-me' || observation_id) AS reading, sha256('change-me' || patient_id) AS subject,
       sha256('change-me' || encounter_id) AS visit, birth_decade, gender, observation_code, observation_value, unit,
       effective_time - to_days(CAST(days AS INTEGER)) AS effective_time
FROM silver_observations JOIN kept USING (patient_id)
""")
