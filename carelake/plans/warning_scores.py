"""Early warning scores: how far a patient's latest four vital signs lie from normal, over time.

Wards use the score to decide whom to check first. A reading counts for 24 hours, so a score needs all four
signs within a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.time import MICROS_PER_HOUR, micros_between
from carelake.operators.sequences import KeySequence
from carelake.plans.clinical import VITAL_CODES, VITAL_UNITS
from carelake.plans.silver import silver_observations_of, with_silver

VALID_HOURS = 24
USABLE_VALUES = (0, 300)
# Points by vital sign: (highest value that gets them, points); the last entry is for all higher values.
POINTS = {
    "resp_rate": ((8, 3), (11, 1), (20, 0), (24, 2), (None, 3)),
    "spo2": ((91, 3), (93, 2), (95, 1), (None, 0)),
    "temperature": ((35, 3), (36, 1), (38, 0), (39, 1), (None, 2)),
    "heart_rate": ((40, 3), (50, 1), (90, 0), (110, 1), (130, 2), (None, 3)),
}


def points(code: str, value: Column) -> Column:
    *steps, (_, highest) = POINTS[code]
    score = F.lit(highest)
    for limit, n in reversed(steps):
        score = F.when(value <= limit, n).otherwise(score)
    return score


def usable_readings(observations: DataFrame) -> DataFrame:
    """Readings of the four signs with a time, in their expected unit and with a value that a device can show."""
    expected = F.create_map(*[F.lit(x) for pair in VITAL_UNITS.items() for x in pair])[F.col("observation_code")]
    return observations.filter(F.col("effective_time").isNotNull() & F.col("observation_code").isin(*VITAL_CODES)
                               & (F.col("unit") == expected) & F.col("observation_value").between(*USABLE_VALUES))


def early_warning_scores(observations: DataFrame, valid_hours: int = VALID_HOURS) -> DataFrame:
    """One row per patient and time of a usable reading at which all four signs are known: their values and the score.

    The latest reading of each sign counts if it is at most ``valid_hours`` old; of readings at one time the one with the
    greatest id. Readings are first reduced to one row per patient and time; the latest values then run along each
    patient's times, so no reading meets another one in a join.
    """
    reading = F.struct("observation_id", "observation_value", "effective_time")
    times = usable_readings(observations).groupBy("patient_id", F.col("effective_time").alias("scored_at")) \
        .agg(*[F.max(F.when(F.col("observation_code") == c, reading)).alias(c) for c in VITAL_CODES])
    seq = KeySequence(times, "patient_id", [F.col("scored_at")])
    latest = seq.latest(seq.rows, VITAL_CODES)
    for c in VITAL_CODES:
        latest = latest.filter(micros_between(f"{c}.effective_time", "scored_at") <= valid_hours * MICROS_PER_HOUR)
    values = latest.select("patient_id", "scored_at", *[F.col(f"{c}.observation_value").alias(c) for c in VITAL_CODES])
    return values.withColumn("score", sum(points(c, F.col(c)) for c in VITAL_CODES).cast("long"))


def build_early_warning_scores(spark: SparkSession, root: str) -> DataFrame:
    return early_warning_scores(silver_observations_of(spark, root))


EARLY_WARNING_SCORES_SQL = with_silver(["observations"], """,
usable AS (SELECT * FROM silver_observations
           WHERE effective_time IS NOT NULL AND observation_value BETWEEN 0 AND 300
             AND (observation_code, unit) IN (('heart_rate', 'bpm'), ('spo2', '%'), ('temperature', 'C'), ('resp_rate', 'breaths/min'))),
times AS (SELECT DISTINCT patient_id, effective_time AS scored_at FROM usable),
latest AS (SELECT t.patient_id, t.scored_at, u.observation_code AS code, arg_max(u.observation_value, (u.effective_time, u.observation_id)) AS v
           FROM times t JOIN usable u ON u.patient_id = t.patient_id AND u.effective_time <= t.scored_at AND u.effective_time >= t.scored_at - INTERVAL 24 HOURS
           GROUP BY 1, 2, 3),
signs AS (SELECT patient_id, scored_at, max(v) FILTER (code = 'heart_rate') AS heart_rate, max(v) FILTER (code = 'spo2') AS spo2,
                 max(v) FILTER (code = 'temperature') AS temperature, max(v) FILTER (code = 'resp_rate') AS resp_rate
          FROM latest GROUP BY 1, 2 HAVING count(*) = 4)
SELECT *, CASE WHEN resp_rate <= 8 THEN 3 WHEN resp_rate <= 11 THEN 1 WHEN resp_rate <= 20 THEN 0 WHEN resp_rate <= 24 THEN 2 ELSE 3 END
        + CASE WHEN spo2 <= 91 THEN 3 WHEN spo2 <= 93 THEN 2 WHEN spo2 <= 95 THEN 1 ELSE 0 END
        + CASE WHEN temperature <= 35 THEN 3 WHEN temperature <= 36 THEN 1 WHEN temperature <= 38 THEN 0 WHEN temperature <= 39 THEN 1 ELSE 2 END
        + CASE WHEN heart_rate <= 40 THEN 3 WHEN heart_rate <= 50 THEN 1 WHEN heart_rate <= 90 THEN 0 WHEN heart_rate <= 110 THEN 1
               WHEN heart_rate <= 130 THEN 2 ELSE 3 END AS score
FROM signs
""")
