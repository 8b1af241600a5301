"""Contact tracing: who was in a hospital unit together with an infected patient.

The infected patient's stays are first merged to the periods of presence in each unit. Other stays meet these by unit and
week, after those outside the whole time of presence have gone, so neither a long open stay nor a patient with
very many stays multiplies the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.time import MICROS_PER_HOUR, micros_between
from carelake.operators.sequences import KeySequence
from carelake.plans.silver import silver_encounters_of, with_silver

INFECTED = "P000000042"
AS_OF = dt.datetime(2026, 7, 1)


def merged_periods(periods: DataFrame, key: str) -> DataFrame:
    """Periods (key, start, stop) of each key, those that overlap or touch made one."""
    seq = KeySequence(periods.select(key, "start", "stop"), key, [F.col("start"), F.col("stop")])
    rows = seq.running_max(seq.rows, "stop", "before", inclusive=False)
    new = F.when(F.col("before") >= F.col("start"), 0).otherwise(1)
    return seq.running_sum(rows.withColumn("new", new), "new", "number").groupBy(key, "number") \
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("number")


def week(time: Column) -> Column:
    return F.floor(F.unix_date(time.cast("date")) / 7)


def infection_contacts(encounters: DataFrame, patient_id: str = INFECTED, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row per other patient: first_contact, last_contact and contact_hours.

    Patients are in contact while both have a stay in the same unit; a stay without discharge lasts until ``as_of``.
    Each moment counts once, however many stays or units overlap in it. Stays without unit, patient or admission time, and
    those that do not end after they start, are ignored.
    """
    stop = F.coalesce("discharge_time", F.lit(as_of).cast("timestamp_ntz"))
    stays = encounters.select("patient_id", F.col("hospital_unit").alias("unit"), F.col("admit_time").alias("start"), stop.alias("stop")) \
        .filter("unit IS NOT NULL AND start < stop")
    present = merged_periods(stays.filter(F.col("patient_id") == patient_id), "unit")
    present = present.select("unit", F.col("start").alias("since"), F.col("stop").alias("until"))

    whole = present.groupBy("unit").agg(F.min("since").alias("first"), F.max("until").alias("last"))
    others = stays.filter(F.col("patient_id") != patient_id).join(whole, "unit").filter("start < last AND first < stop")
    by_week = lambda frame, start, end: frame.withColumn("week", F.explode(F.sequence(week(start), week(end))))
    near = by_week(others, F.greatest("start", "first"), F.least("stop", "last")).join(by_week(present, F.col("since"), F.col("until")), ["unit", "week"])
    both = near.select("patient_id", "week", F.greatest("start", "since").alias("start"), F.least("stop", "until").alias("stop")) \
        .filter((F.col("start") < F.col("stop")) & (week(F.col("start")) == F.col("week")))

    seq = KeySequence(both, "patient_id", [F.col("start"), F.col("stop")])
    rows = seq.running_max(seq.rows, "stop", "before", inclusive=False)
    new = F.greatest(micros_between(F.greatest("start", "before"), F.col("stop")), F.lit(0))
    return rows.groupBy("patient_id").agg(F.min("start").alias("first_contact"), F.max("stop").alias("last_contact"),
                                          (F.sum(new) / MICROS_PER_HOUR).alias("contact_hours"))


def build_infection_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Everyone who shared a hospital unit with the infected patient, and for how long."""
    return infection_contacts(silver_encounters_of(spark, root))


INFECTION_CONTACTS_SQL = with_silver(["encounters"], f""",
stays AS (SELECT patient_id, hospital_unit, admit_time AS a, coalesce(discharge_time, TIMESTAMP '{AS_OF}') AS b
          FROM silver_encounters WHERE admit_time < coalesce(discharge_time, TIMESTAMP '{AS_OF}')),
shared AS (SELECT o.patient_id, greatest(o.a, i.a) AS a, least(o.b, i.b) AS b
           FROM stays o JOIN stays i ON o.hospital_unit = i.hospital_unit AND o.a < i.b AND i.a < o.b
           WHERE i.patient_id = '{INFECTED}' AND o.patient_id <> i.patient_id),
marked AS (SELECT *, max(b) OVER (PARTITION BY patient_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM shared)
SELECT patient_id, min(a) AS first_contact, max(b) AS last_contact,
       sum(greatest(epoch_us(b) - epoch_us(greatest(a, coalesce(before, a))), 0)) / 3.6e9 AS contact_hours
FROM marked GROUP BY patient_id
""")
