"""Per-patient sequences of stays: episodes, readmissions, overlaps, vitals at admission.

These questions relate each encounter to other events of the same patient.
None of them pairs a patient's encounters with each other: each is answered
by sorting one union of events per patient and reading running aggregates
along the sorted sequence.  The running aggregates are parallel prefix scans
(``operators.sequences``), so a patient with a large share of all events is
spread over many tasks instead of one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, micros_between
from carelake.operators.sequences import KeySequence
from carelake.plans.clinical import VITAL_CODES, completed_stays
from carelake.plans.silver import silver_encounters_of, silver_observations_of, with_silver

EPISODE_GAP_HOURS = 48
READMISSION_WINDOW_HOURS = 720


def care_episodes(encounters: DataFrame, gap_hours: int = EPISODE_GAP_HOURS) -> DataFrame:
    """Chain each patient's stays into episodes separated by more than ``gap_hours`` without care."""
    stays = completed_stays(encounters).select("patient_id", "encounter_id", "admit_time", "discharge_time")
    seq = KeySequence(stays, "patient_id", [F.col("admit_time"), F.col("encounter_id")])
    rows = seq.running_max(seq.rows, "discharge_time", "_prev_end", inclusive=False)
    gap = micros_between("_prev_end", "admit_time") > F.lit(gap_hours * MICROS_PER_HOUR)
    rows = rows.withColumn("_start", F.when(F.col("_prev_end").isNull() | gap, F.lit(1)).otherwise(F.lit(0)))
    numbered = seq.running_sum(rows, "_start", "episode_number").withColumn(
        "episode_number", F.col("episode_number").cast("long"))
    agg = numbered.groupBy("patient_id", "episode_number").agg(
        F.min(F.struct("admit_time", "encounter_id")).alias("_first"),
        F.count(F.lit(1)).alias("encounters"),
        F.min("admit_time").alias("episode_start"), F.max("discharge_time").alias("episode_end"))
    return agg.select("patient_id", "episode_number", F.col("_first.encounter_id").alias("first_encounter_id"),
                      "encounters", "episode_start", "episode_end")


def readmissions_30d(encounters: DataFrame, window_hours: int = READMISSION_WINDOW_HOURS) -> DataFrame:
    """For each completed stay, the next admission of the patient within ``window_hours`` of discharge.

    Admissions and discharges of a patient form one sorted event list; each
    discharge takes the nearest following admission from a running ``last``
    over the list in descending order.  For a stay of zero length the
    discharge sorts just after its own admission, and a different admission at
    the very same instant with a smaller id is found by an equi-join on
    (patient, time) instead.
    """
    enc = encounters.select("encounter_id", "patient_id", "admit_time", "discharge_time")
    index = completed_stays(enc)
    zero = F.col("admit_time") == F.col("discharge_time")
    admissions = enc.filter(F.col("admit_time").isNotNull()).select(
        "patient_id", F.col("admit_time").alias("_t"), F.lit(1).alias("_k"),
        F.col("encounter_id").alias("_id"), F.lit(0).alias("_sub"),
        F.struct(F.col("admit_time").alias("t"), F.col("encounter_id").alias("id")).alias("_adm"),
        F.lit(None).cast("string").alias("_index"))
    queries = index.select(
        "patient_id", F.col("discharge_time").alias("_t"), F.when(zero, 1).otherwise(0).alias("_k"),
        F.when(zero, F.col("encounter_id")).otherwise(F.lit("")).alias("_id"),
        F.when(zero, 1).otherwise(0).alias("_sub"),
        F.lit(None).cast("struct<t:timestamp_ntz,id:string>").alias("_adm"),
        F.col("encounter_id").alias("_index"))
    events = admissions.unionByName(queries)
    seq = KeySequence(events, "patient_id", [F.col("_t").desc(), F.col("_k").desc(), F.col("_id").desc(),
                                             F.col("_sub").desc()])
    nxt = seq.last_non_null_before(seq.rows, "_adm", "_next") \
        .filter(F.col("_index").isNotNull()).select(F.col("_index").alias("encounter_id"), "_next")
    same_instant = enc.filter(F.col("admit_time").isNotNull()).groupBy("patient_id", "admit_time") \
        .agg(F.min("encounter_id").alias("_min_id"))
    base = index.join(nxt, "encounter_id", "left")
    base = base.join(same_instant.withColumnRenamed("admit_time", "discharge_time"),
                     ["patient_id", "discharge_time"], "left")
    use_same = zero & (F.col("_min_id") < F.col("encounter_id"))
    cand_t = F.when(use_same, F.col("discharge_time")).otherwise(F.col("_next.t"))
    cand_id = F.when(use_same, F.col("_min_id")).otherwise(F.col("_next.id"))
    within = micros_between("discharge_time", cand_t) <= F.lit(window_hours * MICROS_PER_HOUR)
    next_id = F.when(within, cand_id)
    days = F.when(within, micros_between("discharge_time", cand_t) / F.lit(float(MICROS_PER_DAY)))
    return base.select("encounter_id", "patient_id", next_id.alias("next_encounter_id"),
                       days.alias("days_to_readmit"), next_id.isNotNull().alias("readmitted"))


def overlapping_encounters(encounters: DataFrame) -> DataFrame:
    """Per stay, how many other stays of the same patient overlap it.

    Stays are [admit, discharge) with an open stay never ending.  For stay i,
    overlaps = #{j: a_j < d_i} - #{j: d_j <= a_i} - self terms, plus other
    zero-length stays at the same instant as a zero-length i; both counts are
    running counts over one sorted event list per patient.
    """
    enc = encounters.filter(F.col("admit_time").isNotNull()
                            & (F.col("discharge_time").isNull() | (F.col("discharge_time") >= F.col("admit_time")))) \
        .select("encounter_id", "patient_id", "admit_time", "discharge_time")
    # admissions strictly before each discharge: queries sort before admissions at the same time
    adm = enc.select("patient_id", F.col("admit_time").alias("_t"), F.lit(1).alias("_k"),
                     F.lit(None).cast("string").alias("_q"))
    q1 = enc.filter(F.col("discharge_time").isNotNull()).select(
        "patient_id", F.col("discharge_time").alias("_t"), F.lit(0).alias("_k"), F.col("encounter_id").alias("_q"))
    seq1 = KeySequence(adm.unionByName(q1), "patient_id", [F.col("_t"), F.col("_k")])
    s1 = seq1.running_sum(seq1.rows, "_k", "_n").filter(F.col("_q").isNotNull()) \
        .select(F.col("_q").alias("encounter_id"), F.col("_n").alias("_adm_before"))
    # discharges at or before each admission: discharges sort before queries at the same time
    dis = enc.filter(F.col("discharge_time").isNotNull()).select(
        "patient_id", F.col("discharge_time").alias("_t"), F.lit(0).alias("_k"), F.lit(1).alias("_c"),
        F.lit(None).cast("string").alias("_q"))
    q2 = enc.select("patient_id", F.col("admit_time").alias("_t"), F.lit(1).alias("_k"), F.lit(0).alias("_c"),
                    F.col("encounter_id").alias("_q"))
    seq2 = KeySequence(dis.unionByName(q2), "patient_id", [F.col("_t"), F.col("_k")])
    s2 = seq2.running_sum(seq2.rows, "_c", "_n").filter(F.col("_q").isNotNull()) \
        .select(F.col("_q").alias("encounter_id"), F.col("_n").alias("_dis_upto"))
    totals = enc.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_total"))
    zero = enc.filter(F.col("admit_time") == F.col("discharge_time")).groupBy("patient_id", "admit_time") \
        .agg(F.count(F.lit(1)).alias("_zero_here"))
    out = enc.join(s1, "encounter_id", "left").join(s2, "encounter_id", "left") \
        .join(totals, "patient_id", "left").join(zero, ["patient_id", "admit_time"], "left")
    is_zero = F.col("admit_time") == F.col("discharge_time")
    adm_before = F.when(F.col("discharge_time").isNull(), F.col("_total")).otherwise(F.col("_adm_before"))
    self_in_adm = F.when(is_zero, 0).otherwise(1)
    self_in_dis = F.when(is_zero, 1).otherwise(0)
    zero_extra = F.when(is_zero, F.col("_zero_here") - 1).otherwise(0)
    count = adm_before - self_in_adm - (F.coalesce(F.col("_dis_upto"), F.lit(0)) - self_in_dis) + zero_extra
    return out.select("encounter_id", "patient_id", count.cast("long").alias("overlapping"))


def vitals_at_admission(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """Per admission, the patient's latest value of each vital sign at or before admission time.

    Ties in time go to the greatest observation id.  Readings and admissions form one sequence per patient, in which an
    admission follows the readings of its own time; it takes the values as last set before it.
    """
    signs = {f"last_{c}": F.when(F.col("observation_code") == c, F.col("observation_value")) for c in VITAL_CODES}
    readings = observations.filter(F.col("effective_time").isNotNull() & F.col("observation_value").isNotNull()
                                   & F.col("observation_code").isin(*VITAL_CODES)) \
        .select("patient_id", F.col("effective_time").alias("_time"), "observation_id", *[v.alias(c) for c, v in signs.items()])
    admissions = encounters.filter(F.col("admit_time").isNotNull()) \
        .select("patient_id", F.col("admit_time").alias("_time"), "encounter_id")
    events = readings.unionByName(admissions, allowMissingColumns=True)
    seq = KeySequence(events, "patient_id", [F.col("_time"), F.col("encounter_id").asc_nulls_first(), F.col("observation_id")])
    return seq.latest(seq.rows.drop("_time", "observation_id"), list(signs)) \
        .filter(F.col("encounter_id").isNotNull()).select("encounter_id", "patient_id", *signs)


# ---------------------------------------------------------------- jobs over a lake root

def build_care_episodes(spark: SparkSession, root: str) -> DataFrame:
    return care_episodes(silver_encounters_of(spark, root))


def build_readmissions_30d(spark: SparkSession, root: str) -> DataFrame:
    return readmissions_30d(silver_encounters_of(spark, root))


def build_overlapping_encounters(spark: SparkSession, root: str) -> DataFrame:
    return overlapping_encounters(silver_encounters_of(spark, root))


def build_vitals_at_admission(spark: SparkSession, root: str) -> DataFrame:
    return vitals_at_admission(silver_encounters_of(spark, root), silver_observations_of(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CARE_EPISODES_SQL = with_silver(["encounters"], """,
stays AS (SELECT patient_id, encounter_id, admit_time, discharge_time FROM silver_encounters
          WHERE admit_time IS NOT NULL AND discharge_time IS NOT NULL AND discharge_time >= admit_time),
flagged AS (SELECT *, CASE WHEN prev_end IS NULL OR date_diff('microsecond', prev_end, admit_time) > 48 * 3600000000
                           THEN 1 ELSE 0 END AS s
            FROM (SELECT *, max(discharge_time) OVER (PARTITION BY patient_id ORDER BY admit_time, encounter_id
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
                  FROM stays)),
numbered AS (SELECT *, sum(s) OVER (PARTITION BY patient_id ORDER BY admit_time, encounter_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_number FROM flagged)
SELECT patient_id, episode_number, arg_min(encounter_id, (admit_time, encounter_id)) AS first_encounter_id,
       count(*) AS encounters, min(admit_time) AS episode_start, max(discharge_time) AS episode_end
FROM numbered GROUP BY 1, 2
""")

READMISSIONS_30D_SQL = with_silver(["encounters"], """,
idx AS (SELECT encounter_id, patient_id, discharge_time FROM silver_encounters
        WHERE admit_time IS NOT NULL AND discharge_time IS NOT NULL AND discharge_time >= admit_time),
cand AS (SELECT i.encounter_id, arg_min(e.encounter_id, (e.admit_time, e.encounter_id)) AS nid,
                min(e.admit_time) AS nt
         FROM idx i JOIN silver_encounters e ON e.patient_id = i.patient_id AND e.encounter_id <> i.encounter_id
              AND e.admit_time >= i.discharge_time
              AND date_diff('microsecond', i.discharge_time, e.admit_time) <= 720 * 3600000000
         GROUP BY 1)
SELECT i.encounter_id, i.patient_id, c.nid AS next_encounter_id,
       date_diff('microsecond', i.discharge_time, c.nt) / 86400000000.0 AS days_to_readmit,
       c.nid IS NOT NULL AS readmitted
FROM idx i LEFT JOIN cand c USING (encounter_id)
""")

OVERLAPPING_ENCOUNTERS_SQL = with_silver(["encounters"], """,
s AS (SELECT encounter_id, patient_id, admit_time, discharge_time FROM silver_encounters
      WHERE admit_time IS NOT NULL AND (discharge_time IS NULL OR discharge_time >= admit_time))
SELECT a.encounter_id, a.patient_id,
       count(b.encounter_id) AS overlapping
FROM s a LEFT JOIN s b ON a.patient_id = b.patient_id AND a.encounter_id <> b.encounter_id
     AND b.admit_time < coalesce(a.discharge_time, TIMESTAMP '9999-12-31')
     AND a.admit_time < coalesce(b.discharge_time, TIMESTAMP '9999-12-31')
GROUP BY 1, 2
""")

VITALS_AT_ADMISSION_SQL = with_silver(["encounters", "observations"], """,
e AS (SELECT encounter_id, patient_id, admit_time FROM silver_encounters WHERE admit_time IS NOT NULL),
o AS (SELECT patient_id, observation_code, effective_time, observation_id, observation_value
      FROM silver_observations WHERE effective_time IS NOT NULL AND observation_value IS NOT NULL),
best AS (SELECT e.encounter_id, o.observation_code,
                arg_max(o.observation_value, (o.effective_time, o.observation_id)) AS v
         FROM e JOIN o ON o.patient_id = e.patient_id AND o.effective_time <= e.admit_time
         GROUP BY 1, 2)
SELECT e.encounter_id, e.patient_id,
       max(v) FILTER (WHERE observation_code = 'heart_rate') AS last_heart_rate,
       max(v) FILTER (WHERE observation_code = 'spo2') AS last_spo2,
       max(v) FILTER (WHERE observation_code = 'temperature') AS last_temperature,
       max(v) FILTER (WHERE observation_code = 'resp_rate') AS last_resp_rate
FROM e LEFT JOIN best b USING (encounter_id) GROUP BY 1, 2
""")
