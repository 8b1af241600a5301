"""Golden cases for the cleaning rules, on small dirty inputs built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from carelake.plans import marts, silver
from carelake.plans.entities import ENCOUNTERS, OBSERVATIONS, PATIENTS
from carelake.sources.files import read_landed_entity

LANDED = dt.datetime(2024, 5, 1, 8, 0, 0)

# Dirty landed rows made up for the test: padded keys, repeats, bad dates, NULL keys.
PATIENT_ROWS = [
    (" P1 ", " Ada ", "Stone", "female", "1980-02-29", "Northport", "ehr_a"),
    ("P1", "Ada", "Stone", "female", "1980-02-29", "Southport", "ehr_b"),
    ("P2", "Ben", "Reed", "male", "1990-02-30", "Eastvale", "ehr_b"),
    ("P3", "Cy", "Vale", "male", "2001-07-04", None, "registration_csv"),
    (None, "No", "Key", "female", "1970-01-01", "Nowhere", "ehr_a"),
    ("  ", "Blank", "Key", "male", "1960-01-01", "Nowhere", "ehr_a"),
]

ENCOUNTER_ROWS = [
    ("E1", "P1", "DR1", "inpatient", "2024-01-01T08:00:00", "2024-01-02T08:30:00", "ICU"),
    ("E1", None, "DR1", "inpatient", "2024-01-01T08:00:00", "2024-01-02T08:30:00", "ICU"),
    ("E2", " P1", "DR1", " emergency ", "2024-02-01T10:00:00", None, "ER"),
    ("E3", "P2", "DR1", "Inpatient", "2024-03-01T12:00:00", "2024-03-01T09:00:00", "Ward-A"),
    ("E4", "P2", None, "outpatient", "soon", "2024-03-05T09:00:00", "Lab"),
    ("E5", "P9", "DR2", "outpatient", "2024-04-01T00:00:00", None, "Lab"),
    ("E6", None, "DR2", "outpatient", "2024-04-02T00:00:00", "2024-04-02T02:00:00", "Lab"),
]

OBSERVATION_ROWS = [
    ("O1", "P1", "E1", "heart_rate", "121.0", "bpm", "2024-01-01T09:00:00", "True"),
    ("O2", "P1", "E1", "temperature", "37.0", "C", "2024-01-01T09:05:00.250000", "False"),
    ("O3", "P1", None, "spo2", None, "%", "2024-01-01T09:10:00", None),
    ("O4", "P2", "E3", "heart_rate", "301.0", "bpm", "2024-03-01T12:30:00", "False"),
    ("O5", None, "E3", "resp_rate", "18.0", "breaths/min", "2024-03-01T12:35:00", "False"),
]


def raw_frame(spark, entity, rows):
    cols = ", ".join(f"{c} string" for c in entity.source_columns)
    df = spark.createDataFrame(rows, cols)
    return df.withColumn("source_file", F.lit(f"{entity.name}.csv")) \
             .withColumn("landed_at", F.lit(LANDED).cast("timestamp_ntz"))


def test_silver_patients_golden(spark):
    out = {r.patient_id: r for r in silver.silver_patients(raw_frame(spark, PATIENTS, PATIENT_ROWS)).collect()}
    assert sorted(out) == ["", "P1", "P2", "P3"]
    assert out["P1"].city == "Northport" and out["P1"].given_name == "Ada"
    assert out["P2"].birth_date is None
    assert out["P3"].city is None
    assert out[""].given_name == "Blank"


def test_silver_encounters_golden(spark):
    out = {r.encounter_id: r for r in silver.silver_encounters(raw_frame(spark, ENCOUNTERS, ENCOUNTER_ROWS)).collect()}
    assert sorted(out) == ["E1", "E2", "E3", "E4", "E5"]
    assert out["E1"].patient_id == "P1"
    assert out["E2"].patient_id == "P1" and out["E2"].encounter_type == "emergency"
    assert out["E4"].admit_time is None and out["E4"].provider_id is None
    assert out["E3"].encounter_type == "Inpatient"


def test_silver_observations_golden(spark):
    out = {r.observation_id: r for r in silver.silver_observations(raw_frame(spark, OBSERVATIONS, OBSERVATION_ROWS)).collect()}
    assert sorted(out) == ["O1", "O2", "O3", "O4"]
    assert out["O2"].effective_time == dt.datetime(2024, 1, 1, 9, 5, 0, 250000)
    assert out["O3"].observation_value is None and out["O3"].abnormal_flag is None
    assert out["O1"].abnormal_flag is True


def _golden_silver(spark):
    return (silver.silver_patients(raw_frame(spark, PATIENTS, PATIENT_ROWS)),
            silver.silver_encounters(raw_frame(spark, ENCOUNTERS, ENCOUNTER_ROWS)),
            silver.silver_observations(raw_frame(spark, OBSERVATIONS, OBSERVATION_ROWS)))


def test_patient_summary_golden(spark):
    pat, enc, obs = _golden_silver(spark)
    out = {r.patient_id: r for r in marts.patient_summary(
        marts.stg_patients(pat), marts.stg_encounters(enc), marts.stg_observations(obs)).collect()}
    assert (out["P1"].total_encounters, out["P1"].total_observations, out["P1"].abnormal_observation_count) == (2, 3, 1)
    assert out["P1"].avg_observation_value == 79.0
    assert out["P1"].first_admit_time == dt.datetime(2024, 1, 1, 8, 0)
    assert out["P1"].last_admit_time == dt.datetime(2024, 2, 1, 10, 0)
    assert (out["P2"].total_encounters, out["P2"].total_observations, out["P2"].avg_observation_value) == (2, 1, 301.0)
    assert out["P2"].first_admit_time == out["P2"].last_admit_time == dt.datetime(2024, 3, 1, 12, 0)
    for pid in ("", "P3"):
        assert (out[pid].total_encounters, out[pid].total_observations) == (0, 0)
        assert out[pid].avg_observation_value is None and out[pid].first_admit_time is None
    p360 = {r.patient_id: r for r in marts.patient_360(pat, enc, obs).collect()}
    for pid, r in p360.items():
        assert (r.total_encounters, r.total_observations, r.avg_observation_value) == \
            (out[pid].total_encounters, out[pid].total_observations, out[pid].avg_observation_value)


def test_provider_utilization_golden(spark):
    _, enc, _ = _golden_silver(spark)
    out = {r.provider_id: r for r in marts.provider_utilization(marts.stg_encounters(enc)).collect()}
    assert sorted(out) == ["DR1", "DR2"]
    dr1 = out["DR1"]
    assert (dr1.total_encounters, dr1.total_patients_served, dr1.inpatient_encounters,
            dr1.outpatient_encounters, dr1.emergency_encounters) == (3, 2, 1, 0, 1)
    assert abs(dr1.avg_length_of_stay_hours - 10.75) < 1e-12
    assert out["DR2"].avg_length_of_stay_hours is None


def test_cleaning_is_idempotent_and_order_free(spark):
    raw = raw_frame(spark, PATIENTS, PATIENT_ROWS * 3)
    once = silver.silver_patients(raw)
    shuffled = silver.silver_patients(raw.repartition(5).orderBy(F.rand(7)))
    again = silver.silver_patients(once.select(*[F.col(c).cast("string") if c == "birth_date" else F.col(c)
                                                 for c in once.columns]))
    rows = sorted(map(tuple, once.collect()))
    assert rows == sorted(map(tuple, shuffled.collect()))
    assert rows == sorted(map(tuple, again.collect()))


def test_read_landed_csv_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="carelake-landed-")
    path = os.path.join(folder, "encounters_20240501.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("encounter_id,patient_id,provider_id,encounter_type,admit_time,discharge_time,hospital_unit\n")
        fh.write('E1,007,DR1,inpatient,2024-01-01T08:00:00,,"Ward ""A"""\n')
        fh.write('E2,P2,DR2,outpatient,2024-01-02 08:00:00+02:00,2024-01-02T09:00:00,"multi\nline"\n')
    df = read_landed_entity(spark, folder, ENCOUNTERS)
    out = {r.encounter_id: r for r in silver.silver_encounters(df).collect()}
    assert out["E1"].patient_id == "007" and out["E1"].hospital_unit == 'Ward "A"'
    assert out["E2"].admit_time == dt.datetime(2024, 1, 2, 8, 0)
    assert out["E2"].hospital_unit == "multi\nline"
    assert out["E1"].source_file == "encounters_20240501.csv"


def test_csv_scan_infers_types(spark):
    from carelake.sources.files import csv_scan
    folder = tempfile.mkdtemp(prefix="carelake-csv-scan-")
    with open(os.path.join(folder, "obs.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write('observation_id,observation_value,unit\nO1,87.5,bpm\nO2,,"b""pm"\n')
    df = csv_scan(spark, folder)
    assert dict(df.dtypes)["observation_value"] == "double"
    rows = {r.observation_id: r for r in df.collect()}
    assert rows["O1"].observation_value == 87.5 and rows["O2"].observation_value is None
    assert rows["O2"].unit == 'b"pm'
    assert dict(csv_scan(spark, folder, infer=False).dtypes)["observation_value"] == "string"
