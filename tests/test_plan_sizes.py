"""Jobs whose intermediate rows must not outgrow their input, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from carelake.plans import clinical, profiling, stays
from carelake.plans.entities import ENCOUNTERS


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def t(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def test_census_expands_hours_only_after_counting(spark):
    stays_made_up = [("E1", "P1", "ICU", t(1, 8, 30), t(1, 11)), ("E2", "P1", "ICU", t(1, 9), t(1, 9, 30)), ("E3", "P1", "ICU", t(1, 10), t(1, 12, 1)),
                     ("E4", "P2", "ICU", t(1, 9, 59), t(1, 10)), ("E5", None, "ICU", t(1, 15), t(1, 16)), ("E6", "P1", "ER", t(1, 8), t(1, 9)),
                     ("E7", "P2", "ER", t(2, 8), t(2, 8)), ("E8", "P2", None, t(1, 8), t(1, 9))]
    census = clinical.unit_hourly_census(spark.createDataFrame(
        stays_made_up, "encounter_id string, patient_id string, hospital_unit string, admit_time timestamp_ntz, discharge_time timestamp_ntz"))
    assert sorted(map(tuple, census.collect())) == [
        ("ER", t(1, 8), 1, 1), ("ICU", t(1, 8), 1, 1), ("ICU", t(1, 9), 3, 2), ("ICU", t(1, 10), 2, 1), ("ICU", t(1, 11), 1, 1),
        ("ICU", t(1, 12), 1, 1), ("ICU", t(1, 15), 1, 0)]
    plan = plan_of(census)
    assert plan.index("Generate explode(sequence") < plan.index("Aggregate")  # the root comes first


def test_vitals_at_admission_read_their_inputs_once(spark, tmp_path):
    readings = [("O1", "P1", "spo2", 97.0, t(1, 8)), ("O3", "P1", "spo2", 95.0, t(1, 9)), ("O2", "P1", "spo2", 96.0, t(1, 9)),
                ("O4", "P1", "heart_rate", 80.0, t(1, 7)), ("O5", "P1", "heart_rate", None, t(1, 8)), ("O6", "P1", "spo2", 90.0, t(1, 9, 1))]
    spark.createDataFrame(readings, "observation_id string, patient_id string, observation_code string, observation_value double, effective_time timestamp_ntz") \
        .write.parquet(str(tmp_path / "readings"))
    admissions = spark.createDataFrame([("E1", "P1", t(1, 9)), ("E2", "P1", t(1, 6)), ("E3", "P2", t(1, 9)), ("E4", "P1", None)],
                                       "encounter_id string, patient_id string, admit_time timestamp_ntz")
    found = stays.vitals_at_admission(admissions, spark.read.parquet(str(tmp_path / "readings")))
    assert sorted(map(tuple, found.collect())) == [
        ("E1", "P1", 80.0, 95.0, None, None), ("E2", "P1", None, None, None, None), ("E3", "P2", None, None, None, None)]
    assert found.inputFiles() == []  # all that is left to read are the sorted events


def test_column_profile_does_not_copy_rows_per_column(spark):
    rows = spark.createDataFrame([("b", 2.0, None), ("a", 10.0, None), ("a", None, None)], "name string, value double, flag boolean")
    profile = profiling.column_profile(rows, "t")
    assert sorted(map(tuple, profile.collect())) == [
        ("t", "flag", 3, 3, 0, None, None), ("t", "name", 3, 0, 2, "a", "b"), ("t", "value", 3, 1, 2, "2.0", "10.0")]
    assert {r.row_count for r in profiling.column_profile(rows.limit(0), "t").collect()} == {0}
    assert "Expand" not in plan_of(profile)


def test_only_rows_of_repeated_keys_are_compared(spark):
    row = lambda key, patient, unit="ICU": (key, patient, "DR1", "inpatient", None, None, unit, "f0", t(1, 8))
    raw = spark.createDataFrame(
        [row("E1", "P1"), row("E2", None), row(None, "P1"), row("E3", "P1"), row("E3", "P1"), row(" E3", "P1"), row("E3", None), row("E4", None), row("E4", None)],
        "encounter_id string, patient_id string, provider_id string, encounter_type string, admit_time string, discharge_time string, "
        "hospital_unit string, source_file string, landed_at timestamp_ntz")
    fates = profiling.raw_row_fates(raw, ENCOUNTERS)
    assert sorted((r.reason, r.encounter_id or "", r.patient_id or "") for r in fates.collect()) == [
        ("duplicate", "E3", ""), ("duplicate", "E3", "P1"), ("duplicate", "E3", "P1"), ("duplicate", "E4", ""),
        ("null_key", "", "P1"), ("null_patient", "E2", ""), ("null_patient", "E4", "")]
    assert "LeftSemi" in plan_of(fates)
