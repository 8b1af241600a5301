"""FHIR documents of stays and readings against hand-written ones, on rows invented for the test."""

from __future__ import annotations

import datetime as dt

from carelake.plans.fhir import encounter_resources, observation_resources

AT = dt.datetime(2026, 1, 1, 8)


def documents(frame):
    return {r.resource_id: r.resource for r in frame.collect()}


def test_encounters(spark):
    columns = "encounter_id string, patient_id string, provider_id string, encounter_type string, admit_time timestamp_ntz, discharge_time timestamp_ntz, hospital_unit string"
    rows = [("E1", "P1", "DR1", "inpatient", AT, AT.replace(day=2, minute=30), "ICU"), ("E2", "P2", None, None, AT.replace(microsecond=500), None, None),
            ('E"3', "P1", "DR1", "", None, None, None)]
    assert documents(encounter_resources(spark.createDataFrame(rows, columns))) == {
        "E1": '{"resourceType":"Encounter","id":"E1","status":"finished","class":{"display":"inpatient"},"subject":{"reference":"Patient/P1"},'
              '"participant":[{"individual":{"reference":"Practitioner/DR1"}}],"period":{"start":"2026-01-01T08:00:00Z","end":"2026-01-02T08:30:00Z"},'
              '"location":[{"location":{"display":"ICU"}}]}',
        "E2": '{"resourceType":"Encounter","id":"E2","status":"in-progress","subject":{"reference":"Patient/P2"},"period":{"start":"2026-01-01T08:00:00.000500Z"}}',
        'E"3': '{"resourceType":"Encounter","id":"E\\"3","status":"in-progress","class":{"display":""},"subject":{"reference":"Patient/P1"},'
               '"participant":[{"individual":{"reference":"Practitioner/DR1"}}]}'}


def test_observations(spark):
    columns = "observation_id string, patient_id string, encounter_id string, observation_code string, observation_value double, unit string, effective_time timestamp_ntz, abnormal_flag boolean"
    rows = [("O1", "P1", "E1", "heart_rate", 121.0, "bpm", AT, True), ("O2", "P1", None, None, None, None, None, None), ("O3", "P1", "E1", "spo2", None, "%", AT, False)]
    assert documents(observation_resources(spark.createDataFrame(rows, columns), "+01:00")) == {
        "O1": '{"resourceType":"Observation","id":"O1","status":"final","code":{"text":"heart_rate"},"subject":{"reference":"Patient/P1"},"encounter":{"reference":"Encounter/E1"},'
              '"effectiveDateTime":"2026-01-01T08:00:00+01:00","valueQuantity":{"value":121.0,"unit":"bpm"},"interpretation":[{"text":"abnormal"}]}',
        "O2": '{"resourceType":"Observation","id":"O2","status":"final","subject":{"reference":"Patient/P1"}}',
        "O3": '{"resourceType":"Observation","id":"O3","status":"final","code":{"text":"spo2"},"subject":{"reference":"Patient/P1"},"encounter":{"reference":"Encounter/E1"},'
              '"effectiveDateTime":"2026-01-01T08:00:00+01:00","valueQuantity":{"unit":"%"}}'}
