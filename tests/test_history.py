"""Versions of patient records on rows invented for the test."""

from __future__ import annotations

import datetime as dt

from carelake.functions.time import ntz_lit
from carelake.plans.history import patient_history, record_at

COLUMNS = "patient_id string, given_name string, family_name string, gender string, birth_date string, city string, source_system string, source_file string, landed_at timestamp_ntz"


def day(n, hour=0):
    return dt.datetime(2026, 3, n, hour)


def row(patient_id, city, landed_at, given="Ada", birth="1980-01-02"):
    return (patient_id, given, "Stone", "female", birth, city, "ehr_a", "patients.csv", landed_at)


def test_versions(spark):
    raw = spark.createDataFrame([
        row("P1", "Northport", day(1)), row(" P1 ", "Northport", day(1)), row("P1", " Northport", day(2)), row("P1", "Dorvale", day(3)), row("P1", "Northport", day(4)),
        row("P2", None, day(1)), row("P2", None, day(2)), row("P2", "", day(3)),  # a blank city is not a missing one
        row("P3", "B", day(5)), row("P3", "A", day(5)), row("P3", "a", day(6)),
        row("", "X", day(1)), row(None, "X", day(1)), row("P4", "X", day(1), birth="soon"), row("P4", "X", day(2), birth=None)], COLUMNS)
    history = patient_history(raw).cache()
    found = sorted((r.patient_id, r.version, r.city, r.valid_from, r.valid_to) for r in history.collect())
    assert found == [
        ("", 1, "X", day(1), None),
        ("P1", 1, "Northport", day(1), day(3)), ("P1", 2, "Dorvale", day(3), day(4)), ("P1", 3, "Northport", day(4), None),
        ("P2", 1, None, day(1), day(3)), ("P2", 2, "", day(3), None),
        ("P3", 1, "A", day(5), day(6)), ("P3", 2, "a", day(6), None), ("P4", 1, "X", day(1), None)]
    then = {r.patient_id: r.version for r in record_at(history, ntz_lit(day(3))).collect()}
    assert then == {"": 1, "P1": 2, "P2": 2, "P4": 1}
    assert patient_history(raw.limit(0)).count() == 0
