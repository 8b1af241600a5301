"""Contact tracing on small made-up stays."""

from __future__ import annotations

import datetime as dt

from carelake.plans.contacts import infection_contacts

STAYS = "encounter_id string, patient_id string, hospital_unit string, admit_time timestamp_ntz, discharge_time timestamp_ntz"


def day(n, hour=0):
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n, hours=hour)


def test_each_moment_counts_once(spark):
    stays = [
        ("P1", "ICU", day(0), day(2)), ("P1", "ICU", day(1), day(3)), ("P1", "ER", day(2), day(4)), ("P1", "ICU", day(170), None),
        ("twice", "ICU", day(1), day(2)), ("twice", "ICU", day(1, 12), day(2, 12)),      # 36 hours, 12 of them in two stays
        ("units", "ICU", day(2), day(3)), ("units", "ER", day(2), day(3)),              # together in two units at once
        ("touch", "ICU", day(3), day(5)), ("other", "WARD", day(0), day(9)), ("none", None, day(0), day(9)),
        ("back", "ICU", day(2, 12), day(1)), ("long", "ICU", day(0), None), (None, "ICU", day(0), day(9)),
    ]
    table = spark.createDataFrame([(str(i), *s) for i, s in enumerate(stays)], STAYS)
    found = lambda patient: {r.patient_id: tuple(r)[1:] for r in infection_contacts(table, patient, day(181)).collect()}
    got = found("P1")
    assert got == {
        "twice": (day(1), day(2, 12), 36.0),
        "units": (day(2), day(3), 24.0),
        "long": (day(0), day(181), 24.0 * 14),
    }
    for other, row in got.items():
        assert found(other)["P1"] == row
    assert found("nobody") == {}
