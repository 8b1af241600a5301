"""The release without identities, on the small tables and on patients invented for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake.plans.release import deidentified_extracts, releasable_patients
from carelake.plans.silver import read_silver


def test_extracts_hold_no_identity_and_keep_intervals(spark, small_root):
    patients, encounters, observations = (df.cache() for df in read_silver(spark, small_root))
    extracts = {name: df.cache() for name, df in deidentified_extracts(patients, encounters, observations, "a secret", 5).items()}
    text = [str(v) for df in extracts.values() for r in df.collect() for v in r]
    ids = {r[0] for df, c in ((patients, "patient_id"), (encounters, "encounter_id"), (observations, "observation_id")) for r in df.select(c).collect()}
    assert not ids & set(text) and not any("a secret" in v for v in text)
    sizes = extracts["patients"].groupBy("birth_decade", "gender").count()
    assert sizes.filter("count < 5").count() == 0 and extracts["patients"].count() > 0
    assert extracts["encounters"].join(extracts["patients"], "subject", "left_anti").count() == 0

    span = lambda df, who, t: sorted(r[0] for r in df.groupBy(who).agg(F.timestamp_diff("SECOND", F.min(t), F.max(t)).alias("s")).select("s").collect() if r[0] is not None)
    kept = observations.join(releasable_patients(patients, "a secret", 5), "patient_id")
    assert span(extracts["readings"], "subject", "effective_time") == span(kept, "patient_id", "effective_time")
    moved = extracts["readings"].agg(F.min("effective_time"), F.max("effective_time")).first()
    assert moved[0] < observations.agg(F.min("effective_time")).first()[0]


def test_small_groups_are_left_out(spark):
    born = lambda year: dt.date(year, 5, 5)
    rows = [("P1", born(1980), "male"), ("P2", born(1989), "male"), ("P3", born(1990), "male"), ("P4", None, None), ("P5", None, None), ("P6", born(1981), "Male")]
    patients = spark.createDataFrame(rows, "patient_id string, birth_date date, gender string")
    found = {r.patient_id: (r.birth_decade, r.days) for r in releasable_patients(patients, "s", 2).collect()}
    assert {p: decade for p, (decade, _) in found.items()} == {"P1": 1980, "P2": 1980, "P4": None, "P5": None}
    assert all(1 <= days <= 365 for _, days in found.values())
