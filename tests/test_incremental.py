"""Incremental jobs: the state after every landing day equals the full rebuild of rows landed so far."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from carelake.plans import incremental as inc
from carelake.plans import marts
from carelake.plans.entities import ENCOUNTERS
from carelake.plans.silver import cleaned_columns, silver_encounters, silver_observations, silver_patients


def _days(df):
    return sorted(r[0] for r in df.select(F.to_date("landed_at")).distinct().collect())


def _round(df):
    return df.withColumn("avg_observation_value", F.round("avg_observation_value", 9))


def _raw_sample(spark, root, days):
    """Raw rows of a few landing days of the small sample lake."""
    out = {}
    for name, table in (("patients", "raw_patients"), ("encounters", "raw_encounters"),
                        ("observations", "raw_observations")):
        df = spark.read.parquet(f"{root}/{table}.parquet")
        out[name] = df.filter(F.to_date("landed_at").isin(*days)).cache()
    return out


def test_upsert_day_by_day_matches_newest_version(spark, small_root):
    raw = spark.read.parquet(f"{small_root}/raw_encounters.parquet")
    days = _days(raw)[:6]
    raw = raw.filter(F.to_date("landed_at").isin(*days)).cache()
    store = tempfile.mkdtemp(prefix="carelake-upsert-")
    out = inc.upsert_silver_encounters(spark, raw, store, days_per_run=1)
    usable = cleaned_columns(raw, ENCOUNTERS).filter(F.col("encounter_id").isNotNull() & F.col("patient_id").isNotNull())
    expected = inc.newest_version(usable, ENCOUNTERS)
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    again = inc.upsert_silver_encounters(spark, raw, store, days_per_run=1)
    assert again.count() == out.count() and again.exceptAll(out).count() == 0


def test_incremental_mart_law_after_each_day(spark, small_root):
    days = _days(spark.read.parquet(f"{small_root}/raw_observations.parquet"))[:4]
    store = tempfile.mkdtemp(prefix="carelake-incr-")
    for i in range(1, len(days) + 1):
        raw = _raw_sample(spark, small_root, days[:i])
        got = inc.incremental_patient_summary(spark, raw, store, days_per_run=1)
        pat, enc, obs = (silver_patients(raw["patients"]), silver_encounters(raw["encounters"]),
                         silver_observations(raw["observations"]))
        full = marts.patient_summary(marts.stg_patients(pat), marts.stg_encounters(enc), marts.stg_observations(obs))
        assert _round(got).exceptAll(_round(full)).count() == 0
        assert _round(full).exceptAll(_round(got)).count() == 0


def test_catch_up_equals_daily(spark, small_root):
    days = _days(spark.read.parquet(f"{small_root}/raw_observations.parquet"))[:5]
    raw = _raw_sample(spark, small_root, days)
    daily = inc.incremental_patient_summary(spark, raw, tempfile.mkdtemp(prefix="carelake-incr-"), 1)
    once = inc.incremental_patient_summary(spark, raw, tempfile.mkdtemp(prefix="carelake-incr-"), None)
    assert _round(daily).exceptAll(_round(once)).count() == 0 and daily.count() == once.count()
    assert dt.date(2026, 1, 1) <= days[0]
