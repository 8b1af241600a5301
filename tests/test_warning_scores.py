"""Early warning scores at the limits of every vital sign and of the 24 hours, on readings invented for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.plans.clinical import VITAL_UNITS
from carelake.plans.warning_scores import early_warning_scores, points

START = dt.datetime(2026, 3, 1, 8)
COLUMNS = "observation_id string, patient_id string, observation_code string, observation_value double, unit string, effective_time timestamp_ntz"
LIMITS = [("resp_rate", [(8, 3), (8.1, 1), (11, 1), (12, 0), (20, 0), (20.5, 2), (24, 2), (25, 3)]),
          ("spo2", [(91, 3), (92, 2), (93, 2), (95, 1), (95.1, 0), (100, 0)]),
          ("temperature", [(35, 3), (35.1, 1), (36, 1), (36.1, 0), (38, 0), (38.1, 1), (39, 1), (39.1, 2)]),
          ("heart_rate", [(40, 3), (41, 1), (50, 1), (51, 0), (90, 0), (91, 1), (110, 1), (111, 2), (130, 2), (131, 3)])]


def reading(n, code, value, hours, patient="P1", unit=None):
    return (f"O{n}", patient, code, float(value), unit or VITAL_UNITS[code], START + dt.timedelta(hours=hours))


@pytest.mark.parametrize("code, cases", LIMITS)
def test_points(spark, code, cases):
    values = spark.createDataFrame([(float(v),) for v, _ in cases], "v double")
    assert [r.p for r in values.select(points(code, F.col("v")).alias("p")).collect()] == [p for _, p in cases]


def test_latest_readings_of_a_day(spark):
    second = 1 / 3600
    rows = [reading(1, "spo2", 97, 0), reading(2, "temperature", 37, 1), reading(3, "resp_rate", 15, 2), reading(4, "heart_rate", 80, 3),
            reading(5, "heart_rate", 120, 4), reading(6, "heart_rate", 95, 4),  # same time: the greater id counts
            reading(7, "heart_rate", 70, 24), reading(8, "heart_rate", 70, 24 + second),  # the first reading is 24 hours old, then older
            reading(9, "heart_rate", 400, 5), reading(10, "temperature", 99, 5, unit="F"), reading(11, "spo2", 90, 3, patient="P2")]
    scores = early_warning_scores(spark.createDataFrame(rows, COLUMNS)).collect()
    hours = sorted(((r.scored_at - START).total_seconds() / 3600, r.heart_rate, r.spo2, r.score) for r in scores)
    assert hours == [(3, 80, 97, 0), (4, 95, 97, 1), (24, 70, 97, 0)]
    assert early_warning_scores(spark.createDataFrame([], COLUMNS)).count() == 0
