"""Learning jobs: held-out quality, fixed-point and range laws on the small sample lake."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from carelake.functions.time import hours_between
from carelake.plans import models
from carelake.plans.clinical import completed_stays
from carelake.plans.silver import silver_encounters_of, silver_observations_of


def test_stay_model_beats_or_ties_training_mean(spark, small_root):
    enc = silver_encounters_of(spark, small_root)
    scored = models.stay_length_model(enc)
    holdout = completed_stays(enc).filter(F.col("encounter_id").endswith("7")).count()
    assert scored.count() == holdout
    assert scored.filter(F.col("predicted_hours").isNull() | F.isnan("predicted_hours")).count() == 0
    mean = completed_stays(enc).filter(~F.col("encounter_id").endswith("7")) \
        .agg(F.avg(hours_between("admit_time", "discharge_time"))).first()[0]
    base = models.rmse(scored.withColumn("b", F.lit(mean)), "actual_hours", "b")
    assert models.rmse(scored, "actual_hours", "predicted_hours") <= base + 1e-9


def test_clusters_are_a_lloyd_fixed_point(spark, small_root):
    out = models.patient_vital_clusters(silver_observations_of(spark, small_root)).toPandas()
    cols = ["mean_heart_rate", "mean_spo2", "mean_temperature", "mean_resp_rate"]
    x = out[cols].to_numpy()
    z = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    labels = out["cluster"].to_numpy()
    assert set(labels) <= {0, 1, 2, 3}
    centres = {c: z[labels == c].mean(0) for c in sorted(set(labels))}
    for i in range(len(z)):
        dists = [(float(np.sum((z[i] - centres[c]) ** 2)), c) for c in sorted(centres)]
        assert min(dists)[1] == labels[i]


def test_readmission_risk_scores_every_completed_stay(spark, small_root):
    enc = silver_encounters_of(spark, small_root)
    out = models.readmission_risk_model(enc, silver_observations_of(spark, small_root))
    assert out.count() == completed_stays(enc).count()
    bad = out.filter(F.col("risk").isNull() | (F.col("risk") < 0) | (F.col("risk") > 1)).count()
    assert bad == 0
    assert {r.split for r in out.select("split").distinct().collect()} <= {"train", "holdout"}
