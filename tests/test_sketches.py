"""Approximate and sampling jobs, checked against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from carelake.plans import clinical
from carelake.plans.silver import silver_encounters_of, silver_observations_of


def test_approx_distinct_within_bound(spark, small_root):
    enc = silver_encounters_of(spark, small_root)
    exact = {r.provider_id: (r.n, r.d) for r in enc.filter(F.col("provider_id").isNotNull())
             .groupBy("provider_id").agg(F.count("*").alias("n"), F.count_distinct("patient_id").alias("d")).collect()}
    approx = {r.provider_id: r for r in clinical.approx_distinct_patients_per_provider(enc).collect()}
    assert set(exact) == set(approx)
    for p, (n, d) in exact.items():
        assert approx[p].encounters == n
        bound = 2 if d < 40 else 0.05 * d
        assert abs(approx[p].approx_patients - d) <= bound
    shuffled = {r.provider_id: r.approx_patients for r in
                clinical.approx_distinct_patients_per_provider(enc.repartition(7)).collect()}
    assert shuffled == {p: r.approx_patients for p, r in approx.items()}


def test_quantiles_rank_bound(spark, small_root):
    obs = silver_observations_of(spark, small_root)
    values = {}
    for r in obs.filter(F.col("observation_value").isNotNull()).select("observation_code", "observation_value").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in clinical.observation_value_quantiles(obs).collect():
        vals = sorted(values[r.observation_code])
        n = len(vals)
        assert r.valued == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_sample_is_seeded_and_bounded(spark, small_root):
    obs = silver_observations_of(spark, small_root)
    a = clinical.observation_sample(obs, 0.2, seed=7)
    b = clinical.observation_sample(obs.repartition(5), 0.2, seed=7)
    ids_a = sorted(r.observation_id for r in a.collect())
    assert ids_a == sorted(r.observation_id for r in b.collect())
    assert len(ids_a) == len(set(ids_a))
    per_code = {r[0]: r[1] for r in obs.groupBy("observation_code").count().collect()}
    got = {r[0]: r[1] for r in a.groupBy("observation_code").count().collect()}
    for code, n in per_code.items():
        k = got.get(code, 0)
        assert abs(k - 0.2 * n) <= 4 * math.sqrt(0.2 * n * 0.8) + 1


def test_heavy_hitters_cover_threshold(spark, small_root):
    obs = silver_observations_of(spark, small_root)
    total = obs.count()
    counts = {r.patient_id: r[1] for r in obs.groupBy("patient_id").count().collect()}
    hits = {r.patient_id: r.est_readings for r in clinical.heavy_hitter_patients(obs).collect()}
    for p, n in counts.items():
        if n >= 0.01 * total:
            assert p in hits
        if n < 0.005 * total:
            assert p not in hits
    for p, est in hits.items():
        assert counts[p] <= est <= counts[p] + 0.001 * total
