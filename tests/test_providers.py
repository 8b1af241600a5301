"""Provider graph jobs against brute-force answers on small encounter tables built here."""

from __future__ import annotations

import datetime as dt

import numpy as np

from carelake.plans import providers


def encounters(spark, rows):
    return spark.createDataFrame(
        [(e, p, d, dt.datetime(2026, 1, 1) + dt.timedelta(hours=h)) for e, p, d, h in rows],
        "encounter_id string, patient_id string, provider_id string, admit_time timestamp_ntz")


# Encounters made up for the test: shared patients link providers; case variants stay apart.
ROWS = [
    ("E1", "P1", "DR3", 0), ("E2", "P1", "DR1", 5), ("E3", "P1", "DR3", 9),
    ("E4", "P2", "DR1", 1), ("E5", "P2", "DR2", 2), ("E6", "P2", "DR2", 3),
    ("E7", "P3", "DR5", 1), ("E8", "P3", "dr5", 4),
    ("E9", "P4", "DR9", 2), ("E10", None, "DR7", 2), ("E11", "P5", None, 1),
    ("E12", "P6", "DR4", 7), ("E13", "P6", "DR4", 7),
]


def test_components_match_union_find(spark):
    out = {r.provider_id: (r.component_id, r.component_size)
           for r in providers.provider_components(encounters(spark, ROWS)).collect()}
    assert out == {"DR1": ("DR1", 3), "DR2": ("DR1", 3), "DR3": ("DR1", 3),
                   "DR5": ("DR5", 2), "dr5": ("DR5", 2), "DR9": ("DR9", 1), "DR4": ("DR4", 1)}


def test_referral_rank_is_the_fixed_point(spark):
    out = {r.provider_id: r.rank for r in providers.provider_referral_rank(encounters(spark, ROWS)).collect()}
    nodes = sorted(out)
    idx = {p: i for i, p in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b in [("DR3", "DR1"), ("DR1", "DR3"), ("DR1", "DR2"), ("DR5", "dr5")]:
        w[idx[a], idx[b]] += 1
    n = len(nodes)
    r = np.full(n, 1 / n)
    out_w = w.sum(1)
    for _ in range(2000):
        flow = (r[out_w > 0] / out_w[out_w > 0]) @ w[out_w > 0]
        r = 0.15 / n + 0.85 * (flow + r[out_w == 0].sum() / n)
    assert abs(sum(out.values()) - 1) < 1e-9
    for p in nodes:
        assert abs(out[p] - r[idx[p]]) < 1e-9
