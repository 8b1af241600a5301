"""Generated tables: repeatable under any partitioning, in range, and passing every check."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.plans import checks, generate, marts


def test_generated_tables_pass_all_checks(spark):
    lake = generate.generate_lake(spark, patients=300, encounters=900, observations=3000, seed=5)
    pat, enc, obs = lake["patients"], lake["encounters"], lake["observations"]
    assert (pat.count(), enc.count(), obs.count()) == (300, 900, 3000)
    report = checks.silver_quality_report(pat.withColumn("source_file", F.lit("gen")), enc, obs).collect()
    assert all(r.success for r in report), [r for r in report if not r.success]
    stg_p, stg_e, stg_o = marts.stg_patients(pat), marts.stg_encounters(enc), marts.stg_observations(obs)
    models = {"stg_patients": stg_p, "stg_encounters": stg_e, "stg_observations": stg_o,
              "patient_summary": marts.patient_summary(stg_p, stg_e, stg_o),
              "provider_utilization": marts.provider_utilization(stg_e)}
    assert all(r.success for r in checks.model_test_report(models).collect())


def test_generation_is_repeatable_and_in_range(spark):
    a = generate.generate_lake(spark, 200, 500, 1500, seed=9)
    b = generate.generate_lake(spark, 200, 500, 1500, seed=9)
    for name in a:
        left = a[name].repartition(3)
        assert left.exceptAll(b[name]).count() == 0
    obs = a["observations"]
    enc = a["encounters"]
    joined = obs.join(enc.select("encounter_id", F.col("patient_id").alias("p2")), "encounter_id")
    assert joined.filter(F.col("patient_id") != F.col("p2")).count() == 0
    hours = enc.select(F.timestamp_diff("HOUR", "admit_time", "discharge_time").alias("h"))
    assert hours.agg(F.min("h"), F.max("h")).first() >= (2, 0) and hours.agg(F.max("h")).first()[0] <= 120
    ranges = {"heart_rate": (50, 140), "spo2": (85, 100), "temperature": (35.5, 40.0), "resp_rate": (10, 30)}
    for r in obs.groupBy("observation_code").agg(F.min("observation_value").alias("lo"),
                                                 F.max("observation_value").alias("hi")).collect():
        low, high = ranges[r.observation_code]
        assert low <= r.lo and r.hi <= high
    assert obs.filter(F.col("abnormal_flag") != ((F.col("observation_code") == "heart_rate")
                                                  & (F.col("observation_value") > 120))).count() == 0
