"""The silver quality suites, the model key tests and the quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import quality as q
from carelake.plans import marts
from carelake.plans.silver import read_silver, with_silver

# The twelve silver checks: a table passes when all of its checks pass.
SILVER_SUITES = {
    "silver_patients": [q.not_null("patient_id"), q.unique("patient_id"),
                        q.row_count_between(1, 10_000_000)],
    "silver_encounters": [q.not_null("encounter_id"), q.unique("encounter_id"),
                          q.not_null("patient_id"), q.not_null("provider_id"),
                          q.time_order("admit_time", "discharge_time")],
    "silver_observations": [q.not_null("observation_id"), q.unique("observation_id"),
                            q.not_null("patient_id"),
                            q.values_between("observation_value", 0, 300, mostly=0.99)],
}

# The fourteen key tests of the staging views and marts: (not_null, unique) columns.
MODEL_TESTS = {
    "stg_patients": (["patient_id"], ["patient_id"]),
    "stg_encounters": (["encounter_id", "patient_id"], ["encounter_id"]),
    "stg_observations": (["observation_id", "patient_id"], ["observation_id"]),
    "patient_summary": (["patient_id"], ["patient_id"]),
    "provider_utilization": (["provider_id", "total_encounters", "total_patients_served"],
                             ["provider_id"]),
}


def silver_quality_report(patients: DataFrame, encounters: DataFrame,
                          observations: DataFrame) -> DataFrame:
    """All three suites, evaluated in full, one report row per check."""
    frames = {"silver_patients": patients, "silver_encounters": encounters,
              "silver_observations": observations}
    return q.combine_reports([q.run_suite(frames[t], t, checks) for t, checks in SILVER_SUITES.items()])


def model_test_report(models: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, (not_null_cols, unique_cols) in MODEL_TESTS.items():
        parts.append(q.model_test_report(models[name], name, not_null_cols, unique_cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_silver_quality_suites(spark: SparkSession, root: str) -> DataFrame:
    """Run the twelve silver checks over the silver tables; nothing is filtered."""
    return silver_quality_report(*read_silver(spark, root))


def build_model_tests(spark: SparkSession, root: str) -> DataFrame:
    """Run the fourteen key tests on the staging views and the two marts."""
    pat, enc, obs = read_silver(spark, root)
    stg_p, stg_e, stg_o = marts.stg_patients(pat), marts.stg_encounters(enc), marts.stg_observations(obs)
    models = {
        "stg_patients": stg_p, "stg_encounters": stg_e, "stg_observations": stg_o,
        "patient_summary": marts.patient_summary(stg_p, stg_e, stg_o),
        "provider_utilization": marts.provider_utilization(stg_e),
    }
    return model_test_report(models)


def build_quality_gate(spark: SparkSession, root: str, enforce: bool = False) -> DataFrame:
    """Evaluate every suite fully, then decide; with ``enforce`` a failed suite raises."""
    gate = q.quality_gate(build_silver_quality_suites(spark, root))
    if enforce:
        q.enforce_gate(gate)
    return gate


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SUITE_CTES = """,
pd AS (SELECT coalesce(sum(c) FILTER (WHERE c > 1 AND patient_id IS NOT NULL), 0) AS d
       FROM (SELECT patient_id, count(*) AS c FROM silver_patients GROUP BY patient_id)),
ed AS (SELECT coalesce(sum(c) FILTER (WHERE c > 1 AND encounter_id IS NOT NULL), 0) AS d
       FROM (SELECT encounter_id, count(*) AS c FROM silver_encounters GROUP BY encounter_id)),
od AS (SELECT coalesce(sum(c) FILTER (WHERE c > 1 AND observation_id IS NOT NULL), 0) AS d
       FROM (SELECT observation_id, count(*) AS c FROM silver_observations GROUP BY observation_id)),
p AS (SELECT count(*) AS n, count(*) FILTER (WHERE patient_id IS NULL) AS nn FROM silver_patients),
e AS (SELECT count(*) AS n, count(*) FILTER (WHERE encounter_id IS NULL) AS a,
             count(*) FILTER (WHERE patient_id IS NULL) AS b, count(*) FILTER (WHERE provider_id IS NULL) AS c,
             count(*) FILTER (WHERE admit_time > discharge_time) AS t FROM silver_encounters),
o AS (SELECT count(*) AS n, count(*) FILTER (WHERE observation_id IS NULL) AS a,
             count(*) FILTER (WHERE patient_id IS NULL) AS b,
             count(*) FILTER (WHERE observation_value IS NOT NULL AND NOT observation_value BETWEEN 0 AND 300) AS r,
             count(observation_value) AS v FROM silver_observations),
report AS (
SELECT 'silver_patients' AS table_name, 'not_null' AS check_name, 'patient_id' AS column_name,
       n AS element_count, nn AS unexpected_count, nn = 0 AS success FROM p
UNION ALL SELECT 'silver_patients', 'unique', 'patient_id', (SELECT n FROM p), d, d = 0 FROM pd
UNION ALL SELECT 'silver_patients', 'row_count_between', '*', n, CASE WHEN n BETWEEN 1 AND 10000000 THEN 0 ELSE 1 END, n BETWEEN 1 AND 10000000 FROM p
UNION ALL SELECT 'silver_encounters', 'not_null', 'encounter_id', n, a, a = 0 FROM e
UNION ALL SELECT 'silver_encounters', 'unique', 'encounter_id', (SELECT n FROM e), d, d = 0 FROM ed
UNION ALL SELECT 'silver_encounters', 'not_null', 'patient_id', n, b, b = 0 FROM e
UNION ALL SELECT 'silver_encounters', 'not_null', 'provider_id', n, c, c = 0 FROM e
UNION ALL SELECT 'silver_encounters', 'time_order', 'admit_time,discharge_time', n, t, t = 0 FROM e
UNION ALL SELECT 'silver_observations', 'not_null', 'observation_id', n, a, a = 0 FROM o
UNION ALL SELECT 'silver_observations', 'unique', 'observation_id', (SELECT n FROM o), d, d = 0 FROM od
UNION ALL SELECT 'silver_observations', 'not_null', 'patient_id', n, b, b = 0 FROM o
UNION ALL SELECT 'silver_observations', 'values_between', 'observation_value', n, r, v = 0 OR r * 100 <= v FROM o
)
"""

SILVER_QUALITY_SUITES_SQL = with_silver(["patients", "encounters", "observations"],
                                        _SUITE_CTES + "SELECT * FROM report")

QUALITY_GATE_SQL = with_silver(["patients", "encounters", "observations"], _SUITE_CTES + """
SELECT table_name, bool_and(success) AS success, count(*) FILTER (WHERE NOT success) AS failed_checks
FROM report GROUP BY table_name
""")

MODEL_TESTS_SQL = with_silver(["patients", "encounters", "observations"], """,
ps AS (SELECT p.patient_id FROM silver_patients p),
pu AS (SELECT provider_id, count(*) AS total_encounters, count(DISTINCT patient_id) AS total_patients_served
       FROM silver_encounters WHERE provider_id IS NOT NULL GROUP BY provider_id)
SELECT *, failures = 0 AS success FROM (
SELECT 'stg_patients' AS model_name, 'not_null' AS test_name, 'patient_id' AS column_name,
       count(*) FILTER (WHERE patient_id IS NULL) AS failures FROM silver_patients
UNION ALL SELECT 'stg_patients', 'unique', 'patient_id', (SELECT count(*) FROM (SELECT patient_id FROM silver_patients WHERE patient_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'stg_encounters', 'not_null', 'encounter_id', count(*) FILTER (WHERE encounter_id IS NULL) FROM silver_encounters
UNION ALL SELECT 'stg_encounters', 'not_null', 'patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM silver_encounters
UNION ALL SELECT 'stg_encounters', 'unique', 'encounter_id', (SELECT count(*) FROM (SELECT encounter_id FROM silver_encounters WHERE encounter_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'stg_observations', 'not_null', 'observation_id', count(*) FILTER (WHERE observation_id IS NULL) FROM silver_observations
UNION ALL SELECT 'stg_observations', 'not_null', 'patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM silver_observations
UNION ALL SELECT 'stg_observations', 'unique', 'observation_id', (SELECT count(*) FROM (SELECT observation_id FROM silver_observations WHERE observation_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'patient_summary', 'not_null', 'patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM ps
UNION ALL SELECT 'patient_summary', 'unique', 'patient_id', (SELECT count(*) FROM (SELECT patient_id FROM ps WHERE patient_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'provider_utilization', 'not_null', 'provider_id', count(*) FILTER (WHERE provider_id IS NULL) FROM pu
UNION ALL SELECT 'provider_utilization', 'not_null', 'total_encounters', count(*) FILTER (WHERE total_encounters IS NULL) FROM pu
UNION ALL SELECT 'provider_utilization', 'not_null', 'total_patients_served', count(*) FILTER (WHERE total_patients_served IS NULL) FROM pu
UNION ALL SELECT 'provider_utilization', 'unique', 'provider_id', (SELECT count(*) FROM (SELECT provider_id FROM pu WHERE provider_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
""").replace("\n,\nps AS", ",\nps AS")
