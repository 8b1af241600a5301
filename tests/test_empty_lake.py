"""Jobs over a lake whose tables have the right schemas but no rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from carelake.plans import checks, clinical, marts, models, providers, stays

TABLES = ["raw_patients", "raw_encounters", "raw_observations", "landed_files", "audit_ingestion_log",
          "audit_file_registry"]


@pytest.fixture(scope="module")
def empty_root(small_root):
    root = tempfile.mkdtemp(prefix="carelake-empty-")
    for t in TABLES:
        pq.write_table(pq.read_table(os.path.join(small_root, f"{t}.parquet")).slice(0, 0),
                       os.path.join(root, f"{t}.parquet"))
    return root


JOBS = [marts.staged_patient_summary, marts.staged_provider_utilization, checks.build_silver_quality_suites,
        clinical.build_provider_type_rollup, stays.build_readmissions_30d, stays.build_care_episodes,
        providers.build_provider_referral_rank, models.build_stay_length_model,
        models.build_patient_vital_clusters, models.build_readmission_risk_model]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_runs_on_empty_lake(spark, empty_root, job):
    rows = job(spark, empty_root).collect()
    if job is clinical.build_provider_type_rollup:
        assert [(r.level, r.encounters, r.patients) for r in rows] == [("all", 0, 0)]
    elif job is checks.build_silver_quality_suites:
        failed = {(r.table_name, r.check_name) for r in rows if not r.success}
        assert failed == {("silver_patients", "row_count_between")}
    else:
        assert rows == []
