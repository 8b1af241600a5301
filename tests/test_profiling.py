"""Profiles: quarantine accounting, column profiles and the exact median."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from carelake import tables
from carelake.operators.selection import lower_median
from carelake.plans import profiling, silver
from carelake.plans.entities import ENTITIES


def test_quarantine_law(spark, odd_root):
    target = tempfile.mkdtemp(prefix="carelake-quarantine-")
    counts = {(r.table_name, r.reason): r.rows for r in profiling.build_quarantine_rejects(spark, odd_root, target).collect()}
    for name, table in profiling.RAW_TABLE_OF.items():
        raw = tables.read_table(spark, odd_root, table)
        kept = silver.clean_entity(raw, ENTITIES[name]).count()
        rejected = sum(v for (t, _), v in counts.items() if t == name)
        assert raw.count() == kept + rejected
        stored = spark.read.parquet(f"{target}/{name}")
        assert stored.count() == rejected
        assert stored.drop("table_name", "reason").exceptAll(raw).count() == 0


def test_column_profile_matches_python(spark, small_root):
    pts = silver.silver_patients_of(spark, small_root)
    prof = {r.column_name: r for r in profiling.column_profile(pts, "silver_patients").collect()}
    rows = pts.collect()
    for c in pts.columns:
        values = [r[c] for r in rows if r[c] is not None]
        p = prof[c]
        assert p.row_count == len(rows) and p.null_count == len(rows) - len(values)
        assert p.distinct_count == len(set(values))
        if c in ("patient_id", "given_name", "city"):
            assert p.min_text == min(values) and p.max_text == max(values)
        if c == "birth_date":
            assert p.min_text == min(values).isoformat()


def test_lower_median_matches_sorting(spark):
    data = [("a", v) for v in [5, -3, 9, 9, 1, 7]] + [("b", v) for v in [2 ** 40, 3, -(2 ** 35)]] + \
           [("c", None), ("c", 4)] + [("d", None)]
    df = spark.createDataFrame(data, "g string, v long")
    got = {r.g: r.v for r in lower_median(df, ["g"], "v").collect()}
    assert got == {"a": 5, "b": 3, "c": 4}
    assert "d" not in got
    assert df.filter(F.col("g") == "a").count() == 6
