"""Publishing: FHIR documents, CSV round trips, warehouse reloads and duplicate candidates."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import unicodedata

from pyspark.sql import functions as F

from carelake.plans import identity, publish
from carelake.sources.files import read_csv_export, write_csv_export
from carelake.sources.warehouse import catalog_truncate_load

# Patient rows invented for the test, with a tab, quotes, non-ASCII text and NULLs.
PATIENTS = [
    ("P1", "Ada", "Stone", "female", dt.date(1980, 2, 29), "Northport", "ehr_a"),
    ("P2", 'Bo "B"', "Re\\ed", None, None, None, "ehr_b"),
    ("P3", "Zoë\tX", "Łysy", "male", dt.date(2001, 7, 4), "  padded ", "registration_csv"),
    ("", "", "Key", "male", dt.date(1960, 1, 1), "", "ehr_a"),
]
SCHEMA = ("patient_id string, given_name string, family_name string, gender string, birth_date date, "
          "city string, source_system string")


def test_fhir_documents(spark):
    pts = spark.createDataFrame(PATIENTS, SCHEMA)
    docs = {r.patient_id: r.resource for r in publish.fhir_resources(pts).collect()}
    assert docs["P1"] == ('{"resourceType":"Patient","id":"P1","name":[{"given":["Ada"],"family":"Stone"}],'
                          '"gender":"female","birthDate":"1980-02-29","address":[{"city":"Northport"}]}')
    p2 = json.loads(docs["P2"])
    assert p2["gender"] is None and p2["birthDate"] is None and p2["address"] == [{"city": None}]
    assert p2["name"][0]["given"] == ['Bo "B"'] and p2["name"][0]["family"] == "Re\\ed"
    assert "\\t" in docs["P3"] and "Zoë" in docs["P3"] and "Łysy" in docs["P3"]
    first = publish.fhir_resources(pts, limit=2).collect()
    assert sorted(r.patient_id for r in first) == ["", "P1"]


def test_fhir_per_patient_files(spark):
    pts = spark.createDataFrame(PATIENTS, SCHEMA)
    folder = tempfile.mkdtemp(prefix="carelake-fhir-")
    written = publish.write_fhir_per_patient(publish.fhir_resources(pts), folder)
    assert written.count() == 4
    doc = json.load(open(os.path.join(folder, "P1.json"), encoding="utf-8"))
    assert doc["id"] == "P1" and doc["address"] == [{"city": "Northport"}]


def test_csv_round_trip_keeps_empty_null_and_spaces(spark):
    pts = spark.createDataFrame(PATIENTS, SCHEMA).withColumn(
        "landed_at", F.lit(dt.datetime(2026, 1, 1, 8, 0, 0, 123456)).cast("timestamp_ntz"))
    path = os.path.join(tempfile.mkdtemp(prefix="carelake-csv-"), "patients")
    write_csv_export(pts, path)
    write_csv_export(pts, path)
    back = read_csv_export(spark, path, dict(pts.dtypes))
    assert back.count() == 4
    assert back.exceptAll(pts).count() == 0 and pts.exceptAll(back).count() == 0
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "2026-01-01 08:00:00.123456" in text and "  padded " in text


def test_catalog_truncate_load_twice(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS carelake_test_wh LOCATION '"
              + tempfile.mkdtemp(prefix="carelake-wh-") + "'")
    pts = spark.createDataFrame(PATIENTS, SCHEMA)
    for _ in range(2):
        out = catalog_truncate_load(pts, "carelake_test_wh.silver_patients").collect()
        assert out[0].row_count == 4
    assert spark.table("carelake_test_wh.silver_patients").exceptAll(pts).count() == 0


def test_duplicate_candidates_ignore_case_accents_spacing(spark):
    rows = [("P1", "Zoë", "De Luca", dt.date(1990, 1, 1)), ("P2", "ZOE", "deluca", dt.date(1990, 1, 1)),
            ("P3", "zoe", "De  Luca", dt.date(1990, 1, 1)), ("P4", "Zoe", "De Luca", dt.date(1991, 1, 1)),
            ("P5", None, "De Luca", dt.date(1990, 1, 1)), ("P6", "ﬁona", "X", dt.date(1990, 1, 1)),
            ("P7", "Fiona", "x", dt.date(1990, 1, 1))]
    pts = spark.createDataFrame(rows, "patient_id string, given_name string, family_name string, birth_date date")
    out = {(r.patient_id_a, r.patient_id_b): r.match_name
           for r in identity.patient_duplicate_candidates(pts).collect()}
    assert out == {("P1", "P2"): "zoe deluca", ("P1", "P3"): "zoe deluca", ("P2", "P3"): "zoe deluca",
                   ("P6", "P7"): "fiona x"}
    assert unicodedata.normalize("NFKD", "ﬁ") == "fi"
