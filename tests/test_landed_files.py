"""Landed CSV bytes, clock hours and storage addresses on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.functions.text import parse_date, parse_decimal, parse_wallclock
from carelake.functions.time import hour_start
from carelake.sources.uris import local_or_store_path, s3_options

COLUMNS = ["patient_id", "city", "gender"]


def test_text_that_ends_in_a_newline_is_malformed(spark):
    row = spark.createDataFrame([("2026-01-02\n", "2026-01-02T03:04:05\n", "1.5\n")], "d string, t string, n string")
    assert tuple(row.select(parse_date("d"), parse_wallclock("t"), parse_decimal("n")).first()) == (None, None, None)


def test_hours_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        frame = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-08 02:59:58.5' AS t").select(hour_start("t").cast("string"))
        assert frame.first()[0] == "2026-03-08 02:00:00"  # an hour that New York skips
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("uri, expected", [
    ("/data/x", ("file", "/data/x")), ("file:/data/x", ("file", "/data/x")), ("file:///data/x%20y", ("file", "/data/x y")),
    ("s3a://bucket/a/b", ("s3", "bucket/a/b")), ("hdfs://host:1/a", ("hdfs", "hdfs://host:1/a"))])
def test_storage_addresses(uri, expected):
    assert local_or_store_path(uri) == expected


def test_custom_endpoint():
    options = s3_options({"endpoint": "http://store:9000", "access.key": "made-up"})  # no real credential
    assert options == {"access_key": "made-up", "endpoint_override": "store:9000", "scheme": "http"}
