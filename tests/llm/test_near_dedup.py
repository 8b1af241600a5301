"""Near duplicates against a brute-force comparison of all pairs of small made-up texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from similar_texts import brute_components, similar_texts

from carelake.llm.near_dedup import near_duplicates


@pytest.fixture(scope="module")
def texts():
    return similar_texts()


def test_components_equal_brute_force(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("bands", F.lit(1)).repartition(3)
    found = near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == brute_components(texts)


def test_null_ids_repeated_rows_and_empty_table(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text), (None, text), (4, text), (None, "alone"), (2, None)], "doc_id long, text string")
    found = near_duplicates(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(None, 4), (None, 4), (4, 4), (None, None), (2, 2)], key=repr)
    assert near_duplicates(docs.limit(0)).count() == 0
