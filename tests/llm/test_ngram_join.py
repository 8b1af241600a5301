"""The n-gram join against a brute-force comparison of all pairs of small made-up texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from similar_texts import brute_components, similar_texts

from carelake.llm.ngram_join import first_items, join_documents, least_common, must_share


def test_components_equal_brute_force(spark):
    texts = similar_texts()
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("item", F.lit(1)).repartition(3)
    assert sorted(map(tuple, join_documents(docs).collect())) == brute_components(texts, 80)


def test_similar_sets_share_first_items():
    draw = random.Random(2)
    for _ in range(300):
        n = draw.randint(1, 90)
        one = np.array(sorted(draw.sample(range(1000), n)))
        keep = least_common(n, 80)
        other = np.array(sorted({*draw.sample(one.tolist(), draw.randint(keep, n)), *draw.sample(range(1000, 2000), draw.randint(0, n // 5))}))
        if 100 * len({*one} & {*other}) >= 80 * len({*one} | {*other}):
            assert len({*first_items(one, 80)} & {*first_items(other, 80)}) >= must_share(min(n, len(other)))


def test_null_ids_repeated_rows_and_empty_table(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text), (None, text), (4, text), (None, "alone"), (2, None)], "doc_id long, text string")
    found = join_documents(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(None, 4), (None, 4), (4, 4), (None, None), (2, 2)], key=repr)
    assert join_documents(docs.limit(0)).count() == 0
