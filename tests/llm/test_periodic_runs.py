"""Periodic runs against a search that tries every period at every place of small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm.periodic_runs import COVER, COVER_PERIOD, CommonPrefixes, collapse, find_runs, most_repeated, periodic_runs


def brute_runs(words, copies=4, least=6):
    runs = {}
    for q in range(1, len(words) // copies + 1):
        start = 0
        while start < len(words):
            stop = min(start + q, len(words))
            while stop < len(words) and words[stop] == words[stop - q]:
                stop += 1
            if stop - start >= max(least, copies * q) and not (start and words[start - 1] == words[start - 1 + q]):
                runs.setdefault((start, stop), q)
            start += 1
    return sorted((start, stop - start, q) for (start, stop), q in runs.items())


def sequences():
    draw = random.Random(3)
    yield from ([], [0], [0] * 5, [0] * 6, [0] * 7, [0, 1] * 4, [0, 1] * 3, [0, 1, 2] * 4 + [0, 1], [0] * 300)
    for _ in range(150):
        words = []
        while len(words) < draw.randint(0, 260):
            block = [draw.randrange(draw.choice((2, 3, 50))) for _ in range(draw.randint(1, 40))]
            words += block * draw.choice((1, 1, 2, 4, 5, 9))
        yield words


def test_runs_equal_brute_force():
    for words in sequences():
        numbers = np.array([words.index(w) for w in words], np.int64)
        assert list(map(tuple, periodic_runs(numbers).tolist())) == brute_runs(words)


def test_cover_holds_every_difference():
    assert {(a - b) % COVER_PERIOD for a in COVER for b in COVER} == set(range(COVER_PERIOD))


@pytest.mark.parametrize("letters", [1, 2, 30])
def test_common_prefixes(letters):
    words = np.random.default_rng(1).integers(0, letters, 400)
    words[200:380] = words[10:190]
    i, j = np.triu_indices(401, 1)
    got = CommonPrefixes(words).lengths(i, j)
    expected = [next((k for k in range(400 - b) if words[a + k] != words[b + k]), 400 - b) for a, b in zip(i, j)]
    assert got.tolist() == expected


def test_collapsed_text():
    assert collapse(b" to be\tor not " + b"to be " * 5)[1] == b"to be or not to be"
    assert collapse("é é é é é é É".encode())[1] == "é É".encode()


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, " \n"), (2, "a " * 8 + "b c " * 4), (2, "a " * 8 + "b c " * 4), (3, "word " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(1)).repartition(2)
    found = find_runs(docs).withColumn("best", most_repeated(F.col("runs"))).collect()
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.best and tuple(r.best), r.collapsed) for r in found), key=repr) == sorted(
        [(1, [], None, ""), (1, [], None, ""), (None, [], None, "")] + 2 * [(2, [(0, 8, 1), (8, 8, 2)], (0, 8, 1), "a b c")] + [(3, [(0, 200_000, 1)], (0, 200_000, 1), "word")], key=repr)
    assert find_runs(docs.limit(0)).count() == 0
