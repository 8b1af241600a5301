"""Exact copies, source mixes and licence statements on small made-up documents."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from carelake.llm import exact_dedup, licenses, mixing

SCHEMA = "doc_id long, text string, source string"


def test_copies_follow_the_longest_original(spark):
    long_text = "x" * 300
    rows = [(5, "a b"), (3, "ab"), (9, "a  b"), (2, "a  b "), (7, None), (8, " \n"), (None, "ab"), (4, long_text + "1"),
            (6, long_text + "2"), (1, long_text + " 1"), (11, "É"), (12, "é"), (13, "z"), (13, "z")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], SCHEMA).withColumn("kept", F.lit("x")).withColumn("size", F.lit(0))
    got = exact_dedup.find_copies(docs.withColumn("sha", exact_dedup.text_digest(F.col("text"))), carry=("sha",)).collect()
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", "", t or "")
    assert len(got) == len(rows) and sum(r.kept for r in got) == len({plain(t) for _, t in rows})
    best = {r.doc_id: r.keep_id for r in got}
    assert best == {5: 2, 3: 2, 9: 2, 2: 2, 7: 8, 8: 8, None: 2, 4: 1, 6: 6, 1: 1, 11: 11, 12: 12, 13: 13}
    digests = {(r.doc_id, r.sha) for r in got}
    assert digests == {(i, hashlib.sha256(plain(t).encode()).hexdigest()) for i, t in rows}
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


def reshared(sizes, weights, most):
    """Targets by resharing the excess again and again."""
    total, fixed = sum(sizes), {}
    while True:
        free = [i for i in range(len(sizes)) if i not in fixed]
        level = (total - sum(fixed.values())) / sum(weights[i] for i in free)
        over = [i for i in free if level * weights[i] > most * sizes[i] + 1e-9]
        if not over:
            return [fixed.get(i, level * weights[i]) for i in range(len(sizes))]
        fixed.update({i: most * sizes[i] for i in over})


def test_targets_equal_repeated_resharing(spark):
    sizes = [10, 5000, 0, 700, 90, 20000, 3]
    table = spark.createDataFrame([(s, n) for s, n in zip(["A", "a", "b", "é", "ü", "\U0001f600", None], sizes)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    expected = dict(zip(["A", "a", "b", "é", "ü", "\U0001f600", None], reshared(sizes, [5, 2, 1, 5, 2, 1, 5], 3)))
    assert all(abs(got[s] - expected[s]) < 1e-6 for s in expected)
    assert abs(sum(got.values()) - sum(sizes)) < 1e-6


def test_mix_comes_near_its_targets_and_repeats(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("one two\tthree").alias("text"),
                                    F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 > 0, "small").alias("source"), F.lit(1).alias("target"))
    plan = mixing.plan_mix(docs)
    first, second = (sorted(tuple(r) for r in plan.select("doc.doc_id", "size", "copies").collect()) for _ in range(2))
    assert first == second and {c for _, _, c in first} <= {0, 1, 2, 3}
    for r in plan.groupBy("target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert abs(r.taken - r.target) <= 0.1 * r.target
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(c for _, _, c in first)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    blank = spark.createDataFrame([(1, None, None), (None, " ", "s")], SCHEMA)
    assert [tuple(r) for r in mixing.plan_mix(blank).select("size", "copies").collect()] == [(0, 0), (0, 0)]


def test_each_source_misses_its_target_by_one_large_document_at_most(spark):
    """Fifty made-up documents a source, from one word to some thousand."""
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 8).alias("source"),
                                   F.repeat(F.lit("word "), F.pow(F.lit(1.17), F.floor(F.col("id") / 8)).cast("int")).alias("text"))
    for seed in range(3):
        plan = mixing.plan_mix(docs, seed=seed).groupBy("doc.source").agg(
            F.max("size").alias("largest"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
        assert all(abs(r.taken - r.target) <= r.largest for r in plan.collect())


def test_license_lines(spark):
    docs = spark.createDataFrame([
        (1, "Text before.\nReleased under the  MIT license\r\nmore", "s"), (2, "This work is licensed under the GNU General Public License, version 2.", "s"),
        (3, "license", "s"), (4, None, "s"), (5, "", "s"), (6, "released under the MIT License " * 50, "s"),
        (7, "They were released under the old town bridge.", "s")], SCHEMA).withColumn("line", F.lit(1))
    got = licenses.find_licenses(docs).select("doc_id", "line_no", "license").collect()
    assert sorted({tuple(r) for r in got}) == [(1, 1, "MIT"), (2, 0, "GPL-2.0"), (6, 0, "MIT")]
    assert sum(r.doc_id == 6 for r in got) == 50
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_license_texts_headers_and_notices_in_running_text(spark):
    other = "Some words of a made-up project page stand here and say nothing of terms.\n"
    header = licenses.GNU_HEADER.format(name="General Public License", version=2).replace(" it ", " it\n# ")
    texts = {name: text for name, text in licenses.TEXTS.items()}
    cases = [(name, other + text + other, 1) for name, text in texts.items()] + [
        ("GPL-2.0", other * 2 + header, 2), ("MIT", other + "Copyright 2020 X Inc. Released under the MIT License. All rights reserved.", 1),
        ("CC-BY-4.0", "This work is licensed under a\nCreative Commons Attribution\n4.0 International License.\n" + other, 0)]
    docs = spark.createDataFrame([(i, text, "s") for i, (_, text, _) in enumerate(cases)], SCHEMA)
    got = {(r.doc_id, r.license): r.line_no for r in licenses.find_licenses(docs).collect()}
    first_word = lambda text, line: line + next(n for n, part in enumerate(text.split("\n")[line:]) if re.search(r"\w", part))
    assert got == {(i, name): first_word(text, line) for i, (name, text, line) in enumerate(cases)}
