"""Toxicity and quality scores on held-out made-up texts, and their rules for odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from carelake.llm.labels import held_out
from carelake.llm.quality import score_quality
from carelake.llm.toxicity import train_toxicity

WORDS = "the of river stone walks under bright morning window paper garden seven slowly opens a letter from harbour".split()


def made_up(spark, spoil):
    draw = random.Random(9)
    rows = []
    for i in range(600):
        words = [draw.choice(WORDS) for _ in range(draw.randint(5, 80))]
        bad = i % 5 in (0, 1) and i % 3 == 0
        rows.append((i, spoil(draw, words) if bad else " ".join(words) + ".", int(bad)))
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows] + [(None, None, 1), (900, "", 1), (901, "word " * 50000, 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, b) for i, _, b in rows] + [(None, 1), (5, None)], "doc_id long, label int")
    return docs, labels


def accuracy(scored, labels, limit):
    both = scored.filter(held_out(F.col("doc_id"))).join(labels, "doc_id").filter("label is not null")
    return both.select(F.avg(((F.col("score") >= limit).cast("int") == F.col("label")).cast("int"))).first()[0]


def test_toxicity(spark):
    def insult(draw, words):
        words[draw.randrange(len(words))] = draw.choice(["zorkhead", "blimpface"])  # invented insults
        return " ".join(words)

    docs, labels = made_up(spark, insult)
    scored = train_toxicity(docs, labels, "label").score(docs).select("doc.doc_id", "score")
    assert accuracy(scored, labels, 0.5) > 0.97
    assert scored.filter("score between 0 and 1").count() == docs.count()
    for few in (labels.limit(0), labels.filter("label = 0")):
        assert train_toxicity(docs, few, "label").score(docs).filter("score between 0 and 1").count() == docs.count()
    assert train_toxicity(docs.limit(0), labels, "label").score(docs.limit(0)).count() == 0


def test_quality(spark):
    docs, labels = made_up(spark, lambda draw, words: "### ".join(words).upper())
    good = labels.withColumn("label", 1 - F.col("label"))
    scored = score_quality(docs, good, "label")
    assert accuracy(scored, good, 0.3) > 0.97
    assert scored.filter("score between 0 and 1").count() == docs.count()
    assert score_quality(docs, labels.limit(0), "label").filter("score = 0.5").count() == docs.count()
    assert score_quality(docs.limit(0), labels, "label").count() == 0
