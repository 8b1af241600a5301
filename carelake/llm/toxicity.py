"""Toxicity of texts: a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import tables
from carelake.llm.labels import held_out, training_labels
from carelake.llm.storage import stored

GRAM_BYTES = 5
GRAM_MASK = np.uint64((1 << 8 * GRAM_BYTES) - 1)
BLOCK_BYTES = 1 << 20
FILTER_BITS = 20
TRAINING_DOCS = 4000
FEATURES = 1 << 15
MIN_DOCS = 4


def gram_blocks(text: str | None) -> Iterator[np.ndarray]:
    """Codes of all n-grams of a lower-cased text between spaces, in blocks; each code holds the n-gram's bytes."""
    letters = np.frombuffer(b" " + (text or "").lower().encode("utf-8", "replace") + b" ", np.uint8)
    for first in range(0, max(len(letters) - GRAM_BYTES + 1, 0), BLOCK_BYTES):
        part = letters[first:first + BLOCK_BYTES + GRAM_BYTES - 1].astype(np.uint64)
        codes = np.zeros(len(part) - GRAM_BYTES + 1, np.uint64)
        for i in range(GRAM_BYTES):
            codes = codes << np.uint64(8) | part[i:i + len(codes)]
        yield codes


def filter_slot(codes: np.ndarray) -> np.ndarray:
    return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


class GramTable:
    """Finds which of the chosen n-grams occur in a text. A bitmap rules out most others before the exact search."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[filter_slot(codes)] = True

    def present(self, text: str | None) -> np.ndarray:
        found = [np.empty(0, np.int64)]
        for codes in gram_blocks(text) if len(self.codes) else ():
            codes = codes[self.maybe[filter_slot(codes)]]
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            found.append(np.unique(at[self.codes[at] == codes]))
        return np.unique(np.concatenate(found))


@dataclass(frozen=True)
class ToxicityModel:
    """Chosen n-grams in ascending order, the weight of each one's presence and the constant term."""

    grams: np.ndarray
    weights: np.ndarray
    constant: float

    def score(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """All columns of ``docs`` as struct ``doc`` with ``score``; null and empty texts get the constant term's score."""
        grams, weights, constant = self.grams, self.weights, self.constant

        @F.pandas_udf("double")
        def score_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            table = GramTable(grams)
            for texts in batches:
                sums = np.array([weights[table.present(t)].sum() for t in texts], float) + constant
                yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -500, 500))))

        return docs.select(F.struct("*").alias("doc"), score_of(F.col(text)).alias("score"))


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on the scaled presences by gradient steps with momentum; returns weights of plain presences."""
    sizes = np.array([len(r) for r in rows])
    columns, owners = np.concatenate(rows), np.repeat(np.arange(len(rows)), sizes)
    values = ratios[columns]
    norm = np.bincount(owners, values ** 2, len(rows)).max() + 1
    weight, pace, constant, drift = np.zeros(len(ratios)), np.zeros(len(ratios)), 0.0, 0.0
    balance = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    for _ in range(steps):
        sums = np.bincount(owners, values * weight[columns], len(rows)) + constant
        error = (1 / (1 + np.exp(-np.clip(sums, -500, 500))) - labels) * balance
        slope = np.bincount(columns, values * error[owners], len(ratios)) + penalty * weight
        pace, drift = 0.95 * pace - 4 / norm * slope, 0.95 * drift - 4 / norm * error.sum()
        weight, constant = weight + pace, constant + drift
    return weight * ratios, constant


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = TRAINING_DOCS, features: int = FEATURES) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents of each class, chosen by a hash of their ids.

    The bounded sample's n-grams are counted in Spark; the ``features`` with the largest ratios, among those in at least
    MIN_DOCS documents, enter the regression. Without labels of both classes every score is 0.5 or the one class's share.
    """
    known = stored(training_labels(labels, label).withColumn("turn", F.xxhash64("doc_id")), "labels")
    chosen = [known.filter(F.col("label") == value).orderBy("turn", "doc_id").limit(sample) for value in (0, 1)]
    # at most 2 * sample rows of two numbers
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1]).drop("turn")), "doc_id").dropDuplicates(["doc_id"])
    texts = stored(texts.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "training-texts")

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for value, text in zip(batch["label"], batch["text"]):
                codes = np.unique(np.concatenate([np.empty(0, np.uint64), *map(np.unique, gram_blocks(text))]))
                yield pd.DataFrame({"gram": codes.astype(np.int64), "label": value})

    counts = texts.select("label", "text").mapInPandas(grams, "gram long, label int").groupBy("gram") \
        .agg(F.count_if(F.col("label") == 1).alias("with"), F.count_if(F.col("label") == 0).alias("without")) \
        .filter(F.col("with") + F.col("without") >= MIN_DOCS)
    sums = texts.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not min(sums):
        share = sums[0] / sum(sums) if sum(sums) else 0.5
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    ratio = F.log((F.col("with") + 1) / (sums[0] + 2)) - F.log((F.col("without") + 1) / (sums[1] + 2))
    top = counts.select("gram", ratio.alias("ratio")).orderBy(F.abs("ratio").desc(), "gram").limit(features).toPandas().sort_values("gram")
    codes, ratios = top["gram"].to_numpy().astype(np.uint64), top["ratio"].to_numpy()

    def presences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = GramTable(codes)
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "present": [table.present(t).astype(np.int32) for t in batch["text"]]})

    rows = texts.select("label", "text").mapInPandas(presences, "label int, present array<int>").toPandas()
    weights, constant = fit_weights([np.asarray(p, np.int64) for p in rows["present"]], rows["label"].to_numpy(), ratios)
    return ToxicityModel(codes, weights, constant)


def build_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks those whose labels took no part in training."""
    docs = tables.read_table(spark, root, "documents").select("doc_id", "text")
    scored = train_toxicity(docs, tables.read_table(spark, root, "labels")).score(docs)
    return scored.select("doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
