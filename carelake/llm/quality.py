"""Quality of texts: a regularised quadratic discriminant over document statistics."""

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

SHRINKAGE = 0.1
FEATURES = 12
MAX_SHIFT = 500.0


def byte_classes() -> np.ndarray:
    """For every byte: 0 lower-case letter or part of a non-ASCII character, 1 upper-case, 2 digit, 3 space, 4 line break, 5 full stop or comma, 6 other."""
    kinds = np.full(256, 6)
    for kind, members in enumerate((bytes(range(97, 123)) + bytes(range(128, 256)), bytes(range(65, 91)), b"0123456789", b" \t", b"\r\n", b".,")):
        kinds[list(members)] = kind
    return kinds


KINDS = byte_classes()


def statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of a whole text: logarithms of sizes and square roots of shares."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    kinds = np.bincount(KINDS, counts, 7) / max(len(raw), 1)
    shares = counts[counts > 0] / max(len(raw), 1)
    different = len(set(words))
    pairs = len(set(zip(words, words[1:])))
    n = max(len(words), 1)
    return np.array([np.log1p(len(words)), np.log1p(sum(map(len, words)) / n), np.sqrt(different / n), np.sqrt(pairs / n),
                     *np.sqrt(kinds[1:]), -(shares * np.log(shares)).sum(), np.log1p(different)])


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors and log determinants of both classes, and the log odds of label 1."""

    means: np.ndarray
    inverse_factors: np.ndarray
    log_sizes: np.ndarray
    log_odds: float

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 from the difference of the two log densities."""
        density = [-0.5 * (((values - mean) @ factor.T) ** 2).sum(axis=1) - size
                   for mean, factor, size in zip(self.means, self.inverse_factors, self.log_sizes)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.log_odds, -MAX_SHIFT, MAX_SHIFT)))


def fit_discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = SHRINKAGE) -> QualityModel:
    """A model from the count, sum and sum of outer products of each class.

    Each covariance is drawn towards the pooled variances by ``shrinkage``, which keeps it regular when a class has few
    rows or constant statistics.
    """
    totals = np.maximum(counts, 1)
    means = sums / totals[:, None]
    spreads = products / totals[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.diag(np.maximum(np.einsum("c,cii->i", counts, spreads) / max(counts.sum(), 1), 1e-6))
    factors = np.linalg.cholesky((1 - shrinkage) * spreads + shrinkage * pooled)
    log_sizes = np.log(np.einsum("cii->ci", factors)).sum(axis=1)
    return QualityModel(means, np.linalg.inv(factors), log_sizes, float(np.log((counts[1] + 1) / (counts[0] + 1))))


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) for every row of ``docs``, from a model fitted on all labelled rows of the training folds.

    The statistics of every whole text are computed once; only they meet the labels. Null and empty texts have defined
    statistics and so a score. With labels of one class or none, the scores are that class's share, or 0.5.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    known = stored(rows.select("doc_id", measured("text").alias("values")), "document-statistics")

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for value, part in batch.groupby("label"):
                x = np.c_[np.ones(len(part)), np.stack(part["values"])]
                yield pd.DataFrame({"label": value, "place": np.arange(x.shape[1] ** 2), "total": (x.T @ x).ravel()})

    totals = known.join(training_labels(labels, label), "doc_id").select("label", "values") \
        .mapInPandas(summed, "label int, place int, total double").groupBy("label", "place").agg(F.sum("total").alias("total")).toPandas()
    moments = np.zeros((2, FEATURES + 1, FEATURES + 1))
    for value, part in totals.groupby("label"):
        moments[int(value != 0)].ravel()[part["place"]] += part["total"]
    counts = moments[:, 0, 0]
    if not counts.all():
        return known.select("doc_id", F.lit(float(counts[1] / counts.sum()) if counts.any() else 0.5).alias("score"))
    model = fit_discriminant(counts, moments[:, 0, 1:], moments[:, 1:, 1:])

    @F.pandas_udf("double")
    def score_of(values: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(values))) if len(values) else pd.Series(dtype=float)

    return known.select("doc_id", score_of("values").alias("score"))


def build_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those whose labels took no part in training."""
    scored = score_quality(tables.read_table(spark, root, "documents"), tables.read_table(spark, root, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
