"""Relational building blocks shared by the clinical jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows in which any listed column is NULL."""
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def reversed_intervals(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose start lies strictly after their end; equal or missing times do not qualify."""
    return df.filter(F.col(start) > F.col(end))


def ordering_struct(order: Sequence[str], extra: Sequence[str] = ()) -> Column:
    """A struct whose natural order is ``order`` ascending with NULLs last.

    Spark orders NULL struct fields first, so every ordering column is preceded
    by its own NULL flag (false sorts before true).  ``extra`` columns ride
    along as payload and only break ties of fully equal rows.
    """
    fields: list[Column] = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"_null{i}"))
        fields.append(F.col(c).alias(c))
    for c in extra:
        if c not in order:
            fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  descending: bool = False) -> DataFrame:
    """Keep one whole row per key: the first in ``order`` (ascending, NULLs last).

    Written as an aggregate rather than a window so that Spark combines rows
    map-side before the shuffle: a key holding a large share of the rows is
    reduced to one row per input partition, never gathered into one task.
    With ``descending`` the last row in that order wins instead.
    """
    others = [c for c in df.columns if c not in keys]
    pick = F.max if descending else F.min
    best = df.groupBy(*keys).agg(pick(ordering_struct(order, others)).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in others]) \
        .select(*df.columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank.

    The limit runs first (a distributed take-ordered), so the window that
    numbers the rows sees at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_name, F.row_number().over(w).cast("long"))


def first_n(df: DataFrame, order_by: str, n: int = 50) -> DataFrame:
    """The n rows with the smallest ``order_by`` value (all rows if fewer)."""
    return df.orderBy(F.col(order_by).asc()).limit(n)
