"""Periodic runs of words: stretches of a document that repeat one block of words at least four times.

A run of period q is found at points of a grid whose step grows with q, so all periods together cost little more than one
pass over the text. The stretch around a point comes from two longest-common-prefix lookups, one to each side. A lookup
compares a few words until both positions lie in a difference cover, whose suffixes alone are
sorted, and then takes a minimum over the sorted ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES, LEAST_WORDS = 4, 6
# Every difference modulo 31 occurs between two of these numbers.
COVER_PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
BLOCK_POINTS = 1 << 21
BLOCK_BYTES = 1 << 25

IN_COVER = np.isin(np.arange(COVER_PERIOD), COVER)
# Steps from two positions (modulo the cover's period) until both lie in the cover.
SYNC = np.array([[next(k for k in range(COVER_PERIOD) if IN_COVER[(i + k) % COVER_PERIOD] and IN_COVER[(j + k) % COVER_PERIOD])
                  for j in range(COVER_PERIOD)] for i in range(COVER_PERIOD)])


class CommonPrefixes:
    """Lengths of the common prefixes of two suffixes of a sequence of numbers.

    The sorted suffixes are built when a lookup first gets as far as the cover, which few ordinary texts need.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.n = len(words)
        self.words = np.r_[words, np.full(COVER_PERIOD, -1, words.dtype)]
        self.rank = np.empty(0, np.int64)

    def sort_sampled(self) -> None:
        """Order the suffixes at the cover's positions by prefix doubling; keep the common prefixes of neighbours as a sparse table."""
        places = np.flatnonzero(IN_COVER[np.arange(self.n) % COVER_PERIOD])
        last = len(places)
        slot = np.full(self.n, last)
        slot[places] = np.arange(last)

        def moved(at: np.ndarray, step: int) -> np.ndarray:
            """Slots of the positions ``step`` words on; the extra last slot stands for the end."""
            return np.r_[slot, last][np.minimum(np.r_[places, self.n][at] + step, self.n)]

        windows = np.lib.stride_tricks.sliding_window_view(self.words, COVER_PERIOD)[places]
        blocks = np.ascontiguousarray(windows + 1, ">u4").view(f"S{4 * COVER_PERIOD}").ravel()
        levels = [np.r_[np.unique(blocks, return_inverse=True)[1] + 1, 0]]
        while levels[-1].max() < last:
            rank = levels[-1]
            ahead = rank[moved(np.arange(last), COVER_PERIOD << (len(levels) - 1))]
            levels.append(np.r_[np.unique(rank[:last] * (last + 1) + ahead, return_inverse=True)[1] + 1, 0])
        self.slot, self.rank = slot, levels[-1] - 1

        order = np.argsort(self.rank[:last])
        a, b = order[:-1], order[1:]
        common = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            step = COVER_PERIOD << level
            same = (levels[level][a] == levels[level][b]) & (a < last)
            common += step * same
            a, b = np.where(same, moved(a, step), a), np.where(same, moved(b, step), b)
        a, b = np.r_[places, self.n][a], np.r_[places, self.n][b]
        same = np.ones(len(a), bool)
        for k in range(COVER_PERIOD):
            same &= (np.maximum(a, b) + k < self.n) & (self.words[np.minimum(a + k, self.n)] == self.words[np.minimum(b + k, self.n)])
            common += same
        self.least = [common]
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            half, row = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(row[:-half], row[half:]))

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common prefix of the suffixes at i and j, for arrays with i < j up to the sequence's length."""
        out = np.zeros(len(i), np.int64)
        sync = SYNC[i % COVER_PERIOD, j % COVER_PERIOD]
        open_, reached = np.arange(len(i)), []
        while len(open_):
            there = out[open_] == sync[open_]
            reached.append(open_[there])
            open_ = open_[~there]
            at = out[open_]
            open_ = open_[self.words[i[open_] + at] == self.words[j[open_] + at]]
            out[open_] += 1
        met = np.concatenate(reached) if reached else open_
        met = met[j[met] + sync[met] < self.n]
        if len(met):
            if not len(self.rank):
                self.sort_sampled()
            a, b = self.rank[self.slot[i[met] + sync[met]]], self.rank[self.slot[j[met] + sync[met]]]
            low, high = np.minimum(a, b), np.maximum(a, b)
            depth = np.frexp(high - low)[1] - 1
            for d in np.unique(depth):
                of = depth == d
                out[met[of]] += np.minimum(self.least[d][low[of]], self.least[d][high[of] - (1 << d)])
        return out


def grid(n: int, copies: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (position, period) such that every run holds a position of its period, and the one a period later."""
    first = 1
    while max(least, copies * first) <= n:
        periods = np.arange(first, min(n // copies, first + max(1, BLOCK_POINTS * first // n)) + 1)
        step = np.maximum(least, copies * periods) - periods
        points = (n - periods - 1) // step + 1
        before = np.cumsum(points) - points
        yield (np.arange(points.sum()) - np.repeat(before, points)) * np.repeat(step, points), np.repeat(periods, points)
        first = int(periods[-1]) + 1


def periodic_runs(words: np.ndarray, copies: int = COPIES, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of numbers from 0 on, by start and period.

    A run has the smallest period q, at least ``copies * q`` and ``least`` words, and cannot be extended. ``copies`` is at least 2.
    """
    n, found = len(words), [np.empty((0, 3), np.int64)]
    ahead, behind = CommonPrefixes(words), CommonPrefixes(words[::-1])
    for x, q in grid(n, copies, least):
        equal = words[x] == words[x + q]
        x, q = x[equal], q[equal]
        start = x - behind.lengths(n - x - q, n - x)
        length = x + q + ahead.lengths(x, x + q) - start
        long = length >= np.maximum(least, copies * q)
        found.append(np.column_stack([start, length, q])[long])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch is also found by the multiples of its smallest period.
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)][:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(text: bytes | None) -> tuple[np.ndarray, bytes]:
    """The runs of a UTF-8 text, and its words joined by one space with only the first period of every run left."""
    words = (text or b"").split()
    numbers = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    runs = periodic_runs(numbers)
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return runs, b" ".join(words)


def find_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Periodic runs of every document: doc_id, runs and ``collapsed``, the text without the repeats.

    Words are separated by ASCII white space and compared byte by byte. ``runs`` is an array of (start, length, period) in words, by start and
    period. Null and empty texts have no runs and an empty ``collapsed``. There is one row per row of ``docs``; other columns are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first, held, block = batch.column(1).cast(pa.binary()), 0, 0, []
            for i, value in enumerate(texts):
                block.append(collapse(value.as_py()))
                held += len(block[-1][1])
                if held >= BLOCK_BYTES or i == len(texts) - 1:
                    ends = np.cumsum([0, *(len(runs) for runs, _ in block)]).astype(np.int32)
                    parts = np.concatenate([runs for runs, _ in block]).T
                    spans = pa.StructArray.from_arrays([pa.array(part) for part in parts], ["start", "length", "period"])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[first:i + 1], pa.ListArray.from_arrays(pa.array(ends), spans), pa.array([rest for _, rest in block], pa.binary()).cast(pa.string())],
                        ["doc_id", "runs", "collapsed"])
                    first, held, block = i + 1, 0, []

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def most_repeated(runs: Column) -> Column:
    """The run with the greatest length per period; of equal ones the first. Null without runs."""
    better = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(better(best, run), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the most repeated one, and digests of all runs and of the collapsed text."""
    found = find_runs(docs).withColumn("best", most_repeated(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *[run[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))

