"""Packing of tokenised documents into sequences of a fixed length.

Lengths are whole numbers up to the sequence length, so the number of pieces per length describes the whole
problem in a bounded table. The plan is made on these counts; the pieces then find their place by their
rank among those of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carelake import tables
from carelake.llm.storage import stored
from carelake.llm.tokens import encode, read_vocabulary, word_ids

SEQUENCE_LENGTH = 2048
END = b"\0\0\0\0"


class SumIndex:
    """Which one, two or three available lengths add up to a sum.

    For every sum the index keeps the part of a pair or triple found last. It is looked up first and searched for
    anew only when its lengths have run out.
    """

    def __init__(self, left: np.ndarray) -> None:
        self.left, self.pair, self.triple = left, np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)

    def has(self, parts: tuple[int, ...]) -> bool:
        return all(p > 0 and self.left[p] >= n for p, n in Counter(parts).items())

    def two(self, total: int) -> tuple[int, ...]:
        part = int(self.pair[total])
        if not part or not self.has((part, total - part)):
            small = np.arange(1, total // 2 + 1)
            both = np.minimum(self.left[small], self.left[total - small])
            if total > 1 and total % 2 == 0:
                both[-1] //= 2
            part = int(small[both.argmax()]) if both.any() else 0
            self.pair[total] = part
        return (part, total - part) if part else ()

    def three(self, total: int) -> tuple[int, ...]:
        part = int(self.triple[total])
        for third in [part] * bool(part) + list(np.flatnonzero(self.left[:total])[::-1]):
            pair = self.two(total - int(third))
            if pair and self.has((int(third), *pair)):
                self.triple[total] = third
                return (int(third), *pair)
        return ()

    def exact(self, first: int) -> tuple[int, ...]:
        """Lengths that fill a sequence beside ``first``, as few as possible."""
        gap = len(self.left) - 1 - first
        for parts in ((gap,), self.two(gap), self.three(gap)):
            if parts and self.has((first, *parts)):
                return parts
        return ()


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how often each is used, for ``counts[length]`` pieces of every length.

    From the longest length down, combinations that exactly fill a sequence are used as often as the counts allow. What
    remains is packed by best fit. Each step uses up a length, so their number is bounded by the number of lengths.
    """
    left = np.array(counts, np.int64)
    full = len(left) - 1
    index, plan = SumIndex(left), []

    def use(parts: tuple[int, ...]) -> None:
        need = Counter(parts)
        times = min(int(left[p]) // n for p, n in need.items())
        for p, n in need.items():
            left[p] -= n * times
        plan.append((parts, times))

    if left[full]:
        use((full,))
    for length in range(full - 1, 0, -1):
        while left[length] and (parts := index.exact(length)):
            use((length, *parts))
    while left[1:].any():
        parts, gap, rest = [], full, left.copy()
        while gap > 0 and len(fitting := np.flatnonzero(rest[1:gap + 1])):
            parts.append(int(fitting[-1]) + 1)
            rest[parts[-1]] -= 1
            gap -= parts[-1]
        use(tuple(parts))
    return plan


def slots_of(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset), sorted: where the pieces of a length go by rank."""
    taken: Counter = Counter()
    rows, sequence = [], 0
    for parts, times in plan:
        offset = 0
        for part in parts:
            rows.append((part, taken[part], sequence, offset))
            taken[part] += times
            offset += part
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def cut_documents(docs: DataFrame, doc_id: str, text: str, length: int, vocabulary: bytes, with_ids: bool) -> DataFrame:
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(vocabulary)
        for batch in batches:
            out = []
            for key, content in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = encode(content, words) + END
                n = len(ids) // 4
                bounds = [0, *range((n - 1) % length + 1, n + 1, length)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    part = ids[4 * start:4 * stop]
                    out.append((None if pd.isna(key) else key, piece, start, stop - start, zlib.crc32(part)) + ((part,) if with_ids else ()))
            yield pd.DataFrame(out, columns=[*"doc_id piece start length ids_crc32".split(), *["ids"] * with_ids], dtype=object)

    return rows.mapInPandas(cut, schema)


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = SEQUENCE_LENGTH,
                   tokenizer_folder: str | None = None, with_ids: bool = False) -> DataFrame:
    """Place of every piece: doc_id, piece, start, length, ids_crc32, (ids,) sequence_id, offset.

    A document is its token ids and a final id 0, so null and empty texts have one token. Documents longer than
    ``length`` are cut into pieces of that length, of which the first may be shorter; others stay whole. Every row
    of ``docs`` is packed, repeated ones too, and other columns are ignored.
    """
    pieces = cut_documents(docs, doc_id, text, length, read_vocabulary(tokenizer_folder), with_ids)
    pieces = stored(pieces.withColumn("row_no", F.monotonically_increasing_id()), "token-pieces")
    counts = np.zeros(length + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    slots = slots_of(plan_sequences(counts))

    blocks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = (counts * blocks // max(int(counts.sum()), 1) + 1).tolist()
    split = F.element_at(F.array(*map(F.lit, share)), (F.col("length") + 1).cast("int"))
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("row_no"), split))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "block").count().select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("length", "block").orderBy("row_no"))
    ranked = dealt.withColumn("within", within).join(sizes, ["length", "block"]).withColumn("rank", F.col("ahead") + F.col("within") - 1)
    starts = slots[:, 0] << 48 | slots[:, 1]

    @F.pandas_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = slots[np.searchsorted(starts, size.to_numpy() << 48 | rank.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": at[:, 2] + rank.to_numpy() - at[:, 1], "offset": at[:, 3]})

    shown = [c for c in pieces.columns if c != "row_no"]
    return ranked.withColumn("place", place("length", "rank")).select(*shown, "place.*")


def build_packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(tables.read_table(spark, root, "documents"))
