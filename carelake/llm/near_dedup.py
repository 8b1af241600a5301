"""Near-duplicate documents by circulant MinHash.

Two permutations generate the whole signature: the first scatters the shingles, the second is applied to
circular shifts of the result, one shift per coordinate. Bands of the signature propose
pairs, the full shingle sets confirm them, and the confirmed links are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from carelake import tables
from carelake.llm.candidates import linked_components
from carelake.llm.shingles import mix, shingle_set
from carelake.llm.storage import stored

BANDS, ROWS = 40, 4
MIN_PERCENT = 75
BLOCK_SHINGLES = 1 << 17
SKETCH = "doc_id {doc_id}, row_key long, n_shingles long, set_a long, set_b long, bands array<long>"


def circulant_bands(sets: list[np.ndarray]) -> np.ndarray:
    """Band hashes of non-empty shingle sets, one row per set.

    Coordinate k of a set is the least value of second(first(x) + k) modulo 2**32 over its shingles x, where both
    functions permute the 32-bit numbers. With 40 bands of 4 coordinates, a pair at similarity
    0.75 is missed with a probability below one in a million.
    """
    starts = np.cumsum([0, *map(len, sets[:-1])])
    first = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band + 1, np.uint64)
        for k in range(band * ROWS, (band + 1) * ROWS):
            x = first + np.uint32(k)
            x *= np.uint32(0x9E3779B1)
            x ^= x >> np.uint32(15)
            x *= np.uint32(0x85EBCA77)
            x ^= x >> np.uint32(13)
            x *= np.uint32(0xC2B2AE3D)
            key = mix(key + np.minimum.reduceat(x, starts))
        out[:, band] = key
    return out


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (doc_id, row_key, text) to their set size, set fingerprint and band hashes."""
    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        block: list[np.ndarray] = []
        first = held = 0
        for i, text in enumerate(texts):
            block.append(shingle_set(text.as_py()))
            held += len(block[-1])
            if held >= BLOCK_SHINGLES or i == len(texts) - 1:
                full = [s for s in block if len(s)]
                bands = circulant_bands(full) if full else np.empty((0, BANDS), np.uint64)
                sums = np.array([[s.sum(), mix(s).sum()] for s in block], np.uint64)
                sizes = np.array([len(s) for s in block])
                ends = np.r_[0, np.cumsum((sizes > 0) * BANDS)].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:i + 1], batch.column(1)[first:i + 1], pa.array(sizes, pa.int64()),
                     pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64)))],
                    ["doc_id", "row_key", "n_shingles", "set_a", "set_b", "bands"])
                block, first, held = [], i + 1, 0


@F.pandas_udf(ArrayType(LongType()))
def shingles(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: shingle_set((text or "").encode()).view(np.int64))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_percent: int = MIN_PERCENT) -> DataFrame:
    """Components of near-duplicate documents: doc_id, row_key, n_shingles, component_id, keep_key.

    Documents are linked when at least ``min_percent`` percent of their joint five-word shingles are common;
    texts without words are linked with nothing. ``component_id`` is the smallest doc_id of the component,
    null only if all its members have none. There is one row per row of ``docs``; rows equal in doc_id
    and text share their ``row_key``, ``xxhash64`` of both, and ``keep_key`` is that of the row that stands for the component. Other columns are ignored.

    Documents with equal sets form one class, and classes are the items that are compared from there on.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("row_key"), F.col(text).alias("text"))
    sketches = stored(rows.mapInArrow(sketch, SKETCH.format(doc_id=rows.schema["doc_id"].dataType.simpleString())), "sketches")
    classes = stored(sketches.filter("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
                     .agg(F.min("row_key").alias("row_key"), F.min(F.struct(F.col("doc_id").isNull().alias("n"), F.col("doc_id").alias("d"), F.col("row_key").alias("k"))).alias("first"))
                     .withColumn("node", F.monotonically_increasing_id()), "shingle-classes")
    buckets = classes.select("node", "row_key").join(sketches.select("row_key", "bands"), "row_key") \
        .select("node", F.explode("bands").alias("bucket"))

    def sets_of(nodes: DataFrame) -> DataFrame:
        met = nodes.join(classes.select("node", "row_key"), "node")
        return rows.select("row_key", "text").join(met, "row_key").select("node", shingles("text").alias("items")).dropDuplicates(["node"])

    parts = linked_components(buckets, sets_of, min_percent)
    labelled = classes.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("best"))
    shown = ["doc_id", "row_key", "n_shingles", "component_id", "keep_key"]
    named = labelled.join(smallest, "component").select("set_a", "set_b", "n_shingles", F.col("best.d").alias("component_id"), F.col("best.k").alias("keep_key"))
    words = sketches.filter("n_shingles > 0").join(named, ["set_a", "set_b", "n_shingles"])
    empty = sketches.filter("n_shingles = 0").withColumns({"component_id": F.col("doc_id"), "keep_key": F.col("row_key")})
    return words.select(*shown).unionByName(empty.select(*shown))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the row with the smallest doc_id (null last) stays."""
    kept = near_duplicates(docs, doc_id, text).filter("row_key = keep_key").select("row_key").distinct()
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(doc_id, text).alias("row_key"))
    return keyed.join(kept, "row_key").dropDuplicates(["row_key"]).select("doc.*")


def build_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its component of near duplicates; the smallest doc_id of each is kept."""
    found = near_duplicates(tables.read_table(spark, root, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
