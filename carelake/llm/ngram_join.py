"""Joining of documents by the Jaccard similarity of their word n-grams, without hashing errors or missed links.

Similar sets share items among their first ones under any common order of the items. Several orders are used one after the
other, and a pair of documents must pass all of them: the order of the hash values leaves out the documents that share too little with any
other, the order by frequency proposes pairs, and the hash order from both ends is tested again on each pair before its sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from carelake import tables
from carelake.llm.candidates import links_between_parts
from carelake.llm.shingles import mix, shingle_set
from carelake.llm.storage import stored
from carelake.operators.graph import connected_components

MIN_PERCENT = 80
SHARED_PERCENT = 5
BLOCK_SHINGLES = 1 << 20
SET_KEY = ("set_a", "set_b", "n_shingles")


def least_common(n: int, min_percent: int) -> int:
    """Items that a set of n has in common with any similar set, at least."""
    return -(-n * min_percent // 100)


def must_share(n: int) -> int:
    return max(1, n * SHARED_PERCENT // 100)


def first_items(items: np.ndarray, min_percent: int) -> np.ndarray:
    """The first items of a sorted set. The same from a similar set, and these, have at least ``must_share`` of the smaller size in common."""
    n = len(items)
    return items[:n - least_common(n, min_percent) + must_share(n)] if n else items


def enough_shared(shared: Column, n: Column, min_percent: int) -> Column:
    smallest = F.ceil(n * min_percent / 100)
    return shared >= F.greatest(F.lit(1), F.floor(smallest * SHARED_PERCENT / 100))


@F.pandas_udf(ArrayType(LongType()))
def sorted_shingles(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: shingle_set((text or "").encode()).view(np.int64))


def share_first_and_last(min_percent: int) -> Column:
    """Whether two sorted sets share an item among their first ones, and one among their last ones."""
    total = F.size("of_a") + F.size("of_b")
    common = F.ceil(total * min_percent / (100 + min_percent)).cast("int")
    reach = lambda side: F.greatest(F.size(side) - common + 1, F.lit(0))
    front = F.arrays_overlap(F.slice("of_a", F.lit(1), reach("of_a")), F.slice("of_b", F.lit(1), reach("of_b")))
    back = F.arrays_overlap(F.slice("of_a", common, reach("of_a")), F.slice("of_b", common, reach("of_b")))
    return (reach("of_a") > 0) & (reach("of_b") > 0) & front & back


def join_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_percent: int = MIN_PERCENT) -> DataFrame:
    """Components of documents linked by similarity: doc_id, n_shingles, component_id.

    Documents are linked when at least ``min_percent`` percent of their joint five-word shingles are common; texts without words are
    linked with nothing. ``component_id`` is the smallest doc_id of the component, null only if all its members have none. There
    is one row per row of ``docs``, repeated rows included; other columns are ignored. Documents with equal sets form
    one class, and classes are compared from there on.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first, held, block = batch.column(3).cast(pa.binary()), 0, 0, []
            for i, value in enumerate(texts):
                items = shingle_set(value.as_py())
                block.append((first_items(items, min_percent), len(items), items.sum(), mix(items).sum()))
                held += len(block[-1][0])
                if held >= BLOCK_SHINGLES or i == len(texts) - 1:
                    low, sizes, set_a, set_b = zip(*block)
                    ends = np.cumsum([0, *map(len, low)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [*(column[first:i + 1] for column in batch.columns[:3]), pa.array(sizes, pa.int64()), pa.array(np.array(set_a, np.uint64).view(np.int64)),
                         pa.array(np.array(set_b, np.uint64).view(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(low).view(np.int64)))],
                        ["doc_id", "row_key", "row", "n_shingles", "set_a", "set_b", "low"])
                    first, held, block = i + 1, 0, []

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("row_key"), F.col(text).alias("text"))
    kind, numbered = rows.schema["doc_id"].dataType.simpleString(), rows.select("doc_id", "row_key", F.monotonically_increasing_id().alias("row"), "text")
    found = stored(numbered.mapInArrow(describe, f"doc_id {kind}, row_key long, row long, n_shingles long, set_a long, set_b long, low array<long>"), "first-shingles")
    named = F.struct(F.col("doc_id").isNull().alias("n"), F.col("doc_id").alias("d"))
    classes = stored(found.filter("n_shingles > 0").groupBy(*SET_KEY).agg(F.min(F.struct("row", "row_key")).alias("of"), F.min(named).alias("first"))
                     .select(*SET_KEY, "of.*", "first").withColumnRenamed("row", "node"), "shingle-classes")

    items = found.select("row", F.explode("low").alias("item"))
    met = items.groupBy("item").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("item")
    shared = items.join(met, "item").groupBy(F.col("row").alias("node")).agg(F.count(F.lit(1)).alias("shared"))
    able = stored(classes.join(shared, "node").filter(enough_shared(F.col("shared"), F.col("n_shingles"), min_percent)).select("node", "row_key"), "classes-that-share")
    # The texts are shuffled at every size of the corpus, so that costs grow in proportion.
    chosen = rows.select("row_key", "text").join(able.hint("merge"), "row_key").dropDuplicates(["row_key"])
    sets = stored(chosen.select("node", sorted_shingles("text").alias("items")), "shared-sets")

    links = links_between_parts(sets.withColumn("part", F.col("node")), sets, None, min_percent, share_first_and_last(min_percent))
    labelled = classes.withColumn("component", F.col("node"))
    if links is not None:
        labelled = classes.join(connected_components(links, "a", "b"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("best"))
    names = labelled.join(smallest, "component").select(*SET_KEY, F.col("best.d").alias("component_id"))
    shown = ["doc_id", "n_shingles", "component_id"]
    empty = found.filter("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return found.filter("n_shingles > 0").join(names, list(SET_KEY)).select(*shown).unionByName(empty.select(*shown))


def build_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its component of documents that share most of their five-word shingles."""
    return join_documents(tables.read_table(spark, root, "documents"))
