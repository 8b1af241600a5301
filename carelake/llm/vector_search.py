"""Exact top-k search by inner product with one KD-tree per shard of vectors."""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import tables
from carelake.llm.storage import stored

TOP = 5
SHARD_ROWS = 4096
LEAF_ROWS = 256
BLOCK_QUERIES = 128
SCALE = 256


class BoxTree:
    """A KD-tree over integer vectors: median splits on the widest axis and a tight box around every node."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        self.low, self.high, self.children, self.spans = [], [], [], []
        order = np.arange(len(ids))
        todo = [(0, len(ids), -1)]
        while todo:
            first, last, parent = todo.pop()
            own = points[order[first:last]]
            low, high = own.min(axis=0), own.max(axis=0)
            node = len(self.spans)
            self.low.append(low)
            self.high.append(high)
            self.spans.append((first, last))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if last - first > LEAF_ROWS and (high > low).any():
                axis = int((high - low).argmax())
                middle = (last - first) // 2
                order[first:last] = order[first:last][np.argpartition(own[:, axis], middle)]
                todo += [(first, first + middle, node), (first + middle, last, node)]
        self.ids, self.points = ids[order], points[order]
        self.low, self.high = np.stack(self.low), np.stack(self.high)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> np.ndarray:
        """Rows of (query, vec_id, score): each query's k best vectors among those that reach its ``least`` score.

        Nodes are visited from the highest possible score down, until none can reach the k-th best score found so far.
        """
        width = min(queries.shape[1], self.points.shape[1])
        queries, points = queries[:, :width], self.points[:, :width]
        bounds = np.maximum(queries, 0) @ self.high[:, :width].T + np.minimum(queries, 0) @ self.low[:, :width].T
        results = [np.empty((0, 3))]
        for q, (own_id, query) in enumerate(zip(query_ids, queries)):
            floor, best = least[q], np.empty((0, 2))
            heap = [(-bounds[q, 0], 0)]
            while heap and -heap[0][0] >= floor:
                node = heapq.heappop(heap)[1]
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(heap, (-bounds[q, child], child))
                    continue
                first, last = self.spans[node]
                scores = points[first:last] @ query
                at = np.flatnonzero((scores >= floor) & (self.ids[first:last] != own_id))
                if len(at):
                    best = np.r_[best, np.c_[self.ids[first + at], scores[at]]]
                    best = best[np.lexsort((best[:, 0], -best[:, 1]))][:k]
                    if len(best) == k:
                        floor = max(floor, best[-1, 1])
            results.append(np.c_[np.full(len(best), q), best])
        return np.concatenate(results)


def trees(rows: DataFrame) -> DataFrame:
    """One row per shard of up to SHARD_ROWS vectors: shard (numbered from 0) and its tree."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, points in blocks_of(batches, SHARD_ROWS):
            yield pd.DataFrame({"tree": [pickle.dumps(BoxTree(ids, points))]})

    return numbered(rows.mapInPandas(build, "tree binary"), "shard")


def numbered(blocks: DataFrame, name: str) -> DataFrame:
    """Written blocks with numbers from 0; only their generated ids are sorted."""
    written = stored(blocks.withColumn("made", F.monotonically_increasing_id()), name)
    numbers = written.select("made", (F.row_number().over(Window.orderBy("made")) - 1).alias(name))
    return written.join(numbers, "made").drop("made")


def blocks_of(batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and zero-padded vectors of up to ``size`` rows at a time."""
    held, count = [], 0

    def padded() -> tuple[np.ndarray, np.ndarray]:
        vectors = [v for part in held for v in part["vector"]]
        points = np.zeros((count, max(map(len, vectors))))
        for i, vector in enumerate(vectors):
            points[i, :len(vector)] = vector
        return np.concatenate([part["vec_id"].to_numpy(np.int64) for part in held]), points

    for batch in batches:
        for first in range(0, len(batch), size):
            part = batch.iloc[first:first + size]
            if held and count + len(part) > size:
                yield padded()
                held, count = [], 0
            held.append(part)
            count += len(part)
    if held:
        yield padded()


def query_blocks(rows: DataFrame) -> DataFrame:
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, points in blocks_of(batches, BLOCK_QUERIES):
            yield pd.DataFrame({"queries": [pickle.dumps((ids, points, np.full(len(ids), -np.inf)))]})

    return numbered(rows.mapInPandas(pack, "queries binary"), "block")


def search_blocks(k: int):
    """Search of the rows of ``meet``: the matches, and the queries with their raised least scores."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = None
        for batch in batches:
            for block, packed in zip(batch["block"], batch["packed"]):
                if block < 0:
                    tree = pickle.loads(packed)
                    continue
                ids, points, least = pickle.loads(packed)
                found = tree.search(ids, points, least, k)
                raised = least.copy()
                for q in np.unique(found[:, 0]).astype(int):
                    scores = found[found[:, 0] == q, 2]
                    raised[q] = max(least[q], scores.min()) if len(scores) == k else least[q]
                yield pd.DataFrame({"block": [block], "queries": [pickle.dumps((ids, points, raised))],
                                    "query_id": [ids[found[:, 0].astype(int)]], "vec_id": [found[:, 1].astype(np.int64)],
                                    "score": [found[:, 2].astype(np.int64)]})

    return search


def meet(blocks: DataFrame, shards: DataFrame) -> DataFrame:
    """Rows (block, packed), in which each shard's tree, as block -1, comes before the query blocks sent to that shard.

    Trees and blocks share one shuffle instead of a join: Spark takes blocks repeated for every shard for as small as
    the blocks themselves, and would collect them all to broadcast them.
    """
    trees_first = shards.select("shard", F.lit(-1).alias("block"), F.col("tree").alias("packed"))
    return trees_first.unionByName(blocks.select("shard", "block", F.col("queries").alias("packed"))) \
        .repartition("shard").sortWithinPartitions("shard", "block").select("block", "packed")


def top_matches(vectors: DataFrame, is_query: Callable[[Column], Column], k: int = TOP, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k highest scores of every query row: query_id, rank (from 1), vec_id, score.

    The score is the inner product of floor(256 * x) over the components; ties go to the smaller vec_id. A query meets every row
    with another vec_id. Vectors that are null, hold a null or non-finite component or have a null id take no part. Shorter
    vectors count as padded with zeros. Rows that repeat a vec_id are separate candidates; as queries they count once.
    Scores are exact up to 2**53.

    Each block of queries first searches one shard. The k-th score found there is passed on to the searches of all other
    shards, which skip the boxes that cannot reach it.
    """
    usable = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
        & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    rows = usable.select("vec_id", F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"))
    shards = stored(trees(rows), "vector-trees")
    queries = query_blocks(rows.filter(is_query(F.col("vec_id"))).dropDuplicates(["vec_id"]))
    count = shards.count()
    schema = "block int, queries binary, query_id array<long>, vec_id array<long>, score array<long>"
    home = F.pmod(F.col("block"), F.lit(max(count, 1)))
    begun = stored(meet(queries.withColumn("shard", home), shards).mapInPandas(search_blocks(k), schema), "first-matches")
    others = begun.select("block", "queries", F.explode(F.sequence(F.lit(0), F.lit(max(count - 1, 0)))).alias("shard")).filter(F.col("shard") != home)
    rest = meet(others, shards).mapInPandas(search_blocks(k), schema)
    lists = begun.unionByName(rest).select(F.inline(F.arrays_zip("query_id", "vec_id", "score")))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def build_vector_matches(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_matches(tables.read_table(spark, root, "embeddings"), lambda vec_id: vec_id % 50 == 0)
