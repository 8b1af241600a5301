"""Mixing of document sources to target weights.

Sizes are summed per source, every source gets a target by weight, and each document is emitted
floor(rate) times plus once more with the remaining probability, drawn from a hash. The draws of a source are made
together, along its documents in order of size, so that what they add up to hardly depends on chance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import tables
from carelake.llm.storage import stored
from carelake.operators.ordering import ordinal_positions

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Targets per source from (source, source_size), one row per source.

    Sources in code point order, null last, take the weights in turn and share the whole size by them.
    A target stops at ``max_repeats`` times its source's size and the others share the excess. In order
    of size per weight, the sources before the first one that stays within its limit are
    the ones that stop, so running sums give the final level in one pass.
    """
    ranked = sizes.withColumn("position", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")))
    weighted = ranked.select("source", "source_size", (F.lit(float(max_repeats)) * F.col("source_size")).alias("most"),
                             F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                          (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight"))
    everything = Window.partitionBy()
    upward = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    onward = upward.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = upward.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = weighted.withColumn("level", level)
    final = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least(F.col("most"), F.coalesce(final, F.lit(0.0)) * F.col("weight")).alias("target"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = 17,
             doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """All rows of ``docs`` as struct ``doc``, with size, source_size, target and copies.

    ``copies`` says how often the mix takes the row. A source's documents lie in order of size, equal ones by a hash of doc_id and text, and
    their fractions are added up from a start that is drawn from the seed. Where the sum passes a whole number, the document is taken once
    more. So a source misses its target by about one large document at most. Reruns agree, and rows equal in doc_id and text share one draw. Null sources form one source.
    Documents without words have size 0; a source without words has target 0 and its documents are not taken.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                       F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias("draw"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, max_repeats), "source-targets")
    places = ordinal_positions(rows.select("source", "size", "draw").distinct(), ["source", "size", "draw"], "place")
    first = places.groupBy("source").agg(F.min("place").alias("first"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2 ** 53)) / F.lit(float(2 ** 53))
    rates = targets.join(first.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of") \
        .withColumns({"whole": F.floor(rate), "part": rate - F.floor(rate), "begin": start})
    passed = lambda place: F.floor((place - F.col("first")) * F.col("part") + F.col("begin"))
    copies = (F.col("whole") + passed(F.col("place") + 1) - passed(F.col("place"))).cast("long").alias("copies")
    placed = rows.join(places.select("draw", "place"), "draw")
    return placed.join(rates, placed["source"].eqNullSafe(rates["source"])).select("doc", "size", "source_size", "target", copies)


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` that have words, each as often as ``plan_mix`` takes it."""
    planned = plan_mix(docs, **options).filter("copies > 0 and size > 0")
    return planned.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")


def build_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document, and its source's size and target."""
    docs = tables.read_table(spark, root, "documents").select("doc_id", "text", "source")
    return plan_mix(docs).select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
