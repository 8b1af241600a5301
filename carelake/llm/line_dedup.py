"""Fuzzy deduplication of lines across documents.

Character shingles of every line are reduced to MinHash bands, bands propose pairs of lines, exact Jaccard
similarity confirms them, and one line of every connected component stays. Built-in functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import tables
from carelake.llm.candidates import linked_components, once
from carelake.llm.storage import stored

BANDS, ROWS = 10, 3
MIN_PERCENT = 75
SHINGLE_CHARS = 12
# Lines of up to LONG characters are looked up by all their shingles, those of at least SHORT by the shingles at words.
SHORT, LONG = 96, 128
# Sets of up to FEW shingles are looked up by single ones, those of at least ENOUGH by bands.
ENOUGH, FEW = 12, 15


def plain_line(line: Column) -> Column:
    """A line in lower case, with single spaces and none at its ends."""
    return F.trim(F.regexp_replace(F.lower(line), " {2,}", " "))


def shingles(plain: Column, step: str = ".") -> Column:
    """Distinct hashes of a plain line's shingles of twelve characters; a shorter line is one shingle.

    One starts at every character, or wherever a match of ``step`` begins if each match starts at the end of the last one.
    """
    found = rf"(?s)(?=(.{{{SHINGLE_CHARS}}}|^.{{1,{SHINGLE_CHARS - 1}}}\z)){step}"
    return F.array_distinct(F.transform(F.regexp_extract_all(plain, F.lit(found), 1), lambda shingle: F.xxhash64(shingle)))


def buckets_of(hashes: Column, min_percent: int) -> Column:
    """The buckets in which a set of hashes meets similar ones.

    The hashes lie in order on a ring, and a band has the three that follow its point on it, the points being evenly
    spaced. That is a MinHash under the hash less the point, at the price of one sort for all bands. A point's place
    among the hashes, sorted together with all points, tells how many hashes precede it.

    In small sets bands miss too much. Two sets with enough in common share one of their first hashes, so each of these is a bucket.
    """
    points = [band * (2 ** 64 // BANDS) - 2 ** 63 for band in range(BANDS)]

    def bands(ring: Column) -> Column:
        after = lambda at, band: F.slice(at["ring"], (F.array_position(at["marked"], F.lit(points[band])) - band).cast("int"), ROWS)
        both = F.struct(F.concat(ring, ring).alias("ring"), F.sort_array(F.concat(ring, F.array(*map(F.lit, points)))).alias("marked"))
        return once(both, lambda at: F.array(*[F.xxhash64(F.lit(band), after(at, band)) for band in range(BANDS)]))

    def all_buckets(ring: Column) -> Column:
        size = F.size(ring)
        first = F.slice(ring, 1, size - F.ceil(size * min_percent / 100).cast("int") + 1)
        return F.when(size < ENOUGH, first).when(size <= FEW, F.concat(first, bands(ring))).otherwise(bands(ring))

    return once(F.sort_array(hashes), all_buckets)


def line_buckets(line: Column, min_percent: int) -> Column:
    """Buckets of a line, upper and lower case alike.

    Most of a corpus is in long lines. For these it is enough to take the shingles that start at a run of the letters a to z, or at
    any other character but a space behind such a run: similar lines have similar sets of them. Lines
    of middle length have buckets of both kinds, to meet shorter and longer ones.
    """
    def both(plain: Column) -> Column:
        length = F.char_length(plain)
        every = F.when(length <= LONG, buckets_of(shingles(plain), min_percent))
        words = F.when(length >= SHORT, buckets_of(shingles(plain, "(?:[a-z]++ ?|.)"), min_percent))
        return F.when(length < SHORT, every).when(length > LONG, words).otherwise(F.array_union(every, words))

    return once(plain_line(line), both)


def lines_of(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Lines that hold more than white space: doc_id, doc_key, line_no, line and the line's hash ``node``."""
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("doc_key"), F.posexplode(F.split(F.col(text), "\n")).alias("line_no", "line"))
    return lines.filter(F.col("line").rlike(r"\S")).withColumn("node", F.xxhash64(F.rtrim("line")))


def similar_lines(lines: DataFrame, banded: DataFrame, min_percent: int) -> DataFrame:
    """Components of similar, not equal lines: (node, component)."""
    def texts_of(nodes: DataFrame) -> DataFrame:
        return lines.select("node", "line").join(nodes, "node").groupBy("node").agg(F.min(plain_line(F.col("line"))).alias("items"))

    buckets = banded.select("node", F.explode("buckets").alias("bucket"))
    return linked_components(buckets, texts_of, min_percent, shingles)


def dedupe_lines(docs: DataFrame, min_percent: int = MIN_PERCENT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with repeated lines taken out of their text.

    Of equal and similar lines the first by doc_id (null last) and line number stays, everywhere else the line goes.
    Lines of white space stay. A document all of whose lines go keeps its row with an empty text; null texts stay null.
    Rows equal in doc_id and text count as one document. All columns keep their names and order.
    """
    lines = lines_of(docs, doc_id, text)
    banded = stored(lines.withColumn("buckets", line_buckets(F.col("line"), min_percent)).drop("line"), "line-buckets")
    parts = similar_lines(lines, banded, min_percent)
    grouped = banded.drop("buckets").join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    place = F.struct(F.col("doc_id").isNull().alias("n"), F.col("doc_id").alias("d"), F.col("doc_key").alias("k"), F.col("line_no").alias("l"))
    first = grouped.groupBy("part").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first <> last").drop("last")
    repeated = grouped.join(first, "part").filter((F.col("doc_key") != F.col("first.k")) | (F.col("line_no") != F.col("first.l")))
    gone = repeated.groupBy("doc_key").agg(F.collect_set("line_no").alias("gone"))

    held = docs.select(F.struct("*").alias("doc"), F.xxhash64(doc_id, text).alias("doc_key")).join(gone, "doc_key", "left")
    split = F.split(F.col(f"doc.{text}"), "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "gone")
    shorter = F.array_join(F.get(F.transform(F.array(split), lambda all_lines: F.transform(stay, lambda i: F.get(all_lines, i))), F.lit(0)), "\n")
    cleaned = F.when(F.col("gone").isNull(), F.col(f"doc.{text}")).otherwise(shorter)
    return held.select(*[cleaned.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])


def build_deduped_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that an earlier document or line already holds."""
    return dedupe_lines(tables.read_table(spark, root, "documents"))
