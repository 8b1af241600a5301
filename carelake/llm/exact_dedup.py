"""Exact deduplication of documents by progressive refinement.

Texts are equal when they are identical without ASCII white space. Documents are grouped by the
length and a prefix hash of that form; only documents whose group has several members have
their full text joined, hashed and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import tables
from carelake.llm.storage import stored

PREFIX_CHARS = 256


def without_white_space(text: Column) -> Column:
    """The text without U+0020 and U+0009 to U+000D; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, in lowercase hexadecimal."""
    return F.sha2(without_white_space(text).cast("binary"), 256)


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Decide for every row whether it stays: doc_id, keep_id, group_size, kept and the ``carry`` columns.

    Of equal texts the row with the most code points stays, then the one with the smallest doc_id
    (null last), then any one of rows that are the same in both. Null and empty texts are equal to
    each other. An empty table gives no rows. Other columns of ``docs`` are ignored, whatever their names.
    """
    plain = without_white_space(F.col(text))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.struct(*[F.col(c) for c in carry], F.lit(0).alias("_")).alias("carried"),
                       F.char_length(F.coalesce(F.col(text), F.lit(""))).alias("points"), F.length(plain).alias("size"),
                       F.xxhash64(F.substring(plain, 1, PREFIX_CHARS)).alias("prefix"), F.col(text).alias("content"))
    shape = ["size", "prefix"]
    shared = stored(rows.groupBy(*shape).count().filter("count > 1").drop("count"), "shared-shapes")
    alone = rows.join(shared, shape, "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "carried")
    hashed = stored(rows.join(shared, shape, "left_semi").select(
        "doc_id", "carried", "points", F.unhex(text_digest(F.col("content"))).alias("full_hash"),
        F.monotonically_increasing_id().alias("row_no")), "full-hashes")
    order = F.struct((-F.col("points")).alias("p"), F.col("doc_id").isNull().alias("n"), F.col("doc_id").alias("keep_id"),
                     F.col("row_no").alias("keep_row"))
    groups = hashed.groupBy("full_hash").agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("best"))
    together = hashed.join(groups, "full_hash").select(
        "doc_id", F.col("best.keep_id").alias("keep_id"), "group_size",
        (F.col("row_no") == F.col("best.keep_row")).alias("kept"), "carried")
    return alone.unionByName(together).select("doc_id", "keep_id", "group_size", "kept", *[F.col(f"carried.{c}") for c in carry])


def build_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stands for its text, and the digest of that text."""
    docs = tables.read_table(spark, root, "documents").select("doc_id", "text", text_digest(F.col("text")).alias("text_sha256"))
    return find_copies(docs, carry=("text_sha256",))
