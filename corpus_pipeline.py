"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, lake_root) and returns a DataFrame, which is written and read again as the next stage's
documents. All stages but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import tables
from carelake.llm.line_dedup import dedupe_lines
from carelake.llm.mixing import mix_sources
from carelake.llm.near_dedup import keep_one_of_each
from carelake.llm.packing import pack_documents
from carelake.llm.storage import stored
from carelake.llm.toxicity import train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, lake_root: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones finds toxic go."""
    model = train_toxicity(docs, tables.read_table(spark, lake_root, "labels"))
    return model.score(docs).filter("score < 0.5").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, lake_root: str) -> DataFrame:
    """Lines that an earlier document already holds, word for word or nearly, go."""
    return dedupe_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, lake_root: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, lake_root: str) -> DataFrame:
    """Documents are repeated or left out until each source has its share of the words."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, lake_root: str) -> DataFrame:
    """Every document, or piece of a long one, gets its place in a sequence of 2048 tokens, with its token ids."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, lake_root: str) -> DataFrame:
    docs = tables.read_table(spark, lake_root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, lake_root), name)
    return docs
