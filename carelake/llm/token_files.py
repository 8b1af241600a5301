"""Token counts of the documents in flat token files.

The files hold nothing but token ids of a fixed width, with a separator id after every document and no index.
Blocks of a file are searched on their own, and a running maximum over the blocks joins the documents that cross them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.storage import stored
from carelake.sources.uris import file_system, storage_settings

BLOCK_TOKENS = 1 << 22


def count_file_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u4", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: file, document (from 0), start (token position in the file) and tokens without the separator.

    ``dtype`` is numpy's name of the stored number. Two separators in a row enclose a document of 0 tokens. Tokens after the last
    separator form a last document; a file that ends in a separator has none. Empty files have no rows, and
    bytes after the last whole token are ignored.
    """
    width, settings = np.dtype(dtype).itemsize, storage_settings(spark)
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("size"))
    blocks = files.filter("size > 0").select("file", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / block_tokens))).alias("block"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, size, block in batch.itertuples(index=False):
                first = block * block_tokens
                system, path = file_system(file, settings)
                with system.open_input_file(path) as stream:
                    stream.seek(first * width)
                    ids = np.frombuffer(stream.read(min(block_tokens, size - first) * width), dtype)
                ends = np.flatnonzero(ids == separator) + first
                if first + block_tokens >= size and (not len(ends) or ends[-1] != size - 1):
                    ends = np.r_[ends, size]  # the file's end closes the last document
                yield pd.DataFrame({"file": file, "block": block, "place": np.arange(len(ends)), "stop": ends, "start": np.r_[-1, ends[:-1] + 1][:len(ends)]})

    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = stored(blocks.repartition(slices).mapInPandas(search, "file string, block long, place long, stop long, start long"), "document-ends")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ahead = found.groupBy("file", "block").agg(F.max("stop").alias("last"), F.count(F.lit(1)).alias("n")) \
        .select("file", "block", F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("open"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"))
    start = F.when(F.col("start") < 0, F.col("open")).otherwise(F.col("start"))
    return found.join(ahead, ["file", "block"]).select("file", (F.col("ahead") + F.col("place")).alias("document"), start.alias("start"), (F.col("stop") - start).alias("tokens"))
