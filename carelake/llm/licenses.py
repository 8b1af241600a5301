"""Licence statements in documents.

Windows of words, across line breaks and inside long lines, are compared with licence texts, standard headers and short
notices by the Dice coefficient of their neighbouring word pairs. Only documents that hold enough pairs of a
template are looked at closely.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import tables
from carelake.llm.storage import stored

GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
              "the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")

# Common short notices and standard headers of public licences, by licence identifier.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    "MIT": ("Released under the MIT License.", "This project is licensed under the terms of the MIT license."),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",
                GNU_HEADER.format(name="General Public License", version=2)),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                GNU_HEADER.format(name="General Public License", version=3)),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",
                 GNU_HEADER.format(name="Lesser General Public License", version=3)),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
}
TEXTS = {path.stem: path.read_text("utf-8") for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))}
TEMPLATES = {name: notices + ((TEXTS[name],) if name in TEXTS else ()) for name, notices in NOTICES.items()}
MIN_DICE = 0.8
WORD = r"[\p{L}\p{N}]+"


def word_pairs(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words of letters and digits, in order; lower and upper case are alike."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = lambda all_words: F.transform(F.slice(all_words, 2, F.greatest(F.size(all_words) - 1, F.lit(0))),
                                          lambda w, i: F.xxhash64(F.get(all_words, i), w))
    return F.get(F.transform(F.array(words), pairs), F.lit(0))


def template_pairs(spark: SparkSession, templates: Mapping[str, tuple[str, ...]]) -> DataFrame:
    """Distinct pairs of every template, with its number of all (``total``) and of distinct ones (``kinds``)."""
    notices = [(name, notice) for name, texts in templates.items() for notice in texts]
    known = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(name).alias("license"), word_pairs(F.lit(notice)).alias("pairs"))
                      for i, (name, notice) in enumerate(notices)])
    sets = spark.range(1).select(F.inline(known)).withColumn("distinct", F.array_distinct("pairs"))
    return sets.select("template", "license", F.size("pairs").alias("total"), F.size("distinct").alias("kinds"), F.explode("distinct").alias("pair"))


def matching_windows(hits: DataFrame, min_dice: float) -> DataFrame:
    """Windows similar to a template: doc_key, license, start, stop, dice, score and the number of matching places, repeats counted.

    A pair counts once in a window: for the starts after its previous place, up to its own. The number of pairs in the window
    at every start is then a running sum. Windows start at a pair of the template. Sizes are tried in steps of a twentieth of the template's, at least one pair.
    """
    shrink = min_dice / (2 - min_dice)
    total, step = F.col("total"), F.greatest(F.floor(F.col("total") / 20), F.lit(1))
    steps = F.sequence(-F.floor(total * (1 - shrink) / step), F.floor(total * (1 / shrink - 1) / step))
    before = F.lag("at").over(Window.partitionBy("doc_key", "template", "pair").orderBy("at"))
    sized = hits.withColumn("before", F.coalesce(before, F.lit(-1))).withColumn("size", F.explode(F.transform(steps, lambda k: total + k * step)))
    first = F.greatest(F.col("before"), F.col("at") - F.col("size")) + 1
    event = lambda start, change, places: F.struct(start.alias("start"), F.lit(change).alias("change"), F.lit(places).alias("places"))
    changes = F.array(event(first, 1, 0), event(F.greatest(F.col("at") - F.col("size"), F.lit(-1)) + 1, 0, 1), event(F.col("at") + 1, -1, -1))
    window = ["doc_key", "template", "license", "total", "kinds", "size"]
    sums = sized.select(*window, F.inline(changes)).groupBy(*window, "start").agg(F.sum("change").alias("change"), F.sum("places").alias("places"), F.min("change").alias("least"))
    along = Window.partitionBy(*window).orderBy("start")
    so_far = lambda name: F.sum(name).over(along.rowsBetween(Window.unboundedPreceding, 0))
    counted = sums.select(*window, so_far("change").alias("common"), so_far("places").alias("places"), (F.lead("start").over(along) - 1).alias("start"), F.lead("least").over(along).alias("next")).filter("next < 0")
    both = F.col("size") + total
    scored = counted.withColumn("dice", 2 * F.col("common") * total / F.col("kinds") / both).filter(F.col("dice") >= min_dice)
    return scored.select("doc_key", "template", "total", "license", "start", (F.col("start") + F.col("size")).alias("stop"), "dice", "places",
                         ((F.col("dice") - min_dice) * both).alias("score"))


def find_licenses(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, min_dice: float = MIN_DICE,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence statements: doc_id, line_no (from 0) and line where the statement begins, license and dice.

    A statement is a window of words with a coefficient of at least ``min_dice``. Of overlapping ones the one that exceeds it
    by most pairs counts, of equal ones the first licence identifier. Null and empty texts match nothing. Repeated rows
    are reported once each; other columns are ignored.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("doc_key"))
    known = F.broadcast(template_pairs(docs.sparkSession, templates))
    hits = stored(keyed.select("doc_key", F.posexplode(word_pairs(F.col("text"))).alias("at", "pair")).join(known, "pair"), "license-pairs")
    enough = hits.groupBy("doc_key", "template").agg(F.count_distinct("pair").alias("found"), F.first("kinds").alias("of")) \
        .filter(F.col("found") >= F.col("of") * (min_dice / (2 - min_dice)) - 1e-6).select("doc_key", "template")
    windows = matching_windows(hits.join(enough, ["doc_key", "template"]), min_dice)

    ranked = F.struct((-F.col("score")).alias("less"), "license", (-F.col("places")).alias("fewer"), "start", "stop", "dice")
    near = windows.groupBy("doc_key", "template", F.floor(F.col("start") / (F.col("total") / 4 + 1))).agg(F.min(ranked).alias("best"))
    apart = lambda kept, w: F.when(F.exists(kept, lambda k: (k["start"] < w["stop"]) & (w["start"] < k["stop"])), kept).otherwise(F.concat(kept, F.array(w)))
    # Written first, so that Spark knows how few rows these are and need not shuffle all texts to meet them.
    chosen = stored(near.groupBy("doc_key").agg(F.sort_array(F.collect_list("best")).alias("all"))
                    .select("doc_key", F.aggregate("all", F.slice("all", 1, 0), apart).alias("statements")), "license-statements")

    # The words before each line tell on which line a statement's first word stands.
    lines = F.transform(F.split("text", r"\r?\n"), lambda line: F.struct(line.alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words")))
    zero = F.struct(F.lit(0).alias("line_no"), F.lit(0).alias("words"))
    def line_of(start: Column, all_lines: Column) -> Column:
        passed = lambda at, line: F.when(at["words"] + line["words"] <= start, F.struct((at["line_no"] + 1).alias("line_no"), (at["words"] + line["words"]).alias("words"))) \
            .otherwise(F.struct(at["line_no"].alias("line_no"), F.lit(2 ** 30).alias("words")))
        return F.aggregate(all_lines, zero, passed)["line_no"]

    placed = keyed.join(chosen, "doc_key").withColumn("lines", lines).select("doc_id", "lines", F.explode("statements").alias("s"))
    numbered = placed.withColumn("line_no", line_of(F.col("s.start"), F.col("lines")))
    return numbered.select("doc_id", "line_no", F.get("lines", F.col("line_no"))["line"].alias("line"), "s.license", "s.dice")


def build_license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements in every document."""
    return find_licenses(tables.read_table(spark, root, "documents"))
