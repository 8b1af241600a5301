"""Line deduplication against a brute-force comparison of all lines of small made-up texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from carelake.llm.line_dedup import dedupe_lines, line_buckets


def shingles(line):
    plain = re.sub(" +", " ", line.lower()).strip(" ")
    return {plain[i:i + 12] for i in range(max(len(plain) - 11, 1))}


def brute(docs):
    kept, out = [], {}
    places = [(i, n, line) for i, text in docs for n, line in enumerate((text or "").split("\n")) if line.strip()]
    parent = list(range(len(places)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = [shingles(p[2]) for p in places]
    for x in range(len(places)):
        for y in range(x):
            if places[x][2].rstrip(" ") == places[y][2].rstrip(" ") or len(sets[x] & sets[y]) >= 0.75 * len(sets[x] | sets[y]):
                a, b = sorted((root(x), root(y)))
                parent[b] = a
    gone = {places[x][:2] for x in range(len(places)) if root(x) != x}
    for i, text in docs:
        out[i] = None if text is None else "\n".join(t for n, t in enumerate(text.split("\n")) if (i, n) not in gone)
    return out


def test_equals_brute_force(spark):
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 9))) for _ in range(300)]
    lines = [" ".join(draw.choice(words) for _ in range(draw.randint(12, 40))) for _ in range(60)]
    docs = []
    for i in range(1, 50):
        picked = []
        for _ in range(draw.randint(0, 6)):
            line = draw.choice(lines).split(" ")
            if draw.random() < 0.4:
                line[draw.randrange(len(line))] = draw.choice(words)
            picked.append(" ".join(line))
        docs.append((i, "\n".join(picked + ["", " \t"])))
    docs += [(60, None), (61, ""), (62, "END"), (63, "x\nend\nx\r"), (64, "中文字符测试一二三四五六七八九十甲乙丙丁"), (65, "\n\n")]
    table = spark.createDataFrame([(t, i, 7) for i, t in docs], "text string, doc_id long, part int").repartition(3)
    result = dedupe_lines(table)
    assert result.columns == table.columns
    assert {r.doc_id: r.text for r in result.collect()} == brute(docs)


def test_lines_that_differ_late_in_a_word_stay(spark):
    # Made-up addresses, code, table rows and mixed scripts.
    groups = [
        ["https://www.example.org/news/today", "https://www.example.com/shop", "https://www.example.net/a/long/path/to/one/page.html"],
        ["self.assertEqual(foo, 1)", "self.assertEqual(bar, 1)", "self.assertEqual(total_of(first), 27)"],
        ["2024-01-01T00\tnorth\t17\topen", "2024-01-01T00\tsouth\t99\tclosed", "2024-01-01T00,east,5,open"],
        ["see chapter one: 春天的花园里有许多红色的花", "see chapter one: 冬天的河面上结了一层厚厚的冰"],
        ["ភាសាខ្មែរជាភាសាផ្លូវការរបស់ប្រទេសកម្ពុជា", "ភាសាខ្មែរជាភាសាដែលមានអក្សរច្រើនជាងគេ"],
    ]
    near = ["https://www.example.org/library/books/history/volume-1/page-10", "https://www.example.org/library/books/history/volume-1/page-11",
            "http://www.example.org/library/books/history/volume-1/page-10"]
    docs = list(enumerate(line for group in [*groups, near] for line in group))
    got = {r.doc_id: r.text for r in dedupe_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == brute(docs)
    assert [line for i, line in docs if got[i]] == [line for group in groups for line in group] + near[:1]


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "same line"), (1, "same line\nother words here"), (1, "same line\nother words here")], "doc_id long, text string")
    got = sorted(map(tuple, dedupe_lines(docs).collect()), key=repr)
    assert got == [(1, "same line\nother words here")] * 2 + [(None, "")]
    assert dedupe_lines(docs.limit(0)).count() == 0


def test_similar_lines_of_every_length_share_a_bucket(spark):
    # Made-up lines, each with a copy in which a few letters differ.
    draw = random.Random(7)
    pairs = []
    while len(pairs) < 1500:
        size = draw.choice([12, 13, 14, 15, 16, 20, 30, 60, 100, 125, 135, 250])
        line = "".join(draw.choice("aabcdeeefghiiklmnooprstu      ") for _ in range(size)).strip()
        at = draw.choice([0, 1, len(line) - 1, draw.randrange(len(line))])
        other = line[:at] + draw.choice(["", "x", line[at] + "y"]) + line[at + 1:]
        a, b = shingles(line), shingles(other)
        if a != b and len(a & b) >= 0.75 * len(a | b):
            pairs.append((size, line, other))
    met = F.arrays_overlap(line_buckets(F.col("a"), 75), line_buckets(F.col("b"), 75)).cast("int")
    shares = spark.createDataFrame(pairs, "size int, a string, b string").groupBy("size").agg(F.avg(met).alias("share")).collect()
    assert {r["size"] for r in shares} >= {14, 15, 16, 100, 250}
    assert all(r.share >= (1 if r.size <= 26 else 0.95) for r in shares), shares
