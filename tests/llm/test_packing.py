"""Token ids against the tokenizer library, and packing against its own rules."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from carelake.llm.packing import pack_documents, plan_sequences
from carelake.llm.tokens import encode, read_vocabulary, word_ids

# Made-up texts with unusual white space, scripts and a written-out special token.
TEXTS = [None, "", " ", "a", "  a", "a  b", "a \n b\n\nc ", "don't we'll 12 3.5€", "\ttab\x1cx y", "naïve Straße 東京 дом 🙂🙂", "x" * 3000,
         "before <|endoftext|> after<|endoftext|>", "a b  c", "line\r\nline  "]


def library_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ids_equal_the_library():
    words = word_ids(read_vocabulary())
    for text, ids in zip(TEXTS, library_ids(TEXTS)):
        assert np.frombuffer(encode(text, words), "<u4").tolist() == ids, text


def test_plan_uses_every_piece_and_few_sequences():
    draw = np.random.default_rng(3)
    samples = [(draw.integers(1, high + 1, n), 1.04) for high, n in ((2048, 5000), (700, 3000), (2048, 7), (1200, 1))]
    samples.append(((draw.lognormal(6.5, 1, 3000).astype(int) % 2048) + 1, 1.002))  # spread like texts of all sizes
    for lengths, margin in samples:
        counts = np.bincount(lengths, minlength=2049)
        plan = plan_sequences(counts)
        used = np.zeros_like(counts)
        for parts, times in plan:
            assert sum(parts) <= 2048 and times > 0
            np.add.at(used, list(parts), times)
        assert (used == counts).all()
        total = int((counts * np.arange(2049)).sum())
        least = max(total / 2048, counts[1025:].sum())  # no two pieces above half a sequence share one
        assert sum(times for _, times in plan) <= margin * least + 2
    assert plan_sequences(np.zeros(2049, np.int64)) == []


def test_pieces_fill_sequences_without_gaps(spark):
    draw = random.Random(2)
    texts = TEXTS + [" ".join(draw.choice(["alpha", "beta!", "gamma", "9"]) for _ in range(draw.randint(1, 5000))) for _ in range(60)] + ["same text"] * 50
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "no id"), (0, "again")], "doc_id long, text string").repartition(3)
    rows = pack_documents(docs.withColumnRenamed("doc_id", "length"), doc_id="length").collect()
    expected = {i: ids + [0] for i, ids in enumerate(library_ids(texts))}
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id:
            ids = expected[r.doc_id][r.start:r.start + r.length]
            assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes()) and len(ids) == r.length
    for taken in places.values():
        end = 0
        for offset, length in sorted(taken):
            assert offset == end
            end += length
        assert end <= 2048
    for i, ids in expected.items():
        pieces = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == i) if i else []
        if pieces:
            assert [p[0] for p in pieces] == list(range(len(pieces))) and sum(p[2] for p in pieces) == len(ids)
            assert all(p[2] == 2048 for p in pieces[1:])
    assert pack_documents(docs.limit(0)).count() == 0


def test_sequences_of_the_pipeline_hold_the_token_ids(spark):
    texts = TEXTS + ["alpha beta! " * 3000]
    rows = corpus_pipeline.pack(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "").collect()
    expected = {i: ids + [0] for i, ids in enumerate(library_ids(texts))}
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        ids, wanted = sequences.setdefault(r.sequence_id, ([], []))
        assert r.offset == len(ids)
        ids += np.frombuffer(r.ids, "<u4").tolist()
        wanted += expected[r.doc_id][r.start:r.start + r.length]
    assert all(ids == wanted for ids, wanted in sequences.values())
    assert sum(len(ids) for ids, _ in sequences.values()) == sum(map(len, expected.values()))
