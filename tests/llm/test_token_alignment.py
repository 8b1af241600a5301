"""Token alignment against a plain alignment of whole texts with the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelake.llm import token_alignment
from carelake.llm.token_alignment import PIECE_MODEL, align_documents, build_token_alignment
from carelake.llm.tokens import read_vocabulary

FOLDER = os.environ["TOKENIZER_DIR"]
# Letters that stand for the bytes of byte-level tokens: printable ones for themselves, the others from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}

# Made-up texts with special tokens as plain text, odd spaces and letters, and symbols outside the vocabularies.
TEXTS = ["The unbelievable wards were understaffed, weren't they?", "The wards", "naïve café 東京 🙂 x\nline two\n\n- three", "a <|endoftext|> b </s> <s>",
         "two  spaces", " leading", "trailing ", "tab\tand\n new", "odd \n space", "foo\n \nbar", "\n", " ", "", None, "▁", "a▁b", "é", " x y z", "x" * 5000, "The wards were " * 3000]


def whole_alignment(text, first, second):
    """Lists of (ids a, ids b) of every group, from the whole text at once."""
    if not text:
        return []
    a, b = first.encode(f" {text}", add_special_tokens=False), second.encode(text)
    left = [(i, bytes(BYTES[c] for c in token)) for i, token in zip(a.ids, a.tokens)]
    right = [(i, bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in zip(b, map(second.id_to_piece, b))]
    if not b"".join(t for _, t in left) == b"".join(t for _, t in right) == f" {text}".encode():
        return []
    groups, open_a, open_b, size = [], [], [], 0
    for i, token in left:
        open_a.append(i)
        size += len(token)
        while right and size >= len(right[0][1]):
            j, piece = right.pop(0)
            open_b.append(j)
            size -= len(piece)
            if not size:
                break
        if not size:
            groups.append((open_a, open_b))
            open_a, open_b = [], []
    return groups


@pytest.fixture(scope="module")
def expected():
    first, second = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/{PIECE_MODEL}")
    first.encode_special_tokens = True
    groups = [whole_alignment(text, first, second) for text in TEXTS]
    links = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    best = Counter()
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    rows = []
    for i, found in enumerate(groups):
        pairs = [(a[-1], b[-1]) for a, b in found]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        rows.append((i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found),
                     sum(links[p] == best[p[1]] for p in pairs), sum(links[p] for p in pairs), text))
    return rows


def test_alignment_equals_whole_texts(spark, expected):
    assert 5 < sum(row[1] > 0 for row in expected) < len(TEXTS)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("groups", F.lit(1)).repartition(3)
    vocabulary, model = read_vocabulary(FOLDER), open(f"{FOLDER}/{PIECE_MODEL}", "rb").read()
    assert sorted(map(tuple, align_documents(docs, vocabulary, model).collect())) == expected
    assert align_documents(docs.limit(0), vocabulary, model).count() == 0
    twice = spark.createDataFrame([(None, "The wards"), (None, "The wards")], "doc_id long, text string")
    assert [r.count_sum for r in align_documents(twice, vocabulary, model).collect()] == [4, 4]


def test_report_over_a_lake(spark, tmp_path):
    spark.createDataFrame([(1, "The wards"), (2, "")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in build_token_alignment(spark, str(tmp_path)).collect()}
    assert tuple(found[2]) == (2, 0, 0, 0, 0, 0, 0, "") and len(found[1].groups_sha256) == len(hashlib.sha256().hexdigest())


def test_words_beyond_the_kept_ones(expected, monkeypatch):
    """With room for a few words only, the tokens stay the same."""
    known = token_alignment.AlignedWords(read_vocabulary(FOLDER), open(f"{FOLDER}/{PIECE_MODEL}", "rb").read())
    monkeypatch.setattr(token_alignment, "KEPT_WORDS", 3)
    sizes = []
    for text in TEXTS:
        if known.full():
            known.clear()
        rows, = known.rows([text])
        sizes.append(tuple(known.sizes[rows].sum(0)))
    assert sizes == [row[1:4] for row in expected]
