"""Alignment of the tokens that two tokenizers make of the same texts.

Byte offsets where tokens of both end cut a text into groups. Most groups are one token of each kind with the same bytes. An array from
ids to ids of equal bytes tells these apart: they are counted in a vector over the vocabulary, and only
pairs of the other groups are counted pair by pair. No group crosses a word, so every word is aligned once and looked up from then on.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import tables
from carelake.llm.storage import stored
from carelake.llm.tokens import PATTERN, read_ranks, read_vocabulary

PIECE_MODEL = "piece_bpe_32k.model"
KEPT_WORDS, KEPT_CHARS = 300_000, 1 << 24
BLOCK_CHARS = 1 << 21
# No token of either kind crosses a space between two words, but other white space around it may belong together.
BETWEEN_WORDS, SPACE_AROUND = re.compile(r"(?<=\S) (?=\S)"), re.compile(r"\s \s")


def ends_within(sizes: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
    """Running sum of ``sizes`` at the end of each of the consecutive parts with these lengths."""
    return np.r_[0, np.cumsum(sizes)][np.cumsum(lengths, dtype=np.int64)]


class Vocabulary:
    """Bytes of every id, and what a list of groups shows for it: the number with a comma or with a closing sign."""

    def __init__(self, tokens: list[bytes], close: str) -> None:
        self.tokens, self.lengths = tokens, np.array(list(map(len, tokens)))
        self.shown = np.array([[f"{i},", f"{i}{close}"] for i in range(len(tokens))], object)

    def spell(self, ids: list[list[int]]) -> list[bytes]:
        flat = list(chain.from_iterable(ids))
        text = b"".join(map(self.tokens.__getitem__, flat))
        ends = ends_within(self.lengths[flat] if flat else np.empty(0, np.int64), list(map(len, ids))).tolist()
        return [text[start:end] for start, end in zip([0, *ends], ends)]


class AlignedWords:
    """Words, each with the space before it, and how their tokens meet.

    ``place`` gives a word's row in ``sizes`` (tokens of both kinds and groups) and ``groups``, and its links start at ``starts`` in ``links``. A link is the first id if both
    tokens have the same bytes, and else a number made of both ids. A word that a tokenizer does not give back byte by byte has no tokens.
    """

    def __init__(self, ranks: bytes, model: bytes) -> None:
        ids = read_ranks(ranks)
        self.first = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        by_id = dict(zip(ids.values(), ids))
        self.a = Vocabulary([by_id.get(i, b"") for i in range(max(by_id) + 1)], "|")
        self.b = Vocabulary([self.piece_bytes(i) for i in range(self.second.vocab_size())], ";")
        # Single bytes come first, so that a piece of the same bytes takes their place.
        same = {self.b.tokens[i]: i for i in sorted(range(len(self.b.tokens)), key=lambda i: not self.second.is_byte(i))}
        self.same = np.array([same.get(token, -1) for token in self.a.tokens])
        self.clear()

    def piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return b"" if self.second.is_control(i) or self.second.is_unknown(i) else piece.replace("▁", " ").encode()

    def full(self) -> bool:
        return len(self.place) > KEPT_WORDS or self.chars > KEPT_CHARS

    def clear(self) -> None:
        self.place, self.groups, self.chars = {}, [], 0
        self.sizes, self.starts, self.links = np.empty((0, 3), np.int64), np.zeros(1, np.int64), np.empty(0, np.int64)

    def pairs(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both ids of links."""
        a, b = np.divmod(links - len(self.same), len(self.b.tokens))
        own = links < len(self.same)
        return np.where(own, links, a), np.where(own, self.same[np.where(own, links, 0)], b)

    def add(self, words: list[str]) -> None:
        texts = [f" {word}" for word in words]
        a, b = list(map(self.first.encode_ordinary, texts)), self.second.encode(words, num_threads=1)
        right = [x == y == text.encode() for x, y, text in zip(self.a.spell(a), self.b.spell(b), texts)]
        a, b = ([ids if ok else [] for ids, ok in zip(side, right)] for side in (a, b))
        n_a, n_b = list(map(len, a)), list(map(len, b))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        last_a, last_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)
        x, y = a[last_a], b[last_b]
        links = np.where(self.same[x] == y, x, len(self.same) + x * len(self.b.tokens) + y)
        stops = ends_within(last_a, n_a)

        shown = np.r_[self.a.shown[a, last_a.astype(int)], self.b.shown[b, last_b.astype(int)]]
        group = np.r_[2 * (np.cumsum(last_a) - last_a), 2 * (np.cumsum(last_b) - last_b) + 1]
        parts = shown[np.argsort(group, kind="stable")].tolist()
        text, ends = "".join(parts), ends_within(np.fromiter(map(len, parts), np.int64, len(parts)), np.add(n_a, n_b)).tolist()
        self.groups += [text[start:max(start, end - 1)] for start, end in zip([0, *ends], ends)]
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.sizes = np.r_[self.sizes, np.column_stack([n_a, n_b, np.diff(stops, prepend=0)])]
        self.starts, self.links = np.r_[self.starts, self.starts[-1] + stops], np.r_[self.links, links]
        self.chars += sum(map(len, words))

    def rows(self, texts: list[str | None]) -> list[np.ndarray]:
        """Rows of the words of every text; none if it is null or empty or does not come back byte by byte."""
        split = [text.split(" ") if text else [] for text in texts]
        split = [BETWEEN_WORDS.split(text) if text and (not all(words) or SPACE_AROUND.search(text)) else words for text, words in zip(texts, split)]
        new = list(set(chain.from_iterable(split)) - self.place.keys())
        if new:
            self.add(new)
        found = [np.fromiter(map(self.place.__getitem__, words), np.int64, len(words)) for words in split]
        return [rows if self.sizes[rows, 0].all() else rows[:0] for rows in found]


@lru_cache(1)
def aligned_words(ranks: bytes, model: bytes) -> AlignedWords:
    return AlignedWords(ranks, model)


def blocks(texts: list[str | None]) -> Iterator[slice]:
    """Slices of a batch that hold a bounded amount of text, or a single one."""
    first = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= BLOCK_CHARS or i == len(texts) - 1:
            yield slice(first, i + 1)
            first, held = i + 1, 0


def count_links(texts: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """How often each pair of ids is linked in the whole corpus: a, b, links.

    Ids are linked where their tokens end together, so the bytes of one end in those of the other. The
    vocabularies alone therefore bound the number of rows, by the number of endings that their tokens have.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = aligned_words(ranks, model)
        same, other, times = np.zeros(len(known.same), np.int64), pd.Series(dtype=np.int64), np.zeros(0, np.int64)

        def add_links() -> pd.Series:
            """Add what the known words have so far: equal bytes to the vector, other pairs to the returned counts."""
            links, n = known.links[:known.starts[len(times)]], np.repeat(times, known.sizes[:len(times), 2])
            own = links < len(same)
            np.add.at(same, links[own], n[own])
            rest = ~own & (n > 0)
            return pd.concat([other, pd.Series(n[rest], links[rest])]).groupby(level=0).sum()

        for batch in batches:
            texts = batch["text"].tolist()
            for part in blocks(texts):
                if known.full():
                    other, times = add_links(), times[:0]
                    known.clear()
                rows = np.concatenate(known.rows(texts[part]))
                found = np.bincount(rows, minlength=len(known.sizes))
                found[:len(times)] += times
                times = found
        other = add_links()
        used = np.flatnonzero(same)
        links = np.r_[used, other.index.to_numpy(np.int64)]
        a, b = known.pairs(links)
        yield pd.DataFrame({"a": a, "b": b, "links": np.r_[same[used], other.to_numpy(np.int64)]})

    return texts.mapInPandas(search, "a long, b long, links long").groupBy("a", "b").agg(F.sum("links").alias("links"))


def align_documents(docs: DataFrame, ranks: bytes, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Aligned tokens of every document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups.

    ``ranks`` is a rank file of byte-level tokens, ``model`` a sentencepiece model; the first tokenizer reads the text
    after a space, which the second adds itself. Special tokens are plain text. ``groups`` lists the ids, as in
    ``a1,a2|b1;a3|b2``. A link is a pair of tokens that end together, and its count says how many links of the corpus have the
    same two ids: ``count_sum`` adds the counts up, and ``n_best`` counts the links whose count is the highest of their
    second id. Texts that are null, empty or not given back byte by byte have zeros and empty groups. There is one row
    per row of ``docs``; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    counted = stored(count_links(rows.select("text"), ranks, model), "token-links").toPandas()
    counted["best"] = counted["links"] == counted.groupby("b")["links"].transform("max")
    shared = docs.sparkSession.sparkContext.broadcast(counted.sort_values(["a", "b"]).to_numpy(np.int64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (a, b, links, best) = aligned_words(ranks, model), shared.value.T
        width, scores = len(known.b.tokens), np.empty((0, 2), np.int64)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in blocks(texts):
                if known.full():
                    known.clear()
                    scores = scores[:0]
                found = known.rows(texts[part])
                x, y = known.pairs(known.links[known.starts[len(scores)]:])
                at = np.minimum(np.searchsorted(a * width + b, x * width + y), len(a) - 1)
                sums = np.r_[[[0, 0]], np.cumsum(np.column_stack([best[at], links[at]]), axis=0)] if len(at) else np.zeros((1, 2), np.int64)
                bounds = known.starts[len(scores):] - known.starts[len(scores)]
                scores = np.r_[scores, np.diff(sums[bounds], axis=0)]
                n = np.array([[*known.sizes[rows].sum(0), *scores[rows].sum(0)] for rows in found]).T
                groups = [";".join(map(known.groups.__getitem__, rows.tolist())) for rows in found]
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)[part], "n_a": n[0], "n_b": n[1], "n_groups": n[2], "n_links": n[2], "n_best": n[3], "count_sum": n[4], "groups": groups})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(describe, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def build_token_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per document how the tokens of two public vocabularies meet, with a digest of the groups. ``folder`` is TOKENIZER_DIR by default."""
    model = Path(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()
    aligned = align_documents(tables.read_table(spark, root, "documents"), read_vocabulary(folder), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
