"""Grouping words with their misspellings.

Two words are near if one edit turns one into the other.  All edits of a word
are tried against Bloom filters of the vocabulary, one for each word length,
that every worker holds.  Only edits that may be words are shuffled, to a join
with the vocabulary that drops the filters' false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import Scratch

LETTERS = r"A-Za-zÀ-ÿ"
BITS_PER_WORD = 12
MOST_BLOCKS = 1 << 22  # 32 MB of filters; beyond it more false positives are shuffled, and the result stays the same
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(documents: DataFrame, shortest: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, word``: every run of at least ``shortest`` letters, with A-Z (only) in lower case."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return documents.select(F.col(doc_id), F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _UPPER.lower()))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers for given ones."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _spots(marks: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and its four bits for the marks of words."""
    x = _mixed(marks)
    one, low = np.uint64(1), np.uint64(63)
    bits = (one << (x & low)) | (one << (x >> np.uint64(6) & low)) | (one << (x >> np.uint64(12) & low)) | (one << (x >> np.uint64(18) & low))
    return (x >> np.uint64(24)) % np.uint64(blocks), bits


class EqualLengths:
    """Words of one length as a matrix, and the marks of their edits.

    A mark is a sum over the letters, each weighted by its place, so the mark
    of an edited word follows from sums that all edits share.
    """

    def __init__(self, words: list[str]):
        self.words, self.length = words, len(words[0])
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(-1, self.length).astype(np.uint64)
        self.values = _mixed(self.letters + np.uint64(1 << 40))
        self.places = _mixed(np.arange(1, self.length + 1, dtype=np.uint64)) | np.uint64(1)
        self.marks = (self.values * self.places).sum(1, dtype=np.uint64)

    def shorter(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each place: the words worth shortening there, and their marks without that letter."""
        mark = (self.values[:, 1:] * self.places[:-1]).sum(1, dtype=np.uint64)
        for i in range(self.length):
            if i:
                mark = mark + (self.values[:, i - 1] - self.values[:, i]) * self.places[i - 1]
            # Within a run of one letter, dropping the first says it all.
            rows = np.flatnonzero(self.letters[:, i] != self.letters[:, i - 1]) if i else np.arange(len(mark))
            yield i, rows, mark[rows]

    def replaced(self, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each place: marks with that letter replaced by each one of ``alphabet``."""
        new = _mixed(alphabet + np.uint64(1 << 40))
        for i in range(self.length):
            yield i, (self.marks - self.values[:, i] * self.places[i])[:, None] + new * self.places[i]


def _by_length(words: list[str]) -> Iterator[tuple[EqualLengths, np.ndarray]]:
    """Words of equal length together, in blocks of bounded size, with their places in the list."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths[lengths > 0]):
        same = np.flatnonzero(lengths == length)
        step = max(1, 20_000 // int(length))
        for start in range(0, len(same), step):
            chosen = same[start : start + step]
            yield EqualLengths([words[i] for i in chosen]), chosen


def _filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter of the words of each length, together at most ``MOST_BLOCKS`` blocks of 64 bits and 64 a length."""
    counts = {r["length"]: r["count"] for r in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    share = min(BITS_PER_WORD / 64, MOST_BLOCKS / max(1, sum(counts.values())))
    blocks = {length: 64 + int(n * share) for length, n in counts.items()}

    def spots(batches):
        for batch in batches:
            for group, _ in _by_length(batch.column(0).to_pylist()):
                block, bits = _spots(group.marks, blocks[group.length])
                length = np.full(len(block), group.length, np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(block.astype(np.int64)), pa.array(bits.view(np.int64))], ["length", "block", "bits"])

    found = vocabulary.select("word").mapInArrow(spots, "length int, block long, bits long")
    table = found.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (table.column(i).to_numpy() for i in range(3))
    filters = {}
    for own, size in blocks.items():
        filters[own] = np.zeros(size, np.uint64)
        filters[own][block[length == own]] = bits[length == own].view(np.uint64)
    return filters


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs of words that one edit tells apart, each pair in both directions."""
    spark = vocabulary.sparkSession
    filters = spark.sparkContext.broadcast(_filters(vocabulary))
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().where("letter != ''").collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters), np.uint64)

    def edits(batches):
        known = filters.value

        def may_be_word(marks, length):
            block, bits = _spots(marks, len(known[length]))
            return known[length][block] & bits == bits

        for batch in batches:
            counts = batch.column(1)
            for group, places in _by_length(batch.column(0).to_pylist()):
                rows, texts = [], []
                if group.length - 1 in known:
                    for i, able, marks in group.shorter():
                        for r in able[may_be_word(marks, group.length - 1)].tolist():
                            rows.append(r)
                            texts.append(group.words[r][:i] + group.words[r][i + 1 :])
                for i, marks in group.replaced(alphabet):
                    # The smaller of two letters finds the larger; the join gives both directions.
                    hits = may_be_word(marks, group.length) & (alphabet > group.letters[:, i, None])
                    for r, c in zip(*(h.tolist() for h in np.nonzero(hits))):
                        rows.append(r)
                        texts.append(group.words[r][:i] + chr(int(alphabet[c])) + group.words[r][i + 1 :])
                words = pa.array([group.words[r] for r in rows], pa.string())
                yield pa.RecordBatch.from_arrays([words, counts.take(pa.array(places[rows], pa.int64())), pa.array(texts, pa.string())], ["word", "n", "edit"])

    tried = vocabulary.select("word", "n").mapInArrow(edits, "word string, n long, edit string")
    exact = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = tried.join(exact, F.col("edit") == F.col("near")).select("word", "n", "near", "near_n")
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def group_spellings(words: DataFrame, word: str = "word", shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """For each word its likely correct form: the commonest near word, if at least ``ratio`` times as common.

    ``words`` has one row per occurrence; those of at least ``shortest`` letters
    that occur ``least`` times or more count.  Returns ``word, form, root, n,
    n_near, form_n``; ``root`` follows forms to the last one and is the word itself
    without one.  Equally common near words go by code points.

    Nulls and empty words are left out.  An empty table gives no rows.
    """
    scratch = Scratch(words.sparkSession, "spellings")
    known = words.where(F.length(word) >= max(shortest, 1)).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    vocabulary = scratch.keep(known.where(F.col("n") >= least))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    formed = scratch.keep(
        vocabulary.join(near, "word", "left").select(
            "word", F.when(is_form, F.col("best.word")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.n")).alias("form_n"),
        )
    )
    # Each form is `ratio` times as common as its word, so chains are short: every pass doubles the steps taken.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps = math.log(max(formed.agg(F.max("n")).first()[0] or 1, 2), max(ratio, 2))
    for _ in range(math.ceil(math.log2(steps + 1))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = scratch.keep(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
