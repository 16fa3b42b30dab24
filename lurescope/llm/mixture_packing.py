"""Packing documents into training windows that all hold the same mixture of sources.

Sources are queues of tokens that take turns (deficit round-robin).  In each
round a queue earns credit for its share of one window and spends it in whole
packets; what it can't spend yet it keeps for later rounds.  Credit depends on
nothing but the number of the round, so every task can tell from a document's
place in its queue where its tokens go, and deficits carry over from window to
window and from partition to partition without one task waiting for another.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import Scratch
from .texts import over_documents

WINDOW, PACKET = 2048, 256
MOST_QUEUES = 1000  # smaller sources share the last queue
MOST_BROADCAST = 500_000  # rows
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = "<|endoftext|>"
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class Rounds:
    """Where the tokens of queues with these totals go.

    The last, incomplete window is cut into sequences whose lengths are powers
    of two, so nothing needs padding.
    """

    def __init__(self, totals: list[int], window: int = WINDOW, packet: int = PACKET):
        self.totals, self.window, self.packet = totals, window, packet
        self.total = sum(totals)
        self.rounds = max(1, -(-self.total // window))
        self.turns = lru_cache(10_000)(self._turns)

    def served(self, queue: int, rounds: int) -> int:
        """Tokens that a queue has given after so many rounds."""
        if rounds >= self.rounds:
            return self.totals[queue]
        credit = rounds * self.totals[queue] // self.rounds
        return credit - credit % self.packet

    def round_of(self, queue: int, token: int) -> int:
        """The round that serves a token of a queue."""
        due = (token // self.packet + 1) * self.packet
        return min(self.rounds, -(-due * self.rounds // self.totals[queue]))

    def _turns(self, number: int) -> list[int]:
        """Where the turn of each queue begins in a round, counted over all windows."""
        before = [self.served(q, number - 1) for q in range(len(self.totals))]
        turns, at = [], sum(before)
        for queue, given in enumerate(before):
            turns.append(at)
            at += self.served(queue, number) - given
        return turns

    def place(self, at: int) -> tuple[int, int, int]:
        """Sequence, offset in it and room up to its end of a place counted over all windows."""
        sequence, offset = divmod(at, self.window)
        whole, rest = divmod(self.total, self.window)
        if sequence < whole:
            return sequence, offset, self.window - offset
        while offset >= (size := 1 << rest.bit_length() - 1):
            sequence, offset, rest = sequence + 1, offset - size, rest - size
        return sequence, offset, size - offset

    def pieces(self, queue: int, start: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """``start, length, sequence, offset`` of the pieces of a document that begins at ``start`` in its queue."""
        at, held = start, None
        while at < start + length:
            number = self.round_of(queue, at)
            sequence, offset, room = self.place(self.turns(number)[queue] + at - self.served(queue, number - 1))
            size = min(room, self.served(queue, number) - at, start + length - at)
            if held and held[2:] == (sequence, offset - held[1]):
                held = (held[0], held[1] + size, *held[2:])
            else:
                if held:
                    yield held
                held = (at - start, size, sequence, offset)
            at += size
        if held:
            yield held


class Tokenizer:
    """Byte-level merges from a file of ``<base64 of the bytes> <id>`` lines."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END: len(ranks)})
        self.space = tiktoken.Encoding("space", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        found, at = [], 0
        # The split pattern can't take very long white space, all of which but a last character before a word is one piece.
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (text[run.end() : run.end() + len(END)] not in ("", END))
            found += [self.words.encode_to_numpy(text[at : run.start()], allowed_special="all"), self.space.encode_to_numpy(text[run.start() : end])]
            at = end
        return np.concatenate([*found, self.words.encode_to_numpy(text[at:], allowed_special="all")])


@cache
def tokenizer(rank_file: str) -> Tokenizer:
    """One tokenizer per worker process."""
    return Tokenizer(rank_file)


def pack_documents(
    documents: DataFrame,
    rank_file: str,
    end_id: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    window: int = WINDOW,
    packet: int = PACKET,
) -> DataFrame:
    """All documents as pieces of windows of ``window`` tokens, each window mixed like the whole collection.

    Returns one row per piece: ``doc_id, source, start, tokens, doc_tokens,
    sequence_id, offset``; ``tokens`` are little-endian 32-bit ids, and ``start``
    counts the document's ids before the piece.  Each document ends in ``end_id``.
    To train on another mixture, change it first (see ``balancing``).

    A null text counts as empty and gives its end id alone.  A null source is a
    source.  Repeated rows and ids are packed one by one.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "packing")

    def encoded(rows):
        own, part, ends = tokenizer(rank_file), TaskContext.get().partitionId(), {}
        for value, key, name in rows:
            ids = np.append(own.encode(value or ""), end_id).astype("<u4")
            first = ends.get(name, 0)
            ends[name] = first + len(ids)
            yield part, key, name, first, len(ids), ids.tobytes()

    types = dict(documents.dtypes)
    named = documents.select(F.col(text).alias("text"), F.col(doc_id).alias("key"), F.col(source).cast("string").alias("name"))
    schema = f"part int, key {types[doc_id]}, name string, first bigint, doc_tokens bigint, ids binary"
    stored = scratch.keep(over_documents(named, ["text", "key", "name"], schema, encoded, rows_per_batch=256))

    # Where each part's tokens of a source begin in the source's queue.
    sums = scratch.keep(stored.groupBy("part", "name").agg(F.sum("doc_tokens").alias("n")))
    largest = sums.groupBy("name").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "name").limit(MOST_QUEUES - 1).collect()
    named_queues = spark.createDataFrame([(r["name"], i) for i, r in enumerate(largest)], "own string, queue int")
    queued = sums.join(F.broadcast(named_queues), F.col("name").eqNullSafe(F.col("own")), "left").withColumn("queue", F.coalesce("queue", F.lit(len(largest)))).drop("own")
    totals = [0] * (len(largest) + 1)
    for r in queued.groupBy("queue").agg(F.sum("n").alias("n")).collect():
        totals[r["queue"]] = r["n"]
    earlier = Window.partitionBy("queue").orderBy("part", "name").rowsBetween(Window.unboundedPreceding, -1)
    begins = queued.select(F.col("part").alias("_part"), F.col("name").alias("_name"), "queue", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    # One short row for each part and source: held by every worker up to a size, joined by shuffling beyond it.
    if sums.count() <= MOST_BROADCAST:
        begins = F.broadcast(begins)
    placed = stored.join(begins, (F.col("part") == F.col("_part")) & F.col("name").eqNullSafe(F.col("_name")))

    def cut(rows):
        rounds = Rounds(totals, window, packet)
        for key, name, queue, start, length, ids in rows:
            for first, size, sequence, offset in rounds.pieces(queue, start, length):
                yield key, name, first, ids[4 * first : 4 * (first + size)], length, sequence, offset

    columns = placed.select("key", "name", "queue", (F.col("begin") + F.col("first")).alias("start"), "doc_tokens", "ids")
    schema = f"`{doc_id}` {types[doc_id]}, source string, start bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return over_documents(columns, columns.columns, schema, cut)
