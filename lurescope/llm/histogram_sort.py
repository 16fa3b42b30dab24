"""Histogram sort: split rows in key order into parts of equal weight, with one exchange.

Splitters are found before anything moves.  Each round counts exactly how much
weight lies below a set of candidate boundaries; the boundaries then close in
on the wanted weights until they are near enough or no row lies between them.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import Scratch

PROBES = 15  # candidate boundaries for each open splitter and round
TOLERANCE = 0.001  # of a part's weight
ROWS_PER_TASK = 500_000

_LOW, _HIGH = -(1 << 63), (1 << 63) - 1


def part_of(key: Column, splitters: list[int]) -> Column:
    """How many of the ascending ``splitters`` are at or below the key, found in two short searches."""
    if not splitters:
        return F.lit(0)
    step = isqrt(len(splitters)) + 1
    groups = [splitters[i : i + step] for i in range(0, len(splitters), step)]
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    below = lambda values: F.size(F.filter(values, lambda v: v <= key))
    group = F.greatest(below(longs([g[0] for g in groups])) - 1, F.lit(0))
    return group * step + below(F.get(F.array(*map(longs, groups)), group))


@dataclass
class _Splitter:
    wanted: float
    low: tuple[int, int, int]  # boundary, weight below it, rows below it
    high: tuple[int, int, int]

    def near_enough(self, tolerance: float) -> bool:
        gap = min(self.wanted - self.low[1], self.high[1] - self.wanted)
        return gap <= tolerance or self.high[2] - self.low[2] <= 1 or self.high[0] - self.low[0] <= 1

    def best(self) -> int:
        return self.low[0] if self.wanted - self.low[1] <= self.high[1] - self.wanted else self.high[0]


def find_splitters(rows: DataFrame, key: str, weight: str | None, parts: int, tolerance: float = TOLERANCE) -> list[int]:
    """``parts - 1`` ascending boundaries of a whole-number key (a part starts at its boundary).

    ``weight`` names a column of whole numbers; None counts rows.  The driver
    sees ``PROBES`` sums for each splitter and round.
    """
    value = F.lit(1) if weight is None else F.col(weight)
    least, most, total, count = rows.agg(F.min(key), F.max(key), F.sum(value), F.count("*")).first()
    if least is None:
        return [_LOW] * (parts - 1)
    end = (min(most + 1, _HIGH), total or 0, count)
    splitters = [_Splitter((total or 0) * i / parts, (least, 0, 0), end) for i in range(1, parts)]
    allowed = tolerance * (total or 0) / parts
    while still := [s for s in splitters if not s.near_enough(allowed)]:
        probes = sorted({s.low[0] + (s.high[0] - s.low[0]) * i // (PROBES + 1) for s in still for i in range(1, PROBES + 1)})
        sums = rows.groupBy(part_of(F.col(key), probes).alias("part")).agg(F.sum(value).alias("w"), F.count("*").alias("n"))
        by_part = {r["part"]: (r["w"], r["n"]) for r in sums.collect()}
        w = n = 0
        below = []
        for i, probe in enumerate(probes):
            w, n = w + by_part.get(i, (0, 0))[0], n + by_part.get(i, (0, 0))[1]
            below.append((probe, w, n))
        for s in still:
            s.low = max([s.low, *(b for b in below if b[1] <= s.wanted)], key=lambda b: b[0])
            s.high = min([s.high, *(b for b in below if b[1] >= s.wanted)], key=lambda b: b[0])
    return sorted(s.best() for s in splitters)


def shard_by_bytes(documents: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", tolerance: float = TOLERANCE) -> DataFrame:
    """``documents`` with ``size`` (UTF-8 bytes plus 16), ``text_crc32``, ``shard`` and ``slot``, exchanged into shards.

    Rows are ordered by a hash of the text and then of the id, so equal texts
    lie together and only a boundary that falls into a large group divides it.
    Shards differ by a document at most, or by the tolerance.  Slots count from
    0 in each shard without gaps.  A null text has no bytes.
    """
    spark = documents.sparkSession
    value = F.coalesce(F.col(text), F.lit(""))
    low_bits = (1 << 24) - 1
    key = F.xxhash64(value).bitwiseAND(F.lit(~low_bits)).bitwiseOR(F.xxhash64(F.col(doc_id).cast("string")).bitwiseAND(F.lit(low_bits)))
    marked = documents.withColumns(
        {"size": (F.octet_length(value) + 16).cast("long"), "text_crc32": F.crc32(value.cast("binary")), "_key": key}
    )
    keys = Scratch(spark, "shards").keep(marked.select("_key", "size"))
    splitters = find_splitters(keys, "_key", "size", shards, tolerance)
    # Large shards are numbered in pieces, each behind the rows of those before it.
    pieces = keys.count() // ROWS_PER_TASK + 1
    cuts = sorted({*splitters, *find_splitters(keys, "_key", None, pieces, 0.1)})
    counts = {r["piece"]: r["count"] for r in keys.groupBy(part_of(F.col("_key"), cuts).alias("piece")).count().collect()}
    shard_of_piece = [0] + [sum(s <= cut for s in splitters) for cut in cuts]
    first, before = [], {}
    for piece, shard in enumerate(shard_of_piece):
        first.append(before.get(shard, 0))
        before[shard] = first[-1] + counts.get(piece, 0)
    piece = F.col("_piece")
    in_piece = Window.partitionBy("_piece").orderBy("_key", doc_id)
    return (
        marked.withColumn("_piece", part_of(F.col("_key"), cuts))
        .withColumn("shard", F.get(F.array(*map(F.lit, shard_of_piece)), piece))
        .withColumn("slot", F.get(F.array(*[F.lit(n).cast("long") for n in first]), piece) + F.row_number().over(in_piece) - 1)
        .drop("_key", "_piece")
    )
