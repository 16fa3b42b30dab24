"""Near-duplicate groups by SimHash fingerprints.

Fingerprints within the allowed bit distance are found by a range join:

1. Embed: a fingerprint becomes a point, the bit counts of its segments.  The
   Manhattan distance of two points never exceeds the bit distance of their
   fingerprints.
2. Grid: segments form blocks, and a cell fixes the counts of some blocks.  Two
   points within the distance differ in few blocks, so they share a cell.
3. Join: the points of a cell meet, and pairs within the Manhattan distance are
   verified by their bit distance.

A large group of near copies crowds its cells, where pairs would grow with the
square of the group.  Two fingerprints are at most 2r bits apart exactly if some
value lies within r bits of both, so those in crowded cells are grouped by such
values instead: the same links, in linear time.

All joins are merge joins: each side grows with the number of fingerprints, and
a broadcast side would pass through the driver.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graphs import connected_components
from ..sources.workspace import Scratch, materialize
from .texts import lower_words, over_documents

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
CROWDED = 32  # fingerprints of a cell up to which they meet in pairs
_SEGMENT_BITS = 2
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def fingerprint(words: list[bytes], shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if more than half of the shingle hashes have it; 0 without words."""
    if not words:
        return 0
    text = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    count = max(1, len(words) - shingle_words + 1)
    last = ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(text[a : b - 1], SEED) for a, b in zip([0, *ends[: count - 1]], last)])
    octets = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    votes = [np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)]
    return int.from_bytes(np.packbits(2 * np.concatenate(votes) > count).tobytes(), "big")


def fingerprints(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, simhash`` (the 64 bits as a signed number) of whole texts."""

    def rows(documents):
        for value, key in documents:
            found = fingerprint(lower_words(value), shingle_words)
            yield key, found - (1 << 64) if found >> 63 else found

    return over_documents(documents, [text, doc_id], f"`{doc_id}` {dict(documents.dtypes)[doc_id]}, simhash bigint", rows)


def _point(value: Column) -> Column:
    """Bit counts of two-bit segments, each written as as many ones, so that differing bits add up to the Manhattan distance."""
    lower, upper = (v.bitwiseAND(F.lit(0x5555555555555555)) for v in (value, F.shiftrightunsigned(value, 1)))
    return lower.bitwiseOR(upper).bitwiseOR(F.shiftleft(lower.bitwiseAND(upper), 1))


def _cells(point: Column, max_bits: int) -> Column:
    """The grid cells of a point: its counts in every choice of blocks that two near points can share."""
    segments = 64 // _SEGMENT_BITS
    blocks = 2 * max_bits + 1
    edges = [64 - _SEGMENT_BITS * (segments * i // blocks) for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for high, low in zip(edges, edges[1:])]
    cells = []
    for number, chosen in enumerate(combinations(masks, blocks - max_bits)):
        mask = sum(chosen)
        mask = mask - (1 << 64) if mask >> 63 else mask
        cells.append(F.struct(F.lit(number).alias("choice"), point.bitwiseAND(F.lit(mask)).alias("counts")))
    return F.array(*cells)


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def link_fingerprints(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``src, dst``: edges whose components join exactly the fingerprints linked at ``max_bits`` or fewer.

    ``values`` has distinct ``simhash`` values.  ``max_bits`` is 2 or 0.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    if not max_bits:
        return values.select(F.col("simhash").alias("src"), F.col("simhash").alias("dst")).limit(0)
    points = values.select("simhash", _point(F.col("simhash")).alias("point"))
    cells = points.select("simhash", "point", F.explode(_cells(F.col("point"), max_bits)).alias("cell"))
    sizes = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    shared = cells.join(sizes.hint("merge"), "cell")

    few = shared.where(F.col("n") <= CROWDED).groupBy("cell").agg(F.collect_list(F.struct("simhash", "point")).alias("held"))
    met = few.select("held", F.explode("held").alias("a")).select("a", F.explode("held").alias("b")).where("a.simhash < b.simhash")
    met = met.where(_distance("a.point", "b.point") <= max_bits).where(_distance("a.simhash", "b.simhash") <= max_bits)
    pairs = met.select(F.col("a.simhash").alias("src"), F.col("b.simhash").alias("dst"))

    crowded = materialize(shared.where(F.col("n") > CROWDED).select("simhash").distinct(), "crowded")
    flips = [0, *(1 << i for i in range(63)), -(1 << 63)]
    near = crowded.select("simhash", F.explode(F.array(*[F.col("simhash").bitwiseXOR(F.lit(f)) for f in flips])).alias("between"))
    hubs = near.groupBy("between").agg(F.min("simhash").alias("least"), F.max("simhash").alias("most")).where("least != most")
    grouped = near.join(hubs.hint("merge"), "between").select(F.col("simhash").alias("src"), F.col("least").alias("dst"))
    return pairs.unionByName(grouped.where("src != dst")).distinct()


def near_duplicate_groups(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id, simhash, component_id``: the smallest id that a chain of links reaches.

    Null, empty and wordless texts have fingerprint 0 and link like any other.
    Repeated ids give repeated rows.
    """
    scratch = Scratch(documents.sparkSession, "near_duplicates")
    marked = scratch.keep(fingerprints(documents, doc_id, text, shingle_words))
    values = scratch.keep(marked.groupBy("simhash").agg(F.min(doc_id).alias("first_id")))
    groups = connected_components(values.select(F.col("simhash").alias("node")), link_fingerprints(values, max_bits))
    members = values.join(groups.hint("merge"), values["simhash"] == groups["node"]).select("simhash", "component", "first_id")
    least = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_value = members.join(least.hint("merge"), "component").select("simhash", "component_id")
    return marked.join(by_value.hint("merge"), "simhash").select(doc_id, "simhash", "component_id")
