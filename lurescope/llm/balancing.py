"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times that a mix takes it.  Of all
rates that give each source its target of words, these stay closest to 1 in
relative entropy: they are exponential in the document's length, with one
multiplier for each source, and stop at a highest rate.  The multipliers solve
a convex dual problem by Newton's method, whose sums Spark takes over all
documents.  Rates then become whole copies.
"""

from __future__ import annotations

from collections.abc import Callable
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import Scratch
from .texts import SPACE_PATTERN, SPACES

MAX_RATE = 3
CLOSE = 1e-6  # relative distance from the target at which a multiplier is final
DOCUMENTS_PER_GROUP = 2000  # that are rounded together

Source = str | None


def share_targets(sizes: dict[Source, int], weights: tuple[int, ...] = (5, 2, 1), most: int = MAX_RATE) -> dict[Source, float]:
    """All words shared out by weights that repeat over the sources in code point order, null last.

    No source gets over ``most`` times its size; what it would have got beyond
    is shared by the others in the same way.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, open_sources, left = {}, set(order), float(sum(sizes.values()))
    while open_sources:
        each = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * each >= most * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(most * sizes[s]) if full else weight[s] * each
        left -= sum(targets[s] for s in full)
        open_sources -= full or open_sources
    return targets


def _multipliers(scratch: Scratch, lengths: DataFrame, sizes: dict[Source, int], means: dict[Source, float], targets: dict[Source, float]) -> dict[Source, float]:
    """For each source the multiplier that meets its target; Newton steps, halved brackets where one overshoots."""
    spark = scratch.spark
    found = {s: inf if targets[s] >= MAX_RATE * sizes[s] else -inf if targets[s] <= 0 else 0.0 for s in sizes}
    bracket = {s: (-inf, inf) for s, v in found.items() if abs(v) < inf}
    while bracket:
        tried = spark.createDataFrame([(s, found[s], means[s]) for s in bracket], "_source string, m double, mean double")
        # One row for each source.
        joined = lengths.join(F.broadcast(tried), lengths["source"].eqNullSafe(tried["_source"]))
        scaled = F.col("size") / F.col("mean")
        rate = F.exp(F.least(F.col("m") * scaled, F.lit(50.0)))
        words = F.col("n") * F.col("size")
        sums = joined.groupBy("source").agg(
            F.sum(words * F.least(rate, F.lit(float(MAX_RATE)))).alias("got"),
            F.sum(F.when(rate < MAX_RATE, words * scaled * rate).otherwise(0.0)).alias("slope"),
        )
        for r in sums.collect():
            s, off = r["source"], r["got"] - targets[r["source"]]
            low, high = bracket[s]
            low, high = (low, found[s]) if off > 0 else (found[s], high)
            if abs(off) <= CLOSE * targets[s] or high - low < 1e-12:
                del bracket[s]
                continue
            step = found[s] - off / r["slope"] if r["slope"] > 0 else inf
            if not low < step < high:
                step = (low + high) / 2 if high - low < inf else found[s] + (-1.0 if off > 0 else 1.0) * max(1.0, abs(found[s]))
            found[s], bracket[s] = step, (low, high)
    return found


def mix_sources(
    documents: DataFrame,
    targets: Callable[[dict[Source, int]], dict[Source, float]],
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    spread: str | None = None,
) -> DataFrame:
    """Per document its words, its source's words and target, its rate and the whole copies to take.

    ``targets`` turns the words of each source into the words wanted of it.
    The driver holds one row for each source.  Copies are the rate rounded up
    or down; within groups of documents, from the longest to the shortest,
    each makes up for what rounding gave or took before.  Documents without a
    word are never taken.  The same rows always give the same copies.  Groups
    and ties go by a hash of the id, or of the column ``spread`` if it is named.
    """
    scratch = Scratch(documents.sparkSession, "mix")
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACES))
    size = F.when(trimmed == "", 0).otherwise(F.regexp_count(trimmed, F.lit(SPACE_PATTERN)) + 1).cast("long")
    dealt = [F.col(spread).alias("_spread")] if spread else []
    sized = scratch.keep(documents.select(F.col(doc_id).alias("_id"), F.col(source).alias("source"), size.alias("size"), *dealt))
    lengths = scratch.keep(sized.groupBy("source", "size").agg(F.count("*").alias("n")))
    totals = lengths.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("size"), F.sum("n").alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in totals}
    wanted = targets(sizes)
    means = {r["source"]: max(r["size"] / r["n"], 1e-9) for r in totals}
    found = _multipliers(scratch, lengths, sizes, means, wanted)
    # Rounded multipliers don't depend on the order in which tasks add up.
    table = documents.sparkSession.createDataFrame(
        [(r["source"], r["size"], wanted[r["source"]], round(max(min(found[r["source"]], 1e9), -1e9), 7), means[r["source"]], -(-r["n"] // DOCUMENTS_PER_GROUP)) for r in totals],
        "_source string, source_size long, target double, m double, mean double, groups long",
    )
    exponent = F.col("m") * F.col("size") / F.col("mean")
    rate = F.when(F.col("size") == 0, 0.0).otherwise(F.least(F.exp(F.least(exponent, F.lit(50.0))), F.lit(float(MAX_RATE))))
    hashed = F.col("_spread" if spread else "_id").cast("string")
    rated = (
        sized.join(F.broadcast(table), sized["source"].eqNullSafe(table["_source"]))
        .withColumn("rate", rate)
        .withColumn("_group", F.pmod(F.xxhash64(hashed), F.col("groups")))
    )
    item = F.struct((-F.col("size")).alias("order"), F.xxhash64(hashed, F.lit(1)).alias("tie"), "_id", "size", "rate")
    grouped = rated.groupBy("source", "source_size", "target", "_group").agg(F.array_sort(F.collect_list(item)).alias("items"))

    def take(state, item):
        whole = F.floor(item["rate"]).cast("double")
        owed = state["owed"] + (item["rate"] - whole) * item["size"]
        more = ((owed > 0) & (2 * owed >= item["size"]) & (item["rate"] > whole)).cast("double")
        return F.struct(
            (owed - more * item["size"]).alias("owed"),
            F.concat(state["copies"], F.array((whole + more).cast("int"))).alias("copies"),
        )

    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<int>").alias("copies"))
    copies = F.aggregate("items", start, take, lambda state: state["copies"])
    return (
        grouped.withColumn("copies", copies)
        .select("source", "source_size", "target", F.explode(F.arrays_zip("items", "copies")).alias("d"))
        .select(F.col("d.items._id").alias(doc_id), "source", F.col("d.items.size").alias("size"), "source_size", "target", F.col("d.items.rate").alias("rate"), F.col("d.copies").alias("copies"))
    )
