"""Hard negatives for contrastive training, by a vertical scan that prunes as it goes.

Vectors are read one dimension at a time, each anchor's largest components
first.  What the unread dimensions can still add lies between the least and the
greatest of their contributions, so most candidates drop out before their last
dimension is read, and none that could count does.

Scores are inner products of whole numbers, so they don't depend on the order
in which dimensions are read, and ties are ties.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import Scratch

ANCHORS_AT_ONCE = 8192  # the only vectors that are broadcast
ROWS_PER_TASK = 100_000
_LARGEST = 2.0**26


class Rows:
    """A batch of vectors as columns: ``ids``, ``labels`` and one line of values for each dimension."""

    def __init__(self, batch: pa.RecordBatch, n_dims: int):
        self.ids, self.labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        values = batch.column(2)
        lengths = np.diff(values.offsets.to_numpy())
        self.values = np.zeros((len(lengths), n_dims), np.int64)
        self.values[np.arange(n_dims) < lengths[:, None]] = values.flatten().to_numpy()
        self.values = np.ascontiguousarray(self.values.T)
        self.low, self.high = self.values.min(1), self.values.max(1)

    def only(self, chosen: np.ndarray) -> Rows:
        part = object.__new__(Rows)
        part.ids, part.labels, part.values = self.ids[chosen], self.labels[chosen], np.ascontiguousarray(self.values[:, chosen])
        part.low, part.high = part.values.min(1), part.values.max(1)
        return part

    def for_anchors(self, largest: int) -> Rows:
        """The values in the fastest type whose sums with components up to ``largest`` are exact."""
        most = len(self.values) * largest * int(max(-self.low.min(initial=0), self.high.max(initial=0)))
        kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
        self.values, self.low, self.high = (a.astype(kind) for a in (self.values, self.low, self.high))
        return self


def scan(anchor: np.ndarray, rows: Rows, floor: float, ceiling: float, best: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the rows that score from ``floor`` to ``ceiling``.

    With ``best`` only the highest that many, and ties with the last of them, need be right.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    weights = anchor[order].astype(rows.values.dtype)
    ends = weights * rows.low[order], weights * rows.high[order]
    # What the dimensions from each place on can add, at least and at most.
    least, most = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (np.minimum(*ends), np.maximum(*ends)))
    n = len(order)
    left = np.arange(rows.values.shape[1])
    scores = np.zeros(len(left), rows.values.dtype)
    start = 0
    while start < n and len(left):
        end = n // 2 if start < n // 2 else min(n, start + max(4, n // 8))
        lines = rows.values[order[start:end]]
        scores = scores + weights[start:end] @ (lines if len(left) == lines.shape[1] else lines[:, left])
        if 0 < best < len(left):
            floor = max(floor, np.partition(scores, -best)[-best] + least[end])
        open_rows = (scores + most[end] >= floor) & (scores + least[end] <= ceiling)
        left, scores, start = left[open_rows], scores[open_rows], end
    return left, scores.astype(np.int64)


class Top:
    """The ``size`` best scored rows so far, equal scores by smaller id."""

    def __init__(self, size: int):
        self.size, self.ids, self.scores = size, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def floor(self) -> float:
        return self.scores[-1] if len(self.scores) == self.size else -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        first = np.lexsort((ids, -scores))[: self.size]
        self.ids, self.scores = ids[first], scores[first]


def _scan_all(vectors: DataFrame, anchors: DataFrame, schema: str, run: Callable, n_dims: int, scratch: Scratch, name: str) -> DataFrame:
    """``run(anchors, batches of rows)`` for each part of the vectors and each block of anchors.

    Blocks have a fixed size and are taken one after the other, so neither the
    driver nor a worker holds more than one, however many anchors there are.
    """
    spark = vectors.sparkSession
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE)
    folder = f"{scratch.root}/{name}"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/block=none")
    for block in range(blocks):
        chosen = spark.sparkContext.broadcast(anchors.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).toArrow().to_pylist())

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = [a | {"values": np.array(a["values"] + [0] * (n_dims - len(a["values"])), np.int64)} for a in chosen.value]
            largest = max((int(np.abs(a["values"]).max(initial=0)) for a in own), default=0)
            parts = (Rows(b, n_dims).for_anchors(largest) for b in batches if b.num_rows)
            found = list(run(own, parts))
            columns = zip(*found) if found else [()] * len(target)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=target.names)

        target = spark.createDataFrame([], schema).schema
        vectors.select("id", "label", "values").mapInArrow(work, target).write.parquet(f"{folder}/block={block}")
        chosen.destroy()
    return spark.read.schema(schema).parquet(f"{folder}/block=*")


def _first(rows: DataFrame, keys: list[str], score: str, key: str, size: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc(score), key)
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    label: str = "label",
    embedding: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    nearest: int = 95,
    farthest: int = 50,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best rows of other labels within a window.

    A component ``x`` counts as ``floor(scale * x)``; scores are inner products.
    Negatives score between ``farthest`` and ``nearest`` percent of the positive,
    so that they are hard but unlikely to be mislabelled positives.  Equal scores
    go by smaller id.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part.  A row never pairs with its own id; apart from that repeated rows
    count one by one.  Shorter vectors count as filled up with zeros, and scaled
    components beyond 2**26 as 2**26.  Empty tables give no rows.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "hard_negatives")
    whole = F.col(embedding)
    sound = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    scaled = F.transform(whole, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(_LARGEST)), F.lit(-_LARGEST))).cast("int"))
    chosen = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & whole.isNotNull() & sound)
    taken = chosen.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), scaled.alias("values"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    stored = scratch.keep(taken.withColumn("row", F.monotonically_increasing_id()))
    n_rows, n_dims = stored.agg(F.count("id"), F.coalesce(F.max(F.size("values")), F.lit(0))).first()
    if not n_dims:
        stored = stored.limit(0)
    # Work grows with rows times anchors, so parts are made equal by rows.
    parts = max(spark.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))
    stored = scratch.keep(stored.repartition(parts, "row"))
    anchors = stored.where("is_anchor").drop("is_anchor")

    def same_label(own, batches):
        tops = [Top(positives) for _ in own]
        for rows in batches:
            of_label = {x: rows.only(rows.labels == x) for x in np.unique(rows.labels)}
            for anchor, top in zip(own, tops):
                alike = of_label.get(anchor["label"])
                if alike:
                    # One more than needed, as the anchor may find itself.
                    itself = int((alike.ids == anchor["id"]).sum())
                    at, scores = scan(anchor["values"], alike, top.floor, np.inf, positives + itself)
                    other = alike.ids[at] != anchor["id"]
                    top.add(alike.ids[at][other], scores[other])
        for anchor, top in zip(own, tops):
            yield from ((anchor["row"], int(i), int(s)) for i, s in zip(top.ids, top.scores))

    found = _scan_all(stored, anchors, "row long, positive_id long, positive_score long", same_label, n_dims, scratch, "positives")
    best = _first(found, ["row"], "positive_score", "positive_id", positives)
    pairs = best.where("positive_score >= 0").groupBy("row").agg(F.collect_list(F.struct("rank", "positive_id", "positive_score")).alias("pairs"))
    paired = scratch.keep(anchors.join(pairs, "row"))

    def other_labels(own, batches):
        for anchor in own:
            anchor["windows"] = [(-(-p["positive_score"] * farthest // 100), p["positive_score"] * nearest // 100, Top(negatives), p) for p in anchor["pairs"]]
        for rows in batches:
            for anchor in own:
                floor = min(max(low, top.floor) for low, _, top, _ in anchor["windows"])
                at, scores = scan(anchor["values"], rows, floor, max(high for _, high, _, _ in anchor["windows"]))
                other = (rows.labels[at] != anchor["label"]) & (rows.ids[at] != anchor["id"])
                ids, scores = rows.ids[at][other], scores[other]
                for low, high, top, _ in anchor["windows"]:
                    inside = (scores >= max(low, top.floor)) & (scores <= high)
                    if inside.any():
                        top.add(ids[inside], scores[inside])
        for anchor in own:
            for _, _, top, p in anchor["windows"]:
                yield from ((anchor["row"], anchor["id"], p["rank"], p["positive_id"], p["positive_score"], int(i), int(s)) for i, s in zip(top.ids, top.scores))

    schema = "row long, anchor_id long, place long, positive_id long, positive_score long, negative_id long, negative_score long"
    mined = _first(_scan_all(stored, paired, schema, other_labels, n_dims, scratch, "negatives"), ["row", "place"], "negative_score", "negative_id", negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
