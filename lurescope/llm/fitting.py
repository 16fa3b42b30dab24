"""Fitting small models on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, doc_id: str, label: str, at_most: int) -> DataFrame:
    """The texts of at most ``at_most`` labelled documents, the same ones in every run.

    Only ids and labels are ranked, by a hash of the id; a table of at most
    ``at_most`` of them is sent to the tasks that read the texts.  Rows with a
    null label are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull())
        .groupBy(F.col(doc_id).alias("_id"))
        .agg(F.max(label).alias("_label"))
        .orderBy(F.xxhash64(F.col("_id").cast("string")), "_id")
        .limit(at_most)
    )
    texts = documents.drop("_id", "_label")
    return texts.join(F.broadcast(chosen), texts[doc_id] == F.col("_id")).drop("_id")


def feature(name: bytes, size: int) -> int:
    return xxhash.xxh32_intdigest(name) % size


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam on the full sample, with a step size that falls to zero."""
    point = start.astype(float)
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, steps + 1):
        slope = gradient(point)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        size = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
        point -= size * mean / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return point
