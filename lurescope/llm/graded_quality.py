"""Quality classifier: ordinal cumulative-link regression on graded ratings.

One set of hashed-text weights places a document on a scale; ordered thresholds
cut the scale into grades.  That gives the probability of every grade or
better, and the expected grade, from a single score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .fitting import feature, labelled_sample, minimise
from .texts import in_slices, over_documents

FEATURES = 1 << 16
SAMPLE = 12_000  # rated documents to learn from, at most
STEPS, RATE, SHRINK = 300, 0.3, 1e-5

_RUNS = ((re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[0-9]+"), b"0"))
_REPEAT, _EMPTY = b" repeat", b" empty"  # no word holds a space


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: list[float]  # ascending; one fewer than grades


def _features(word: bytes) -> tuple[int, int]:
    """The word in lower case, and its shape: runs of letters, capitals and digits shortened to one."""
    shape = word
    for run, short in _RUNS:
        shape = run.sub(short, shape)
    return feature(b"w" + word.lower(), FEATURES), feature(b"s" + shape[:8], FEATURES)


def _counts(text: str | None) -> dict[bytes, int]:
    """Words and how often each occurs; immediate repeats count as a word of their own as well."""
    words = (text or "").encode().split() or [_EMPTY]
    counts: dict[bytes, int] = {}
    last = None
    for word in words:
        counts[word] = counts.get(word, 0) + 1
        if word == last:
            counts[_REPEAT] = counts.get(_REPEAT, 0) + 1
        last = word
    return counts


def fit_grades(documents: DataFrame, ratings: DataFrame, doc_id: str = "doc_id", text: str = "text", grade: str = "grade", at_most: int = SAMPLE) -> GradeModel:
    """Learns from at most ``at_most`` rated documents; grades are whole numbers from 0.

    A document is the mean of its words' features.  Tasks turn texts into
    feature counts; those of the sample are gathered on the driver.  Without
    ratings every document gets an even chance of grade 1 or better.
    """

    def hashed(rows):
        for value, rating in rows:
            counts = _counts(value)
            ids = np.array([f for w in counts for f in _features(w)])
            ids, inverse = np.unique(ids, return_inverse=True)
            times = np.bincount(inverse, np.repeat(np.fromiter(counts.values(), float, len(counts)), 2))
            yield int(rating), ids.astype(np.uint32).tobytes(), (times / sum(counts.values())).astype(np.float32).tobytes()

    sample = labelled_sample(documents, ratings, doc_id, grade, at_most)
    rows = over_documents(sample, [text, "_label"], "grade int, ids binary, shares binary", hashed).collect()
    top = max((r["grade"] for r in rows), default=0)
    if not top:
        return GradeModel(np.zeros(FEATURES, np.float32), [0.0])
    grades = np.array([r["grade"] for r in rows])
    ids = np.concatenate([np.frombuffer(r["ids"], np.uint32) for r in rows])
    shares = np.concatenate([np.frombuffer(r["shares"], np.float32) for r in rows])
    doc = np.repeat(np.arange(len(rows)), [len(r["ids"]) // 4 for r in rows])
    names, ids = np.unique(ids, return_inverse=True)
    # P(grade <= k) = sigmoid(threshold_k - score); thresholds are a first one plus positive gaps.
    ends = np.array([-np.inf, *np.zeros(top), np.inf])

    def thresholds(tail):
        return tail[0] + np.append(0, np.cumsum(np.exp(tail[1:])))

    def gradient(point):
        weights, tail = point[: len(names)], point[len(names) :]
        score = np.bincount(doc, weights[ids] * shares, minlength=len(rows))
        ends[1:-1] = thresholds(tail)
        upper, lower = (1 / (1 + np.exp(np.clip(score - ends[grades + i], -50, 50))) for i in (1, 0))
        chance = np.maximum(upper - lower, 1e-9)
        rise, fall = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_doc = (rise - fall) / len(rows)
        by_end = (np.bincount(grades, -rise, minlength=top + 1)[:top] + np.bincount(grades, fall, minlength=top + 1)[1:]) / len(rows)
        gaps = np.exp(tail[1:]) * np.cumsum(by_end[::-1])[::-1][1:]
        return np.concatenate([np.bincount(ids, by_doc[doc] * shares, minlength=len(names)) + SHRINK * weights, [by_end.sum()], gaps])

    point = minimise(gradient, np.zeros(len(names) + top), STEPS, RATE)
    weights = np.zeros(FEATURES, np.float32)
    weights[names] = point[: len(names)]
    return GradeModel(weights, thresholds(point[len(names) :]).tolist())


def grade_chances(model: GradeModel, text: Column) -> Column:
    """The chance of grade 1 or better, of 2 or better, and so on, as an array.

    A null or wordless text counts as one special word, so it has chances too.
    """

    class Weights(dict):
        def __missing__(self, word):
            self[word] = weight = float(sum(model.weights[f] for f in _features(word)))
            return weight

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Weights()
        for texts in batches:
            found = []
            for value in in_slices(texts):
                words = (value or "").encode().split() or [_EMPTY]
                repeats = sum(map(bytes.__eq__, words, words[1:]))
                found.append((sum(map(known.__getitem__, words)) + repeats * known[_REPEAT]) / (len(words) + repeats))
                if len(known) > 150_000:
                    known.clear()
            yield pa.array(found, pa.float64())

    scale = F.transform(F.array(score(text)), lambda s: F.array(*[1 / (1 + F.exp(F.lit(t) - s)) for t in model.thresholds]))
    return scale[0]


def score_grades(documents: DataFrame, model: GradeModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``at_least`` (see ``grade_chances``) and their sum, the ``expected_grade``."""
    scored = documents.select(doc_id, grade_chances(model, F.col(text)).alias("at_least"))
    return scored.withColumn("expected_grade", F.aggregate("at_least", F.lit(0.0), lambda total, chance: total + chance))
