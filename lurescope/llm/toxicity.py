"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's odds come from the hashed words in it.  A document is toxic if any
sentence is (noisy-or), so fitting on document labels alone settles which
sentences, and which words, carry the blame; the same scores then point at the
offending sentences.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fitting import feature, labelled_sample, minimise
from .texts import over_documents

FEATURES = 1 << 18
SAMPLE = 12_000  # labelled documents to learn from, at most
MIN_DOCUMENTS = 3  # a word must occur in so many of them to count
STEPS, RATE = 250, 0.15
SHRINK = 0.012  # pull of all weights towards zero, divided by the root of the sample size
STEM = 5  # letters
PRIOR = -9.0  # log odds of a sentence of unknown words

_SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+|[^.!?\n]+$")
_WORD = re.compile(r"[^\W_]+(?:['’-][^\W_]+)*")


@dataclass
class ToxicityModel:
    weights: np.ndarray
    prior: float


def _word_features(word: str) -> tuple[int, int]:
    """The word itself, and its first letters, which inflected forms and compounds share."""
    return feature(word.encode(), FEATURES), feature(b" " + word[:STEM].encode(), FEATURES)


def _bags(text: str | None) -> list[tuple[int, int, set[str]]]:
    """Start, end and distinct words of each sentence that has a word."""
    found = ((m.start(), m.end(), set(_WORD.findall(m[0].lower()))) for m in _SENTENCE.finditer(text or ""))
    return [s for s in found if s[2]]


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def fit_toxicity(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", at_most: int = SAMPLE) -> ToxicityModel:
    """Learns from at most ``at_most`` labelled documents (label above 0: toxic).

    Tasks turn texts into word hashes; the sample's hashes are gathered on the
    driver.  Without both kinds of label the model gives every text a score
    near zero.
    """

    def hashed(rows):
        for value, mark in rows:
            bags = [np.fromiter((f for w in b for f in _word_features(w)), np.uint32) for _, _, b in _bags(value)]
            lengths = np.fromiter(map(len, bags), np.uint32, len(bags))
            yield int(mark > 0), np.concatenate(bags).tobytes() if bags else b"", lengths.tobytes()

    sample = labelled_sample(documents, labels, doc_id, label, at_most)
    rows = over_documents(sample, [text, "_label"], "label int, words binary, lengths binary", hashed).collect()
    rows = [r for r in rows if r["words"]]
    marks = np.array([r["label"] for r in rows])
    if not len(rows) or marks.min() == marks.max():
        return ToxicityModel(np.zeros(FEATURES, np.float32), PRIOR)
    lengths = [np.frombuffer(r["lengths"], np.uint32) for r in rows]
    sentences = np.array([len(n) for n in lengths])
    first = np.cumsum(sentences) - sentences
    # Words of too few documents, or as common in clean ones, say nothing about toxicity.
    # Going document by document keeps the driver's memory near the size of what remains.
    held, guilty = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, np.int64)
    for row, mark in zip(rows, marks):
        present = np.unique(np.frombuffer(row["words"], np.uint32))
        held[present] += 1
        guilty[present] += mark
    useful = (held >= MIN_DOCUMENTS) & (guilty > 1.5 * held * marks.mean())
    kept_words, kept_sentences = [], []
    for row, start, own in zip(rows, first, lengths):
        words = np.frombuffer(row["words"], np.uint32)
        keep = useful[words]
        kept_words.append(words[keep])
        kept_sentences.append(np.repeat(np.arange(start, start + len(own)), own)[keep])
    words, sentence = np.concatenate(kept_words), np.concatenate(kept_sentences)
    total = int(sentences.sum())
    del rows, kept_words, kept_sentences
    names, words = np.unique(words, return_inverse=True)

    shrink = SHRINK / len(marks) ** 0.5

    def gradient(point):
        odds = np.bincount(sentence, point[:-1][words], minlength=total) + point[-1]
        clean = np.exp(-np.add.reduceat(_softplus(odds), first))
        blame = np.where(marks > 0, -clean / np.maximum(1 - clean, 1e-12), 1.0)
        slope = np.repeat(blame, sentences) / (1 + np.exp(-odds))
        by_word = np.bincount(words, slope[sentence], minlength=len(names)) / len(marks)
        return np.append(by_word + shrink * np.tanh(point[:-1] * 10), slope.sum() / len(marks))

    point = minimise(gradient, np.append(np.zeros(len(names)), PRIOR), STEPS, RATE)
    weights = np.zeros(FEATURES, np.float32)
    weights[names] = point[:-1]
    return ToxicityModel(weights, float(point[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text", blame: float = 0.3) -> DataFrame:
    """``score`` from 0 to 1 per document, and the sentences that reach ``blame`` on their own.

    ``offending`` lists start, end (code points, end exclusive) and score of
    each.  Null, empty and wordless texts have no sentence and score 0.
    """
    weights = documents.sparkSession.sparkContext.broadcast(model.weights)  # 1 MB, whatever the corpus
    schema = f"`{doc_id}` {dict(documents.dtypes)[doc_id]}, score double, offending array<struct<start:int,end:int,score:double>>"

    def score(rows):
        known: dict[str, float] = {}
        own = weights.value
        for value, key in rows:
            bags = _bags(value)
            odds = np.empty(len(bags))
            for i, (_, _, bag) in enumerate(bags):
                total = model.prior
                for word in bag:
                    weight = known.get(word)
                    if weight is None:
                        weight = known[word] = float(sum(own[f] for f in _word_features(word)))
                    total += weight
                odds[i] = total
            if len(known) > 150_000:
                known.clear()
            risk = _softplus(odds)
            bad = np.flatnonzero(risk >= -np.log1p(-blame))
            found = [{"start": bags[i][0], "end": bags[i][1], "score": float(-np.expm1(-risk[i]))} for i in bad]
            yield key, float(-np.expm1(-risk.sum())), found

    return over_documents(documents, [text, doc_id], schema, score)
