"""Word-level language model: how likely is each document's text?

An interpolated modified Kneser-Ney bigram model, counted over all training
documents and kept in sorted hash arrays (see ``hash_arrays``), scores every
document.  A text is its words in lower case (A-Z only) and then one end mark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hash_arrays import BLOCK, PairModel, build_pair_model, pair_blocks
from .texts import Numbering, lower_words, over_documents

# A word holds no white space, so these two can't be words.
START, END = b" start", b" end"

# Tokens that a worker numbers and sorts at a time; bounds its memory.
COUNT_AT_ONCE, SCORE_AT_ONCE = 4_000_000, 1_000_000


def _hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64)


def _numbered(documents: Iterator[tuple], at_once: int):
    """Groups of documents: the numbering, their tokens' numbers (start mark first) and (key columns, length) each."""
    words, parts, keys, size = Numbering({START: 0, END: 1}), [], [], 0
    for text, *key in documents:
        tokens = lower_words(text)
        own = np.empty(len(tokens) + 2, np.int64)
        own[0], own[-1] = 0, 1
        own[1:-1] = np.fromiter(map(words.__getitem__, tokens), np.int64, len(tokens))
        parts.append(own)
        keys.append((key, len(own)))
        size += len(own)
        if size >= at_once:
            yield words, np.concatenate(parts), keys
            words, parts, keys, size = Numbering({START: 0, END: 1}), [], [], 0
    if parts:
        yield words, np.concatenate(parts), keys


def fit_language_model(documents: DataFrame, text: str = "text", shards: int | None = None) -> PairModel:
    """Counts all word pairs of ``documents`` (null text: only an end mark)."""
    shards = shards or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(rows):
        for words, tokens, _ in _numbered(rows, COUNT_AT_ONCE):
            pairs = np.flatnonzero(tokens[1:] != 0)
            yield from pair_blocks(_hashes(words), tokens[pairs], tokens[pairs + 1], None, shards)

    return build_pair_model(over_documents(documents, [text], BLOCK, count, rows_per_batch=16), shards, "language_model")


def score_texts(documents: DataFrame, model: PairModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: token counts, the add-one unigram score and the model's score, both log10 of a probability.

    ``n_known`` counts tokens (the end mark included) that training saw;
    ``perplexity`` is per token.  A null or empty text is one end mark.  With
    no training documents every token is equally unlikely.
    """
    key_type = dict(documents.dtypes)[doc_id]
    schema = f"`{doc_id}` {key_type}, n_tokens bigint, n_known bigint, base_score double, score double"

    def score(rows):
        for words, tokens, keys in _numbered(rows, SCORE_AT_ONCE):
            hashes = _hashes(words)
            order = np.argsort(hashes)
            hashes = hashes[order]
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            stats = model.context_stats(hashes)
            # Every token but the end mark is the context of the next one, and texts have one start and one end each.
            seen = stats[:, 0].astype(float)
            seen[place[1]] = seen[place[0]]
            base = np.log10((seen + 1) / (model.total + model.distinct + 1))
            tokens = place[tokens]
            at = np.flatnonzero(tokens != place[0])
            pairs, inverse = np.unique(tokens[at - 1] << 32 | tokens[at], return_inverse=True)
            logs = model.log10_pairs(hashes, stats, pairs >> 32, pairs & 0xFFFFFFFF)[inverse]
            lengths = np.array([n for _, n in keys]) - 1
            starts = np.cumsum(lengths) - lengths
            columns = (np.add.reduceat(x, starts).tolist() for x in ((seen > 0)[tokens[at]].astype(np.int64), base[tokens[at]], logs))
            for (key, _), n, known, plain, own in zip(keys, lengths.tolist(), *columns):
                yield *key, n, known, plain, own

    scored = over_documents(documents, [text, doc_id], schema, score)
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
