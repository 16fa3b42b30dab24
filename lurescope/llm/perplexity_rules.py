"""Quality rules: word, symbol and repetition counts, and a perplexity band for each language.

The perplexity comes from a modified Kneser-Ney model of the characters inside
words (three characters of context), counted over all documents and kept in
sorted hash arrays.  Characters tell made-up strings, markup and shouting from
prose without needing to have seen a word before, and the model stays small
however many different words a corpus has.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import Scratch
from .hash_arrays import BLOCK, PairModel, build_pair_model, pair_blocks
from .texts import SPACES, Numbering, over_documents

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# On either side a band reaches beyond the quartile of its language by this many
# times twice the distance from the median to that quartile, and at least this
# far in log10 perplexity per character.
BAND_RANGES = 2.5
BAND_FLOOR = 0.02

# What a worker turns into characters at a time: different words to count, words to score.
COUNT_AT_ONCE, SCORE_AT_ONCE = 200_000, 1_000_000
_CONTEXT = 3


def _mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that they spread evenly over shards."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values and each value's place among them; only the few distinct ones are sorted."""
    places, found = pd.factorize(values)
    order = np.argsort(found)
    rank = np.empty(len(found), np.int64)
    rank[order] = np.arange(len(found))
    return found[order], rank[places]


def _character_pairs(words: list[bytes]):
    """Each character of each word, and the space after it, with the hash of the three before it.

    Returns the sorted hashes, places of contexts and characters in them, and
    where each word begins.
    """
    pad = " " * _CONTEXT
    texts = [w.decode("utf-8", "replace") for w in words]
    points = np.frombuffer("".join(f"{pad}{t} " for t in texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    begins = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + np.repeat(np.arange(1, len(texts) + 1) * _CONTEXT, lengths)
    contexts = points[at - 3] << np.uint64(42) | points[at - 2] << np.uint64(21) | points[at - 1]
    (contexts, context_places), (symbols, symbol_places) = _distinct(contexts), _distinct(points[at])
    hashes, places = np.unique(np.concatenate([_mixed(contexts), _mixed(symbols)]), return_inverse=True)
    return hashes, places[: len(contexts)][context_places], places[len(contexts) :][symbol_places], begins, lengths


def fit_character_model(documents: DataFrame, text: str = "text", shards: int | None = None) -> PairModel:
    """Counts the characters of all words of all documents, each word once for each document.

    So a text that is full of a separator or of the same marks hardly makes them likelier.
    """
    shards = shards or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks(counts: Counter):
        hashes, contexts, symbols, _, lengths = _character_pairs(list(counts))
        times = np.repeat(np.fromiter(counts.values(), np.int64, len(counts)), lengths)
        pairs, places = _distinct(contexts << 32 | symbols)
        # Sums of whole numbers, exact below 2**53.
        totals = np.bincount(places, times, len(pairs)).astype(np.int64)
        return pair_blocks(hashes, pairs >> 32, pairs & 0xFFFFFFFF, totals, shards)

    def count(rows):
        counts = Counter()
        for (value,) in rows:
            counts.update(set((value or "").encode().split()))
            if len(counts) > COUNT_AT_ONCE:
                yield from blocks(counts)
                counts.clear()
        if counts:
            yield from blocks(counts)

    return build_pair_model(over_documents(documents, [text], BLOCK, count, rows_per_batch=64), shards, "character_model")


def _repeated_words(words: np.ndarray) -> int:
    """How many words, given as 32-bit numbers, lie in a three-word window that the text holds twice or more."""
    if len(words) < 4:
        return 0
    words = words.astype(np.int64)
    pairs = words[:-1] << 32 | words[1:]
    ordered = np.sort(pairs)
    if (ordered[1:] != ordered[:-1]).all():
        return 0
    _, pairs = np.unique(pairs, return_inverse=True)
    _, windows, times = np.unique(pairs[:-1] << 32 | words[2:], return_inverse=True, return_counts=True)
    again = times[windows] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def _duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def measure_texts(
    documents: DataFrame, model: PairModel, doc_id: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Counts for the plain rules, and log10 perplexity per character (null without a word)."""
    kinds = dict(documents.dtypes)
    schema = (
        f"`{doc_id}` {kinds[doc_id]}, lang {kinds[lang]}, n_words bigint, word_chars bigint, n_symbols bigint, "
        "n_dup_lines bigint, n_repeat_words bigint, log_perplexity double"
    )
    symbols = re.compile(f"[{re.escape(SYMBOLS)}]")

    def scored(numbers: Numbering, held: list):
        hashes, contexts, characters, begins, _ = _character_pairs(list(numbers))
        pairs, inverse = _distinct(contexts << 32 | characters)
        logs = model.log10_pairs(hashes, model.context_stats(hashes), pairs >> 32, pairs & 0xFFFFFFFF)[inverse]
        by_word = np.add.reduceat(logs, begins)
        for row, own, chars in held:
            yield *row, float(-by_word[own].sum() / (chars + len(own))) if len(own) else None

    def measure(rows):
        numbers, held, size = Numbering(), [], 0
        for value, key, language in rows:
            value = value or ""
            words = value.encode().split()
            own = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
            chars = len(value) - sum(map(value.count, SPACES))
            n_symbols = len(symbols.findall(value))
            row = (key, language, len(words), chars, n_symbols, _duplicate_lines(value), _repeated_words(own))
            held.append((row, own, chars))
            size += len(words)
            if size > SCORE_AT_ONCE:
                yield from scored(numbers, held)
                numbers, held, size = Numbering(), [], 0
        if numbers:
            yield from scored(numbers, held)
        else:
            yield from ((*row, None) for row, _, _ in held)

    return over_documents(documents, [text, doc_id, lang], schema, measure)


def apply_quality_rules(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """One row per document with its counts, perplexity, band and verdict.

    ``base_failed`` marks texts under 50 words or with over half of their
    words in repeated three-word windows.  The others set their language's
    band, in which copies count once, and are kept if they lie within it.
    A null language is a language of its own; a null text has no words.
    """
    spark = documents.sparkSession
    measured = measure_texts(documents, fit_character_model(documents, text), doc_id, text, lang).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    measured = Scratch(spark, "quality_rules").keep(measured)
    quartiles = (
        measured.where(~F.col("base_failed"))
        .select("lang", "n_words", "log_perplexity")
        .distinct()
        .groupBy("lang")
        .agg(F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 1000).alias("q"))
    )
    lowest, middle, highest = (F.col("q")[i] for i in range(3))
    below, above = (F.greatest(2 * BAND_RANGES * side, F.lit(BAND_FLOOR)) for side in (middle - lowest, highest - middle))
    bands = quartiles.select(F.col("lang").alias("_lang"), (lowest - below).alias("lower"), (highest + above).alias("upper"))
    within = F.coalesce(F.col("log_perplexity").between(F.col("lower"), F.col("upper")), F.lit(False))
    # One band per language: a few hundred rows.
    return (
        measured.join(F.broadcast(bands), measured["lang"].eqNullSafe(bands["_lang"]), "left")
        .withColumn("kept", ~F.col("base_failed") & within)
        .drop("_lang")
    )
