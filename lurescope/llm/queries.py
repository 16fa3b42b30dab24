"""Jobs over the text tables: each takes ``(spark, folder)`` and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .balancing import mix_sources, share_targets
from .bottom_k import fingerprint_text, resemblance, with_edited_neighbour
from .graded_quality import fit_grades, score_grades
from .histogram_sort import shard_by_bytes
from .language_model import fit_language_model, score_texts
from .mixture_packing import pack_documents
from .perplexity_rules import apply_quality_rules
from .personal_data import KINDS, find_personal_data, span_text
from .piece_encoding import encoding_digests
from .simhash import near_duplicate_groups
from .texts import id_remainder, read_table
from .toxicity import fit_toxicity, score_toxicity


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learnt from six of seven documents."""
    documents = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 7) == 2
    model = fit_language_model(documents.where(~held_out))
    return score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score", "perplexity",
    )


def check_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it reads like its language."""
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "log_perplexity", "lower", "upper",
    )


def score_toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three of four documents, and where it lies."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = id_remainder("doc_id", 4) == 2
    scored = score_toxicity(documents, fit_toxicity(documents, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "offending"
    )


def quality_ratings(labels: DataFrame) -> DataFrame:
    """Grades from the two labels: 0 poor, 1 readable but toxic, 2 good; null without a quality label."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") > 0, 1).otherwise(2))
    return labels.select("doc_id", grade.alias("grade"))


def grade_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is more likely readable than poor."""
    documents = read_table(spark, folder, "documents")
    model = fit_grades(documents, quality_ratings(read_table(spark, folder, "labels")))
    return score_grades(documents, model).withColumn("kept", F.col("at_least")[0] >= 0.5)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the first document of its group of near copies."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the text they decode to.

    The model file is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoding_digests(read_table(spark, folder, "documents"), model_file)


def find_personal_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of strict finds, and the spans with what context adds."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.col("base")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
        span_text(F.array_sort(F.concat("base", "found"))).alias("spans"), F.size("found").cast("long").alias("n_added"),
    )


def shard_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    placed = shard_by_bytes(read_table(spark, folder, "documents").select("doc_id", "text"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def fingerprint_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Bottom-k fingerprints of every document and of an edited copy whose end comes from the next document."""
    compared = with_edited_neighbour(read_table(spark, folder, "documents"))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text("sketch").alias("fingerprint"), fingerprint_text("edited_sketch").alias("edited_fingerprint"),
        resemblance("sketch", "edited_sketch").alias("near_edited"), resemblance("sketch", "next_sketch").alias("near_next"),
    )


def mix_text_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix takes of every document, its sources weighing 5, 2, 1 in turn."""
    return mix_sources(read_table(spark, folder, "documents"), share_targets, "doc_id").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "rate"
    )


def pack_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into pieces of 2048-token sequences, all mixed like the whole table.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack_documents(read_table(spark, folder, "documents"), rank_file)
    return packed.select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"), F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "source",
    )
