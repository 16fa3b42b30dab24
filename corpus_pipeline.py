"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all rows that the stage
before kept, and is written as Parquet before the next one reads it.  All but
the last return the columns of ``documents``.

In every stage a null text counts as empty, null and repeated ids are ids like
any other, further columns pass through under any name, and an empty table
gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.llm.balancing import mix_sources, share_targets
from lurescope.llm.graded_quality import fit_grades, grade_chances
from lurescope.llm.personal_data import mask_personal_data
from lurescope.llm.piece_encoding import encode_documents
from lurescope.llm.queries import quality_ratings
from lurescope.llm.simhash import near_duplicate_groups
from lurescope.llm.texts import read_table
from lurescope.sources.workspace import Scratch

# Rows that a Python worker gets at once; with whole texts the usual 10,000 take too much memory.
ROWS_AT_ONCE = 1000


def with_places(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``place, row``: every row of ``docs`` with where it is stored, as its id may be null or repeated.

    Rows that don't come straight from files are written first.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    try:
        stored = docs.metadataColumn("_metadata")
        docs.select(stored)
    except AnalysisException:
        docs = Scratch(spark, "placed").keep(docs)
        stored = docs.metadataColumn("_metadata")
    place = F.struct(stored["file_path"].alias("file"), stored["row_index"].alias("number"))
    return docs.select(place.alias("place"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))


def keep_readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are more likely poor than readable, by the ratings in ``labels``.

    A text without words is judged like any other; without ratings all stay.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    model = fit_grades(docs, quality_ratings(read_table(spark, folder, "labels")))
    return docs.where(grade_chances(model, F.col("text"))[0] >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest id, null last."""
    rows = with_places(spark, docs)
    key = F.struct(F.col("row.doc_id").isNull().alias("missing"), F.col("row.doc_id").alias("doc_id"), "place")
    groups = near_duplicate_groups(rows.select(key.alias("key"), F.col("row.text").alias("text")), "key")
    extra = groups.where("key.place != component_id.place").select("key.place")
    # Places compress to small files but not in memory, so they must not pass through the driver.
    return rows.join(Scratch(spark, "copies").keep(extra).hint("merge"), "place", "left_anti").select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts the kind of each personal identifier in its place; a null text stays null."""
    masked = mask_personal_data(with_places(spark, docs).withColumn("text", F.col("row.text")), "place")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return masked.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or drops documents so that each source gets its share of words; those without a word go."""
    rows = with_places(spark, docs)
    # Places depend on how files were written; what a row holds does not.
    content = F.xxhash64("row.doc_id", "row.text").alias("content")
    marked = rows.select("place", F.col("row.text").alias("text"), F.col("row.source").alias("source"), content)
    copies = mix_sources(marked, share_targets, "place", spread="content").where("copies > 0").select("place", "copies")
    return rows.join(copies, "place").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with begin and end ids, which are all that an empty text has."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_readable),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_to_targets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs, before = scratch.keep(stage(spark, docs, folder)), docs
        scratch.drop(before)
    return docs
