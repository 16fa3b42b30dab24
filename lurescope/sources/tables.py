"""Readers for the input tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import MESSAGE, TABLE_SCHEMAS, message_schema, part_levels


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def table_schema(spark: SparkSession, path: str, name: str) -> T.StructType:
    """The declared schema of a table; that of messages as deep as the parts stored at ``path``."""
    declared = TABLE_SCHEMAS[name]
    if declared is not MESSAGE:
        return declared
    try:
        return message_schema(part_levels(spark.read.parquet(path).schema))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return declared  # no files yet


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    path = table_path(root, name)
    return spark.read.schema(table_schema(spark, path, name)).parquet(path)


def read_mail(spark: SparkSession, root: str, *names: str) -> DataFrame:
    """Several message exports as one table, as deep as the deepest."""
    paths = [table_path(root, name) for name in names]
    schema = max((table_schema(spark, path, name) for path, name in zip(paths, names)), key=part_levels)
    mail = spark.read.schema(schema).parquet(paths[0])
    for path in paths[1:]:
        mail = mail.unionByName(spark.read.schema(schema).parquet(path))
    return mail


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table with its declared schema.

    The file source tracks which files it has read in the query checkpoint, so
    new export files are picked up once and a restart resumes where it stopped.
    A table stored as a single file is read through a glob so the source can
    list it.
    """
    path = table_path(root, name)
    if os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(table_schema(spark, path, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class Tables:
    """The input tables of one export folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def union_mailboxes(exports: dict[str, DataFrame]) -> DataFrame:
    """One message table from per-mailbox exports, each row tagged with its mailbox."""
    frames = [df.withColumn("source_mail", F.lit(box)) for box, df in exports.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def read_mailbox_exports(spark: SparkSession, folder: str, mailboxes: DataFrame) -> DataFrame:
    """Messages of the enabled ``mailboxes`` from one export per mailbox, ``<folder>/source_mail=<address>``.

    The folder name alone says whose mail it is; characters that a path can't
    hold are escaped as Spark writes them, and an empty address has Spark's name
    for no value.  Only exports of enabled mailboxes are read, and a mailbox
    without an export gives no rows.
    """
    mail = spark.read.schema(table_schema(spark, folder, "messages")).parquet(folder)
    enabled = mailboxes.where("enabled").select("source_mail").distinct()
    unnamed = mail.where("source_mail IS NULL").withColumn("source_mail", F.lit(""))
    # Joins on the folder's own value, so that Spark skips the other folders.
    return mail.join(enabled, "source_mail", "left_semi").unionByName(unnamed.join(enabled, "source_mail", "left_semi"))


def landing_from_topic(topic_rows: DataFrame) -> DataFrame:
    """Landing rows from Kafka source rows (value, offset, partition, timestamp)."""
    return topic_rows.select(
        F.col("value").cast("string").alias("record_content"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("partition").cast("int").alias("partition"),
        F.col("timestamp").alias("received_at"),
    )


def stream_landing(
    spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None, max_files: int | None = None
) -> DataFrame:
    """The records topic as a stream of landing rows.

    ``fmt='kafka'`` subscribes to topic ``source`` (broker settings in
    ``options``); otherwise ``source`` is a folder of landed tables.  On a real
    topic, offsets only order records within a partition, so pass the broker
    time as the upsert order when records of one message can land in several
    partitions.
    """
    if fmt == "kafka":
        rows = spark.readStream.format("kafka").options(**(options or {})).option("subscribe", source).load()
        return landing_from_topic(rows)
    return stream_table(spark, source, "landing", max_files)
