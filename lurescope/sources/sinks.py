"""Writers: the record topic (or a folder in its wire format) and result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ..schemas import RECORD, RECORD_COLUMNS


def record_values(records: DataFrame) -> DataFrame:
    """Each record as one JSON object in column ``value``, wire key names kept."""
    return records.select(F.to_json(F.struct(*RECORD_COLUMNS), {"ignoreNullFields": "false"}).alias("value"))


def publish_records(records: DataFrame, target: str, fmt: str = "text", options: dict | None = None) -> None:
    """Publish records as unkeyed UTF-8 JSON values.

    ``fmt='text'`` writes one value per line into folder ``target``;
    ``fmt='kafka'`` sends them to topic ``target`` (broker options in ``options``).
    """
    values = record_values(records)
    if fmt == "kafka":
        values.write.format("kafka").options(**(options or {})).option("topic", target).save()
    else:
        values.write.mode("overwrite").text(target)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Values written by ``publish_records`` to a folder."""
    return spark.read.text(path)


def parse_published(values: DataFrame) -> DataFrame:
    """Records parsed back from their JSON values."""
    return values.select(F.from_json("value", RECORD).alias("r")).select("r.*")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing was written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when none is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


def has_path(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
