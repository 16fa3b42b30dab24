"""What the text operators share: reading tables, words, and Arrow loops over documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space, the only characters that separate words.
SPACES = " \t\n\r\x0b\x0c"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a split that no rerun or new row changes."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % divisor


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z (only) in lower case; none for a null text."""
    return text.encode().lower().split() if text else []


class Numbering(dict):
    """Numbers words from 0 in the order in which they are first looked up."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number


def in_slices(*columns: pa.Array) -> Iterator:
    """The values of Arrow columns as Python ones, of which few exist at a time; tuples for several columns."""
    for start in range(0, len(columns[0]), 256):
        lists = [c.slice(start, 256).to_pylist() for c in columns]
        yield from zip(*lists) if len(lists) > 1 else lists[0]


def over_documents(
    df: DataFrame,
    columns: list[str],
    schema: str,
    rows: Callable[[Iterator[tuple]], Iterable[tuple]],
    rows_per_batch: int = 1024,
) -> DataFrame:
    """``rows`` applied to the documents of each partition, as tuples of ``columns``.

    ``rows`` gets an iterator over the whole partition and yields tuples that
    match ``schema``; results leave in small Arrow batches, so neither side
    holds more than one batch.
    """
    target = df.sparkSession.createDataFrame([], schema).schema

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(target)

        def documents():
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    part = batch.slice(start, 256)
                    yield from zip(*(c.to_pylist() for c in part.columns))

        def packed(held):
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

        held = []
        for row in rows(documents()):
            held.append(row)
            if len(held) == rows_per_batch:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    return df.select(*columns).mapInArrow(run, target)
