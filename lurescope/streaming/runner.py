"""Starting micro-batch jobs and laying out their per-batch output."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import is_missing_path


def batch_dir(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch; a replayed batch overwrites its own folder."""
    return os.path.join(root, f"batch={batch_id:012d}")


def earlier_batches(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty when there are none)."""
    try:
        df = spark.read.parquet(root)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)
    return df.where(F.col("batch") < batch_id).select(*schema.fieldNames())


def all_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Rows written by every batch so far."""
    try:
        return spark.read.parquet(root).select(*schema.fieldNames())
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside keep what they remember in RocksDB, as keys of all mail don't fit in memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def run_micro_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Run ``handle(batch, batch_id)`` on each micro-batch until the input is drained.

    ``every`` sets a processing-time trigger (as a service would run it); by
    default an available-now trigger processes what is there and stops.  The
    checkpoint records progress, so a restart resumes after the last
    committed batch and a batch cut short is run again with the same id.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).outputMode(output_mode)
    with state_on_disk(stream.sparkSession):
        query = (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
    if every:
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
