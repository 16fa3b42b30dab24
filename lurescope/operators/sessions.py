"""Activity sessions split by quiet gaps, computed without sorting a whole key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(events: DataFrame, key: str, ts_ms: str, gap_ms: int) -> DataFrame:
    """``key, session_start_ms, session_last_ms, n`` for runs where each event is
    less than ``gap_ms`` after the previous one.

    Events are cut into time buckets of ``gap_ms``.  An event's predecessor
    within the gap lies in its own bucket or the previous one, so session
    starts are found by ordering within (key, bucket) and looking only at the
    previous bucket's last time.  A session that spans buckets takes its start
    from a running "last start" over one summary row per (key, bucket).  A key
    with a large share of all events is therefore spread over many tasks; the
    only per-key ordering is over bucket summaries, bounded by the time span.
    """
    b = F.floor(F.col(ts_ms) / F.lit(gap_ms)).cast("bigint")
    ev = events.select(F.col(key).alias("k"), F.col(ts_ms).alias("t"), b.alias("b"))
    in_bucket = Window.partitionBy("k", "b").orderBy("t")
    ev = ev.withColumn("prev", F.lag("t").over(in_bucket))
    last = ev.groupBy("k", "b").agg(F.max("t").alias("bucket_last"))
    prev_bucket = last.select("k", (F.col("b") + 1).alias("b"), F.col("bucket_last").alias("prev_bucket_last"))
    ev = ev.join(prev_bucket, ["k", "b"], "left")
    prior = F.coalesce(F.col("prev"), F.col("prev_bucket_last"))
    ev = ev.withColumn("is_start", prior.isNull() | (F.col("t") - prior >= gap_ms))
    ev = ev.withColumn("start_here", F.max(F.when(F.col("is_start"), F.col("t"))).over(in_bucket))
    summary = ev.groupBy("k", "b").agg(F.max(F.when(F.col("is_start"), F.col("t"))).alias("last_start"))
    across = Window.partitionBy("k").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("carry", F.last("last_start", ignorenulls=True).over(across)).select("k", "b", "carry")
    ev = ev.join(summary, ["k", "b"]).withColumn("session_start_ms", F.coalesce("start_here", "carry"))
    return ev.groupBy(F.col("k").alias(key), "session_start_ms").agg(
        F.max("t").alias("session_last_ms"), F.count(F.lit(1)).alias("n")
    )
