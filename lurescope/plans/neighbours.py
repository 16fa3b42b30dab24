"""Near misses of known indicators: one-edit lookalike hosts, and rescans after feed updates."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.threats import load_indicators, match_candidates
from ..sources.alert_table import AlertTable
from .common import linked_messages, run_dir, tables
from .tables import load_formatted


def _deletion_keys(s: Column) -> Column:
    """The string with no character removed (position 0) and with each one removed (its 1-based position)."""
    n = F.length(s)
    dels = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.struct(i.alias("pos"), F.concat(s.substr(F.lit(1), i - 1), s.substr(i + 1, n)).alias("key")),
    )
    whole = F.array(F.struct(F.lit(0).alias("pos"), s.alias("key")))
    return F.concat(whole, F.filter(dels, lambda d: n > 0))


def lookalike_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Hosts exactly one edit away from an indicator that they do not match.

    Candidates come from a symmetric-deletion index: two strings at edit
    distance 1 share a key (the shorter one equals the longer with one
    character removed, or both are equal after removing the same position),
    so host/indicator pairs are found with an equi-join on the key, then
    verified with ``levenshtein``.
    """
    hm = linked_messages(spark, root).select("source_mail", "id", F.explode("list_url_domains").alias("host"))
    hosts = hm.groupBy("host").agg(F.count(F.lit(1)).alias("n_messages"))
    inds = load_indicators(tables(spark, root).feed)
    hk = hosts.select("host", "n_messages", F.explode(_deletion_keys(F.col("host"))).alias("k"))
    ik = inds.select("indicator", F.explode(_deletion_keys(F.col("indicator"))).alias("k"))
    hk = hk.select("host", "n_messages", F.col("k.pos").alias("hpos"), F.col("k.key").alias("key"))
    ik = ik.select("indicator", F.col("k.pos").alias("ipos"), F.col("k.key").alias("key"))
    j = hk.join(ik, "key").where(
        (F.col("hpos") == F.col("ipos")) | (F.col("hpos") == 0) | (F.col("ipos") == 0)
    )
    pairs = j.select("host", "indicator", "n_messages").distinct()
    matches = (F.col("host") == F.col("indicator")) | F.col("host").endswith(F.concat(F.lit("."), F.col("indicator")))
    return pairs.where(~matches & (F.levenshtein("host", "indicator") == 1))


# Indicators first seen before this time are the ones alerts were already raised for.
OLD_INDICATORS_BEFORE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def rescan_formatted_for_alerts(spark: SparkSession, root: str, out: str | None = None, before: dt.datetime = OLD_INDICATORS_BEFORE) -> DataFrame:
    """Recheck stored mail against all indicators; alert only messages not alerted before.

    Messages matching an indicator first seen before ``before`` count as
    already raised.  New alerts are added to the alerts table.
    """
    out = run_dir(spark, "rescan", out)
    t = tables(spark, root)
    f = load_formatted(spark, root, out).read()
    cands = f.select("source_mail", "id", F.lit("link").alias("kind"), F.explode_outer("list_url_domains").alias("host")).unionByName(
        f.select("source_mail", "id", F.lit("link").alias("kind"), F.col("domain_name").alias("host"))
    )
    cands = cands.where(F.col("host").isNotNull() & (F.col("host") != ""))
    all_inds = load_indicators(t.feed)
    feed_old = t.feed.where(F.col("first_seen") < F.lit(before))
    old_inds = load_indicators(feed_old)
    matches = match_candidates(cands, all_inds).select("source_mail", "id", "host", "indicator").distinct()
    already = match_candidates(cands, old_inds).select("source_mail", "id").distinct()
    # NULL source_mail is a key of its own; compare keys null-safely.
    alerts = matches.groupBy("source_mail", "id").agg(
        F.array_sort(F.collect_set("indicator")).alias("indicators"), F.count(F.lit(1)).alias("n_matches")
    )
    cond = alerts["source_mail"].eqNullSafe(already["source_mail"]) & (alerts["id"] == already["id"])
    table = AlertTable(spark, os.path.join(out, "alerts"))
    table.add(alerts.join(already, cond, "left_anti"))
    return table.in_force()
