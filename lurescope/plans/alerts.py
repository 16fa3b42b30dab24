"""Phishing detection: indicators, matches, alerts and alert reports."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.records import DETECTION, resolve_links, usable_messages
from ..operators.threats import link_and_sender_candidates, load_indicators, match_candidates, raise_alerts
from ..schemas import INDICATORS, MATCHES
from ..sources.alert_table import AlertTable
from ..sources.sinks import write_table
from .common import run_dir, tables


def load_indicator_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the distinct indicators of the threat feed and return them."""
    out = run_dir(spark, "indicators", out)
    write_table(load_indicators(tables(spark, root).feed), os.path.join(out, "indicators"))
    return spark.read.schema(INDICATORS).parquet(os.path.join(out, "indicators"))


@dataclass
class Detection:
    """The frames of one detection pass over a message export."""

    checked: DataFrame  # usable inbox messages with resolved links (detection options)
    rejected: DataFrame
    indicators: DataFrame
    matches: DataFrame


def detect(
    spark: SparkSession, root: str, materialize: bool = False, messages: DataFrame | None = None, indicators: DataFrame | None = None
) -> Detection:
    """Match usable inbox mail (by default ``messages`` of ``root``) against indicators (by default the live ones of its feed).

    Detection reads nested parts, gives bare www. links a host and parses
    senders leniently; base domains are not used for matching.
    """
    t = tables(spark, root)
    good, rejected = usable_messages(t.messages if messages is None else messages, DETECTION, materialize)
    checked = resolve_links(good, t.redirects, None, DETECTION)
    indicators = load_indicators(t.feed) if indicators is None else indicators
    matches = match_candidates(link_and_sender_candidates(checked), indicators)
    return Detection(checked, rejected, indicators, matches)


def raise_phishing_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flagship job: alert each inbox message whose link hosts or sender domain
    belong to a known phishing domain.

    Writes the indicators, the matches (kind, host, indicator), the rejected
    messages, and adds to the alerts table only alerts not in force there.
    Returns the alerts in force.
    """
    out = run_dir(spark, "alerts", out)
    d = detect(spark, root, materialize=True)
    write_table(d.indicators, os.path.join(out, "indicators"))
    write_table(d.rejected, os.path.join(out, "rejected"))
    write_table(d.matches, os.path.join(out, "matches"))
    matches = spark.read.schema(MATCHES).parquet(os.path.join(out, "matches"))
    table = AlertTable(spark, os.path.join(out, "alerts"))
    table.add(raise_alerts(matches))
    return table.in_force()


def match_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Every (message, kind, host, indicator) match behind the alerts."""
    return detect(spark, root).matches


def alerts_frame(d: Detection) -> DataFrame:
    return raise_alerts(d.matches)


def alerts_per_mailbox_day(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per mailbox and local (Asia/Kolkata) receive day."""
    d = detect(spark, root)
    alerts = alerts_frame(d).join(d.checked.select("source_mail", "id", "received"), ["source_mail", "id"])
    return (
        alerts.select("source_mail", F.substring("received", 1, 10).alias("day"), "id", F.explode("indicators").alias("ind"))
        .groupBy("source_mail", "day")
        .agg(F.count_distinct("id").alias("n_alerts"), F.count_distinct("ind").alias("n_indicators"))
    )


def indicator_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per matched indicator: messages, mailboxes, messages per kind, first and last receipt."""
    d = detect(spark, root)
    m = d.matches.join(d.checked.select("source_mail", "id", "received"), ["source_mail", "id"])
    msg = F.struct("source_mail", "id")
    return m.groupBy("indicator").agg(
        F.count_distinct(msg).alias("n_messages"),
        F.count_distinct("source_mail").alias("n_mailboxes"),
        F.count_distinct(F.when(F.col("kind") == "link", msg)).alias("n_link_messages"),
        F.count_distinct(F.when(F.col("kind") == "sender", msg)).alias("n_sender_messages"),
        F.min("received").alias("first_received"),
        F.max("received").alias("last_received"),
    )


def mailbox_alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per mailbox: checked messages, alerts and the alert rate."""
    d = detect(spark, root)
    flagged = alerts_frame(d).select("source_mail", "id", F.lit(1).alias("_a"))
    j = d.checked.select("source_mail", "id").join(flagged, ["source_mail", "id"], "left")
    return (
        j.groupBy("source_mail")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.count("_a").alias("n_alerts"))
        .withColumn("alert_rate", F.col("n_alerts") / F.col("n_messages"))
    )


def _sender_rows(d: Detection, field: str) -> DataFrame:
    from ..functions.senders import parse_sender

    return d.checked.select(
        "source_mail",
        "id",
        F.explode(F.transform("from_values", lambda v: F.lower(parse_sender(v, normalize=True)[field]))).alias(field),
    ).where(F.col(field) != "")


def sender_domain_alert_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per normalized sender domain: checked messages and how many were alerted."""
    d = detect(spark, root)
    flagged = alerts_frame(d).select("source_mail", "id", F.lit(1).alias("_a"))
    s = _sender_rows(d, "domain_name").distinct().join(flagged, ["source_mail", "id"], "left")
    return (
        s.groupBy(F.col("domain_name").alias("domain"))
        .agg(F.count(F.lit(1)).alias("n_messages"), F.count("_a").alias("n_alerted"))
        .withColumn("alert_share", F.col("n_alerted") / F.col("n_messages"))
    )


def repeat_offender_senders(spark: SparkSession, root: str) -> DataFrame:
    """Sender addresses whose mail raised alerts in two or more mailboxes."""
    d = detect(spark, root)
    flagged = alerts_frame(d).select("source_mail", "id")
    s = _sender_rows(d, "email_address").join(flagged, ["source_mail", "id"], "inner")
    return (
        s.groupBy("email_address")
        .agg(
            F.count_distinct("source_mail").alias("n_mailboxes"),
            F.count_distinct(F.struct("source_mail", "id")).alias("n_alerts"),
        )
        .where(F.col("n_mailboxes") >= 2)
    )


def thread_alert_spread(spark: SparkSession, root: str) -> DataFrame:
    """Threads holding an alerted message, with how many of their messages are alerted."""
    d = detect(spark, root)
    t = tables(spark, root)
    threads = t.messages.groupBy("source_mail", "id").agg(F.min("threadId").alias("threadId"))
    flagged = alerts_frame(d).select("source_mail", "id", F.lit(1).alias("_a"))
    j = threads.join(flagged, ["source_mail", "id"], "left")
    return (
        j.groupBy("source_mail", "threadId")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.count("_a").alias("n_alerted"))
        .where(F.col("n_alerted") > 0)
    )


def alert_digest_per_owner(spark: SparkSession, root: str) -> DataFrame:
    """Per mailbox owner: the alerts of their enabled mailboxes, ready to send.

    One row per owner with at least one alert: the alerted mailboxes and their
    number, n_alerts alerted messages, and the distinct indicators behind them.
    Mail of disabled or unlisted mailboxes is left out.
    """
    d = detect(spark, root)
    owners = tables(spark, root).mailboxes.where(F.col("enabled")).select("source_mail", "owner_name")
    alerted = alerts_frame(d).join(owners, "source_mail")
    hits = alerted.select("owner_name", "source_mail", "id", F.explode("indicators").alias("indicator"))
    return hits.groupBy("owner_name").agg(
        F.array_sort(F.collect_set("source_mail")).alias("mailboxes"),
        F.count_distinct("source_mail").alias("n_mailboxes"),
        F.count_distinct("source_mail", "id").alias("n_alerts"),
        F.array_sort(F.collect_set("indicator")).alias("indicators"),
    )
