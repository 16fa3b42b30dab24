"""Threat-feed indicators, indicator matching and alerting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.senders import parse_sender
from ..functions.text import strip_ws
from ..functions.urls import dot_suffixes, drop_trailing_dot

INDICATOR_TYPES = ["domain", "hostname", "url"]

# Host of a feed URL: after the first '://' and any userinfo, up to ':', '/', '?' or '#'.
FEED_URL_HOST = r"://(?:[^/?#]*@)?([^:/?#]*)"


def indicator_of(type_col, value_col):
    """The indicator a feed attribute yields, or NULL."""
    v = F.lower(strip_ws(value_col))
    host = F.when(
        type_col == "url", F.when(v.contains("://"), F.regexp_extract(v, FEED_URL_HOST, 1))
    ).otherwise(v)
    host = drop_trailing_dot(host)
    return F.when(type_col.isin(INDICATOR_TYPES) & (host != ""), host)


def feed_indicators(feed: DataFrame) -> DataFrame:
    """The lower-case domain indicator of every domain, hostname and url attribute that has one, live or deleted."""
    named = feed.where(F.col("type").isin(INDICATOR_TYPES))
    ind = named.select(indicator_of(F.col("type"), F.col("value")).alias("indicator"), "deleted", "first_seen")
    return ind.where(F.col("indicator").isNotNull())


def load_indicators(feed: DataFrame) -> DataFrame:
    """Distinct indicators of the live attributes."""
    return feed_indicators(feed).where(~F.col("deleted")).select("indicator").distinct()


def normalize_candidate(host):
    """Lower-case and drop one trailing dot."""
    return drop_trailing_dot(F.lower(host))


def match_candidates(candidates: DataFrame, indicators: DataFrame) -> DataFrame:
    """Distinct (source_mail, id, kind, host, indicator) matches.

    ``candidates`` has source_mail, id, kind, host.  A host matches when it
    equals an indicator or ends with '.' plus it: every dot-ending of the host
    is probed against the (broadcast, size-checked) indicator table by an
    equi-join, so no pair of host and indicator is ever enumerated.
    """
    c = candidates.select(
        "source_mail", "id", "kind", normalize_candidate(F.col("host")).alias("host")
    ).where(F.col("host").isNotNull() & (F.col("host") != ""))
    probes = c.select("*", F.explode(dot_suffixes(F.col("host"))).alias("_suffix"))
    ind = indicators.select(F.col("indicator"))
    return (
        probes.join(ind, probes["_suffix"] == ind["indicator"], "inner")
        .select("source_mail", "id", "kind", "host", "indicator")
        .distinct()
    )


def link_and_sender_candidates(linked: DataFrame, normalize: bool = True) -> DataFrame:
    """Candidates of linked messages: each link host (kind ``link``) and each
    sender domain (kind ``sender``)."""
    links = linked.select("source_mail", "id", F.lit("link").alias("kind"), F.explode("list_url_domains").alias("host"))
    senders = linked.select(
        "source_mail",
        "id",
        F.lit("sender").alias("kind"),
        F.explode(F.transform("from_values", lambda v: parse_sender(v, normalize=normalize)["domain_name"])).alias(
            "host"
        ),
    )
    return links.unionByName(senders)


def raise_alerts(matches: DataFrame, raised: DataFrame | None = None) -> DataFrame:
    """One alert per (source_mail, id) with matches, skipping those already raised."""
    alerts = matches.groupBy("source_mail", "id").agg(
        F.array_sort(F.collect_set("indicator")).alias("indicators"),
        F.count(F.lit(1)).alias("n_matches"),
    )
    if raised is not None:
        alerts = alerts.join(raised.select("source_mail", "id"), ["source_mail", "id"], "left_anti")
    return alerts
