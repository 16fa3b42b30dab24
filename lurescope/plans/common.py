"""Shared building blocks of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.records import ExtractOptions, build_records, records_from_links, resolve_links, usable_messages
from ..sources.tables import Tables
from ..sources.workspace import new_run_dir


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Most reports need links and hosts, but not base domains, which cost a join for each link.
HOSTS_ONLY = ExtractOptions(base_domains=False)


def mail_records(spark: SparkSession, root: str, options: ExtractOptions = HOSTS_ONLY, keep=()) -> DataFrame:
    """Records of every usable inbox message of the export in ``root``."""
    t = tables(spark, root)
    records, _ = build_records(t.messages, t.redirects, t.suffix_rules, options, keep, materialize=options.base_domains)
    return records


def linked_messages(spark: SparkSession, root: str, options: ExtractOptions = HOSTS_ONLY) -> DataFrame:
    """One row per usable inbox message with its resolved link lists (no sender explode)."""
    t = tables(spark, root)
    good, _ = usable_messages(t.messages, options, materialize=options.base_domains)
    return resolve_links(good, t.redirects, t.suffix_rules, options)


def received_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per usable inbox message with its links as they stand in the body.

    Resolving never changes the number of links, so this is enough to count
    them, and reads neither redirects nor suffix rules.
    """
    good, _ = usable_messages(tables(spark, root).messages)
    none = F.array().cast("array<string>")
    return good.withColumns({"list_urls": F.coalesce("raw_urls", none), "list_url_domains": none})


def sender_records(spark: SparkSession, root: str, keep=()) -> DataFrame:
    """Records for reports on senders and link counts: links as written, no hosts."""
    return records_from_links(received_messages(spark, root), HOSTS_ONLY, keep)


def run_dir(spark: SparkSession, job: str, out: str | None) -> str:
    return out or new_run_dir(spark, job)
