"""Assemble mail records: one per From header of each usable inbox message.

Plan shape: the scan, inbox filter and per-row extraction run in one stage;
repeated exports are collapsed with one shuffle on (source_mail, id) that
carries only the small extracted values.  Links are exploded with their
positions, short links are replaced by their resolved targets (a left join on
the URL), each distinct host is matched against the suffix rules once, and the
lists are regrouped per message in body order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.patterns import MAX_REDIRECT_HOPS
from ..functions.senders import parse_sender
from ..functions.urls import is_short_by_substring, link_host
from ..schemas import FORMATTED_RENAMES, RECORD_COLUMNS
from .links import join_base_domains, resolved_targets, suffix_rule_keys
from ..sources.workspace import materialize as write_stage
from .messages import MESSAGE_KEYS, dedup_messages, filter_inbox, message_facts, split_rejected


@dataclass(frozen=True)
class ExtractOptions:
    """Detection options.

    ``nested`` reads text parts at every depth; ``schemeless`` gives bare www.
    links a host; ``normalize`` parses senders leniently (see parse_sender);
    ``base_domains`` computes the base-domain list (not needed for matching).
    """

    nested: bool = False
    schemeless: bool = False
    normalize: bool = False
    base_domains: bool = True
    max_hops: int = MAX_REDIRECT_HOPS


DEFAULT = ExtractOptions()
DETECTION = ExtractOptions(nested=True, schemeless=True, normalize=True, base_domains=False)


def usable_messages(
    messages: DataFrame, options: ExtractOptions = DEFAULT, materialize: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(distinct usable inbox messages as extracted facts, rejected messages).

    With ``materialize`` the de-duplicated facts are written once, so a
    job that writes both the records and the rejected messages scans and
    decodes the export a single time (and survives executor loss after it).
    """
    facts = dedup_messages(message_facts(filter_inbox(messages), nested=options.nested))
    if materialize:
        facts = write_stage(facts, "message_facts")
    return split_rejected(facts)


@dataclass
class Lookups:
    """Static lookup tables prepared once (and reused by every stream micro-batch)."""

    targets: DataFrame
    rule_keys: DataFrame | None


def prepare_lookups(redirects: DataFrame, suffix_rules: DataFrame | None, options: ExtractOptions = DEFAULT) -> Lookups:
    targets = resolved_targets(redirects, options.max_hops).withColumnRenamed("url", "_short")
    rules = suffix_rule_keys(suffix_rules) if options.base_domains else None
    return Lookups(targets, rules)


def resolve_links(
    good: DataFrame,
    redirects: DataFrame | None,
    suffix_rules: DataFrame | None,
    options: ExtractOptions = DEFAULT,
    lookups: Lookups | None = None,
) -> DataFrame:
    """Replace short links, then derive hosts and base domains, per message.

    Adds ``list_urls``, ``list_url_domains`` and (with base domains)
    ``list_base_domains`` to the message facts and drops ``raw_urls``.
    """
    keys = MESSAGE_KEYS
    others = [c for c in good.columns if c not in keys and c != "raw_urls"]
    exploded = good.select(*keys, *others, F.posexplode_outer("raw_urls").alias("pos", "url"))
    lookups = lookups or prepare_lookups(redirects, suffix_rules, options)
    targets = lookups.targets
    joined = exploded.join(
        targets, (F.col("url") == F.col("_short")) & is_short_by_substring(F.col("url")), "left"
    ).select(*keys, *others, "pos", F.coalesce("final_url", "url").alias("url"))
    joined = joined.withColumn("host", link_host(F.col("url"), options.schemeless))
    if options.base_domains:
        joined = join_base_domains(joined, "host", lookups.rule_keys)
        item = F.struct("pos", "url", "host", "base_domain")
    else:
        item = F.struct("pos", "url", "host")
    regrouped = joined.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in others],
        F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), item))).alias("_links")
    )
    links = F.col("_links")
    cols = [
        *keys,
        *others,
        F.transform(links, lambda x: x["url"]).alias("list_urls"),
        F.array_distinct(F.transform(F.filter(links, lambda x: x["host"].isNotNull()), lambda x: x["host"])).alias(
            "list_url_domains"
        ),
    ]
    if options.base_domains:
        cols.append(
            F.array_distinct(
                F.transform(F.filter(links, lambda x: x["host"].isNotNull()), lambda x: x["base_domain"])
            ).alias("list_base_domains")
        )
    return regrouped.select(*cols)


def records_from_links(linked: DataFrame, options: ExtractOptions = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """One record per From header, with the 13 published fields.

    ``keep`` names extra message columns to carry (``from_pos`` is always
    available as the header's position among From headers).
    """
    senders = linked.select(
        "*", F.posexplode("from_values").alias("from_pos", "from_value")
    ).withColumn("_sender", parse_sender(F.col("from_value"), normalize=options.normalize))
    bases = F.col("list_base_domains") if "list_base_domains" in linked.columns else F.array().cast("array<string>")
    return senders.select(
        "id",
        F.col("_sender.name").alias("name"),
        F.col("_sender.email_address").alias("email_address"),
        F.col("_sender.username").alias("username"),
        F.col("_sender.domain_name").alias("domain_name"),
        F.col("received").alias("email_recieved_on"),
        F.array_join("list_urls", ", ").alias("urls"),
        F.array_join("list_url_domains", ", ").alias("url_domains"),
        F.array_join(bases, ", ").alias("base_domains"),
        "source_mail",
        "list_urls",
        "list_url_domains",
        bases.alias("list_base_domains"),
        *keep,
    )


def build_records(
    messages: DataFrame,
    redirects: DataFrame,
    suffix_rules: DataFrame | None,
    options: ExtractOptions = DEFAULT,
    keep: tuple[str, ...] = (),
    lookups: Lookups | None = None,
    materialize: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(records, rejected) from a raw message export."""
    good, rejected = usable_messages(messages, options, materialize)
    linked = resolve_links(good, redirects, suffix_rules, options, lookups)
    return records_from_links(linked, options, keep), rejected


def to_formatted(records: DataFrame) -> DataFrame:
    """Rename the two record columns that the formatted table spells differently."""
    return records.select(*[F.col(c).alias(FORMATTED_RENAMES.get(c, c)) for c in RECORD_COLUMNS])
