"""Reports over the mail records: volumes, hosts, senders and link shapes.

Records are those of the collect job; a message is a distinct (source_mail,
id) and counts once even when it has two From records.  Message-level reports
start from one row per message (before the sender explode), so nothing is
counted twice and no extra distinct is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.patterns import IPV4
from ..functions.urls import url_host
from ..operators.links import join_base_domains, suffix_rule_keys, with_base_domain
from ..operators.records import DEFAULT
from .common import linked_messages, mail_records, received_messages, sender_records, tables

def _msg():
    return F.struct("source_mail", "id")

# Sketch size for distinct-count estimates: 2^14 buckets, about 0.8% relative
# error, and exact counting while a group has few distinct values.
HLL_LG_K = 14


def _day(col: str = "received"):
    return F.substring(col, 1, 10)


def sender_domain_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per sender domain: messages, mailboxes, first and last receipt, distinct link hosts."""
    recs = mail_records(spark, root).where(F.col("domain_name") != "")
    rows = recs.select(
        F.lower("domain_name").alias("domain"), "source_mail", "id", "email_recieved_on", F.explode_outer("list_url_domains").alias("host")
    )
    return rows.groupBy("domain").agg(
        F.count_distinct(_msg()).alias("n_messages"),
        F.count_distinct("source_mail").alias("n_mailboxes"),
        F.min("email_recieved_on").alias("first_received"),
        F.max("email_recieved_on").alias("last_received"),
        F.count_distinct("host").alias("n_link_hosts"),
    )


def _host_messages(spark: SparkSession, root: str) -> DataFrame:
    msgs = linked_messages(spark, root)
    return msgs.select("source_mail", "id", F.explode("list_url_domains").alias("host"))


def top_link_hosts(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` link hosts found in the most messages.

    Host counts are aggregated with a partial (map-side) step; the top ``k`` is
    taken per partition and merged, so no task sees more than ``k`` rows per
    partition at the end.
    """
    counts = _host_messages(spark, root).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_distinct("source_mail").alias("n_mailboxes")
    )
    top = counts.orderBy(F.col("n_messages").desc(), F.col("host").asc()).limit(k)
    w = Window.orderBy(F.col("n_messages").desc(), F.col("host").asc())
    return top.select(F.row_number().over(w).alias("rank"), "host", "n_messages", "n_mailboxes")


def _top_per_group(counts: DataFrame, group: str, item: str, k: int, out_item: str | None = None) -> DataFrame:
    """Top ``k`` items per group by n_messages, then item; rank is 1-based.

    The ``row_number() <= k`` filter lets Spark apply a partial per-group limit
    before the shuffle, so a very large group is cut to ``k`` rows early.
    """
    w = Window.partitionBy(group).orderBy(F.col("n_messages").desc(), F.col(item).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(group, "rank", F.col(item).alias(out_item or item), "n_messages")


def top_base_domains_per_mailbox(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per mailbox, the ``k`` base domains its inbox mail links to most often."""
    msgs = linked_messages(spark, root, DEFAULT)
    counts = (
        msgs.select("source_mail", "id", F.explode("list_base_domains").alias("base_domain"))
        .groupBy("source_mail", "base_domain")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )
    return _top_per_group(counts, "source_mail", "base_domain", k)


def top_senders_per_mailbox(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per mailbox, the ``k`` sender addresses that mail it most often."""
    recs = sender_records(spark, root).select("source_mail", "id", F.lower("email_address").alias("sender"))
    counts = recs.where(F.col("sender") != "").groupBy("source_mail", "sender").agg(F.count_distinct("id").alias("n_messages"))
    return _top_per_group(counts, "source_mail", "sender", k, "email_address")


def daily_message_volume(spark: SparkSession, root: str) -> DataFrame:
    """Inbox mail per mailbox and local day, with how much of it carries links."""
    msgs = received_messages(spark, root)
    n = F.size("list_urls")
    return msgs.groupBy("source_mail", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(n > 0, 1)).alias("n_with_links"),
        F.sum(n).cast("bigint").alias("n_urls"),
    )


def link_volume_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Link counts by mailbox and day, with mailbox subtotals and a grand total."""
    msgs = received_messages(spark, root).select("source_mail", _day().alias("day"), F.size("list_urls").alias("n"))
    return msgs.rollup("source_mail", "day").agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum("n").cast("bigint").alias("n_urls")
    )


def new_hosts_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per local day: hosts seen, and hosts seen for the first time."""
    msgs = linked_messages(spark, root)
    host_days = msgs.select(_day().alias("day"), F.explode("list_url_domains").alias("host")).distinct()
    first = host_days.groupBy("host").agg(F.min("day").alias("first_day"))
    j = host_days.join(first, "host")
    return j.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_hosts"), F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("n_new_hosts")
    )


def links_per_message_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many messages carry each number of links."""
    msgs = received_messages(spark, root)
    return msgs.groupBy(F.size("list_urls").cast("int").alias("n_urls")).agg(F.count(F.lit(1)).alias("n_messages"))


def flatten_blowup_report(spark: SparkSession, root: str, limit: int = 1000) -> DataFrame:
    """Records whose cross-flattened row count would exceed ``limit``."""
    recs = mail_records(spark, root, DEFAULT)
    nu = F.size(F.array_distinct("list_urls")).cast("bigint")
    nh = F.size(F.array_distinct("list_url_domains")).cast("bigint")
    nb = F.size(F.array_distinct("list_base_domains")).cast("bigint")
    out = recs.select("source_mail", "id", nu.alias("n_urls"), nh.alias("n_hosts"), nb.alias("n_bases"))
    out = out.withColumn("n_rows", F.col("n_urls") * F.col("n_hosts") * F.col("n_bases"))
    return out.where(F.col("n_rows") > limit)


def display_name_spoofing(spark: SparkSession, root: str) -> DataFrame:
    """Records whose display name shows an address at another domain than the sender's."""
    recs = sender_records(spark, root)
    tail = F.regexp_extract("name", r"@([A-Za-z0-9.\-]*)[^@]*$", 1)
    claimed = F.lower(F.regexp_replace(tail, r"\.+$", ""))
    claimed = F.when(F.col("name").contains("@") & (claimed != ""), claimed)
    out = recs.select("source_mail", "id", "name", "domain_name", claimed.alias("claimed_domain"))
    return out.where(
        (F.col("domain_name") != "") & F.col("claimed_domain").isNotNull() & (F.col("claimed_domain") != F.lower("domain_name"))
    )


def sender_link_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Records whose links never point to the sender's own base domain."""
    t = tables(spark, root)
    recs = mail_records(spark, root, DEFAULT, keep=("from_pos",)).where(
        (F.col("domain_name") != "") & (F.size("list_base_domains") > 0)
    )
    rows = recs.select("source_mail", "id", "from_pos", "domain_name", "list_base_domains", F.lower("domain_name").alias("_h"))
    rules = suffix_rule_keys(t.suffix_rules)
    based = join_base_domains(rows, "_h", rules, out="sender_base")
    return based.where(~F.array_contains("list_base_domains", F.col("sender_base"))).select(
        "source_mail", "id", "domain_name", "sender_base", F.size("list_base_domains").cast("bigint").alias("n_link_bases")
    )


def host_pair_counts(spark: SparkSession, root: str, min_messages: int = 5) -> DataFrame:
    """Pairs of hosts listed together by at least ``min_messages`` messages.

    A pair can only reach the threshold if both hosts do, so hosts below it are
    dropped before pairs are formed; pairs are then made within each message
    (bounded by its own host count) and counted with a partial aggregation.
    """
    hm = _host_messages(spark, root)
    frequent = hm.groupBy("host").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_messages).select("host")
    kept = hm.join(frequent, "host", "left_semi")
    per_msg = kept.groupBy("source_mail", "id").agg(F.array_sort(F.collect_set("host")).alias("hosts"))
    n = F.size("hosts")
    pairs = per_msg.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                    lambda i: F.transform(
                        F.filter(F.sequence(i + 1, F.greatest(n, i + 1)), lambda j: (j <= n) & (i < n)),
                        lambda j: F.struct(F.element_at("hosts", i).alias("a"), F.element_at("hosts", j).alias("b")),
                    ),
                )
            )
        ).alias("p")
    )
    counts = pairs.groupBy(F.col("p.a").alias("host_a"), F.col("p.b").alias("host_b")).agg(F.count(F.lit(1)).alias("n_messages"))
    return counts.where(F.col("n_messages") >= min_messages)


_DEC255 = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|0?[0-9]?[0-9]|00[0-9])"
DOTTED_QUAD = "^" + _DEC255 + r"(\." + _DEC255 + "){3}$"


def ip_literal_links(spark: SparkSession, root: str) -> DataFrame:
    """Links whose host is a raw IPv4 or IPv6 address."""
    msgs = linked_messages(spark, root)
    urls = msgs.select("source_mail", "id", F.explode(F.array_distinct("list_urls")).alias("url"))
    urls = urls.withColumn("host", url_host(F.col("url")))
    version = F.when(F.col("host").rlike(DOTTED_QUAD), 4).when(F.col("host").contains(":"), 6)
    return urls.withColumn("ip_version", version.cast("int")).where(F.col("ip_version").isNotNull())


def _distinct_hosts_with_counts(spark: SparkSession, root: str) -> DataFrame:
    return _host_messages(spark, root).groupBy("host").agg(F.count(F.lit(1)).alias("n_messages"))


def nonascii_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Hosts with non-ASCII characters or punycode labels."""
    hosts = _distinct_hosts_with_counts(spark, root)
    kind = F.when(F.col("host").rlike(r"[^\x00-\x7F]"), "unicode").when(F.col("host").rlike(r"(^|\.)xn--"), "punycode")
    return hosts.select("host", kind.alias("kind"), "n_messages").where(F.col("kind").isNotNull())


def schemeless_links(spark: SparkSession, root: str) -> DataFrame:
    """Bare www. links with the host they name and whether the host list has it."""
    msgs = linked_messages(spark, root)
    urls = msgs.select("source_mail", "id", "list_url_domains", F.explode(F.array_distinct("list_urls")).alias("url"))
    urls = urls.where(F.col("url").startswith("www."))
    host = F.lower(F.regexp_extract("url", r"^([^:/?#]*)", 1))
    return urls.select(
        "source_mail", "id", "url", host.alias("host"), F.array_contains("list_url_domains", host).alias("indexed")
    )


def unknown_suffix_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Hosts whose ending matches no public suffix rule."""
    t = tables(spark, root)
    trimmed = F.when(F.col("host").endswith("."), F.expr("substring(host, 1, length(host) - 1)")).otherwise(F.col("host"))
    hm = _host_messages(spark, root).select("source_mail", "id", trimmed.alias("host"))
    hm = hm.where(~F.coalesce(F.col("host").rlike(IPV4), F.lit(False)) & ~F.col("host").contains(":"))
    hosts = hm.groupBy("host").agg(F.count_distinct(F.struct("source_mail", "id")).alias("n_messages"))
    rules = suffix_rule_keys(t.suffix_rules)
    based = with_base_domain(hosts, ["host"], "host", rules, matched_col="_matched")
    return based.where(~F.col("_matched")).select("host", "n_messages")


def host_base_domains(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct link host with its base domain."""
    t = tables(spark, root)
    hosts = _host_messages(spark, root).select("host").distinct()
    rules = suffix_rule_keys(t.suffix_rules)
    return with_base_domain(hosts, ["host"], "host", rules).select("host", "base_domain")


def first_contact_link_senders(spark: SparkSession, root: str) -> DataFrame:
    """First message of each sender to each mailbox, where it already carries links."""
    recs = sender_records(spark, root, keep=("from_pos", "internal_ms"))
    recs = recs.select("*", F.lower("email_address").alias("sender")).where(F.col("sender") != "")
    first = recs.groupBy("source_mail", "sender").agg(
        F.min(F.struct("internal_ms", "id", "from_pos", "email_recieved_on", F.size("list_urls").alias("n"))).alias("f")
    )
    return first.where(F.col("f.n") > 0).select(
        "source_mail",
        F.col("sender").alias("email_address"),
        F.col("f.id").alias("id"),
        F.col("f.email_recieved_on").alias("email_recieved_on"),
        F.col("f.n").cast("bigint").alias("n_urls"),
    )


def approx_distinct_hosts_per_mailbox(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct link hosts per mailbox, from mergeable HLL sketches."""
    msgs = linked_messages(spark, root).select("source_mail", F.explode_outer("list_url_domains").alias("host"))
    return msgs.groupBy("source_mail").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("host", HLL_LG_K)).alias("n_hosts_est")
    )


def approx_distinct_senders_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sender addresses per local day."""
    recs = sender_records(spark, root).select(
        F.substring("email_recieved_on", 1, 10).alias("day"), F.lower("email_address").alias("sender")
    )
    return (
        recs.where(F.col("sender") != "")
        .groupBy("day")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("sender", HLL_LG_K)).alias("n_senders_est"))
    )


def approx_url_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile link length per mailbox."""
    msgs = linked_messages(spark, root).select("source_mail", F.explode("list_urls").alias("url"))
    q = F.percentile_approx(F.length("url"), [0.5, 0.9, 0.99], 10000)
    return msgs.groupBy("source_mail").agg(q.alias("q")).select(
        "source_mail", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")
    )


def approx_heavy_hitter_hosts(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Hosts listed by at least ``share`` of all messages.

    Counts come from one partial-then-final aggregation (memory per task is
    bounded by its share of distinct hosts, spilling if needed); the message
    total is a single scalar.
    """
    n = received_messages(spark, root).count()
    counts = linked_messages(spark, root).select(F.explode("list_url_domains").alias("host")).groupBy("host").agg(F.count(F.lit(1)).alias("n_messages_est"))
    return counts.where(F.col("n_messages_est") >= F.lit(share * n))
