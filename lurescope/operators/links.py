"""Link operators: redirect chains, short-link resolution and base domains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.patterns import MAX_REDIRECT_HOPS
from ..functions.urls import drop_trailing_dot, is_ipv4
from ..sources.workspace import checkpoint_root, materialize

OUTCOMES = ["resolved", "dead", "failed", "cycle", "too_long"]


def redirect_walks(first: DataFrame, max_hops: int = MAX_REDIRECT_HOPS) -> DataFrame:
    """For every ``node`` of ``first``, the nodes that its walk visits.

    ``first`` has the first step of each walk, and the result up to
    ``max_hops + 1``: ``steps`` are node numbers and ``end`` says why the walk
    stopped after them: ``open`` (the last node continues, or the list was
    capped), ``none`` (the last node has no row) or ``null`` (the last node's
    fetch failed).

    Each node has at most one next one, so a walk is a path in a functional
    graph.  Walks are built by pointer doubling: level m holds up to m steps per
    node, and level 2m joins each open walk with the level-m walk of its last
    node.  Five self-joins reach 32 steps, whatever the chain shapes.
    Every third level and the last are written to the session's checkpoint
    folder, which keeps the plan small (a level is used twice by the next) and
    lets a lost executor recompute from the last written level.
    """
    cap = max_hops + 1
    level, m, depth = first, 1, 0
    while m < cap:
        nxt = level.select(F.col("node").alias("_n"), F.col("steps").alias("_s"), F.col("end").alias("_e"))
        grow = (F.col("end") == "open") & (F.size("steps") < cap)
        joined = level.join(nxt, grow & (F.try_element_at("steps", F.lit(-1)) == F.col("_n")), "left")
        level = joined.select(
            "node",
            F.when(F.col("_n").isNotNull(), F.slice(F.concat("steps", "_s"), 1, cap)).otherwise(F.col("steps")).alias("steps"),
            F.when(F.col("_n").isNotNull(), F.col("_e")).otherwise(F.col("end")).alias("end"),
        )
        m *= 2
        depth += 1
        # Writing every third level (8 steps) and the last keeps the plan small with few jobs.
        if depth % 3 == 0 or m >= cap:
            level = materialize(level, "redirect_walks")
    return level


def walk_outcome(start: Column, steps: Column, end: Column, max_hops: int = MAX_REDIRECT_HOPS) -> Column:
    """Struct ``last, hops, outcome`` of a walk from ``start``; ``last`` is where it ended, null if nowhere.

    Rules, in the order a walk meets them: a node without a row ends it
    (``resolved``); a row whose location is NULL gives ``failed``; a location
    already visited gives ``cycle``; more than ``max_hops`` hops give ``too_long``.
    """
    walk = F.concat(F.array(start), steps)
    k = F.size(walk) - 1
    revisits = F.filter(
        F.sequence(F.lit(1), F.greatest(k, F.lit(1))),
        lambda j: (j <= k) & (F.array_position(F.slice(walk, 1, j), F.element_at(walk, j + 1)) > 0),
    )
    first_revisit = F.array_min(revisits)
    closed = (end != "open") & (k <= max_hops)
    outcome = (
        F.when(first_revisit.isNotNull() & (first_revisit <= max_hops + 1), F.lit("cycle"))
        .when(closed & (end == "none"), F.lit("resolved"))
        .when(closed & (end == "null"), F.lit("failed"))
        .otherwise(F.lit("too_long"))
    )
    return F.struct(
        F.when(outcome.isin("resolved", "failed"), F.element_at(walk, -1)).alias("last"),
        F.when(outcome == "resolved", k).cast("int").alias("hops"),
        outcome.alias("outcome"),
    )


def redirect_ends(redirects: DataFrame, max_hops: int = MAX_REDIRECT_HOPS) -> DataFrame:
    """``url, last_url, hops, outcome``: where the walk from every url of the redirect table ends, and how.

    Walks run over numbers, not texts: a row has its own, and a location without
    a row the negative one of the row that leads there, as no walk goes further.
    """
    checkpoint_root(redirects.sparkSession)
    rows = materialize(redirects.select("url", "location").withColumn("node", F.monotonically_increasing_id()), "redirect_nodes")
    following = rows.select(
        F.col("url").alias("_to"), F.col("node").alias("_next"), F.when(F.col("location").isNull(), "null").otherwise("open").alias("_kind")
    )
    failed = F.col("location").isNull()
    first = rows.join(following, F.col("location") == F.col("_to"), "left").select(
        "node",
        F.when(failed, F.array().cast("array<bigint>")).otherwise(F.array(F.coalesce("_next", -1 - F.col("node")))).alias("steps"),
        F.when(failed, "null").otherwise(F.coalesce("_kind", F.lit("none"))).alias("end"),
    )
    ended = redirect_walks(first, max_hops).select("node", walk_outcome(F.col("node"), F.col("steps"), F.col("end"), max_hops).alias("o"))
    lasts = rows.select(F.col("node").alias("_last"), F.col("url").alias("_url"), F.col("location").alias("_location"))
    own = F.when(F.col("o.last") < 0, -1 - F.col("o.last")).otherwise(F.col("o.last"))
    named = ended.join(lasts, own == F.col("_last"), "left").select(
        "node", F.when(F.col("o.last") < 0, F.col("_location")).otherwise(F.col("_url")).alias("last_url"), "o.hops", "o.outcome"
    )
    return rows.join(named, "node").select("url", "last_url", "hops", "outcome")


def resolve_redirect_chains(redirects: DataFrame, max_hops: int = MAX_REDIRECT_HOPS) -> DataFrame:
    """``url, final_url, hops, outcome`` for every url of the redirect table; only a resolved walk moves the URL."""
    final = F.when(F.col("outcome") == "resolved", F.col("last_url")).otherwise(F.col("url"))
    return redirect_ends(redirects, max_hops).select("url", final.alias("final_url"), "hops", "outcome")


def resolve_urls(urls: DataFrame, redirects: DataFrame, max_hops: int = MAX_REDIRECT_HOPS) -> DataFrame:
    """Walk outcome for each distinct value of column ``url`` in ``urls``; those without a redirect row are ``dead``."""
    chains = resolve_redirect_chains(redirects, max_hops)
    joined = urls.select("url").distinct().join(chains, "url", "left")
    return joined.select("url", F.coalesce("final_url", "url").alias("final_url"), "hops", F.coalesce("outcome", F.lit("dead")).alias("outcome"))


def resolved_targets(redirects: DataFrame, max_hops: int = MAX_REDIRECT_HOPS) -> DataFrame:
    """``url, final_url`` for redirect urls whose chain resolves."""
    chains = resolve_redirect_chains(redirects, max_hops)
    return chains.where(F.col("outcome") == "resolved").select("url", "final_url")


# --- public suffix rules -------------------------------------------------------------------------


def suffix_rule_keys(suffix_rules: DataFrame) -> DataFrame:
    """Public (non-private) rules as equi-join keys.

    ``probe`` is ``d`` for rules compared with a host ending itself (plain and
    exception rules) and ``w`` for wildcard rules, compared with the ending
    after the wildcard label.  ``rank`` orders rules that match at the same
    position: an exception first.
    """
    rule = F.lower(F.col("rule"))
    return (
        suffix_rules.where(~F.coalesce(F.col("is_private"), F.lit(False)))
        .select(
            F.when(rule.startswith("!"), F.expr("substring(lower(rule), 2)"))
            .when(rule.startswith("*."), F.expr("substring(lower(rule), 3)"))
            .otherwise(rule)
            .alias("_rkey"),
            F.when(rule.startswith("*."), "w").otherwise("d").alias("_rprobe"),
            F.when(rule.startswith("!"), 0).when(rule.startswith("*."), 2).otherwise(1).alias("_rank"),
        )
        .distinct()
    )


def _labels(host: Column) -> Column:
    return F.split(drop_trailing_dot(host), r"\.", -1)


def _probes(host: Column) -> Column:
    """Probe keys of a host: for each label position i the ending from i, and
    the ending after i (for a wildcard standing for label i)."""
    labels = _labels(host)
    n = F.size(labels)

    def at(i: Column) -> Column:
        return F.array(
            F.struct(i.alias("i"), F.lit("d").alias("probe"), F.array_join(F.slice(labels, i + 1, n), ".").alias("key")),
            F.struct(
                i.alias("i"),
                F.lit("w").alias("probe"),
                F.when(i <= n - 2, F.array_join(F.slice(labels, i + 2, n), ".")).alias("key"),
            ),
        )

    return F.filter(F.flatten(F.transform(F.sequence(F.lit(0), n - 1), at)), lambda p: p["key"].isNotNull())


def base_domain_from_match(host: Column, best: Column) -> Column:
    """The label left of the matched public suffix.

    ``best.idx`` is where the suffix starts; no match means no suffix, so the
    last label is the base domain, except that an IPv4 host gives itself.  A
    host that is itself a suffix gives ''.
    """
    labels = _labels(host)
    n = F.size(labels)
    h = drop_trailing_dot(host)
    return (
        F.when(host.isNull(), F.lit(None).cast("string"))
        .when(best.isNull() & is_ipv4(h), h)
        .when(best.isNull(), F.element_at(labels, n))
        .when(best["idx"] == 0, F.lit(""))
        .otherwise(F.element_at(labels, best["idx"]))
    )


def with_base_domain(
    df: DataFrame, keys: list[str], host: str, rule_keys: DataFrame, out: str = "base_domain", matched_col: str | None = None
) -> DataFrame:
    """Add the base domain of column ``host``; ``keys`` identify the rows of ``df``.

    Each host is exploded into its probe keys, equi-joined with the broadcast
    rule table, and the longest match (an exception first) is kept per row.
    The aggregation is on ``keys``, so a frame already partitioned on a prefix
    of them is not shuffled again.
    """
    others = [c for c in df.columns if c not in keys]
    probed = df.select(*keys, *others, F.explode_outer(_probes(F.col(host))).alias("_p"))
    matched = probed.join(
        rule_keys, (F.col("_p.key") == F.col("_rkey")) & (F.col("_p.probe") == F.col("_rprobe")), "left"
    )
    best = F.min(
        F.when(
            F.col("_rkey").isNotNull(),
            F.struct(
                F.col("_p.i").alias("i"),
                F.col("_rank").alias("rank"),
                F.when(F.col("_rank") == 0, F.col("_p.i") + 1).otherwise(F.col("_p.i")).alias("idx"),
            ),
        )
    )
    grouped = matched.groupBy(*keys).agg(*[F.first(c).alias(c) for c in others], best.alias("_best"))
    result = grouped.withColumn(out, base_domain_from_match(F.col(host), F.col("_best")))
    if matched_col:
        result = result.withColumn(matched_col, F.col("_best").isNotNull())
    return result.drop("_best")


def join_base_domains(df: DataFrame, host: str, rule_keys: DataFrame, out: str = "base_domain") -> DataFrame:
    """Adds the base domain of column ``host``, worked out once for each distinct host.

    ``df`` is read twice, so it should be stored or cheap to compute.
    """
    hosts = df.select(F.col(host).alias("_host")).where("_host IS NOT NULL").distinct()
    based = with_base_domain(hosts, ["_host"], "_host", rule_keys, out)
    return df.join(based, df[host] == based["_host"], "left").drop("_host")
