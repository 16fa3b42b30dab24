"""Campaign graphs: host co-occurrence components, indicator neighbourhoods, redirect families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graphs import connected_components, star_edges
from ..sources.workspace import materialize
from ..operators.threats import load_indicators, match_candidates
from .common import linked_messages, tables

# Hosts listed by more messages than this are hubs (trackers, big platforms)
# and are left out of co-occurrence graphs.
HUB_MESSAGES = 50


def host_message_rows(spark: SparkSession, root: str, hub_messages: int = HUB_MESSAGES) -> DataFrame:
    """(host, source_mail, id) for every non-hub host a message lists."""
    hm = linked_messages(spark, root).select("source_mail", "id", F.explode("list_url_domains").alias("host"))
    counts = hm.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    keep = counts.where(F.col("n") <= hub_messages).select("host")
    return hm.join(keep, "host", "left_semi")


def campaign_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Hosts grouped into campaigns: connected groups of hosts that share messages."""
    hm = materialize(host_message_rows(spark, root))
    nodes = hm.select(F.col("host").alias("node")).distinct()
    comps = connected_components(nodes, star_edges(hm, ["source_mail", "id"], "host"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    msgs = (
        hm.join(comps, hm["host"] == comps["node"])
        .groupBy("component")
        .agg(F.count_distinct(F.struct("source_mail", "id")).alias("n_messages"))
    )
    return (
        comps.join(sizes, "component")
        .where(F.col("cluster_size") >= 2)
        .join(msgs, "component")
        .select(F.col("node").alias("host"), F.col("component").alias("cluster"), "cluster_size", "n_messages")
    )


def indicator_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    """Non-seed hosts one or two co-occurrence steps from a host matching an indicator.

    Works on the host-message incidence instead of host pairs: the seeds of a
    message are gathered once per message, spread to its hosts (distance 1),
    and those hosts' seed sets are spread once more through their messages
    (distance 2).  ``n_seeds`` counts seeds at the shortest distance.
    """
    hm = materialize(host_message_rows(spark, root))
    hosts = hm.select("host").distinct()
    cands = hosts.select(F.lit("").alias("source_mail"), F.col("host").alias("id"), F.lit("link").alias("kind"), "host")
    seeds = match_candidates(cands, load_indicators(tables(spark, root).feed)).select(F.col("id").alias("host")).distinct()
    seeds = materialize(seeds)
    msg = ["source_mail", "id"]
    seed_msgs = hm.join(seeds, "host").groupBy(*msg).agg(F.collect_set("host").alias("s"))
    non_seed = hm.join(seeds, "host", "left_anti")
    d1 = materialize(non_seed.join(seed_msgs, msg).select("host", F.explode("s").alias("seed")).distinct(), "seed_steps")
    d1_hosts = d1.select("host").distinct()
    via = non_seed.join(d1, "host").select(*msg, "seed").distinct()
    d2 = (
        non_seed.join(d1_hosts, "host", "left_anti")
        .join(via, msg)
        .select("host", "seed")
        .distinct()
    )
    one = d1.groupBy("host").agg(F.count(F.lit(1)).alias("n_seeds")).select("host", F.lit(1).alias("distance"), "n_seeds")
    two = d2.groupBy("host").agg(F.count(F.lit(1)).alias("n_seeds")).select("host", F.lit(2).alias("distance"), "n_seeds")
    return one.unionByName(two)


def redirect_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Short links and targets grouped into connected redirect families."""
    r = tables(spark, root).redirects
    nodes = r.select(F.col("url").alias("node")).unionByName(
        r.where(F.col("location").isNotNull()).select(F.col("location").alias("node"))
    ).distinct()
    edges = r.where(F.col("location").isNotNull()).select(F.col("url").alias("src"), F.col("location").alias("dst"))
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select("node", "component", "component_size")
