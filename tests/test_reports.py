"""Reports over the records, checked against the plain-Python record rules."""

import math
from collections import defaultdict
from itertools import combinations

import pytest

from lurescope.plans import graphs, neighbours, reports
from tests import brute
from tests.conftest import data_dir

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def messages():
    """{(source_mail, id): [records]} using the first copy of each message."""
    return {k: v[0] for k, v in brute.records(data_dir(FOLDER)).items()}


def _hosts(recs):
    return list(dict.fromkeys(h for r in recs for h in r["list_url_domains"]))


def test_top_link_hosts(spark, messages):
    n, boxes = defaultdict(int), defaultdict(set)
    for (box, _), recs in messages.items():
        for h in _hosts(recs):
            n[h] += 1
            boxes[h].add(box)
    order = sorted(n, key=lambda h: (-n[h], h.encode()))[:100]
    expected = [(i + 1, h, n[h], len(boxes[h])) for i, h in enumerate(order)]
    got = [tuple(r) for r in reports.top_link_hosts(spark, data_dir(FOLDER)).orderBy("rank").collect()]
    assert got == expected


def test_host_pairs(spark, messages):
    pairs = defaultdict(int)
    for recs in messages.values():
        for a, b in combinations(sorted(set(_hosts(recs)), key=str.encode), 2):
            pairs[(a, b)] += 1
    expected = {(a, b, c) for (a, b), c in pairs.items() if c >= 5}
    assert {tuple(r) for r in reports.host_pair_counts(spark, data_dir(FOLDER)).collect()} == expected


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str.encode)] = min(ra, rb, key=str.encode)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g, key=str.encode), len(g)) for g in groups.values() for n in g}


def _graph(messages):
    count = defaultdict(int)
    for recs in messages.values():
        for h in _hosts(recs):
            count[h] += 1
    per_msg = {k: [h for h in _hosts(recs) if count[h] <= 50] for k, recs in messages.items()}
    return per_msg


def test_campaign_clusters(spark, messages):
    per_msg = _graph(messages)
    nodes = {h for hs in per_msg.values() for h in hs}
    edges = [(hs[0], h) for hs in per_msg.values() for h in hs[1:]]
    comp = _components(nodes, edges)
    msgs = defaultdict(set)
    for k, hs in per_msg.items():
        for h in hs:
            msgs[comp[h][0]].add(k)
    expected = {(h, c, s, len(msgs[c])) for h, (c, s) in comp.items() if s >= 2}
    assert {tuple(r) for r in graphs.campaign_clusters(spark, data_dir(FOLDER)).collect()} == expected


def test_indicator_neighbourhood(spark, messages):
    per_msg = _graph(messages)
    inds = brute.indicators(data_dir(FOLDER))
    adj = defaultdict(set)
    for hs in per_msg.values():
        for a in hs:
            adj[a].update(x for x in hs if x != a)
    nodes = {h for hs in per_msg.values() for h in hs}
    seeds = {h for h in nodes if any(h == i or h.endswith("." + i) for i in inds)}
    expected = set()
    for h in nodes - seeds:
        d1 = adj[h] & seeds
        if d1:
            expected.add((h, 1, len(d1)))
            continue
        d2 = {s for x in adj[h] for s in adj[x] & seeds if s != h}
        if d2:
            expected.add((h, 2, len(d2)))
    assert {tuple(r) for r in graphs.indicator_neighbourhood(spark, data_dir(FOLDER)).collect()} == expected


def test_redirect_graph_components(spark):
    rows = brute.rows(data_dir(FOLDER), "redirects")
    nodes = {r["url"] for r in rows} | {r["location"] for r in rows if r["location"] is not None}
    comp = _components(nodes, [(r["url"], r["location"]) for r in rows if r["location"] is not None])
    expected = {(n, c, s) for n, (c, s) in comp.items()}
    assert {tuple(r) for r in graphs.redirect_graph_components(spark, data_dir(FOLDER)).collect()} == expected


def test_lookalike_hosts(spark, messages):
    inds = brute.indicators(data_dir(FOLDER))
    count = defaultdict(int)
    for recs in messages.values():
        for h in _hosts(recs):
            count[h] += 1

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    expected = {
        (h, i, count[h]) for h in count for i in inds
        if abs(len(h) - len(i)) <= 1 and not (h == i or h.endswith("." + i)) and lev(h, i) == 1
    }
    assert {tuple(r) for r in neighbours.lookalike_hosts(spark, data_dir(FOLDER)).collect()} == expected


def test_distinct_estimates_within_bounds(spark, messages):
    exact = defaultdict(set)
    for (box, _), recs in messages.items():
        exact[box].update(_hosts(recs))
    got = {r.source_mail: r.n_hosts_est for r in reports.approx_distinct_hosts_per_mailbox(spark, data_dir(FOLDER)).collect()}
    assert set(got) == set(exact)
    for box, hs in exact.items():
        n = len(hs)
        assert got[box] == n if n < 100 else abs(got[box] - n) <= 0.05 * n


def test_url_length_quantiles_within_rank_error(spark, messages):
    values = defaultdict(list)
    for (box, _), recs in messages.items():
        values[box].extend(len(u) for u in recs[0]["list_urls"])
    got = {r.source_mail: (r.p50, r.p90, r.p99) for r in reports.approx_url_length_quantiles(spark, data_dir(FOLDER)).collect()}
    for box, vs in values.items():
        if not vs:
            continue
        vs.sort()
        n = len(vs)
        for q, est in zip((0.5, 0.9, 0.99), got[box]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
