"""More record reports, each restated in plain Python over the same records."""

import re
from collections import defaultdict

import pytest

from lurescope.plans import reports
from tests import brute
from tests.conftest import data_dir

FOLDER = "odd"


@pytest.fixture(scope="module")
def messages():
    return {k: v[0] for k, v in brute.records(data_dir(FOLDER)).items()}


@pytest.fixture(scope="module")
def rules():
    return [r["rule"] for r in brute.rows(data_dir(FOLDER), "suffix_rules") if not r["is_private"]]


def _got(spark, fn):
    return {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in fn(spark, data_dir(FOLDER)).collect()}


def test_daily_volume_histogram_and_rollup(spark, messages):
    vol = defaultdict(lambda: [0, 0, 0])
    hist = defaultdict(int)
    for (box, _), recs in messages.items():
        urls = recs[0]["list_urls"]
        v = vol[(box, recs[0]["email_recieved_on"][:10])]
        v[0] += 1
        v[1] += bool(urls)
        v[2] += len(urls)
        hist[len(urls)] += 1
    assert _got(spark, reports.daily_message_volume) == {(b, d, *v) for (b, d), v in vol.items()}
    assert _got(spark, reports.links_per_message_histogram) == set(hist.items())
    roll = defaultdict(lambda: [0, 0])
    for (b, d), v in vol.items():
        for key in [(b, d), (b, None), (None, None)]:
            roll[key][0] += v[0]
            roll[key][1] += v[2]
    assert _got(spark, reports.link_volume_rollup) == {(b, d, *v) for (b, d), v in roll.items()}


def test_new_hosts_per_day(spark, messages):
    days = defaultdict(set)
    for recs in messages.values():
        for h in recs[0]["list_url_domains"]:
            days[h].add(recs[0]["email_recieved_on"][:10])
    per_day = defaultdict(lambda: [0, 0])
    for h, ds in days.items():
        for d in ds:
            per_day[d][0] += 1
        per_day[min(ds)][1] += 1
    assert _got(spark, reports.new_hosts_per_day) == {(d, *v) for d, v in per_day.items()}


def test_sender_reports(spark, messages):
    spoof, profile, first = set(), defaultdict(lambda: [set(), set(), None, None, set()]), {}
    top = defaultdict(lambda: defaultdict(set))
    for key, recs in messages.items():
        for pos, r in enumerate(recs):
            m = re.search(r"@([A-Za-z0-9.\-]*)[^@]*$", r["name"])
            claimed = m.group(1).rstrip(".").lower() if m else ""
            if r["domain_name"] and "@" in r["name"] and claimed and claimed != r["domain_name"].lower():
                spoof.add((key[0], key[1], r["name"], r["domain_name"], claimed))
            if r["domain_name"]:
                p = profile[r["domain_name"].lower()]
                p[0].add(key)
                p[1].add(key[0])
                t = r["email_recieved_on"]
                p[2] = t if p[2] is None else min(p[2], t)
                p[3] = t if p[3] is None else max(p[3], t)
                p[4].update(r["list_url_domains"])
            sender = r["email_address"].lower()
            if sender:
                top[key[0]][sender].add(key[1])
    assert _got(spark, reports.display_name_spoofing) == spoof
    assert _got(spark, reports.sender_domain_profile) == {
        (d, len(p[0]), len(p[1]), p[2], p[3], len(p[4])) for d, p in profile.items()
    }
    expected_top = set()
    for box, senders in top.items():
        order = sorted(senders, key=lambda s: (-len(senders[s]), s.encode()))[:5]
        expected_top |= {(box, i + 1, s, len(senders[s])) for i, s in enumerate(order)}
    assert _got(spark, reports.top_senders_per_mailbox) == expected_top


def test_host_shape_reports(spark, messages, rules):
    ip4 = re.compile(r"^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|0?[0-9]?[0-9]|00[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|0?[0-9]?[0-9]|00[0-9])$")
    ip_links, schemeless, counts = set(), set(), defaultdict(int)
    for key, recs in messages.items():
        r = recs[0]
        for h in r["list_url_domains"]:
            counts[h] += 1
        for u in dict.fromkeys(r["list_urls"]):
            h = brute.host_of(u)
            if h and (ip4.match(h) or ":" in h):
                ip_links.add((key[0], key[1], u, h, 4 if ip4.match(h) else 6))
            if u.startswith("www."):
                sh = re.split(r"[:/?#]", u, maxsplit=1)[0].lower()
                schemeless.add((key[0], key[1], u, sh, sh in r["list_url_domains"]))
    assert _got(spark, reports.ip_literal_links) == ip_links
    assert _got(spark, reports.schemeless_links) == schemeless
    nonascii = set()
    for h, n in counts.items():
        if any(ord(c) > 127 for c in h):
            nonascii.add((h, "unicode", n))
        elif any(label.startswith("xn--") for label in h.split(".")):
            nonascii.add((h, "punycode", n))
    assert _got(spark, reports.nonascii_hosts) == nonascii
    assert _got(spark, reports.host_base_domains) == {(h, brute.base_domain(h, rules)) for h in counts}


def test_blowup_and_mismatch(spark, messages, rules):
    blow, mismatch = set(), set()
    for key, recs in messages.items():
        for r in recs:
            nu, nh, nb = len(set(r["list_urls"])), len(set(r["list_url_domains"])), len(set(r["list_base_domains"]))
            if nu * nh * nb > 1000:
                blow.add((key[0], key[1], nu, nh, nb, nu * nh * nb))
            if r["domain_name"] and r["list_base_domains"]:
                sb = brute.base_domain(r["domain_name"].lower(), rules)
                if sb not in r["list_base_domains"]:
                    mismatch.add((key[0], key[1], r["domain_name"], sb, len(r["list_base_domains"])))
    assert _got(spark, reports.flatten_blowup_report) == blow
    assert _got(spark, reports.sender_link_mismatch) == mismatch


def test_unknown_suffix_hosts(spark, messages, rules):
    plain = {r for r in rules if not r.startswith(("!", "*."))}
    wild = {r[2:] for r in rules if r.startswith("*.")}
    exc = {r[1:] for r in rules if r.startswith("!")}
    msgs = defaultdict(set)
    for key, recs in messages.items():
        for h in recs[0]["list_url_domains"]:
            h = h[:-1] if h.endswith(".") else h
            if brute.IPV4_RE.match(h) or ":" in h:
                continue
            msgs[h].add(key)
    expected = set()
    for h, ks in msgs.items():
        labels = h.split(".")
        endings = [".".join(labels[i:]) for i in range(len(labels))]
        hit = any(e in plain or e in exc for e in endings) or any(
            ".".join(labels[i + 1:]) in wild for i in range(len(labels) - 1)
        )
        if not hit:
            expected.add((h, len(ks)))
    assert _got(spark, reports.unknown_suffix_hosts) == expected
