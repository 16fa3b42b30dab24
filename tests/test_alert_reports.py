"""Alert reports restated over the plain-Python matches."""

from collections import defaultdict

import pytest

from lurescope.plans import alerts
from tests import brute
from tests.conftest import data_dir

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def matches():
    return brute.matches(data_dir(FOLDER))


def test_match_indicators(spark, matches):
    expected = {(k[0], k[1], *t) for k, ts in matches.items() for t in ts}
    assert {tuple(r) for r in alerts.match_indicators(spark, data_dir(FOLDER)).collect()} == expected


def test_mailbox_alert_summary(spark, matches):
    per_box = defaultdict(lambda: [0, 0])
    for (box, _), ts in matches.items():
        per_box[box][0] += 1
        per_box[box][1] += bool(ts)
    expected = {(b, n, a, a / n) for b, (n, a) in per_box.items()}
    assert {tuple(r) for r in alerts.mailbox_alert_summary(spark, data_dir(FOLDER)).collect()} == expected


def test_indicator_hit_counts(spark, matches):
    recs = {k: v[0] for k, v in brute.records(data_dir(FOLDER)).items()}
    hits = defaultdict(lambda: [set(), set(), set(), set(), []])
    for key, ts in matches.items():
        for kind, _, ind in ts:
            h = hits[ind]
            h[0].add(key)
            h[1].add(key[0])
            (h[2] if kind == "link" else h[3]).add(key)
            h[4].append(recs[key][0]["email_recieved_on"])
    expected = {(i, len(h[0]), len(h[1]), len(h[2]), len(h[3]), min(h[4]), max(h[4])) for i, h in hits.items()}
    assert {tuple(r) for r in alerts.indicator_hit_counts(spark, data_dir(FOLDER)).collect()} == expected


def test_alert_digest_per_owner(spark):
    folder = data_dir(FOLDER)
    owners = {m["source_mail"]: m["owner_name"] for m in brute.rows(folder, "mailboxes") if m["enabled"]}
    digest = defaultdict(lambda: [set(), 0, set()])
    for (box, _), (inds, _) in brute.alerts(folder).items():
        if box in owners:
            d = digest[owners[box]]
            d[0].add(box)
            d[1] += 1
            d[2].update(inds)
    expected = {(o, len(d[0]), d[1], tuple(sorted(d[2]))) for o, d in digest.items()}
    got = {(r.owner_name, r.n_mailboxes, r.n_alerts, tuple(r.indicators)) for r in alerts.alert_digest_per_owner(spark, folder).collect()}
    assert got == expected
