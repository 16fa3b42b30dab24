"""Alert breakdowns, senders and published values, each restated in plain Python over the odd tables."""

import json
from collections import defaultdict

import pytest

from lurescope.plans import alerts
from tests import brute
from tests.conftest import data_dir

FOLDER = "odd"


@pytest.fixture(scope="module")
def checked():
    found = brute.records(data_dir(FOLDER), nested=True, schemeless=True, normalize=True)
    return {key: copies[0] for key, copies in found.items()}


@pytest.fixture(scope="module")
def alerted():
    return {key: set(indicators) for key, (indicators, _) in brute.alerts(data_dir(FOLDER)).items()}


def _got(spark, job):
    return {tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in job(spark, data_dir(FOLDER)).collect()}


def test_alerts_per_mailbox_day(spark, checked, alerted):
    days = defaultdict(lambda: [0, set()])
    for (box, mid), indicators in alerted.items():
        day = days[(box, checked[(box, mid)][0]["email_recieved_on"][:10])]
        day[0] += 1
        day[1] |= indicators
    assert _got(spark, alerts.alerts_per_mailbox_day) == {(*key, n, len(found)) for key, (n, found) in days.items()}


def test_alert_rate_per_sender_domain(spark, checked, alerted):
    domains = defaultdict(lambda: [0, 0])
    for key, senders in checked.items():
        for domain in {s["domain_name"] for s in senders} - {""}:
            domains[domain][0] += 1
            domains[domain][1] += key in alerted
    assert _got(spark, alerts.sender_domain_alert_rate) == {(d, n, hit, hit / n) for d, (n, hit) in domains.items()}


def test_senders_alerted_in_several_mailboxes(spark, checked, alerted):
    senders = defaultdict(set)
    for key in alerted:
        for sender in checked[key]:
            senders[sender["email_address"].lower()].add(key)
    senders.pop("", None)
    expected = {(s, len({box for box, _ in keys}), len(keys)) for s, keys in senders.items()}
    assert _got(spark, alerts.repeat_offender_senders) == {row for row in expected if row[1] >= 2}


def test_alerted_threads(spark, alerted):
    threads = {}
    for m in brute.rows(data_dir(FOLDER), "messages"):
        key = (m["source_mail"], m["id"])
        threads[key] = min(threads.get(key, m["threadId"]), m["threadId"])
    spread = defaultdict(lambda: [0, 0])
    for key, thread in threads.items():
        spread[(key[0], thread)][0] += 1
        spread[(key[0], thread)][1] += key in alerted
    assert _got(spark, alerts.thread_alert_spread) == {(*key, *n) for key, n in spread.items() if n[1]}


def test_digest_for_each_owner(spark, alerted):
    owners = {m["source_mail"]: m["owner_name"] for m in brute.rows(data_dir(FOLDER), "mailboxes") if m["enabled"]}
    digests = defaultdict(lambda: [set(), 0, set()])
    for (box, _), indicators in alerted.items():
        if box in owners:
            digest = digests[owners[box]]
            digest[0].add(box)
            digest[1] += 1
            digest[2] |= indicators
    assert _got(spark, alerts.alert_digest_per_owner) == {
        (owner, tuple(sorted(boxes)), len(boxes), n, tuple(sorted(found))) for owner, (boxes, n, found) in digests.items()
    }
