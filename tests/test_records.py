"""Mail records against the plain-Python statement of the rules."""

import pytest

from lurescope.plans import alerts
from tests import brute
from tests.conftest import data_dir

FIELDS = [
    "id", "name", "email_address", "username", "domain_name", "email_recieved_on", "urls",
    "url_domains", "base_domains", "source_mail", "list_urls", "list_url_domains", "list_base_domains",
]


def _canon(rec):
    return tuple(tuple(rec[f]) if isinstance(rec[f], list) else rec[f] for f in FIELDS)


def _check_records(got_rows, expected):
    got = {}
    for r in got_rows:
        got.setdefault((r["source_mail"], r["id"]), []).append(_canon(r.asDict()))
    assert set(got) == set(expected)
    for key, recs in got.items():
        choices = [sorted(_canon(x) for x in copy) for copy in expected[key]]
        assert sorted(recs) in choices, key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_rules(spark, folder):
    got = {(r.source_mail, r.id): (list(r.indicators), r.n_matches) for r in alerts.raise_phishing_alerts(spark, data_dir(folder)).collect()}
    assert got == brute.alerts(data_dir(folder))
