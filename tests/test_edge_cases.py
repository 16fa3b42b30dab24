"""Hand-built rows with literal expected values for the record rules.

All messages, addresses, hosts, bodies (including the deliberately broken
base64 and From headers) and feed values here are made up for the tests.
"""

import base64

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from lurescope.functions.senders import parse_sender
from lurescope.functions.text import decode_base64url
from lurescope.functions.times import epoch_millis, local_time_text
from lurescope.functions.urls import extract_urls, url_host
from lurescope.operators.links import resolve_redirect_chains, resolve_urls, suffix_rule_keys, with_base_domain
from lurescope.operators.records import ExtractOptions, build_records
from lurescope.operators.threats import load_indicators, match_candidates
from lurescope.schemas import FEED, MESSAGE, REDIRECTS, SUFFIX_RULES


def b64(text: str) -> str:
    return base64.urlsafe_b64encode(text.encode()).decode()


def message(mid, froms, body=None, parts=None, labels=("INBOX",), date="1704047400000", box="box@corp.test"):
    headers = [{"name": "From", "value": f} for f in froms]
    body_struct = {"attachmentId": None, "size": 0, "data": body}
    return {
        "source_mail": box, "id": mid, "threadId": "t" + mid, "labelIds": list(labels) if labels is not None else None,
        "internalDate": date, "sizeEstimate": 1,
        "payload": {"mimeType": "text/plain", "headers": headers, "body": body_struct, "parts": parts},
    }


def part(mime, data, children=None):
    return {"partId": "0", "mimeType": mime, "filename": "", "body": {"attachmentId": None, "size": 0, "data": data}, "parts": children}


def col_values(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_sender_split_default_and_normalized(spark):
    vals = ["Ann Lee <ann@Shop.test>", "ann@shop.test", '"Lee, Ann" <ann@shop.test>', "\tBob <b@X.test>  "]
    d = col_values(spark, lambda c: parse_sender(c), vals)
    assert d[0] == Row(name="Ann Lee ", email_address="ann@Shop.test", username="ann", domain_name="Shop.test")
    assert d[1] == Row(name="ann@shop.test", email_address="", username="", domain_name="")
    assert d[2].name == '"Lee, Ann" '
    n = col_values(spark, lambda c: parse_sender(c, normalize=True), vals)
    assert n[1] == Row(name="ann@shop.test", email_address="ann@shop.test", username="ann", domain_name="shop.test")
    assert n[2].name == "Lee, Ann"
    assert n[3] == Row(name="Bob", email_address="b@X.test", username="b", domain_name="x.test")


def test_receive_time_text_ignores_session_zone(spark):
    got = col_values(spark, lambda c: local_time_text(epoch_millis(c)), ["1704047399999", "1704047400000", "-1", "x", None])
    assert got == ["2023-12-31 23:59:59", "2024-01-01 00:00:00", "1970-01-01 05:29:59", None, None]


def test_base64url_decoding(spark):
    got = col_values(spark, decode_base64url, ["Pz8_Pj4-", "YQ", "Yf9i", "YQ=="])
    assert got == ["???>>>", "a", "a�b", "a"]


def test_url_pattern_and_hosts(spark):
    body = "x https://a.test/x, https://a.test/y. HTTP://UP.test awww.d.test https://a.test/x 'https://q.test/ z"
    got = col_values(spark, extract_urls, [body])[0]
    assert got == ["https://a.test/x", "https://a.test/y.", "www.d.test", "https://q.test/"]
    hosts = col_values(
        spark, url_host,
        ["https://A.Shop.test:8080/x", "http://bank.test@evil.test/", "http://a_b.test/100%", "http://[::1]:80/", "www.shop.test/x", "https:///x"],
    )
    assert hosts == ["a.shop.test", "evil.test", "a_b.test", "::1", None, None]


RULES = [("test", False), ("co.test", False), ("invalid", False), ("*.wild.test", False), ("!keep.wild.test", False), ("pages.test", True)]


def test_base_domains(spark):
    rules = suffix_rule_keys(spark.createDataFrame(RULES, SUFFIX_RULES))
    hosts = ["a.shop.co.test", "192.0.2.1", "co.test", "a.unlisted", "a.b.wild.test", "x.keep.wild.test", "me.pages.test", "shop.test."]
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    got = dict(with_base_domain(df, ["host"], "host", rules).select("host", "base_domain").collect())
    assert got == {
        "a.shop.co.test": "shop", "192.0.2.1": "192.0.2.1", "co.test": "", "a.unlisted": "unlisted",
        "a.b.wild.test": "a", "x.keep.wild.test": "keep", "me.pages.test": "pages", "shop.test.": "shop",
    }


def _chain_rows():
    rows = [("s0", "s1"), ("s1", "end"), ("c1", "c2"), ("c2", "c1"), ("self", "self"), ("bad", None)]
    rows += [(f"L{i}", f"L{i + 1}") for i in range(35)]  # a 35-hop chain
    rows += [(f"K{i}", f"K{i + 1}") for i in range(30)]  # exactly 30 hops
    return [(u, loc, 301 if loc else None, None) for u, loc in rows]


def test_redirect_walk_outcomes(spark):
    red = spark.createDataFrame(_chain_rows(), REDIRECTS)
    got = {r.url: (r.final_url, r.hops, r.outcome) for r in resolve_redirect_chains(red).collect()}
    assert got["s0"] == ("end", 2, "resolved")
    assert got["c1"] == ("c1", None, "cycle")
    assert got["self"] == ("self", None, "cycle")
    assert got["bad"] == ("bad", None, "failed")
    assert got["L0"] == ("L0", None, "too_long")
    assert got["L5"] == ("L35", 30, "resolved")
    assert got["K0"] == ("K30", 30, "resolved")
    starts = spark.createDataFrame([("nowhere",), ("s1",)], "url string")
    out = {r.url: r.outcome for r in resolve_urls(starts, red).collect()}
    assert out == {"nowhere": "dead", "s1": "resolved"}


def _build(spark, msgs, redirects=(), options=ExtractOptions()):
    m = spark.createDataFrame(msgs, MESSAGE)
    r = spark.createDataFrame(list(redirects), REDIRECTS)
    s = spark.createDataFrame(RULES, SUFFIX_RULES)
    return build_records(m, r, s, options)


def test_records_quarantine_and_parts(spark):
    msgs = [
        message("1", ["A <a@b.test>"], b64("see https://x.test/p")),
        message("2", [], b64("x")),
        message("3", ["A <b> <c@d.test>"], b64("x")),
        message("4", ["A <b@c@d.test>"], b64("x")),
        message("5", ["A <a@b.test>"], "@@@@"),
        message("6", ["A <a@b.test>"], b64("x"), date="x"),
        message("7", ["A <a@b.test>"], b64("x"), labels=None),
        message("8", ["A <a@b.test>", "B <b@c.test>"], None, parts=[part("text/plain", "YQ=="), part("text/html", "Yg==")]),
        message("9", ["A <a@b.test>"], b64("https://top.test/"), parts=[part("multipart/alternative", None, [part("text/plain", b64("https://deep.test/"))])]),
        message("10", ["A <a@b.test>"], b64("https://top.test/"), parts=[]),
    ]
    recs, rej = _build(spark, msgs)
    assert {(r.id, r.reason) for r in rej.collect()} == {("2", "no_from"), ("3", "bad_from"), ("4", "bad_from"), ("5", "bad_base64"), ("6", "bad_date")}
    by_id = {}
    for r in recs.collect():
        by_id.setdefault(r.id, []).append(r)
    assert set(by_id) == {"1", "8", "9", "10"}
    assert len(by_id["8"]) == 2
    assert by_id["1"][0].list_urls == ["https://x.test/p"]
    assert by_id["9"][0].list_urls == [] and by_id["10"][0].list_urls == []
    nested, _ = _build(spark, msgs, options=ExtractOptions(nested=True))
    assert [r.list_urls for r in nested.collect() if r.id == "9"] == [["https://deep.test/"]]


# Made-up addresses that a folder name can hardly hold.
ADDRESSES = ["", "A@corp.test", "a@corp.test", "007", "a b/c%2F=d", " 2026-01-01 ", "почта@corp.test", "q?{x}[y]*:'\"\\\\"]


def test_short_links_resolved_in_place(spark):
    body = "a https://bit.ly/one b https://bit.ly/two c https://bit.ly/dead d https://shop.t.com/x"
    msgs = [message("1", ["A <a@b.test>"], b64(body))]
    red = [("https://bit.ly/one", "https://same.test/", 301, None), ("https://bit.ly/two", "https://same.test/", 301, None),
           ("https://shop.t.com/x", "https://moved.test/", 301, None)]
    recs, _ = _build(spark, msgs, red)
    r = recs.collect()[0]
    assert r.list_urls == ["https://same.test/", "https://same.test/", "https://bit.ly/dead", "https://moved.test/"]
    assert r.list_url_domains == ["same.test", "bit.ly", "moved.test"]


def test_indicator_matching_is_suffix_exact(spark):
    feed = spark.createDataFrame(
        [(1, 1, "domain", "c", " Evil.test. ", True, False, None, None), (2, 1, "url", "c", "HTTPS://u@Phish.test:8443/x?y", True, False, None, None),
         (3, 1, "domain", "c", "gone.test", True, True, None, None), (4, 1, "ip-dst", "c", "192.0.2.1", True, False, None, None),
         (5, 1, "url", "c", "no-scheme.test/x", True, False, None, None)],
        FEED,
    )
    inds = sorted(r.indicator for r in load_indicators(feed).collect())
    assert inds == ["evil.test", "phish.test"]
    cands = spark.createDataFrame(
        [("m", "1", "link", h) for h in ["a.evil.test", "evil.test.", "notevil.test", "EVIL.TEST", "phish.test.zz"]],
        "source_mail string, id string, kind string, host string",
    )
    got = sorted((r.host, r.indicator) for r in match_candidates(cands, load_indicators(feed)).collect())
    assert got == [("a.evil.test", "evil.test"), ("evil.test", "evil.test")]


def test_union_mailboxes_tags_rows(spark):
    from lurescope.sources.tables import union_mailboxes

    a = spark.createDataFrame([message("1", ["A <a@b.test>"], b64("x"), box="ignored")], MESSAGE)
    b = spark.createDataFrame([message("2", ["A <a@b.test>"], b64("x"), box="ignored")], MESSAGE)
    got = sorted((r.source_mail, r.id) for r in union_mailboxes({"a@corp.test": a, "b@corp.test": b}).collect())
    assert got == [("a@corp.test", "1"), ("b@corp.test", "2")]
