"""Plain-Python statement of the record rules, used to check the Spark jobs.

Row-at-a-time and single-process on purpose: it states the rules the tests
compare the Spark jobs with, and is not a way to run them.
"""

from __future__ import annotations

import base64
import datetime as dt
import re
from urllib.parse import urlparse
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

SHORTENERS = ["bit.ly", "goo.gl", "t.co", "amzn.to", "tinyurl.com", "youtu.be", "fkrt.it"]
URL_RE = re.compile(r'(?:https?://|www\.)[^\s<>,"]+')
IPV4_RE = re.compile(r"^(([0-9]|[1-9][0-9]|1[0-9]{2}|2[0-4][0-9]|25[0-5])\.){3}([0-9]|[1-9][0-9]|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")
KOLKATA = ZoneInfo("Asia/Kolkata")
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct_ordered(xs):
    seen, out = set(), []
    for x in xs:
        if x not in seen:
            seen.add(x)
            out.append(x)
    return out


def is_inbox(m) -> bool:
    return bool(m["labelIds"]) and "INBOX" in m["labelIds"]


def from_values(m):
    return [h["value"] for h in (m["payload"]["headers"] or []) if h["name"] == "From"]


def top_parts(m):
    p = m["payload"]
    if p["parts"] is None:
        return [p["body"]["data"] if p["body"] and p["body"]["data"] is not None else ""]
    return [q["body"]["data"] for q in p["parts"] if q["mimeType"] in ("text/plain", "text/html") and q["body"]["data"] is not None]


def nested_parts(m):
    p = m["payload"]
    if p["parts"] is None:
        return [p["body"]["data"] if p["body"] and p["body"]["data"] is not None else ""]
    out = []

    def walk(parts):
        for q in parts or []:
            if q["mimeType"] in ("text/plain", "text/html") and q["body"]["data"] is not None:
                out.append(q["body"]["data"])
            walk(q.get("parts"))

    walk(p["parts"])
    return out


def b64_ok(d: str) -> bool:
    core = d.rstrip("=")
    return re.fullmatch(r"[A-Za-z0-9_-]*", core) is not None and len(core) % 4 != 1


def decode(d: str) -> str:
    core = d.rstrip("=")
    core += "=" * (-len(core) % 4)
    return base64.urlsafe_b64decode(core).decode("utf-8", "replace")


def reason(m):
    froms = from_values(m)
    if not froms:
        return "no_from"
    for v in froms:
        if v.count("<") >= 2 or ("<" in v and v.split("<", 1)[1].count("@") >= 2):
            return "bad_from"
    d = m["internalDate"]
    if d is None or re.fullmatch(r"[+-]?[0-9]+", d) is None:
        return "bad_date"
    if not all(b64_ok(x) for x in top_parts(m)):
        return "bad_base64"
    return None


def received(ms: int) -> str:
    t = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
    return t.astimezone(KOLKATA).strftime("%Y-%m-%d %H:%M:%S")


def walk(redirects: dict, start: str, max_hops: int = 30):
    """(final_url, hops, outcome) of the redirect chain from ``start``."""
    visited, cur, hops = {start}, start, 0
    while True:
        if cur not in redirects:
            return (cur, hops, "resolved") if hops else (start, None, "dead")
        loc = redirects[cur]
        if loc is None:
            return start, None, "failed"
        if loc in visited:
            return start, None, "cycle"
        hops += 1
        if hops > max_hops:
            return start, None, "too_long"
        visited.add(loc)
        cur = loc


def host_of(url: str):
    if not (url.startswith("http://") or url.startswith("https://")):
        return None
    netloc = re.split(r"[/?#]", url.split("://", 1)[1], maxsplit=1)[0]
    hostinfo = netloc.rpartition("@")[2]
    if hostinfo.startswith("["):
        h = hostinfo[1:].partition("]")[0] if "]" in hostinfo else hostinfo
    else:
        h = hostinfo.partition(":")[0]
    h = h.lower()
    return h or None


def schemeless_host(url: str):
    if not url.startswith("www."):
        return None
    return re.split(r"[:/?#]", url, maxsplit=1)[0].lower() or None


def base_domain(host: str, rules: list[str]) -> str:
    plain = {r for r in rules if not r.startswith("!") and not r.startswith("*.")}
    wild = {r[2:] for r in rules if r.startswith("*.")}
    exc = {r[1:] for r in rules if r.startswith("!")}
    h = host[:-1] if host.endswith(".") else host
    labels = h.split(".")
    n = len(labels)
    idx = None
    for i in range(n):
        s = ".".join(labels[i:])
        if s in exc:
            idx = i + 1
            break
        if s in plain or (i + 1 < n and ".".join(labels[i + 1 :]) in wild):
            idx = i
            break
    if idx is None:
        return h if IPV4_RE.match(h) else labels[-1]
    return "" if idx == 0 else labels[idx - 1]


def parse_sender(v: str, normalize: bool = False):
    ws = WS
    if "<" in v:
        name, addr = v.split("<", 1)
        addr = addr.replace(">", "").strip()
        if normalize:
            name = name.strip(ws)
            if len(name) >= 2 and name[0] == '"' and name[-1] == '"':
                name = name[1:-1]
    else:
        name = v.strip()
        addr = name if (normalize and "@" in name) else ""
    if "@" in addr:
        user, dom = addr.split("@", 1)
    else:
        user, dom = "", ""
    if normalize:
        dom = dom.lower()
    return name, addr, user, dom


def records(folder: str, nested=False, schemeless=False, normalize=False):
    """{(source_mail, id): [record dicts]} for usable inbox messages, one entry per copy set."""
    reds = {r["url"]: r["location"] for r in rows(folder, "redirects")}
    rules = [r["rule"] for r in rows(folder, "suffix_rules") if not r["is_private"]]
    out = {}
    for m in rows(folder, "messages"):
        if not is_inbox(m) or reason(m) is not None:
            continue
        parts = nested_parts(m) if nested else top_parts(m)
        body = "\n".join(decode(p) for p in parts)
        urls = distinct_ordered(URL_RE.findall(body))
        urls = [walk(reds, u)[0] if any(s in u for s in SHORTENERS) else u for u in urls]
        hosts = [host_of(u) or (schemeless_host(u) if schemeless else None) for u in urls]
        hosts = distinct_ordered([h for h in hosts if h])
        bases = distinct_ordered([base_domain(h, rules) for h in hosts])
        recs = []
        for v in from_values(m):
            name, addr, user, dom = parse_sender(v, normalize)
            recs.append(
                {
                    "id": m["id"],
                    "name": name,
                    "email_address": addr,
                    "username": user,
                    "domain_name": dom,
                    "email_recieved_on": received(int(m["internalDate"])),
                    "urls": ", ".join(urls),
                    "url_domains": ", ".join(hosts),
                    "base_domains": ", ".join(bases),
                    "source_mail": m["source_mail"],
                    "list_urls": urls,
                    "list_url_domains": hosts,
                    "list_base_domains": bases,
                }
            )
        out.setdefault((m["source_mail"], m["id"]), []).append(recs)
    return out


def indicators(folder: str, keep=lambda row: True) -> set[str]:
    ws = WS
    out = set()
    for r in rows(folder, "feed"):
        if not keep(r):
            continue
        if r["deleted"] is not False or r["type"] not in ("domain", "hostname", "url") or r["value"] is None:
            continue
        v = r["value"].strip(ws).lower()
        if r["type"] == "url":
            if "://" not in v:
                continue
            v = v.split("://", 1)[1]
            auth = re.split(r"[/?#]", v, maxsplit=1)[0]
            if "@" in auth:
                v = v[auth.rfind("@") + 1 :]
            v = re.split(r"[:/?#]", v, maxsplit=1)[0]
        if v.endswith("."):
            v = v[:-1]
        if v:
            out.add(v)
    return out


def matches(folder: str):
    """{(source_mail, id): {(kind, host, indicator)}} with detection options, first copy."""
    inds = indicators(folder)
    recs = records(folder, nested=True, schemeless=True, normalize=True)
    out = {}
    for key, copies in recs.items():
        rs = copies[0]
        cands = {("link", h) for r in rs for h in r["list_url_domains"]} | {("sender", r["domain_name"]) for r in rs if r["domain_name"]}
        triples = set()
        for kind, c in cands:
            c = c.lower()
            c = c[:-1] if c.endswith(".") else c
            triples |= {(kind, c, i) for i in inds if c == i or c.endswith("." + i)}
        out[key] = triples
    return out


def alerts(folder: str):
    """{(source_mail, id): (sorted indicators, n_matches)} for each copy choice (first copy)."""
    inds = indicators(folder)
    recs = records(folder, nested=True, schemeless=True, normalize=True)
    out = {}
    for key, copies in recs.items():
        rs = copies[0]
        cands = set()
        for r in rs:
            for h in r["list_url_domains"]:
                cands.add(("link", h))
            if r["domain_name"]:
                cands.add(("sender", r["domain_name"]))
        triples = set()
        for kind, c in cands:
            c = c.lower()
            if c.endswith("."):
                c = c[:-1]
            for ind in inds:
                if c == ind or c.endswith("." + ind):
                    triples.add((kind, c, ind))
        if triples:
            out[key] = (sorted({t[2] for t in triples}), len(triples))
    return out
