"""Link functions: URL extraction, hosts, shortener tests, host suffixes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from .patterns import HOST, IPV4, SCHEMELESS_HOST, SHORTENER_TEST_SUFFIX, SHORTENERS, URL


def extract_urls(body: Column) -> Column:
    """All links in ``body`` in text order, repeats dropped (first one kept)."""
    return F.array_distinct(F.coalesce(F.regexp_extract_all(body, F.lit(URL), 0), F.array()))


def url_host(url: Column) -> Column:
    """Lower-cased host of an http(s) URL without userinfo, port or IPv6 brackets.

    NULL when the URL has no scheme or the host is empty.
    """
    raw = F.lower(F.regexp_extract(url, HOST, 1))
    host = F.when(
        raw.startswith("[") & raw.endswith("]") & (F.length(raw) >= 2),
        raw.substr(F.lit(2), F.length(raw) - 2),
    ).otherwise(raw)
    return F.when(host != "", host)


def schemeless_host(url: Column) -> Column:
    """Lower-cased host named by a bare ``www.`` link; NULL for other URLs."""
    raw = F.lower(F.regexp_extract(url, SCHEMELESS_HOST, 1))
    return F.when(url.startswith("www.") & (raw != ""), raw)


def link_host(url: Column, schemeless: bool = False) -> Column:
    """Host of a link; with ``schemeless`` bare www. links give their host too."""
    host = url_host(url)
    return F.coalesce(host, schemeless_host(url)) if schemeless else host


def hosts_of(urls: Column, schemeless: bool = False) -> Column:
    """Distinct hosts of a URL list, in order of first appearance."""
    hosts = F.transform(urls, lambda u: link_host(u, schemeless))
    return F.array_distinct(F.filter(hosts, lambda h: h.isNotNull()))


def is_short_by_substring(url: Column) -> Column:
    """Shortener test on the URL text: any shortener name appears in it (case-sensitive)."""
    return reduce(lambda a, b: a | b, [url.contains(name) for name in SHORTENERS])


def is_short_by_host(url: Column) -> Column:
    """Shortener test on the host: it equals a shortener name, or the name plus the test suffix."""
    names = SHORTENERS + [n + SHORTENER_TEST_SUFFIX for n in SHORTENERS]
    return F.coalesce(url_host(url).isin(names), F.lit(False))


def is_ipv4(host: Column) -> Column:
    """Dotted-quad IPv4 literal."""
    return F.coalesce(host.rlike(IPV4), F.lit(False))


def drop_trailing_dot(host: Column) -> Column:
    """Remove one trailing dot."""
    return F.when(host.endswith("."), host.substr(F.lit(1), F.length(host) - 1)).otherwise(host)


def dot_suffixes(host: Column) -> Column:
    """The host and every ending of it that starts right after a dot.

    ``a.b.c`` gives ``[a.b.c, b.c, c]``; matching an indicator against these is
    the test "equals it or ends with '.' plus it", done as an equi-join.
    """
    labels = F.split(host, r"\.", -1)
    n = F.size(labels)
    return F.transform(
        F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(labels, i, n - i + 1), ".")
    )
