"""Fetch jobs with recorded responses in place of the network."""

from datetime import datetime

import pytest

from logosift.operators.fetch import answered_pages, fetch_home_pages, fetch_logos, probe_sites
from logosift.operators.probes import resolve_base_urls

T0 = datetime(2026, 3, 1)

# Made-up responses for made-up domains; no request leaves the process.
PAGES = {
    "https://www.alpha.example": (200, 200, b"<html><body>hi</body></html>"),
    "https://www.late.example": (200, 200, b"<!--" + b"x" * 3000 + b"--><html><link rel=icon href=/f.ico></html>"),
    "https://www.beta.example": (405, None, None),
    "https://beta.example": (200, 200, b'{"api": true, "data": [1, 2, 3], "more": "stuff stuff stuff"}'),
    "http://beta.example": (200, 200, b"tiny"),
    "https://www.gamma.example": (200, 503, b"<html>down</html>"),
    "https://cdn.example/a.png": (None, 200, b"\\x89PNG\\r\\n\\x1a\\n..."),
}


@pytest.fixture(autouse=True)
def ship_this_module(spark):
    """Workers import the recorded transport from this file."""
    spark.sparkContext.addPyFile(__file__)


def fake_transport(method, url, connect_timeout, read_timeout):
    out = dict(head_status=None, status_code=None, final_url=None, redirect_chain=None, body=None,
               body_length=None, content_type=None, error_kind=None, error=None, elapsed_s=0.01, fetched_at=T0)
    if url not in PAGES:
        out.update(error_kind="dns_error", error="name does not resolve")
        return out
    head, get, body = PAGES[url]
    if method == "HEAD":
        out.update(status_code=head if head is not None else 200, final_url=url)
    else:
        out.update(status_code=get, final_url=url, body=body, body_length=len(body))
    return out


def test_probe_rounds_stop_at_first_terminal_variant(spark):
    domains = spark.createDataFrame([("alpha.example",), ("beta.example",), ("gamma.example",), ("nowhere.example",)],
                                    "domain string")
    rows = probe_sites(domains, fake_transport).collect()
    by = {}
    for r in rows:
        by.setdefault(r.domain, []).append(r)
    assert [r.variant_rank for r in by["alpha.example"]] == [0]
    assert sorted(r.variant_rank for r in by["beta.example"]) == [0, 1, 2]
    beta = {r.variant_rank: r for r in by["beta.example"]}
    assert beta[0].head_status == 405 and beta[0].status_code is None and beta[0].final_url is None
    assert beta[2].body_length == 4
    assert [r.variant_rank for r in by["gamma.example"]] == [0]
    assert sorted(r.variant_rank for r in by["nowhere.example"]) == [0, 1, 2, 3]
    assert all(r.error_kind == "dns_error" for r in by["nowhere.example"])


def test_fetch_logos_once_per_url(spark):
    targets = spark.createDataFrame([("a.example", "https://cdn.example/a.png"), ("b.example", "https://cdn.example/a.png"),
                                     ("c.example", "https://missing.example/x.ico")], "domain string, logo_url string")
    rows = {r.domain: r for r in fetch_logos(targets, fake_transport).collect()}
    assert rows["a.example"].status_code == 200 and bytes(rows["a.example"].content) == PAGES["https://cdn.example/a.png"][2]
    assert rows["b.example"].content == rows["a.example"].content
    assert rows["c.example"].status_code is None and rows["c.example"].error


def redirecting_transport(method, url, connect_timeout, read_timeout):
    if "down" in url:
        return fake_transport(method, url, connect_timeout, read_timeout)
    page = b"<link rel=icon href=icons/f.ico>"
    return dict(fake_transport(method, url, connect_timeout, read_timeout), status_code=200, body=page, body_length=len(page),
                final_url="https://new.example/shop/", error_kind=None, error=None)
