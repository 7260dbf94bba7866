"""Fetching URLs from the executors: site probes and logo downloads.

Requests run inside ``mapInPandas`` tasks.  Rows are spread by host and a
small salt, so one host gets at most ``per_host`` concurrent tasks while
other hosts proceed in parallel.  Every outcome is a row: errors become
``error_kind`` and ``error`` columns instead of failed tasks.  Spark may
rerun a task, so callers write the responses before anything branches from
them (``probe_sites`` does so after each round).

The network call is a *transport*: a function ``(method, url, connect_timeout,
read_timeout) -> dict`` with the keys of :data:`RESPONSE_FIELDS`.
:func:`http_transport` makes one from the standard library, with the caller's
headers; tests pass recorded responses instead.
"""

from __future__ import annotations

import socket
import time
import urllib.error
import urllib.request
from datetime import datetime, timezone
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logosift.functions.text import utf8_text
from logosift.functions.urls import URL_VARIANT_PREFIXES, authority
from logosift.operators.probes import HTML_MARKER, with_verdict
from logosift.session import materialize, ship_package

PROBE_TIMEOUTS = (3.0, 7.0)  # connect and read seconds of a probe
PAGE_TIMEOUTS = (5.0, 10.0)  # connect and read seconds of a home page
DOWNLOAD_TIMEOUT = 10.0  # seconds of a logo download, no retry
BODY_HEAD = 1024  # bytes of a probe body kept

RESPONSE = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("head_status", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("redirect_chain", T.ArrayType(T.StringType())),
    T.StructField("body", T.BinaryType()),
    T.StructField("body_length", T.LongType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("error_kind", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_s", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])
RESPONSE_FIELDS = [f.name for f in RESPONSE.fields if f.name != "url"]


class _Redirects(urllib.request.HTTPRedirectHandler):
    def __init__(self, chain, most):
        self.chain, self.most = chain, most

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        self.chain.append(newurl)
        if len(self.chain) > self.most:
            raise urllib.error.HTTPError(newurl, code, "too_many_redirects", headers, fp)
        return super().redirect_request(req, fp, code, msg, headers, newurl)


def _error_kind(e: BaseException) -> str:
    text = str(e).lower()
    if isinstance(e, (socket.timeout, TimeoutError)) or "timed out" in text:
        return "read_timeout" if "read" in text else "connect_timeout"
    if "ssl" in text or "certificate" in text:
        return "ssl_error"
    if "name or service" in text or "nodename" in text or "getaddrinfo" in text:
        return "dns_error"
    if "redirect" in text:
        return "too_many_redirects"
    if isinstance(e, ValueError):
        return "invalid_url"
    return "http_error"


def request(method: str, url: str, connect_timeout: float, read_timeout: float, headers: dict[str, str] | None = None,
            max_redirects: int = 30) -> dict:
    """One request with the standard library, following redirects; bodies arrive whole."""
    chain = [url]
    opener = urllib.request.build_opener(_Redirects(chain, max_redirects))
    start = time.monotonic()
    out = {k: None for k in RESPONSE_FIELDS}
    try:
        req = urllib.request.Request(url, method=method, headers=headers or {})
        try:
            resp = opener.open(req, timeout=connect_timeout + read_timeout)
        except urllib.error.HTTPError as e:
            resp = e
        body = resp.read() if method != "HEAD" else b""
        out.update(status_code=resp.status if hasattr(resp, "status") else resp.code, final_url=resp.geturl(),
                   redirect_chain=chain if len(chain) > 1 else None, body=body,
                   body_length=len(body), content_type=resp.headers.get("Content-Type"))
    except Exception as e:  # every failure is data, not a task error
        out.update(error_kind=_error_kind(e), error=f"{type(e).__name__}: {e}")
    out["elapsed_s"] = time.monotonic() - start
    out["fetched_at"] = datetime.now(timezone.utc).replace(tzinfo=None)
    return out


def http_transport(headers: dict[str, str] | None = None, max_redirects: int = 30):
    """A transport that sends ``headers`` with every request."""
    return partial(request, headers=headers, max_redirects=max_redirects)


urllib_transport = http_transport()


def _requests(transport, head_first: bool, timeouts: tuple[float, float]):
    def run(frames):
        for pdf in frames:
            rows = []
            for url in pdf["url"]:
                start = time.monotonic()
                head_status = None
                if head_first:
                    head = transport("HEAD", url, timeouts[0], timeouts[1])
                    head_status = head["status_code"]
                    if head["error_kind"] is not None or (head_status is not None and head_status >= 400):
                        # A failed or rejected HEAD ends the attempt without a GET.
                        row = {k: None for k in RESPONSE_FIELDS}
                        row.update(url=url, head_status=head_status if head["error_kind"] is None else None,
                                   error_kind=head["error_kind"], error=head["error"],
                                   elapsed_s=time.monotonic() - start, fetched_at=head["fetched_at"])
                        rows.append(row)
                        continue
                row = dict(transport("GET", url, timeouts[0], timeouts[1]), url=url, head_status=head_status)
                if head_first:
                    row["elapsed_s"] = time.monotonic() - start
                rows.append(row)
            yield pd.DataFrame(rows, columns=RESPONSE.fieldNames())
    return run


def fetch_urls(urls: DataFrame, transport=urllib_transport, head_first: bool = False,
               timeouts: tuple[float, float] = (DOWNLOAD_TIMEOUT, 0.0), per_host: int = 4) -> DataFrame:
    """One response row per distinct ``url``: status, final URL, redirect chain, body and error columns.

    With ``head_first`` a HEAD request goes first and the GET only follows
    below status 400, as site probing does.
    """
    ship_package(urls.sparkSession)
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    host = F.lower(authority(F.col("url")))
    spread = distinct.repartition(host, F.pmod(F.xxhash64("url"), F.lit(per_host)))
    return spread.mapInPandas(_requests(transport, head_first, timeouts), RESPONSE)


def probe_sites(domains: DataFrame, transport=urllib_transport, timeouts: tuple[float, float] = PROBE_TIMEOUTS,
                per_host: int = 4) -> DataFrame:
    """Probe the four URL variants of each domain in order, stopping at a domain's first terminal response.

    One round per variant: only domains still unsettled are probed, and each
    round's responses are written before the next round reads them.  Returns
    probe_log-shaped rows (domain, variant_rank, url, ..., body_head).
    """
    pending = domains.select("domain").where(F.col("domain").isNotNull()).distinct()
    rounds = []
    for rank, prefix in enumerate(URL_VARIANT_PREFIXES):
        asked = pending.select("domain", F.lit(rank).alias("variant_rank"),
                               F.concat(F.lit(prefix), F.col("domain")).alias("url"))
        answers = fetch_urls(asked, transport, head_first=True, timeouts=timeouts, per_host=per_host)
        # Whether a page is HTML is decided on the whole body, of which the log keeps the head.
        got = materialize(asked.join(answers, "url").withColumn("has_html", F.col("body").contains(F.lit(HTML_MARKER)))
                          .withColumn("body_head", F.substring("body", 1, BODY_HEAD)).drop("body"), f"probe-round-{rank}")
        rounds.append(got)
        settled = with_verdict(got).where("terminal").select("domain")
        pending = materialize(pending.join(settled, "domain", "left_anti"), f"probe-pending-{rank}")
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out.withColumn("probe_id", F.xxhash64("domain", "variant_rank", "fetched_at")).select(
        "probe_id", "domain", "variant_rank", "url", "head_status", "status_code", "final_url", "redirect_chain",
        "body_head", "has_html", "body_length", "error_kind", "error", "elapsed_s", "fetched_at")


def fetch_logos(targets: DataFrame, transport=urllib_transport, timeout: float = DOWNLOAD_TIMEOUT,
                per_host: int = 4) -> DataFrame:
    """One GET per distinct logo URL, joined back to every (domain, logo_url) target.

    Returns logo_fetches-shaped rows: (domain, logo_url, status_code, content_type, content, error, fetched_at).
    """
    asked = targets.select("domain", F.col("logo_url").alias("url")).where(F.col("url").isNotNull())
    answers = fetch_urls(asked, transport, timeouts=(timeout, 0.0), per_host=per_host)
    got = asked.join(answers, "url")
    return got.select("domain", F.col("url").alias("logo_url"), "status_code", "content_type",
                      F.col("body").alias("content"), "error", "fetched_at")


def fetch_home_pages(sites: DataFrame, fetch=None, per_host: int = 4) -> DataFrame:
    """The answer to one GET of the home page of each site of ``sites`` (domain, base_url) with a base URL.

    Returns (domain, url, answered, status_code, final_url, html, html_length, error_kind, error, fetched_at).
    ``final_url`` is the URL reached after redirects, against which the page's references count.  A request that fails is
    a row with its reason.  ``fetch`` turns a table of URLs into responses; by default each is requested with
    :func:`fetch_urls` and PAGE_TIMEOUTS.
    """
    fetch = fetch or partial(fetch_urls, timeouts=PAGE_TIMEOUTS, per_host=per_host)
    asked = sites.select("domain", F.col("base_url").alias("url")).where(F.col("url").isNotNull())
    answers = fetch(asked.select("url").distinct())
    html = F.col("html") if "html" in answers.columns else utf8_text(F.col("body"))
    answered = F.col("error_kind").isNull() & F.col("status_code").isNotNull()
    return asked.join(answers, "url", "left").select(
        "domain", "url", answered.alias("answered"), "status_code", "final_url", html.alias("html"),
        F.char_length(html).cast("long").alias("html_length"), "error_kind", "error", "fetched_at")


def recorded_pages(site_pages: DataFrame):
    """A ``fetch`` for :func:`fetch_home_pages` that answers from pages stored earlier, the latest for each URL."""
    def fetch(urls: DataFrame) -> DataFrame:
        latest = site_pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("p")).select("p.page_id")
        pages = site_pages.join(latest, "page_id", "left_semi").select("url", "status_code", "html", "fetched_at")
        missing = F.col("status_code").isNull()
        return urls.join(pages, "url", "left").select(
            "url", "status_code", F.when(~missing, F.col("url")).alias("final_url"), "html",
            F.when(missing, "not_recorded").alias("error_kind"), F.when(missing, "no stored page has this URL").alias("error"),
            "fetched_at")
    return fetch


def answered_pages(answers: DataFrame) -> DataFrame:
    """The answered home pages in the form of site_pages, each under the URL that was reached."""
    return answers.where("answered").select(
        F.xxhash64("domain", "url", "fetched_at").alias("page_id"), "domain", F.coalesce("final_url", "url").alias("url"),
        "status_code", "html", "fetched_at")
