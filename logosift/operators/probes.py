"""Probe log operators: compaction, verdicts, base URL resolution, attempt log, timing.

A probe is one HEAD-then-GET attempt at one URL variant of a domain.  Its
verdict decides whether the search for a working variant stops there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logosift.functions.text import py_strip, utf8_text
from logosift.functions.urls import authority

HTML_MARKER = b"<html"
SPA_MAX_BYTES = 46
SLOW_PROBE_S = 8.0

TERMINAL_VERDICTS = ("ok", "broken", "spa")

REASON_BROKEN = "site not found/not working"
REASON_SPA = "spa_suspected"
REASON_NONE = "no_working_variant"

NOTE_CONNECT = "Connection timeout"
NOTE_READ = "Read timeout"
NOTE_HTTP = "HTTP error"
NOTE_SPA = "Possible SPA (Single Page Application) or heavily client-rendered site"
EXHAUSTED_URL = "All variants exhausted"
EXHAUSTED_NOTE = "No working URL found"


def compact_probe_log(probe_log: DataFrame) -> DataFrame:
    """Drop exact copies written by retried tasks; copies share ``probe_id``."""
    return probe_log.dropDuplicates(["probe_id"])


def verdict(error_kind: Column, head_status: Column, status_code: Column,
            has_html: Column, body_length: Column) -> Column:
    """The first matching rule: error, head_rejected, ok, broken, spa, not_html."""
    has_html = F.coalesce(has_html, F.lit(False))
    is_200 = F.coalesce(status_code == 200, F.lit(False))
    return (F.when(error_kind.isNotNull(), F.lit("error"))
            .when(F.coalesce(head_status >= 400, F.lit(False)), F.lit("head_rejected"))
            .when(has_html & is_200, F.lit("ok"))
            .when(has_html, F.lit("broken"))
            .when(is_200 & F.coalesce(body_length <= SPA_MAX_BYTES, F.lit(False)), F.lit("spa"))
            .otherwise(F.lit("not_html")))


def _html_columns(probes: DataFrame) -> list[str]:
    return ["body_head"] + ["has_html"] * ("has_html" in probes.columns)


def with_verdict(probes: DataFrame) -> DataFrame:
    """Add ``verdict`` and ``terminal``; ``has_html``, where the log has it, speaks for the whole body."""
    html = F.col("body_head").contains(F.lit(HTML_MARKER))
    if "has_html" in probes.columns:
        html = F.coalesce("has_html", html)
    v = verdict(F.col("error_kind"), F.col("head_status"), F.col("status_code"), html, F.col("body_length"))
    return probes.withColumn("verdict", v).withColumn("terminal", F.col("verdict").isin(*TERMINAL_VERDICTS))


def classify_probes(probe_log: DataFrame) -> DataFrame:
    """One verdict per distinct probe."""
    probes = compact_probe_log(probe_log.select(
        "probe_id", "domain", "variant_rank", "error_kind", "head_status", "status_code", "body_length",
        *_html_columns(probe_log)))
    return with_verdict(probes).select("probe_id", "domain", "variant_rank", "verdict", "terminal")


def chosen_probes(probe_log: DataFrame) -> DataFrame:
    """Per domain and variant the earliest probe (tie: smaller id), with its verdict.

    ``min_by`` aggregates partially before the shuffle, so a domain with very
    many probe rows costs one row per task and variant.  Exact copies pick the
    same row.
    """
    order = F.struct("fetched_at", "probe_id")
    cols = [c for c in probe_log.columns if c not in ("domain", "variant_rank")]
    first = probe_log.groupBy("domain", "variant_rank").agg(
        F.min_by(F.struct(*cols), order).alias("p"))
    return with_verdict(first.select("domain", "variant_rank", "p.*"))


def resolve_from_chosen(chosen: DataFrame) -> DataFrame:
    """First terminal variant of each domain decides its base URL."""
    decided = chosen.groupBy("domain").agg(
        F.min(F.when(F.col("terminal"), F.struct("variant_rank", "verdict", "final_url"))).alias("d"))
    v = F.col("d.verdict")
    return decided.select(
        "domain",
        F.when(v.isin("ok", "spa"), F.col("d.final_url")).alias("base_url"),
        F.when(v.isNull(), F.lit(REASON_NONE))
         .when(v == "broken", F.lit(REASON_BROKEN))
         .when(v == "spa", F.lit(REASON_SPA)).alias("reason"),
        F.col("d.variant_rank").cast("int").alias("decided_rank"),
    )


def resolve_base_urls(probe_log: DataFrame) -> DataFrame:
    """(domain, base_url, reason, decided_rank) for every crawled domain string."""
    probes = probe_log.select("probe_id", "domain", "variant_rank", "final_url", "error_kind", "head_status",
                              "status_code", "body_length", "fetched_at", *_html_columns(probe_log))
    return resolve_from_chosen(chosen_probes(probes))


def snippet(body: Column) -> Column:
    """Leading text of a non-HTML body: 200 characters, newlines as spaces, stripped."""
    text = F.substring(utf8_text(body), 1, 200)
    cleaned = py_strip(F.translate(text, "\n", " "))
    non_empty = F.coalesce(F.length(body) > 0, F.lit(False))
    has_html = F.coalesce(body.contains(F.lit(HTML_MARKER)), F.lit(False))
    return F.when(non_empty & ~has_html, cleaned)


def attempt_notes(error_kind: Column, verdict_col: Column) -> Column:
    return (F.when(error_kind == "connect_timeout", F.lit(NOTE_CONNECT))
            .when(error_kind == "read_timeout", F.lit(NOTE_READ))
            .when(error_kind.isNotNull(), F.lit(NOTE_HTTP))
            .when(verdict_col == "spa", F.lit(NOTE_SPA)))


ATTEMPT_COLUMNS = ["domain", "variant_rank", "url", "status_code", "final_url", "success", "error", "snippet",
                   "redirect_chain", "notes"]


def attempt_log(probe_log: DataFrame) -> DataFrame:
    """Logged attempts plus one closing entry per domain whose variants all failed."""
    chosen = chosen_probes(probe_log.select(
        "probe_id", "domain", "variant_rank", "url", "status_code", "final_url", "redirect_chain", "body_head",
        "body_length", "error_kind", "error", "head_status", "fetched_at"))
    attempts = chosen.where(F.col("verdict") != "head_rejected").select(
        "domain",
        F.col("variant_rank").cast("int").alias("variant_rank"),
        "url", "status_code", "final_url",
        (F.col("verdict") == "ok").alias("success"),
        "error",
        snippet(F.col("body_head")).alias("snippet"),
        F.when(F.size("redirect_chain") > 1, F.col("redirect_chain")).alias("redirect_chain"),
        attempt_notes(F.col("error_kind"), F.col("verdict")).alias("notes"),
    )
    exhausted = resolve_from_chosen(chosen).where(F.col("reason") == REASON_NONE).select(
        "domain",
        F.lit(None).cast("int").alias("variant_rank"),
        F.lit(EXHAUSTED_URL).alias("url"),
        F.lit(None).cast("int").alias("status_code"),
        F.lit(None).cast("string").alias("final_url"),
        F.lit(False).alias("success"),
        F.lit(None).cast("string").alias("error"),
        F.lit(None).cast("string").alias("snippet"),
        F.lit(None).cast("array<string>").alias("redirect_chain"),
        F.lit(EXHAUSTED_NOTE).alias("notes"),
    )
    return attempts.unionByName(exhausted)


def fetch_timing(probe_log: DataFrame) -> DataFrame:
    """Attempts, slow attempts, domains covered and domains per second."""
    p = compact_probe_log(probe_log.select("probe_id", "domain", "elapsed_s", "fetched_at"))
    agg = p.agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("elapsed_s") > SLOW_PROBE_S).alias("slow_attempts"),
        F.countDistinct("domain").alias("domains"),
        ((F.unix_micros(F.max("fetched_at")) - F.unix_micros(F.min("fetched_at"))) / F.lit(1e6)).alias("span_s"),
    )
    return agg.select(
        "attempts", "slow_attempts", "domains", "span_s",
        F.when(F.col("span_s") != 0, F.col("domains") / F.col("span_s")).alias("domains_per_s"),
    )


def verdict_by_variant(probe_log: DataFrame) -> DataFrame:
    c = classify_probes(probe_log)
    return c.groupBy("variant_rank", "verdict").agg(
        F.count(F.lit(1)).alias("probes"), F.countDistinct("domain").alias("domains"))


def parked_domain_hosts(probe_log: DataFrame, min_domains: int = 2, top: int = 20) -> DataFrame:
    """Hosts reached by many domains, such as parking services (a top-k report)."""
    r = resolve_base_urls(probe_log).where(F.col("base_url").isNotNull())
    hosts = r.select("domain", F.lower(authority(F.col("base_url"))).alias("host"))
    counted = hosts.groupBy("host").agg(F.countDistinct("domain").alias("domains"))
    return (counted.where(F.col("domains") >= min_domains)
            .orderBy(F.col("domains").desc(), F.col("host").asc()).limit(top))


def approx_elapsed_quantiles(probe_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of probe time per verdict, from a quantile sketch."""
    p = compact_probe_log(probe_log.select("probe_id", "error_kind", "head_status", "status_code", "body_head",
                                           "body_length", "elapsed_s"))
    c = with_verdict(p)
    q = F.percentile_approx("elapsed_s", [0.5, 0.9, 0.99], accuracy)
    return c.groupBy("verdict").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "verdict", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
