"""Crawl job: from the domain list to one scrape result per listed domain.

domain list -> distinct domains -> base URL per domain (from the probe log)
-> each domain's latest page -> chosen logo -> absolute logo URL -> status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logosift.functions.urls import authority
from logosift.operators import pages as pg
from logosift.operators import probes as pr
from logosift.plans.maintenance import upsert_snapshots
from logosift.session import discard, materialize
from logosift.sources import tables
from logosift.sources.files import write_csv

SCRAPE_COLUMNS = ["domain", "base_url", "logo_type", "logo_url", "status", "error", "html_length"]
COUNTERS = ("base_url_found", "base_url_not_found", "spa_suspected", "logo_found", "logo_not_found", "exception")


def scrape_results(domain_list: DataFrame, probe_log: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Scrape rows plus ``reason``, ``page_id`` and ``fetched_at`` of the page used."""
    domains = domain_list.where(F.col("domain").isNotNull()).select("domain").distinct()
    resolved = pr.resolve_base_urls(probe_log)
    latest = pg.latest_page_ids(site_pages)
    # Parse every page where it lies (no shuffle of page text), then keep the latest per domain.
    picks = pg.scan_picks(site_pages)
    facts = picks.select("page_id", "html_length", "logo_type",
                         F.when(F.col("ref").isNotNull(), pg.resolve_logo_url(F.col("url"), F.col("ref")))
                         .alias("logo_url"))
    page_facts = latest.join(facts, "page_id")
    # A listed domain without probe rows counts as having no working variant; a probed one keeps its reason.
    d = (domains.join(resolved.withColumn("_probed", F.lit(True)), "domain", "left")
         .withColumn("reason", F.when(F.col("_probed").isNull(), F.lit(pr.REASON_NONE)).otherwise(F.col("reason")))
         .drop("_probed"))
    d = d.join(page_facts, "domain", "left")
    has_base = F.col("base_url").isNotNull()
    has_page = has_base & F.col("page_id").isNotNull()
    status = (F.when(~has_base, F.lit("fail"))
              .when(~has_page, F.lit("exception"))
              .when(F.col("logo_url").isNotNull(), F.lit("success"))
              .otherwise(F.lit("no_logo_found")))
    return d.select(
        "domain", "base_url",
        F.when(has_page, F.col("logo_type")).alias("logo_type"),
        F.when(has_page, F.col("logo_url")).alias("logo_url"),
        status.alias("status"),
        F.when(~has_base, F.col("reason")).alias("error"),
        F.when(has_page, F.col("html_length")).alias("html_length"),
        "reason",
        F.when(has_page, F.col("page_id")).alias("page_id"),
        F.when(has_page, F.col("fetched_at")).alias("fetched_at"),
    )


def discover_logos(domain_list: DataFrame, probe_log: DataFrame, site_pages: DataFrame) -> DataFrame:
    return scrape_results(domain_list, probe_log, site_pages).select(*SCRAPE_COLUMNS)


def scrape_counters(results: DataFrame) -> DataFrame:
    """Six counters over scrape rows (with ``reason``), present even when zero."""
    agg = results.agg(
        F.count_if(F.col("base_url").isNotNull()).alias("base_url_found"),
        F.count_if(F.col("base_url").isNull()).alias("base_url_not_found"),
        F.count_if(F.col("reason") == pr.REASON_SPA).alias("spa_suspected"),
        F.count_if(F.col("status") == "success").alias("logo_found"),
        F.count_if(F.col("status") == "no_logo_found").alias("logo_not_found"),
        F.count_if(F.col("status") == "exception").alias("exception"),
    )
    return agg.unpivot([], list(COUNTERS), "counter", "n").select("counter", F.col("n").cast("long").alias("n"))


def logo_type_mix(results: DataFrame) -> DataFrame:
    used = results.where(F.col("page_id").isNotNull())
    return used.groupBy(F.coalesce("logo_type", F.lit("none")).alias("logo_type")).agg(
        F.count(F.lit(1)).alias("domains"))


def no_logo_snapshots(results: DataFrame, site_pages: DataFrame) -> DataFrame:
    """(name, domain, html): one page snapshot per site host where no logo was found."""
    rows = results.where(F.col("status") == "no_logo_found").select(
        F.concat(F.translate(authority(F.col("base_url")), ".", "_"), F.lit(".html")).alias("name"),
        "domain", "page_id", "fetched_at")
    best = rows.groupBy("name").agg(F.max_by(F.struct("domain", "page_id"), F.struct("fetched_at", "page_id")).alias("b"))
    chosen = best.select("name", "b.domain", "b.page_id")
    return chosen.join(site_pages.select("page_id", "html"), "page_id").select("name", "domain", "html")


def write_results(results: DataFrame, probe_log: DataFrame, site_pages: DataFrame, out_root: str) -> dict:
    """Write a crawl's outputs under ``out_root`` and return its counters.

    Writes ``scrapes.csv`` (overwritten), appends ``attempt_log``, and stores one
    snapshot per host in ``no_logo_pages``, replacing that host's earlier one.
    ``results`` is read several times, so pass a written table.
    """
    write_csv(results.select(*SCRAPE_COLUMNS), f"{out_root}/scrapes.csv")
    pr.attempt_log(probe_log).write.mode("append").parquet(f"{out_root}/attempt_log")
    upsert_snapshots(no_logo_snapshots(results, site_pages), f"{out_root}/no_logo_pages")
    return {r["counter"]: r["n"] for r in scrape_counters(results).collect()}


def run_discover(spark: SparkSession, source_root: str, out_root: str) -> dict:
    """Run the crawl job, write its outputs under ``out_root`` and return the scrape counters."""
    pl = tables.probe_log(spark, source_root)
    sp = tables.site_pages(spark, source_root)
    results = materialize(scrape_results(tables.domain_list(spark, source_root), pl, sp), "scrapes")
    counters = write_results(results, pl, sp, out_root)
    discard(results)
    return counters
