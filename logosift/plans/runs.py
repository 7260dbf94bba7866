"""The jobs that leave tables or files behind, as functions of (spark, folder of tables, output folder).

Each writes its outputs under ``out`` and returns the rows written.  Without
``out`` they go to a new folder under the checkpoint folder.  Counts that a run
reports are logged.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logosift.operators import assets as asx
from logosift.operators import changes as chg
from logosift.operators import fetch as fx
from logosift.operators import probes as pr
from logosift.operators.logo_hashes import feature_summary as summarize
from logosift.operators.vectors import refresh_logo_vectors as current_vectors
from logosift.plans import discover, fitted, grouping, maintenance, regroup
from logosift.plans.download import add_files, read_store, run_download
from logosift.session import materialize, scratch_path
from logosift.sources import tables as tb
from logosift.sources.files import folder_assets, read_logo_folder, write_csv
from logosift.sources.files import write_cluster_folders as write_folders

DEFAULT_CUTOFF = datetime(2026, 3, 28, 12)

_log = logging.getLogger(__name__)


def compact_probe_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the probe log without the exact copies that retried tasks wrote; log how many there were."""
    out = out or scratch_path(spark, "probe_log")
    _log.info("probe log: %s", maintenance.run_compact_probe_log(spark, root, out))
    return spark.read.parquet(out)


def attempt_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append this crawl's attempts to the attempt log; returns the log."""
    out = out or scratch_path(spark, "attempt_log")
    pr.attempt_log(tb.probe_log(spark, root)).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def _crawl_results(spark: SparkSession, root: str) -> DataFrame:
    return materialize(discover.scrape_results(
        tb.domain_list(spark, root), tb.probe_log(spark, root), tb.site_pages(spark, root)), "scrapes")


def discover_logos(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write scrape results as CSV, the attempt log and the no-logo pages; log the crawl counters."""
    results = _crawl_results(spark, root)
    _log.info("crawl: %s", discover.write_results(
        results, tb.probe_log(spark, root), tb.site_pages(spark, root), out or scratch_path(spark, "crawl")))
    return results.select(*discover.SCRAPE_COLUMNS)


def fetch_home_pages(spark: SparkSession, root: str, out: str | None = None, fetch=None) -> DataFrame:
    """Fetch the home page of every site with a base URL; write the pages like site_pages and the failures with their reasons.

    Requests are answered from the stored pages unless ``fetch`` sends them out, for example
    ``partial(fetch_urls, transport=http_transport(headers=...), timeouts=PAGE_TIMEOUTS)``.
    """
    out = out or scratch_path(spark, "home_pages")
    sites = pr.resolve_base_urls(tb.probe_log(spark, root))
    answers = materialize(fx.fetch_home_pages(sites, fetch or fx.recorded_pages(tb.site_pages(spark, root))), "answers")
    fx.answered_pages(answers).write.mode("append").parquet(f"{out}/site_pages")
    answers.where("not answered").select("domain", "url", "error_kind", "error", "fetched_at").write.mode("append").parquet(
        f"{out}/failures")
    return answers.select("domain", "url", "answered", "status_code", "html", "html_length")


def resume_crawl(spark: SparkSession, root: str, out: str | None = None, stop_time=chg.DEFAULT_STOP_TIME) -> DataFrame:
    """Keep the probes logged before the crawl stopped at ``stop_time``; returns the next URL of each unfinished search."""
    out = out or scratch_path(spark, "stopped_crawl")
    tb.probe_log(spark, root).where(F.col("fetched_at") < F.lit(stop_time)).write.parquet(f"{out}/probe_log")
    return chg.next_probes(tb.domain_list(spark, root), spark.read.parquet(f"{out}/probe_log"))


def load_logo_folder(spark: SparkSession, root: str, out: str | None = None, folder: str | None = None) -> DataFrame:
    """Add the logo files of a folder to the asset store, beside the downloaded ones; files stored already stay as they are.

    The files come from ``folder``, or from the folder listing among the tables.
    """
    out = out or scratch_path(spark, "logos")
    run_download(spark, tb.scrape_export(spark, root), tb.logo_fetches(spark, root), f"{out}/store")
    files = read_logo_folder(spark, folder) if folder else tb.logo_files(spark, root)
    return add_files(spark, folder_assets(files), f"{out}/store")


def no_logo_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the pages of sites without a logo, one per site host, replacing earlier ones; returns the store."""
    out = out or scratch_path(spark, "no_logo_pages")
    maintenance.upsert_snapshots(
        discover.no_logo_snapshots(_crawl_results(spark, root), tb.site_pages(spark, root)), out)
    return maintenance.read_snapshots(spark, out)


def scan_scrape_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write scrape results that pass the schema checks and, apart from them, those that fail, with the reason."""
    out = out or scratch_path(spark, "checked_scrapes")
    _log.info("scrape results: %s", maintenance.run_scan_scrape_export(spark, root, out))
    accepted = spark.read.parquet(f"{out}/accepted").select(
        "row_no", "domain", "status", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("problem"))
    return accepted.unionByName(
        spark.read.parquet(f"{out}/quarantine").select("row_no", "domain", "status", "valid", "problem"))


def scrape_rerun_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge scrape results into the table that keeps each domain's latest row; returns that table."""
    out = out or scratch_path(spark, "merged_scrapes")
    maintenance.upsert_scrapes(spark, tb.scrape_export(spark, root), out)
    return maintenance.read_merged_scrapes(spark, out)


def download_logos(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add every valid logo not stored yet to the asset store and log rejected fetches; returns the store."""
    out = out or scratch_path(spark, "logos")
    added = run_download(spark, tb.scrape_export(spark, root), tb.logo_fetches(spark, root),
                         f"{out}/store", f"{out}/rejects")
    _log.info("logos added: %d", added)
    return read_store(spark, f"{out}/store")


def resume_downloads(spark: SparkSession, root: str, out: str | None = None,
                     stop_time=asx.DEFAULT_STOP_TIME) -> DataFrame:
    """Finish a download that stopped at ``stop_time``; returns the targets that were still to fetch."""
    out = out or scratch_path(spark, "resumed_logos")
    scrapes, fetches = tb.scrape_export(spark, root), tb.logo_fetches(spark, root)
    run_download(spark, scrapes, fetches.where(F.col("fetched_at") < F.lit(stop_time)), f"{out}/store")
    pending = materialize(asx.first_pending(asx.download_targets(scrapes), read_store(spark, f"{out}/store")), "pending")
    _log.info("logos added after the stop: %d", run_download(spark, scrapes, fetches, f"{out}/store"))
    return pending


def refresh_logo_vectors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add valid embeddings to the current-vectors table and set failed ones aside; returns the current vectors."""
    out = out or scratch_path(spark, "vectors")
    maintenance.upsert_vectors(spark, tb.logo_vectors(spark, root), f"{out}/current", f"{out}/quarantine")
    return maintenance.read_current_vectors(spark, f"{out}/current")


def feature_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the summary of stored embeddings as CSV, arrays as JSON text."""
    summary = materialize(summarize(current_vectors(tb.logo_vectors(spark, root))), "summary")
    write_csv(summary, out or scratch_path(spark, "summary.csv"))
    return summary


def _grouped(spark: SparkSession, root: str) -> DataFrame:
    return materialize(grouping.group_logo_vectors(tb.logo_vectors(spark, root)), "grouped")


def _assets(spark: SparkSession, root: str) -> DataFrame:
    return materialize(asx.download_logos(tb.scrape_export(spark, root), tb.logo_fetches(spark, root)), "assets")


def group_logo_vectors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Group logos that look alike; write the assignments as CSV and the files of each cluster; log stage counts."""
    grouped = _grouped(spark, root)
    _log.info("grouping: %s", grouping.write_groups(
        grouped, _assets(spark, root), out or scratch_path(spark, "grouping")))
    return grouped


def write_assignments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write filename, domain and cluster of every logo as CSV, in cluster order."""
    rows = grouping.assignments(_grouped(spark, root))
    write_csv(rows, out or scratch_path(spark, "assignments.csv"))
    return rows


def write_cluster_folders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the stored files of each cluster into a folder of its own; log how many logos have no stored file."""
    out = out or scratch_path(spark, "clusters")
    grouped, assets = _grouped(spark, root), _assets(spark, root)
    write_folders(grouping.cluster_files(grouped, assets), out)
    _log.info("logos without a stored file: %d", grouping.missing_files(grouped, assets))
    written = spark.read.schema("filename string, content binary, cluster_id long").parquet(out)
    return written.select("cluster_id", "filename", F.length("content").cast("long").alias("size"))


def assign_new_logos(spark: SparkSession, root: str, out: str | None = None, cutoff: datetime = DEFAULT_CUTOFF,
                     fit: str | None = None) -> DataFrame:
    """Sort logos extracted from ``cutoff`` on into the clusters of the grouping of the earlier ones.

    The grouping is fitted once and kept under ``out``; pass its folder as ``fit`` to sort later logos into it.
    """
    vectors = tb.logo_vectors(spark, root)
    early = F.col("extracted_at") < F.lit(cutoff)
    if fit is None:
        fit = out or scratch_path(spark, "fitted_grouping")
        fitted.fit_grouping(vectors.where(early), fit)
    return fitted.assign_logos(spark, vectors.where(~early), fit)


def regroup_logos(spark: SparkSession, root: str, out: str | None = None, cutoff: datetime = DEFAULT_CUTOFF,
                  earlier: str | None = None) -> DataFrame:
    """Group all logos again; clusters that live on keep the numbers they had in the earlier grouping.

    The assignments and the highest number ever given are kept under ``out``/current; pass that folder as ``earlier`` next
    time.  Without it, the earlier grouping is that of the logos extracted before ``cutoff``.
    """
    out = out or scratch_path(spark, "regrouped")
    vectors = tb.logo_vectors(spark, root)
    if earlier is None:
        earlier = f"{out}/earlier"
        regroup.save_grouping(grouping.group_logo_vectors(vectors.where(F.col("extracted_at") < F.lit(cutoff))), earlier)
    return regroup.regroup(spark, _grouped(spark, root), earlier, f"{out}/current")
