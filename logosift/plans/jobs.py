"""Every job as a function of (spark, folder of tables) returning a DataFrame.

Each reads the Parquet tables under ``root`` that it needs and runs the
operators; nothing is collected.  Writers and multi-output runs live in the
other plan modules (``run_discover``, ``run_download``, ``run_grouping``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logosift.operators import assets as asx
from logosift.operators import changes as chg
from logosift.operators import domains as dom
from logosift.operators import hac
from logosift.operators import logo_hashes as lh
from logosift.operators import pages as pg
from logosift.operators import probes as pr
from logosift.operators import scrapes as sc
from logosift.operators import vectors as vx
from logosift.operators.agglomerative import cluster_below
from logosift.operators.dedup import dedup_greedy as _dedup
from logosift.operators.dendrogram import ward_tree
from logosift.operators.families import hash_family_drift as _family_drift
from logosift.operators.hamming import near_duplicate_pairs as _near_pairs
from logosift.operators.neighbors import nearest_neighbors
from logosift.operators.radius import approx_radius_pairs as _approx_pairs
from logosift.operators.radius import radius_pairs as _radius_pairs
from logosift.operators.separation import review_clusters as _review
from logosift.plans import discover as dsc
from logosift.plans import fitted as fit
from logosift.plans import grouping as grp
from logosift.plans import reports as rep
from logosift.session import materialize
from logosift.sources import tables as tb

CUT_AVERAGE = 5.0
CUT_WARD = 6.0
RECUT_THRESHOLDS = (4.0, 5.0, 6.0, 8.0)
COMPARED_CUTS = (2.0, 5.0, 10.0, 20.0)


# ---- domain list and probes -------------------------------------------------

def distinct_domains(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Each non-null listed domain string once, in first-listed order (seq, rank), with its row count.

    ``limit`` keeps only the first that many.
    """
    return dom.distinct_domains(tb.domain_list(spark, root), limit)


def url_variants(spark: SparkSession, root: str) -> DataFrame:
    """The four URLs probed for each listed domain, in probing order (https://www., https://, http://, http://www.)."""
    return dom.url_variants(tb.domain_list(spark, root))


def canonical_domains(spark: SparkSession, root: str) -> DataFrame:
    """Listed spellings of one site merged: trimmed, lower-cased, without scheme, path, one 'www.' or trailing dots."""
    return dom.canonical_domains(tb.domain_list(spark, root))


def approx_distinct_domains(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimates of distinct raw and canonical domains, in small memory."""
    return dom.approx_distinct_domains(tb.domain_list(spark, root))


def compact_probe_log(spark: SparkSession, root: str) -> DataFrame:
    """The probe log without the exact copies that retried tasks wrote."""
    return pr.compact_probe_log(tb.probe_log(spark, root))


def classify_probes(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct probe's verdict and whether it ends the search for its domain.

    Verdicts: error, head_rejected, ok, broken, spa, not_html.
    """
    return pr.classify_probes(tb.probe_log(spark, root))


def resolve_base_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each crawled domain's working base URL: the first terminal variant, using the earliest probe per variant."""
    return pr.resolve_base_urls(tb.probe_log(spark, root))


def attempt_log(spark: SparkSession, root: str) -> DataFrame:
    """The attempt log: chosen probes except rejected HEADs, plus a closing entry per domain with no working variant."""
    return pr.attempt_log(tb.probe_log(spark, root))


def fetch_timing(spark: SparkSession, root: str) -> DataFrame:
    """Probe speed: attempts, attempts over 8 s, domains covered, time span and domains per second."""
    return pr.fetch_timing(tb.probe_log(spark, root))


def verdict_by_variant(spark: SparkSession, root: str) -> DataFrame:
    """Probe and domain counts per URL variant and verdict."""
    return pr.verdict_by_variant(tb.probe_log(spark, root))


def parked_domain_hosts(spark: SparkSession, root: str) -> DataFrame:
    """The 20 hosts most domains resolve to (parking and shared landing pages)."""
    return pr.parked_domain_hosts(tb.probe_log(spark, root))


def approx_elapsed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile probe time per verdict."""
    return pr.approx_elapsed_quantiles(tb.probe_log(spark, root))


# ---- pages and discovery ----------------------------------------------------

def latest_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each domain's most recently fetched home page and its length in characters."""
    return pg.latest_pages(tb.site_pages(spark, root))


def logo_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Every element of every page that could name a logo, by selector tier, numbered in document order."""
    return pg.logo_candidates(tb.site_pages(spark, root))


def pick_logo(spark: SparkSession, root: str) -> DataFrame:
    """One logo reference per page: the first match of the best tier whose first match is not empty."""
    return pg.pick_logo(tb.site_pages(spark, root))


def resolve_logo_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each picked logo reference made absolute against its page URL."""
    return pg.resolve_logo_urls(tb.site_pages(spark, root))


def _scrape_results(spark: SparkSession, root: str) -> DataFrame:
    return dsc.scrape_results(tb.domain_list(spark, root), tb.probe_log(spark, root), tb.site_pages(spark, root))


def discover_logos(spark: SparkSession, root: str) -> DataFrame:
    """The crawl result per listed domain: base URL, chosen logo type and URL, status and error."""
    return _scrape_results(spark, root).select(*dsc.SCRAPE_COLUMNS)


def scrape_counters(spark: SparkSession, root: str) -> DataFrame:
    """The six crawl counters: base URLs found or not, SPAs suspected, logos found or not, exceptions."""
    return dsc.scrape_counters(_scrape_results(spark, root))


def logo_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Discovered sites per kind of logo element ('none' when a page had no logo)."""
    return dsc.logo_type_mix(_scrape_results(spark, root))


def no_logo_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The page HTML of sites without a logo, one snapshot per site host, for inspection."""
    return dsc.no_logo_snapshots(_scrape_results(spark, root), tb.site_pages(spark, root))


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per day of first listing: domains listed, probed, resolved, with a logo found and with a logo stored."""
    return rep.crawl_coverage(tb.domain_list(spark, root), tb.probe_log(spark, root), tb.site_pages(spark, root),
                              tb.scrape_export(spark, root), tb.logo_fetches(spark, root))


def logo_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which sites changed, gained or lost their logo between the earlier scrape and the current crawl."""
    return chg.logo_changes(scrape_rerun_upsert(spark, root), discover_logos(spark, root))


def home_page_refetches(spark: SparkSession, root: str) -> DataFrame:
    """Sites whose home page was fetched several times, and whether it still gives the same logo."""
    return chg.home_page_refetches(tb.site_pages(spark, root), tb.page_refetches(spark, root))


def merge_site_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Listed names that lead to the same website, so that aliases don't pass for sites sharing a logo."""
    return chg.merge_site_aliases(tb.domain_list(spark, root), tb.probe_log(spark, root))


# ---- scrape export and downloads ---------------------------------------------

def downloadable_scrapes(spark: SparkSession, root: str) -> DataFrame:
    """Scrape results eligible for download: successful, with a domain and a logo URL."""
    return sc.downloadable_scrapes(tb.scrape_export(spark, root))


def scan_scrape_export(spark: SparkSession, root: str) -> DataFrame:
    """Every scrape result row with its schema check and the first check it fails."""
    return sc.scan_scrape_export(tb.scrape_export(spark, root))


def scrape_rerun_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Each domain's latest scrape result across reruns."""
    return sc.scrape_rerun_upsert(tb.scrape_export(spark, root))


def shared_logo_urls(spark: SparkSession, root: str) -> DataFrame:
    """The 20 logo URLs used by most sites (builder default favicons)."""
    return sc.shared_logo_urls(tb.scrape_export(spark, root))


def asset_filenames(spark: SparkSession, root: str) -> DataFrame:
    """The stored file name of each downloadable logo: domain with '.' as '_' plus the URL extension."""
    return sc.asset_filenames(tb.scrape_export(spark, root))


def validate_assets(spark: SparkSession, root: str) -> DataFrame:
    """SVG and ICO checks of each successful download body."""
    return asx.validate_assets(tb.logo_fetches(spark, root))


def sniff_formats(spark: SparkSession, root: str) -> DataFrame:
    """Each body's real format from its bytes, and whether it disagrees with the URL extension."""
    return asx.sniff_formats(tb.logo_fetches(spark, root))


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Download attempts per outcome (ok, empty, error, http_<status>)."""
    return asx.fetch_outcomes(tb.logo_fetches(spark, root))


def download_logos(spark: SparkSession, root: str) -> DataFrame:
    """The asset store: one validated file per filename, bytes unchanged, first target by row number winning."""
    return asx.download_logos(tb.scrape_export(spark, root), tb.logo_fetches(spark, root))


def extension_mix(spark: SparkSession, root: str) -> DataFrame:
    """Stored files and bytes per extension."""
    return asx.extension_mix(download_logos(spark, root))


def identical_logo_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Stored files whose bytes are identical (SHA-256) across sites."""
    return asx.identical_logo_bytes(download_logos(spark, root))


def image_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Width and height of stored PNG and ICO files read from their headers."""
    return asx.image_dimensions(download_logos(spark, root))


def resume_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Targets still to fetch after a stop: filenames not stored from fetches before the stop time."""
    return asx.resume_downloads(tb.scrape_export(spark, root), tb.logo_fetches(spark, root))


# ---- stored vectors and hashes -------------------------------------------------

def refresh_logo_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The latest valid embedding per logo file."""
    return vx.refresh_logo_vectors(tb.logo_vectors(spark, root))


def domains_from_filenames(spark: SparkSession, root: str) -> DataFrame:
    """The site domain recovered from each stored file name."""
    return lh.domains_from_filenames(tb.logo_vectors(spark, root))


def hash_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Each current hash as 16 hex digits, as 64 bits and as its count of set bits."""
    return lh.hash_encodings(refresh_logo_vectors(spark, root))


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding: derived domain, width, hash in hex and the first five values rounded half to even."""
    return lh.feature_summary(refresh_logo_vectors(spark, root))


def common_hashes(spark: SparkSession, root: str) -> DataFrame:
    """The 20 hashes held by most files (default favicons)."""
    return lh.common_hashes(refresh_logo_vectors(spark, root))


def near_duplicate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct hashes at most 6 bits apart, with the rows holding each."""
    return _near_pairs(refresh_logo_vectors(spark, root))


def sites_sharing_logo(spark: SparkSession, root: str) -> DataFrame:
    """Per logo: other rows with the same hash, within 6 bits, and their other domains."""
    return lh.sites_sharing_logo(refresh_logo_vectors(spark, root))


def hash_components(spark: SparkSession, root: str) -> DataFrame:
    """Logos linked transitively by near hashes, reported with their component's first file, size and domains."""
    return lh.hash_components(refresh_logo_vectors(spark, root))


def hash_family_drift(spark: SparkSession, root: str) -> DataFrame:
    """The families of near-identical logos that each hash refresh made, merged, split or added to."""
    return _family_drift(refresh_logo_vectors(spark, root), tb.hash_refreshes(spark, root))


def dedup_greedy(spark: SparkSession, root: str) -> DataFrame:
    """Greedy near-duplicate removal in filename order, with each dropped row's representative."""
    return _dedup(refresh_logo_vectors(spark, root))


def assemble_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The clustering set's feature vectors: embedding values followed by the 64 hash bits."""
    return vx.assemble_vectors(tb.logo_vectors(spark, root))


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Feature vectors as z-scores with the population deviation (constant positions give 0)."""
    return vx.standardized_rows(tb.logo_vectors(spark, root))


def pca_by_variance(spark: SparkSession, root: str) -> DataFrame:
    """Standardized vectors projected on the fewest principal components explaining over 90% of variance."""
    return vx.reduced_rows(tb.logo_vectors(spark, root))


def radius_pairs(spark: SparkSession, root: str) -> DataFrame:
    """All pairs of logos closer than 5 in the reduced space, with their distances."""
    p = _radius_pairs(materialize(pca_by_variance(spark, root), "reduced"), CUT_AVERAGE)
    return p.select(F.col("id_a").alias("filename_a"), F.col("id_b").alias("filename_b"), "distance")


def approx_radius_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Most pairs closer than 5, from shifted grids only; every pair returned is a true pair."""
    p = _approx_pairs(materialize(pca_by_variance(spark, root), "reduced"), CUT_AVERAGE)
    return p.select(F.col("id_a").alias("filename_a"), F.col("id_b").alias("filename_b"), "distance")


def cluster_average(spark: SparkSession, root: str) -> DataFrame:
    """Average-linkage clusters of the reduced vectors, merging below 5; label is the smallest member."""
    c = cluster_below(pca_by_variance(spark, root), CUT_AVERAGE, hac.AVERAGE)
    return c.select("filename", F.col("label_0").alias("label"), F.col("size_0").alias("size"))


def cluster_ward(spark: SparkSession, root: str) -> DataFrame:
    """Ward-linkage clusters of the standardized vectors, merging below 6."""
    z = standardize(spark, root)
    # Grid on the leading principal coordinates of z: projections never lengthen distances.
    with_grid = vx.pca_by_variance(z, 0.90, keep_input=True).select("filename", "z", "coords")
    c = cluster_below(with_grid, CUT_WARD, hac.WARD, vec_col="z", grid_col="coords")
    return c.select("filename", F.col("label_0").alias("label"), F.col("size_0").alias("size"))


def linkage_table(spark: SparkSession, root: str) -> DataFrame:
    """The complete Ward merge tree of the reduced vectors, numbered like a linkage matrix."""
    return ward_tree(pca_by_variance(spark, root))


def cut_tree(spark: SparkSession, root: str) -> DataFrame:
    """Average-linkage clusters at cuts 4, 5, 6 and 8 from one clustering."""
    ts = list(RECUT_THRESHOLDS)
    c = cluster_below(pca_by_variance(spark, root), max(ts), hac.AVERAGE, thresholds=ts)
    parts = [c.select(F.lit(float(t)).alias("threshold"), "filename", F.col(f"label_{i}").alias("label"),
                      F.col(f"size_{i}").alias("size")) for i, t in enumerate(ts)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Number, size and separation of the average-linkage clusters at several cuts, to help choose one."""
    return fit.compare_cuts(materialize(pca_by_variance(spark, root), "reduced"), COMPARED_CUTS)


def number_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster numbers 0.. in order of each cluster's first filename."""
    return grp.number_clusters(cluster_average(spark, root))


def review_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each cluster's most typical logo, its worst fit, and the cluster it nearly merged with."""
    reduced = materialize(pca_by_variance(spark, root), "reduced")
    labels = cluster_below(reduced, CUT_AVERAGE, hac.AVERAGE).select("filename", F.col("label_0").alias("label"))
    return _review(grp.number_clusters(labels).join(reduced.select("filename", "coords"), "filename"))


def cluster_members(spark: SparkSession, root: str) -> DataFrame:
    """Each cluster's size, sorted member files and distinct domains."""
    numbered = number_clusters(spark, root)
    doms = refresh_logo_vectors(spark, root).select("filename", "domain")
    j = numbered.join(doms, "filename", "left")
    return j.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"),
                                       F.sort_array(F.collect_list("filename")).alias("members"),
                                       F.countDistinct("domain").alias("domains"))


def cluster_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many clusters have each size."""
    sizes = number_clusters(spark, root).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("clusters")).select(
        "size", "clusters", (F.col("size") * F.col("clusters")).alias("logos"))


def nearest_logos(spark: SparkSession, root: str) -> DataFrame:
    """Each logo's five nearest others by distance between standardized vectors."""
    return nearest_neighbors(standardize(spark, root), 5)


def group_logo_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The grouping job on stored embeddings: dedup, standardize, PCA, average linkage, numbering.

    Dropped duplicates take their representative's cluster.
    """
    return grp.group_logo_vectors(tb.logo_vectors(spark, root))


def write_assignments(spark: SparkSession, root: str) -> DataFrame:
    """The grouping result as written to CSV: filename, domain, cluster id, in cluster order."""
    return grp.assignments(group_logo_vectors(spark, root))


def write_cluster_folders(spark: SparkSession, root: str) -> DataFrame:
    """Stored files exported per cluster, with their sizes; files missing from the store are skipped."""
    files = grp.cluster_files(group_logo_vectors(spark, root), download_logos(spark, root))
    return files.select("cluster_id", "filename", "size")


def multi_site_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the embedding grouping that hold logos of at least two different sites."""
    return rep.multi_site_clusters(group_logo_vectors(spark, root))


def stage_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many logos remain after each stage: downloaded, extracted, duplicates removed, clusters."""
    return grp.stage_funnel(download_logos(spark, root), group_logo_vectors(spark, root))
