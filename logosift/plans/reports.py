"""Cross-stage reports over the crawl, discovery and download tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logosift.operators.assets import download_logos
from logosift.operators.logo_hashes import feature_summary
from logosift.operators.vectors import refresh_logo_vectors
from logosift.plans.discover import scrape_results
from logosift.sources import tables
from logosift.sources.files import write_csv


def utc_day(ts):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def crawl_coverage(domain_list: DataFrame, probe_log: DataFrame, site_pages: DataFrame, scrape_export: DataFrame,
                   logo_fetches: DataFrame) -> DataFrame:
    """Per UTC day on which domains were first listed: how many got probed, resolved, a logo found and stored.

    Every table is reduced to one row per domain string before the joins, so
    a domain listed many times (a marketplace) weighs one row in the shuffle.
    """
    listed = (domain_list.where(F.col("domain").isNotNull()).groupBy("domain")
              .agg(F.min(F.struct("record_id", "added_at")).alias("f"))
              .select("domain", utc_day(F.col("f.added_at")).alias("day")))
    results = scrape_results(domain_list, probe_log, site_pages).select("domain", "base_url", "status")
    probed = probe_log.select("domain").distinct().withColumn("probed", F.lit(True))
    stored = download_logos(scrape_export, logo_fetches).select("domain").distinct().withColumn("stored", F.lit(True))
    j = (listed.join(results, "domain", "left").join(probed, "domain", "left").join(stored, "domain", "left"))
    return j.groupBy("day").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.coalesce("probed", F.lit(False))).alias("probed"),
        F.count_if(F.col("base_url").isNotNull()).alias("resolved"),
        F.count_if(F.col("status") == "success").alias("logo_found"),
        F.count_if(F.coalesce("stored", F.lit(False))).alias("stored"),
    )


def multi_site_clusters(grouped: DataFrame) -> DataFrame:
    """Clusters of the grouping result that span at least two sites: the logos different websites share.

    From (filename, domain, cluster_id) rows: one row per such cluster with its
    file count, distinct non-null domains and first filename.
    """
    per = grouped.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("files"), F.countDistinct("domain").alias("domains"),
        F.min("filename").alias("first_filename"))
    return per.where(F.col("domains") >= 2)


def run_feature_summary(spark: SparkSession, root: str, path: str) -> int:
    """Write the embedding summary as CSV (header, overwrite; ``head`` as JSON text); return its row count."""
    summary = feature_summary(refresh_logo_vectors(tables.logo_vectors(spark, root))).persist()
    try:
        write_csv(summary, path)
        return summary.count()
    finally:
        summary.unpersist()
