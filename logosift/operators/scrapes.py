"""Scrape result operators: eligibility, validation, rerun merging, shared URLs, filenames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logosift.functions.urls import asset_filename, url_extension

STATUSES = ("success", "no_logo_found", "fail", "exception", "timeout")


def downloadable_scrapes(scrapes: DataFrame) -> DataFrame:
    """Successful rows with a domain and a logo URL; repeated domains are kept."""
    return scrapes.where((F.col("status") == "success") & F.col("domain").isNotNull() & F.col("logo_url").isNotNull())


def check_scrapes(scrapes: DataFrame) -> DataFrame:
    """Add ``problem`` (first failed check) and ``valid``."""
    problem = (F.when(F.col("domain").isNull(), F.lit("no_domain"))
               .when(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)), F.lit("bad_status"))
               .when((F.col("status") == "success") & F.col("logo_url").isNull(), F.lit("no_logo_url")))
    return scrapes.withColumn("problem", problem).withColumn("valid", F.col("problem").isNull())


def scan_scrape_export(scrapes: DataFrame) -> DataFrame:
    """(row_no, domain, status, valid, problem) for every row."""
    return check_scrapes(scrapes).select("row_no", "domain", "status", "valid", "problem")


def latest_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """The row with the largest ``order_cols`` per ``key``, all columns unchanged."""
    others = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(*order_cols)).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def scrape_rerun_upsert(scrapes: DataFrame) -> DataFrame:
    """Each domain's latest result row (largest row_no)."""
    merged = latest_per_key(scrapes, "domain", ["row_no"])
    return merged.select("domain", "row_no", "base_url", "logo_url", "status", "error", "html_length")


def shared_logo_urls(scrapes: DataFrame, min_domains: int = 2, top: int = 20) -> DataFrame:
    """Logo URLs used by many sites (a top-k report)."""
    used = scrapes.where((F.col("status") == "success") & F.col("logo_url").isNotNull())
    counted = used.groupBy("logo_url").agg(F.countDistinct("domain").alias("domains"))
    return (counted.where(F.col("domains") >= min_domains)
            .orderBy(F.col("domains").desc(), F.col("logo_url").asc()).limit(top))


def asset_filenames(scrapes: DataFrame) -> DataFrame:
    """(row_no, domain, logo_url, ext, filename) per downloadable scrape row."""
    d = downloadable_scrapes(scrapes).select("row_no", "domain", "logo_url")
    d = d.withColumn("ext", url_extension(F.col("logo_url")))
    return d.withColumn("filename", asset_filename(F.col("domain"), F.col("ext")))
