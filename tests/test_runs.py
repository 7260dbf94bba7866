"""The writing runs: crawl outputs, a download store that resumes, and the grouping outputs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from logosift.plans import jobs, runs
from logosift.plans.download import run_download
from logosift.plans.maintenance import read_snapshots, upsert_snapshots
from logosift.sources import tables as tb


def test_download_run_resumes_without_refetching(spark, table_root):
    root = table_root("odd")
    out = tempfile.mkdtemp(prefix="store-")
    scrapes, fetches = tb.scrape_export(spark, root), tb.logo_fetches(spark, root)
    stop = F.lit("2026-03-22 00:00:00").cast("timestamp")
    first = run_download(spark, scrapes, fetches.where(F.col("fetched_at") < stop), os.path.join(out, "store"),
                         os.path.join(out, "rejects"))
    pending = jobs.resume_downloads(spark, root).count()
    second = run_download(spark, scrapes, fetches, os.path.join(out, "store"), os.path.join(out, "rejects"))
    store = spark.read.parquet(os.path.join(out, "store"))
    want = jobs.download_logos(spark, root)
    assert store.count() == first + second == want.count()
    assert store.select("filename").distinct().count() == store.count()
    assert second <= pending
    same = store.select("filename", F.sha2("content", 256).alias("h")).exceptAll(
        want.select("filename", F.sha2("content", 256).alias("h")))
    assert same.count() == 0
    assert run_download(spark, scrapes, fetches, os.path.join(out, "store")) == 0  # a rerun stores nothing new


def test_feature_summary_csv(spark, table_root):
    import json

    from logosift.plans.reports import run_feature_summary

    root = table_root("odd")
    path = os.path.join(tempfile.mkdtemp(prefix="summary-"), "summary.csv")
    n = run_feature_summary(spark, root, path)
    rows = spark.read.option("header", True).option("escape", '"').csv(path).collect()
    want = {r.filename: r for r in jobs.feature_summary(spark, root).collect()}
    assert n == len(rows) == len(want)
    for r in rows:
        w = want[r.filename]
        assert (int(r.dims), r.phash_hex, json.loads(r.head)) == (w.dims, w.phash_hex, list(w.head))


@pytest.mark.parametrize("name", [
    "compact_probe_log", "attempt_log", "discover_logos", "no_logo_snapshots", "scan_scrape_export",
    "scrape_rerun_upsert", "download_logos", "resume_downloads", "refresh_logo_vectors", "feature_summary",
    "group_logo_vectors", "write_assignments", "write_cluster_folders"])
def test_runs_write_what_they_return(spark, table_root, name):
    root = table_root("odd")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    got, want = getattr(runs, name)(spark, root, out), getattr(jobs, name)(spark, root)
    assert got.dtypes == want.dtypes
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert any(files for _, _, files in os.walk(out))
