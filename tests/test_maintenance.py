"""Upkeep runs: compaction counts, quarantine, and keyed upserts over several runs."""

import os
import tempfile

from pyspark.sql import functions as F

from logosift.plans import jobs
from logosift.plans import maintenance as mt
from logosift.sources import tables as tb


def _key(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple(str(x) for x in r))


def test_compact_and_quarantine(spark, table_root):
    root = table_root("odd")
    out = tempfile.mkdtemp(prefix="upkeep-")
    counts = mt.run_compact_probe_log(spark, root, os.path.join(out, "probes"))
    log = tb.probe_log(spark, root)
    assert counts["rows_out"] == spark.read.parquet(os.path.join(out, "probes")).count()
    assert counts["copies_removed"] == log.count() - log.select("probe_id").distinct().count()
    q = mt.run_scan_scrape_export(spark, root, os.path.join(out, "scrapes"))
    accepted = spark.read.parquet(os.path.join(out, "scrapes", "accepted")).count()
    quarantined = spark.read.parquet(os.path.join(out, "scrapes", "quarantine")).count()
    assert accepted == q["valid"] and accepted + quarantined == tb.scrape_export(spark, root).count()


def test_upserts_over_two_runs_equal_one_run(spark, table_root):
    root = table_root("odd")
    out = tempfile.mkdtemp(prefix="upsert-")
    scrapes = tb.scrape_export(spark, root)
    late, early = scrapes.where(F.col("row_no") % 2 == 0), scrapes.where(F.col("row_no") % 2 == 1)
    mt.upsert_scrapes(spark, late, os.path.join(out, "merged"), run_id=1)
    mt.upsert_scrapes(spark, early, os.path.join(out, "merged"), run_id=2)
    got = mt.read_merged_scrapes(spark, os.path.join(out, "merged"))
    assert _key(got.collect()) == _key(jobs.scrape_rerun_upsert(spark, root).collect())
    vectors = tb.logo_vectors(spark, root)
    newer, older = vectors.where(F.col("vector_id") % 3 == 0), vectors.where(F.col("vector_id") % 3 != 0)
    mt.upsert_vectors(spark, newer, os.path.join(out, "current"), os.path.join(out, "bad"), run_id=1)
    mt.upsert_vectors(spark, older, os.path.join(out, "current"), os.path.join(out, "bad"), run_id=2)
    cur = mt.read_current_vectors(spark, os.path.join(out, "current"))
    want = jobs.refresh_logo_vectors(spark, root)
    assert _key(cur.select("filename", "vector_id").collect()) == _key(want.select("filename", "vector_id").collect())
    bad = spark.read.parquet(os.path.join(out, "bad")).count()
    assert bad == vectors.count() - vectors.where((F.size("vector") == 512) & F.col("phash").isNotNull()).count()
