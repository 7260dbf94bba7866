"""Streaming jobs fed in several micro-batches, in shuffled order, equal their batch forms."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from logosift.operators import probes as pr
from logosift.session import scratch_path
from logosift.sources import tables as tb
from logosift.streaming import jobs as sj
from logosift.streaming import upserts


def _split_table(spark, src_root, dst_root, name, parts=4, seed=5):
    """Copy a table as several files in shuffled row order, so late rows arrive in later batches."""
    rows = spark.read.parquet(os.path.join(src_root, f"{name}.parquet"))
    rng = random.Random(seed)
    salt = rng.randint(0, 1 << 30)
    shuffled = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns[:1], F.lit(salt)), F.lit(parts)))
    path = os.path.join(dst_root, f"{name}.parquet")
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(path)


def _same(a, b):
    cols = a.columns
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.select(*cols).collect()), key=key)


@pytest.fixture(scope="module")
def split_root(spark, table_root):
    root = tempfile.mkdtemp(prefix="stream-src-")
    src = table_root("odd")
    for name in ("probe_log", "logo_fetches", "logo_vectors"):
        _split_table(spark, src, root, name)
    return src, root


def test_base_urls_in_batches(spark, split_root):
    src, root = split_root
    results, ckpt = scratch_path(spark, "t-base"), scratch_path(spark, "t-base-ckpt")
    upserts.start_table(spark, results, sj.BASE_URLS)
    sj.run_base_urls(spark, root, results, ckpt, max_files=1)
    got = upserts.read_latest(spark, results, sj.BASE_URLS, ["domain"])
    _same(got.select("domain", "base_url", "reason", "decided_rank"), pr.resolve_base_urls(tb.probe_log(spark, src)))
    # A restart with the same checkpoint finds nothing new and changes nothing.
    sj.run_base_urls(spark, root, results, ckpt, max_files=1)
    _same(upserts.read_latest(spark, results, sj.BASE_URLS, ["domain"]), got)


def test_hourly_counts_in_batches(spark, split_root):
    src, root = split_root
    results, ckpt = scratch_path(spark, "t-hour"), scratch_path(spark, "t-hour-ckpt")
    upserts.start_table(spark, results, sj.HOURLY)
    sj.run_probe_counts_hourly(spark, root, results, ckpt, max_files=1)
    got = upserts.read_latest(spark, results, sj.HOURLY, ["window_start", "verdict"])
    probes = pr.with_verdict(tb.probe_log(spark, src).dropDuplicates(["probe_id"]))
    want = probes.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start"), "verdict").agg(
        F.count(F.lit(1)).alias("probes"))
    _same(got, want)


def test_logo_matches_in_batches(spark, split_root):
    src, root = split_root
    seen, deltas = scratch_path(spark, "t-seen"), scratch_path(spark, "t-deltas")
    upserts.start_table(spark, seen, sj.SEEN)
    upserts.start_table(spark, deltas, sj.MATCH_DELTAS)
    sj.run_logo_matches(spark, root, seen, deltas, scratch_path(spark, "t-match-ckpt"), max_files=1)
    got = sj.read_logo_matches(spark, deltas)
    v = (tb.logo_vectors(spark, src).where((F.size("vector") == 512) & F.col("phash").isNotNull())
         .select("vector_id", "filename", "phash", "extracted_at").dropDuplicates(["vector_id"]))
    a, b = v.alias("a"), v.alias("b")
    near = F.bit_count(F.col("a.phash").bitwiseXOR(F.col("b.phash"))) <= 6
    earlier = F.struct("b.extracted_at", "b.vector_id") < F.struct("a.extracted_at", "a.vector_id")
    want = (a.join(b, near & earlier, "left").groupBy("a.vector_id", "a.filename")
            .agg(F.count("b.vector_id").alias("matches"), F.min(F.struct("b.extracted_at", "b.vector_id", "b.filename")).alias("m"))
            .select("vector_id", "filename", "matches", F.col("m.filename").alias("first_match")))
    _same(got, want)
