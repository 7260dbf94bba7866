"""Table upkeep runs: compact the probe log, quarantine bad scrape rows, and upsert keyed tables.

Keyed tables (merged scrape results by domain, current vectors by filename)
are written as one partition per run, ``batch=<id>``, so a run never rewrites
what earlier runs stored and a retried run replaces only its own partition.
Readers take the latest row per key by the table's own order (row number,
or extraction time), not by arrival, so a late run with older rows changes
nothing it should not.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logosift.operators import probes as pr
from logosift.operators import scrapes as sc
from logosift.operators import vectors as vx
from logosift.sources import tables as tb
from logosift.sources.files import write_quarantine
from logosift.streaming import upserts


def _run_id() -> int:
    return int(time.time() * 1000)


def run_compact_probe_log(spark: SparkSession, root: str, out_path: str) -> dict:
    """Write the probe log without exact copies; return rows read, rows kept and copies removed."""
    log = tb.probe_log(spark, root)
    pr.compact_probe_log(log).write.mode("overwrite").parquet(out_path)
    c = log.agg(F.count(F.lit(1)).alias("rows_in"), F.count_distinct("probe_id").alias("rows_out")).first()
    return {"rows_in": c["rows_in"], "rows_out": c["rows_out"], "copies_removed": c["rows_in"] - c["rows_out"]}


def run_scan_scrape_export(spark: SparkSession, root: str, out_path: str) -> dict:
    """Split scrape results into accepted rows and a quarantine, with the first failed check of each."""
    checked = sc.check_scrapes(tb.scrape_export(spark, root)).persist()
    try:
        write_quarantine(checked.where("valid").drop("valid", "problem"), checked.where(~F.col("valid")), out_path)
        counts = {r["problem"] or "valid": r["n"] for r in
                  checked.groupBy("problem").agg(F.count(F.lit(1)).alias("n")).collect()}
    finally:
        checked.unpersist()
    return counts


def upsert_scrapes(spark: SparkSession, incoming: DataFrame, merged_path: str, run_id: int | None = None) -> None:
    """Add one run's scrape rows to the merged results table keyed by domain."""
    upserts.write_batch(sc.scrape_rerun_upsert(incoming), merged_path, run_id or _run_id())


def read_merged_scrapes(spark: SparkSession, merged_path: str) -> DataFrame:
    """Each domain's latest scrape row (largest row_no) over every run written so far."""
    return sc.scrape_rerun_upsert(upserts.read_all(spark, merged_path, _scrape_schema()))


def _scrape_schema() -> T.StructType:
    order = ["domain", "row_no", "base_url", "logo_url", "status", "error", "html_length"]
    fields = {f.name: f for f in tb.SCRAPES.fields}
    return T.StructType([fields[n] for n in order])


def upsert_snapshots(snapshots: DataFrame, path: str, run_id: int | None = None) -> None:
    """Add one run's page snapshots to the store keyed by name; those of other hosts stay."""
    upserts.write_batch(snapshots.select("name", "domain", "html"), path, run_id or _run_id())


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The latest snapshot (name, domain, html) of each host."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("name", "domain", "html")])
    return upserts.read_latest(spark, path, schema, ["name"])


def upsert_vectors(spark: SparkSession, incoming: DataFrame, current_path: str, quarantine_path: str,
                   run_id: int | None = None) -> None:
    """Quarantine invalid embedding rows and add the valid ones to the current-vectors table."""
    valid, invalid = vx.split_valid_vectors(incoming)
    invalid.write.mode("append").parquet(quarantine_path)
    upserts.write_batch(vx.refresh_logo_vectors(valid), current_path, run_id or _run_id())


def read_current_vectors(spark: SparkSession, current_path: str) -> DataFrame:
    """The latest valid row per filename (extracted_at, then vector_id) over every run written so far."""
    return vx.refresh_logo_vectors(upserts.read_all(spark, current_path, _vector_schema()))


def _vector_schema() -> T.StructType:
    order = ["filename", "vector_id", "domain", "model", "vector", "phash", "extracted_at"]
    fields = {f.name: f for f in tb.LOGO_VECTORS.fields}
    return T.StructType([fields[n] for n in order])
