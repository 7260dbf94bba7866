"""Download job: scrape results -> validated logo assets, one per filename.

A rerun reads the existing store, fetches only targets whose file is not
stored yet and appends the new assets without rewriting stored ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logosift.operators import assets as asx
from logosift.session import materialize

ASSET_COLUMNS = ["filename", "domain", "ext", "logo_url", "content", "size"]


def store_assets(assets: DataFrame, store_path: str) -> None:
    """Append assets to the Parquet store; bytes are written unchanged."""
    assets.select(*ASSET_COLUMNS).write.mode("append").parquet(store_path)


def read_store(spark: SparkSession, store_path: str) -> DataFrame | None:
    """The store, or None if there is none yet; any other failure to read it is an error."""
    try:
        return spark.read.parquet(store_path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def run_download(spark: SparkSession, scrapes: DataFrame, logo_fetches: DataFrame, store_path: str,
                 rejects_path: str | None = None) -> int:
    """Store every new asset once; returns the number of files appended.

    Targets whose filename is already stored are skipped, so a rerun after a
    stop resumes where it left off.
    """
    targets = asx.download_targets(scrapes)
    store = read_store(spark, store_path)
    if store is not None:
        targets = asx.pending_targets(targets, store)
    winners, rejects = asx.stored_choice(targets, logo_fetches)
    new = asx.attach_content(winners, logo_fetches).cache()
    try:
        n = new.count()
        if n or store is None:
            store_assets(new, store_path)
        if rejects_path:
            rejects.write.mode("append").parquet(rejects_path)
    finally:
        new.unpersist()
    return n


def add_files(spark: SparkSession, assets: DataFrame, store_path: str) -> DataFrame:
    """Add files (filename, domain, ext, content, size) that the store doesn't have yet.

    Returns (filename, domain, ext, size, added).  Adding the same files again adds nothing.
    """
    stored = read_store(spark, store_path)
    known = assets.select("filename").limit(0) if stored is None else stored.select("filename")
    known = materialize(known.distinct(), "stored")
    store_assets(assets.join(known, "filename", "left_anti").withColumn("logo_url", F.lit(None).cast("string")), store_path)
    return assets.select("filename", "domain", "ext", "size").join(
        known.withColumn("stored", F.lit(True)), "filename", "left").select(
        "filename", "domain", "ext", "size", F.col("stored").isNull().alias("added"))
