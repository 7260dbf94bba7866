"""Schemas of the workload's tables and readers for them.

Every table is one Parquet dataset under a root folder, named after the table.
Readers select only the columns a job needs, so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DOMAIN_LIST = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("domain", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

PROBE_LOG = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("domain", T.StringType()),
    T.StructField("variant_rank", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("head_status", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("redirect_chain", T.ArrayType(T.StringType())),
    T.StructField("body_head", T.BinaryType()),
    T.StructField("body_length", T.LongType()),
    T.StructField("error_kind", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_s", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SITE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("domain", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SCRAPES = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("domain", T.StringType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("logo_url", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("html_length", T.LongType()),
])

LOGO_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("domain", T.StringType()),
    T.StructField("logo_url", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

LOGO_VECTORS = T.StructType([
    T.StructField("vector_id", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
    T.StructField("phash", T.LongType()),
    T.StructField("extracted_at", T.TimestampType()),
])

SCHEMAS = {
    "domain_list": DOMAIN_LIST,
    "probe_log": PROBE_LOG,
    "site_pages": SITE_PAGES,
    "scrape_export": SCRAPES,
    "logo_fetches": LOGO_FETCHES,
    "logo_vectors": LOGO_VECTORS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the workload from ``root``."""
    return spark.read.parquet(table_path(root, name))


def domain_list(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "domain_list")


def probe_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "probe_log")


def site_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_pages")


def scrape_export(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scrape_export")


def logo_fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "logo_fetches")


def logo_vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "logo_vectors")


def hash_refreshes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hash_refreshes")


def logo_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "logo_files")


def page_refetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_refetches")


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of the workload as a stream of its files, with the declared schema.

    A table stored as a single Parquet file is streamed from its folder with a
    file-name filter, since a file stream source watches folders.
    """
    import os

    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
