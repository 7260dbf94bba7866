"""Reports over stored logo hashes: encodings, common hashes, sharing and components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logosift.functions.hashes import max_bits_for, to_bits, to_hex
from logosift.functions.urls import domain_from_filename
from logosift.operators.graph import connected_components
from logosift.operators.hamming import hash_edges


def hash_encodings(rows: DataFrame) -> DataFrame:
    return rows.select("vector_id", "filename", "phash", to_hex(F.col("phash")).alias("hex"),
                       to_bits(F.col("phash")).alias("bits"), F.bit_count("phash").cast("int").alias("ones"))


def domains_from_filenames(rows: DataFrame) -> DataFrame:
    return rows.select("filename").distinct().select(
        "filename", domain_from_filename(F.col("filename")).alias("derived_domain"))


def feature_summary(rows: DataFrame) -> DataFrame:
    head = F.transform(F.slice("vector", 1, 5), lambda x: F.bround(x.cast("double"), 2))
    return rows.select("filename", domain_from_filename(F.col("filename")).alias("domain"),
                       F.size("vector").cast("int").alias("dims"), to_hex(F.col("phash")).alias("phash_hex"),
                       head.alias("head"))


def common_hashes(rows: DataFrame, top: int = 20) -> DataFrame:
    """The hashes held by most files (a top-k report)."""
    g = rows.groupBy("phash").agg(F.count(F.lit(1)).alias("files"), F.countDistinct("domain").alias("domains"))
    return g.orderBy(F.col("files").desc(), F.col("phash").asc()).limit(top)


def sites_sharing_logo(rows: DataFrame, threshold: float = 0.90) -> DataFrame:
    """Per filename: other rows with the same hash, with a near hash, and their other domains."""
    max_bits = max_bits_for(threshold)
    r = rows.select("filename", "domain", "phash")
    per_hash = r.groupBy("phash").agg(F.count(F.lit(1)).alias("files"))
    edges = hash_edges(per_hash, max_bits)
    # Distinct (hash, domain) first, so a hash shared by a third of the rows costs one row per domain.
    hd = r.where(F.col("domain").isNotNull()).select("phash", "domain").distinct()
    reach = (edges.select(F.col("src").alias("phash"), F.col("dst").alias("other"))
             .unionByName(per_hash.select("phash", F.col("phash").alias("other"))))
    near_files = (reach.join(per_hash.select(F.col("phash").alias("other"), F.col("files").alias("of")), "other")
                  .groupBy("phash").agg(F.sum("of").alias("near_rows")))
    near_domains = (reach.join(hd.select(F.col("phash").alias("other"), "domain"), "other")
                    .groupBy("phash").agg(F.countDistinct("domain").alias("nd")))
    per = per_hash.join(near_files, "phash").join(near_domains, "phash", "left")
    out = r.join(per, "phash")
    return out.select(
        "filename",
        (F.col("files") - 1).alias("same_hash"),
        (F.col("near_rows") - 1).cast("long").alias("near"),
        (F.coalesce(F.col("nd"), F.lit(0)) - F.when(F.col("domain").isNotNull(), 1).otherwise(0))
        .cast("long").alias("near_domains"),
    )


def hash_components(rows: DataFrame, threshold: float = 0.90) -> DataFrame:
    """Connected components of the near-hash graph, reported per filename."""
    max_bits = max_bits_for(threshold)
    r = rows.select("filename", "domain", "phash")
    hashes = r.select(F.col("phash").alias("node")).distinct()
    comp = connected_components(hashes, hash_edges(r, max_bits))
    rc = r.join(comp.withColumnRenamed("node", "phash"), "phash")
    per = rc.groupBy("component").agg(F.min("filename").alias("first"), F.count(F.lit(1)).alias("size"),
                                      F.countDistinct("domain").alias("domains"))
    return rc.join(per, "component").select("filename", F.col("first").alias("component"), "size", "domains")
