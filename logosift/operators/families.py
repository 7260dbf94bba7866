"""Families of near-identical logos over several runs that hashed stored files again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logosift.functions.hashes import max_bits_for
from logosift.operators.graph import connected_components
from logosift.operators.hamming import hash_pairs
from logosift.session import discard, materialize


def _families(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """(filename, family) of a state (filename, phash): files linked by near hashes, under the smallest filename."""
    hashes = state.select(F.col("phash").alias("node")).distinct()
    edges = (pairs.join(hashes.withColumnRenamed("node", "src").hint("merge"), "src", "left_semi")
             .join(hashes.withColumnRenamed("node", "dst").hint("merge"), "dst", "left_semi"))
    parts = connected_components(hashes, edges).withColumnRenamed("node", "phash")
    placed = state.join(parts.hint("merge"), "phash")
    first = placed.groupBy("component").agg(F.min("filename").alias("family"))
    return materialize(placed.join(first.hint("merge"), "component").select("filename", "family"), "families")


def _sets(families: DataFrame) -> DataFrame:
    """(family, size, digest): equal sets of files have equal digests, in whatever order they are read."""
    return families.groupBy("family").agg(F.count(F.lit(1)).alias("size"), F.struct(
        F.bit_xor(F.xxhash64("filename")), F.bit_xor(F.xxhash64(F.lit(1), "filename"))).alias("digest"))


def hash_family_drift(current: DataFrame, refreshes: DataFrame, threshold: float = 0.90) -> DataFrame:
    """(run_no, component, size, joined, sources, departed): the families that each refresh run made or changed.

    ``current`` (filename, phash) is the state before the first run.  A run replaces the hashes of the files that it
    hashed; of several results for a file the latest counts.  ``joined`` counts files without an earlier hash,
    ``sources`` the earlier families of the others, and ``departed`` the files that those families lost.

    Near pairs are searched once, over the hashes of all states.  The joins of each run are sort-merge joins, as broadcasts
    would send its files through the driver again and again.
    """
    fresh = refreshes.where(F.col("phash").isNotNull()).groupBy("run_no", "filename").agg(
        F.max_by("phash", F.struct("hashed_at", "rehash_id")).alias("fresh"))
    fresh = materialize(fresh, "refreshes")
    state = materialize(current.select("filename", "phash").where(F.col("phash").isNotNull()), "state")
    every = state.select("phash").unionByName(fresh.select(F.col("fresh").alias("phash")))
    pairs = materialize(hash_pairs(every, max_bits_for(threshold)).select(
        F.col("hash_a").alias("src"), F.col("hash_b").alias("dst")), "pairs")
    before, found = _families(state, pairs), None
    # One value for each run.
    for run_no in sorted(r[0] for r in refreshes.select("run_no").distinct().collect()):
        own = fresh.where(F.col("run_no") == run_no).select("filename", "fresh")
        changed = materialize(state.join(own, "filename", "full").select(
            "filename", F.coalesce("fresh", "phash").alias("phash")), "state")
        after = _families(changed, pairs)
        old, new = _sets(before), _sets(after)
        moved = new.join(old.select("size", "digest").hint("merge"), ["size", "digest"], "left_anti").select("family", "size")
        shared = after.join(before.withColumnRenamed("family", "source").hint("merge"), "filename", "left").groupBy("family", "source").agg(
            F.count(F.lit(1)).alias("files"))
        told = shared.join(old.select(F.col("family").alias("source"), F.col("size").alias("source_size")).hint("merge"), "source", "left")
        counts = told.groupBy("family").agg(
            F.sum(F.when(F.col("source").isNull(), F.col("files")).otherwise(0)).alias("joined"),
            F.count("source").alias("sources"),
            F.coalesce(F.sum(F.col("source_size") - F.col("files")), F.lit(0)).alias("departed"))
        rows = materialize(moved.join(counts.hint("merge"), "family").select(
            F.lit(run_no).cast("int").alias("run_no"), F.col("family").alias("component"), "size", "joined", "sources",
            "departed"), "drift")
        found = rows if found is None else found.unionByName(rows)
        discard(before, state)
        before, state = after, changed
    discard(before, state, pairs, fresh)
    return found if found is not None else current.sparkSession.createDataFrame(
        [], "run_no int, component string, size long, joined long, sources long, departed long")
