"""Grouping again with lasting numbers: a cluster that lives on keeps its number, and no number is given twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logosift.operators.ordering import with_global_rank
from logosift.session import materialize


def keep_numbers(new: DataFrame, old: DataFrame, highest: int) -> DataFrame:
    """(filename, cluster_id, old_cluster_id) of the ``new`` grouping, numbered after the ``old`` one.

    Both have filename and cluster_id.  A new and an old cluster match if each is the one that the other shares most
    filenames with, ties going to the smaller number.  A matched cluster takes the old number.  The others are numbered
    from ``highest`` + 1 on, by their smallest filename.
    """
    rows = materialize(new.select("filename", F.col("cluster_id").alias("now")).join(
        old.select("filename", F.col("cluster_id").alias("before")), "filename", "left"), "rows")
    shared = materialize(rows.where("before is not null").groupBy("now", "before").agg(F.count(F.lit(1)).alias("n")), "shared")
    # The first struct has the most filenames and then the smallest number.
    best_before = shared.groupBy("now").agg(F.min(F.struct(-F.col("n"), "before")).alias("b")).select("now", "b.before")
    best_now = shared.groupBy("before").agg(F.min(F.struct(-F.col("n"), "now")).alias("b")).select("before", "b.now")
    matched = best_before.join(best_now, ["now", "before"]).select("now", F.col("before").alias("cluster_id"))
    fresh = rows.join(matched, "now", "left_anti").groupBy("now").agg(F.min("filename").alias("first"))
    fresh = with_global_rank(fresh, ["first"], "place").select("now", (F.col("place") + F.lit(highest)).alias("cluster_id"))
    return rows.join(matched.unionByName(fresh), "now").select("filename", "cluster_id", F.col("before").alias("old_cluster_id"))


def save_grouping(grouped: DataFrame, path: str, highest: int = -1) -> None:
    """Write the assignments under ``path``, and the highest number given so far, of which ``highest`` is the earlier one."""
    grouped.select("filename", "cluster_id").write.parquet(f"{path}/assignments")
    written = grouped.sparkSession.read.parquet(f"{path}/assignments")
    written.agg(F.greatest(F.lit(highest).cast("long"), F.max("cluster_id")).alias("highest")).write.parquet(f"{path}/highest")


def regroup(spark: SparkSession, grouped: DataFrame, earlier: str, path: str) -> DataFrame:
    """Number ``grouped`` after the grouping saved under ``earlier``, and save it under ``path`` for the next time."""
    highest = spark.read.parquet(f"{earlier}/highest").first()["highest"]
    found = materialize(keep_numbers(grouped, spark.read.parquet(f"{earlier}/assignments"), highest), "regrouped")
    save_grouping(found, path, highest)
    return found
