"""Keyed results tables written by streaming micro-batches.

Each micro-batch writes its changed rows into its own ``batch=<id>``
partition with dynamic partition overwrite, so a retried batch replaces its
own output and never doubles it.  The current table is the latest row per key
across batches.  Rows flagged ``deleted`` withdraw a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def start_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create the keyed table's folder so it can be read before the first batch lands."""
    empty = spark.createDataFrame([], schema).withColumn("batch", F.lit(-1).cast("long"))
    empty.write.mode("overwrite").partitionBy("batch").parquet(path)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own partition, replacing an earlier attempt."""
    (df.withColumn("batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def read_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows one batch wrote.  Reading them back, rather than reusing the plan that
    produced them, keeps later steps of the batch from recomputing it against a
    table that has changed since."""
    return spark.read.schema(schema).parquet(f"{path}/batch={batch_id}")


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                drop_deleted: bool = True, before: int | None = None, only: DataFrame | None = None) -> DataFrame:
    """The latest row per key over all batches, or over batches before ``before``.

    A batch reads the table as it was before itself, so a retried batch
    computes the same rows as its first attempt.  ``only`` (a frame of key
    columns) restricts the result to those keys before anything is shuffled,
    so a micro-batch touching few keys aggregates only their rows.
    """
    t = _read(spark, path, schema)
    if before is not None:
        t = t.where(F.col("batch") < before)
    if only is not None:
        t = t.join(only.select(*keys).distinct(), keys, "left_semi")
    values = [c for c in t.columns if c not in keys and c != "batch"]
    latest = t.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v")).select(*keys, "_v.*")
    if drop_deleted and "deleted" in values:
        latest = latest.where(~F.col("deleted")).drop("deleted")
    return latest


def read_all(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Every row of every batch (or of batches before ``before``), without the batch column."""
    t = _read(spark, path, schema)
    if before is not None:
        t = t.where(F.col("batch") < before)
    return t.drop("batch")
