"""Distributed global numbering of rows in a sort order.

``Window.orderBy`` without a partition moves every row into one task.  Here
rows are range-partitioned on the order key, numbered inside each partition,
and shifted by the row counts of the partitions before them.  Only one count
per partition is gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logosift.session import hand_over, materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def with_global_rank(df: DataFrame, order_cols: list[str], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row when sorted by ``order_cols``.

    The order columns should identify rows uniquely; ties get distinct,
    arbitrary positions.

    The numbered partitions are written once, and both the rows and the counts
    are read from that table.  Range boundaries come from a sample, so sorting a
    second time could cut the rows differently.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
                         .withColumn("_mid", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_mid", _LOCAL_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition: its size is bounded by the partition count.
    ranked = ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part", "left")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return hand_over(ranged, ranked.withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + local + F.lit(1)).cast("long")
    ).drop("_mid", "_part", "_offset"))


def dense_ids(df: DataFrame, key_col: str, name: str, start: int = 0) -> DataFrame:
    """Number the distinct values of ``key_col`` ``start, start+1, ...`` in sort order.

    Returns ``(key_col, name)`` with one row per distinct non-null key.
    """
    keys = df.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    ranked = with_global_rank(keys, [key_col], "_r")
    return ranked.select(key_col, (F.col("_r") - F.lit(1 - start)).cast("long").alias(name))
