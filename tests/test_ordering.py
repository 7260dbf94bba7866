"""Global ranks over more rows than range partitioning samples."""

import pytest
from pyspark.sql import functions as F

from logosift.operators.ordering import with_global_rank


@pytest.mark.parametrize("partitions", [4, 8, 16])
def test_ranks_are_positions(spark, partitions):
    rows = spark.range(120_000).select(F.expr("id * 7919 % 120000").alias("key"), F.repeat(F.lit("x"), 50).alias("other"))
    ranked = with_global_rank(rows, ["key"], partitions=partitions)
    assert ranked.select("key", "rank").where("rank != key + 1").count() == 0
    assert ranked.count() == 120_000
