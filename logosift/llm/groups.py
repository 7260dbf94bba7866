"""Groups of rows as bounded Arrow tables, without one Python call per Spark group.

``deal`` gives every row the tasks it has to take part in, so that the members
of a group of any size meet pairwise in pieces of bounded size.  ``scan_groups``
brings the rows of one key together and hands each group to a function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal(df: DataFrame, member: str, size: Column, chunk: int) -> DataFrame:
    """Split groups of more than ``chunk`` members into chunks, with a row for each pair of chunks a member belongs to.

    Adds ``side`` (the member's chunk), ``low`` and ``high`` (the pair of
    chunks).  A group that fits one chunk keeps one row per member.
    """
    n = F.ceil(size / F.lit(float(chunk))).cast("int")
    return (df.withColumn("side", F.pmod(F.xxhash64(F.lit(7), member), n).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), n - 1)))
            .withColumn("low", F.least("side", "_other")).withColumn("high", F.greatest("side", "_other"))
            .drop("_other"))


def scan_groups(df: DataFrame, keys: list[str], schema: str,
                work: Callable[[pa.Table], pa.RecordBatch | None]) -> DataFrame:
    """Apply ``work`` to the rows of each combination of ``keys``, one Arrow table per combination."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        held_key = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
            new = np.zeros(batch.num_rows, dtype=bool)
            for c in columns:
                new[1:] |= c[1:] != c[:-1]
            edges = np.append(np.flatnonzero(new), batch.num_rows)
            start = 0
            for end in edges.tolist():
                key = tuple(c[start] for c in columns)
                if held and key != held_key:
                    yield from _result(work, held)
                    held = []
                held.append(batch.slice(start, end - start))
                held_key, start = key, end
        if held:
            yield from _result(work, held)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(scan, schema)


def _result(work, held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = work(pa.Table.from_batches(held))
    if out is not None and out.num_rows:
        yield out


def forest(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the position of the first member reachable from each member."""
    n = len(linked)
    label = np.arange(n)
    while True:
        near = np.where(linked, label[None, :], n).min(axis=1)
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new
