"""Exact k highest inner products by a three-phase uniform threshold.

The components are dealt into slices, and each slice of a block of rows is a list
of partial scores; a row's score is the sum over its slices.

1. Each list gives its k best rows for a query.  Their full scores are summed up,
   and the k-th best of them is a score that the answer can't fall below.
2. That cutoff, divided by the number of slices, goes to all lists.  A row that
   stays below it in every slice can't reach the cutoff, so each list gives only
   its entries from there on.
3. The scores of those rows are completed from the other slices, and the k best remain.

Blocks of queries meet blocks of rows in tasks of bounded size, and a task
returns at most k rows for each query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logosift.llm.groups import scan_groups
from logosift.session import materialize, ship_package

SLICES = 2
QUERY_BLOCK, ROW_BLOCK = 1024, 4096


def _matrix(rows: list[bytes], width: int) -> np.ndarray:
    """Integer vectors as rows, padded with zeros to one width; exact in double precision or else in 64-bit integers."""
    out = np.zeros((len(rows), width), dtype=np.int64)
    for i, raw in enumerate(rows):
        out[i, :len(raw) // 8] = np.frombuffer(raw, dtype=np.int64)
    return out


def _block(group: pa.Table):
    """The queries and rows of one task, rows by id, with the partial scores of each slice."""
    query = group.column("is_query").to_numpy(zero_copy_only=False)
    if query.all() or not query.any():
        return None
    ids, raw = group.column("id").to_numpy(), group.column("v").to_pylist()
    asked = np.flatnonzero(query)
    rows = np.flatnonzero(~query)
    rows = rows[np.argsort(ids[rows], kind="stable")]
    width = max(len(v) for v in raw) // 8
    q, x = _matrix([raw[i] for i in asked], width), _matrix([raw[i] for i in rows], width)
    if float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * max(width, 1) < 2.0 ** 53:
        q, x = q.astype(np.float64), x.astype(np.float64)
    parts = [q[:, s::SLICES] @ x[:, s::SLICES].T for s in range(SLICES)]
    return asked, ids[asked], ids[rows], parts


def _own(query_id: int, ids: np.ndarray) -> np.ndarray:
    return ids != query_id


def _result(query_ids: list, rows: list, scores: list) -> pa.RecordBatch | None:
    if not rows:
        return None
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(query_ids, [len(r) for r in rows]), pa.int64()), pa.array(np.concatenate(rows), pa.int64()),
         pa.array(np.concatenate(scores).astype(np.int64))], ["query_id", "vec_id", "score"])


def _first_lists(k: int):
    """Phase 1: full scores of the k best rows of each slice."""
    def work(group: pa.Table) -> pa.RecordBatch | None:
        if (block := _block(group)) is None:
            return None
        _, queries, ids, parts = block
        out = ([], [], [])
        for i, query in enumerate(queries):
            allowed = np.flatnonzero(_own(query, ids))
            best = [allowed if len(allowed) <= k else allowed[np.argpartition(-p[i, allowed], k - 1)[:k]] for p in parts]
            best = np.unique(np.concatenate(best))
            for column, value in zip(out, (query, ids[best], sum(p[i, best] for p in parts))):
                column.append(value)
        return _result(*out)
    return work


def _above_cutoff(k: int):
    """Phases 2 and 3: rows that reach their share of the cutoff in some slice, completed, and the k best of them."""
    def work(group: pa.Table) -> pa.RecordBatch | None:
        if (block := _block(group)) is None:
            return None
        asked, queries, ids, parts = block
        cutoffs = group.column("cutoff").to_pylist()
        out = ([], [], [])
        for i, query in enumerate(queries):
            entries = _own(query, ids)
            cutoff = cutoffs[asked[i]]
            if cutoff is not None:
                entries &= np.logical_or.reduce([p[i] * SLICES >= cutoff for p in parts])
            entries = np.flatnonzero(entries)
            scores = sum(p[i, entries] for p in parts)
            best = np.argsort(-scores, kind="stable")[:k]  # rows are in order of id, so ties go to the smaller one
            for column, value in zip(out, (query, ids[entries[best]], scores[best])):
                column.append(value)
        return _result(*out)
    return work


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables hold vec_id and ``v``, an array of longs.  A row isn't compared
    with a query of the same vec_id.  Ties go to the smaller vec_id, and ranks start
    at 1.  Rows with a null id, a null vector or a null component take no part;
    a shorter vector counts as if zeros followed.  A repeated query row asks once;
    equal rows of ``vectors`` with one vec_id count once.
    """
    ship_package(vectors.sparkSession)

    def binary(batches):
        for batch in batches:
            raw = [np.array(v, dtype=np.int64).tobytes() for v in batch.column("v").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(raw, pa.binary())], ["id", "v"])

    def stored(df: DataFrame, name: str) -> DataFrame:
        whole = df.where(F.col("vec_id").isNotNull() & F.coalesce(F.forall("v", lambda x: x.isNotNull()), F.lit(False)))
        return materialize(whole.select(F.col("vec_id").cast("long").alias("id"), "v").distinct().mapInArrow(
            binary, "id long, v binary"), name)
    rows, asked = stored(vectors, "rows"), stored(queries, "queries")
    row_blocks, query_blocks = max(1, math.ceil(rows.count() / ROW_BLOCK)), max(1, math.ceil(asked.count() / QUERY_BLOCK))

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        """Each row once for every block of the other side that its own block meets."""
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def met(questions: DataFrame) -> DataFrame:
        left = dealt(questions.withColumn("is_query", F.lit(True)), "query_block", query_blocks, "row_block", row_blocks)
        right = dealt(rows.withColumn("is_query", F.lit(False)).withColumn("cutoff", F.lit(None).cast("long")),
                      "row_block", row_blocks, "query_block", query_blocks)
        return left.unionByName(right)
    blocks, schema = ["query_block", "row_block"], "query_id long, vec_id long, score long"
    first = scan_groups(met(asked.withColumn("cutoff", F.lit(None).cast("long"))), blocks, schema, _first_lists(k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    cutoffs = (first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
               .groupBy(F.col("query_id").alias("id")).agg(
                   F.when(F.count(F.lit(1)) == k, F.min("score")).alias("cutoff")))
    final = scan_groups(met(asked.join(cutoffs, "id", "left")), blocks, schema, _above_cutoff(k))
    ranked = final.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
