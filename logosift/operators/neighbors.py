"""Exact nearest neighbours of every point, by blocks that the triangle inequality can skip.

Points are sorted by their first coordinate and cut into blocks.  Each is first
compared with its own block.  Its k-th best distance there rules out every block whose
bounding box is farther away, so only to the others does a point travel.
What leaves a task is at most k rows for each point it was asked about, and a
task holds one block, however many points ask.  Points travel once for each block they
ask, so blocks are as large as a task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logosift.operators.ordering import with_global_rank
from logosift.session import discard, materialize, ship_package

_BLOCK_BYTES = 1 << 26  # of the vectors of one block
_LEAST_ROWS, _TASKS = 2048, 16  # small tables are cut into about so many blocks, for parallel tasks
_AXES = 3  # leading coordinates that a block's box covers, next to the distance from the origin
_STEP = 1 << 22  # matrix entries at a time


def _matrix(values: pa.ListArray) -> np.ndarray:
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(values), -1)


def _scale(a, b):
    """The square of what turns a centroid distance into a Ward distance; 1 for two single points."""
    return 2.0 * a * b / (a + b)


def _rows_per_block(n: int, width: int) -> int:
    return min(max(_LEAST_ROWS, n // _TASKS), max(1, _BLOCK_BYTES // (8 * max(width, 1))))


def _shape(points: DataFrame) -> tuple[int, int]:
    """(rows, length of the vectors ``v``)."""
    n, width = points.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    return n, width or 0


def closest(ids, x, w, other_ids, others, other_w, k: int, within=None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, other, distance) of the ``k`` nearest others of each row of ``x``, nearest first, ties to the smaller id.

    ``other_ids`` ascend.  A matrix product finds the candidates; their distances are then computed from differences,
    so results don't depend on how points are dealt into blocks.  Others farther than ``within``, if given for each row,
    may be left out.
    """
    if not len(others):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    found = []
    norm, other_norm = np.einsum("ij,ij->i", x, x), np.einsum("ij,ij->i", others, others)
    single = (w == 1).all() and (other_w == 1).all()
    slack = _scale(w, other_w.max()) * (norm + other_norm.max()) * 1e-12 + 1e-12
    same = np.minimum(np.searchsorted(other_ids, ids), len(others) - 1)
    step = max(1, _STEP // len(others))
    last = min(k, len(others)) - 1
    for at in range(0, len(x), step):
        rows = slice(at, at + step)
        near = x[rows] @ others.T
        near *= -2.0
        near += norm[rows, None]
        near += other_norm
        if not single:
            near *= _scale(w[rows, None], other_w[None, :])
        itself = np.flatnonzero(other_ids[same[rows]] == ids[rows])
        near[itself, same[rows][itself]] = np.inf
        limit = np.full(len(near), np.inf) if within is None else within[rows] ** 2 * (1 + 1e-12)
        far = np.isinf(limit)
        limit[far] = np.partition(near[far], last, axis=1)[:, last] + slack[rows][far]
        i, j = np.nonzero(near <= (limit + slack[rows])[:, None])
        kept = np.isfinite(near[i, j])
        i, j = i[kept], j[kept]
        distance = np.empty(len(i))
        part = max(1, _STEP // x.shape[1]) if x.shape[1] else len(i) + 1
        for first in range(0, len(i), part):
            a, b = i[first:first + part], j[first:first + part]
            apart = x[at + a] - others[b]
            apart = np.einsum("ij,ij->i", apart, apart)
            distance[first:first + part] = np.sqrt(apart if single else _scale(w[at + a], other_w[b]) * apart)
        order = np.lexsort((j, distance, i))
        i, j, distance = i[order], j[order], distance[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        found.append((i[place < k] + at, j[place < k], distance[place < k]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _box_columns(x: np.ndarray) -> np.ndarray:
    """Functions of a point that differ by no more than the distance of two points."""
    return np.concatenate([x[:, :_AXES], np.linalg.norm(x, axis=1, keepdims=True)], axis=1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(block, asks, ids, x, w, reach) of the points of each block, ids ascending, and then of those that ask."""
    held, current = [], None
    for batch in batches:
        numbers = batch.column("block").to_numpy()
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1])) + 1
        for a, b in zip([0, *edges], [*edges, len(numbers)]):
            if a == b:
                continue
            part = batch.slice(a, b - a)
            if held and (asks[a] or numbers[a] != current):
                yield current, False, *_points(pa.Table.from_batches(held).combine_chunks())
                held = []
            current = int(numbers[a])
            if asks[a]:
                yield current, True, *_points(pa.Table.from_batches([part]))
            else:
                held.append(part)
    if held:
        yield current, False, *_points(pa.Table.from_batches(held).combine_chunks())


def _points(table: pa.Table):
    ids = table.column("id").to_numpy()
    order = np.argsort(ids, kind="stable")
    reach = table.column("reach").to_numpy()[order] if "reach" in table.column_names else None
    return ids[order], _matrix(table.column("v").combine_chunks())[order], table.column("w").to_numpy()[order], reach


_FOUND = "id long, other long, distance double"
_OPEN = f"{_FOUND}, blocks array<long>, v array<double>, w double"


def nearest(points: DataFrame, k: int = 1, block_rows: int | None = None) -> DataFrame:
    """(id, other, distance): the ``k`` nearest others of each of ``points`` (id long, v, w), ties to the smaller id.

    Distances are Ward's between clusters with centroid ``v`` and ``w`` members, so those between points of weight 1
    are Euclidean.  All vectors have one length.
    """
    ship_package(points.sparkSession)
    ranked = with_global_rank(points.select("id", F.col("v").cast("array<double>").alias("v"), F.col("w").cast("double").alias("w"),
                                            F.get("v", F.lit(0)).alias("_first")), ["_first", "id"], "_rank")
    block_rows = block_rows or _rows_per_block(*_shape(ranked))
    dealt = ranked.select("id", "v", "w", F.floor((F.col("_rank") - 1) / block_rows).alias("block"), F.lit(False).alias("asks"),
                          F.lit(0.0).alias("reach"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    sides = [*[F.get("v", F.lit(i)) for i in range(_AXES)], norm]
    # One row for each block.
    boxes = dealt.groupBy("block").agg(F.min("w"), *[f(c) for c in sides for f in (F.min, F.max)]).collect()
    table = np.array([[np.nan if c is None else c for c in row] for row in boxes], dtype=np.float64).reshape(-1, 2 + 2 * len(sides))
    shared = points.sparkSession.sparkContext.broadcast(table)

    def own(batches):
        boxes = shared.value
        for block, _, ids, x, w, _ in _blocks(batches):
            i, j, distance = closest(ids, x, w, ids, x, w, k)
            yield _found(ids[i], ids[j], distance, wide=True)
            last = np.zeros(len(ids))
            np.maximum.at(last, i, distance)
            bound = np.where(np.bincount(i, minlength=len(ids)) == k, last, np.inf)
            place = _box_columns(x)
            sides = [*range(place.shape[1] - 1), _AXES]
            asks = np.zeros((len(ids), len(boxes)), dtype=bool)
            for at, box in enumerate(boxes):
                if box[0] == block:
                    continue
                low, high = box[2::2][sides], box[3::2][sides]
                apart = np.maximum(np.maximum(low - place, place - high), 0.0)
                far = np.maximum(np.sqrt((apart[:, :-1] ** 2).sum(axis=1)), apart[:, -1])
                asks[:, at] = np.sqrt(_scale(w, box[1])) * far * (1 - 1e-9) <= bound
            for at in range(0, len(ids), _LEAST_ROWS):
                rows = at + np.flatnonzero(asks[at:at + _LEAST_ROWS].any(axis=1))
                if len(rows):
                    yield _questions(ids[rows], x[rows], w[rows], bound[rows], asks[rows], boxes[:, 0].astype(np.int64))

    def others(batches):
        block = None
        for _, asks, ids, x, w, reach in _blocks(batches):
            if not asks:
                block = ids, x, w
            else:
                i, j, distance = closest(ids, x, w, *block, k, reach)
                yield _found(ids[i], block[0][j], distance)

    # A point is written once, with the blocks that it asks.
    first = materialize(_by_block(dealt).mapInArrow(own, _OPEN), "own")
    asked = first.where(F.col("blocks").isNotNull()).select("id", "v", "w", F.explode("blocks").alias("block"), F.lit(True).alias("asks"),
                                                            F.col("distance").alias("reach"))
    second = _by_block(dealt.unionByName(asked)).mapInArrow(others, _FOUND)
    found = first.where(F.col("blocks").isNull()).select("id", "other", "distance").unionByName(second)
    if k == 1:
        best = materialize(found.groupBy("id").agg(F.min(F.struct("distance", "other")).alias("b")).select(
            "id", F.col("b.other").alias("other"), F.col("b.distance").alias("distance")), "nearest")
    else:
        order = Window.partitionBy("id").orderBy("distance", "other")
        best = materialize(found.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k).drop("_n"), "nearest")
    discard(ranked, first)
    return best


def _by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("block").sortWithinPartitions("block", "asks")


def _meeting(held: DataFrame, asking: DataFrame, block_rows: int | None) -> DataFrame:
    """Rows for tasks that each hold a block of ``held`` (id, v, w) while a part of ``asking`` (id, v, w) streams past.

    Each two rows meet in one task.  Blocks are as large as a task can hold, because all of ``asking`` travels once for each.
    """
    (n, width), passing = _shape(held), asking.count()
    blocks = max(1, -(-n // (block_rows or max(1, _BLOCK_BYTES // (8 * max(width, 1))))))
    parts = max(1, min(-(-2 * _TASKS // blocks), -(-passing // _LEAST_ROWS)))

    def every(number: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))
    held = held.select("id", "v", "w", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("_a"), every(parts).alias("_b"), F.lit(False).alias("asks"))
    asking = asking.select("id", "v", "w", every(blocks).alias("_a"), F.pmod(F.xxhash64("id", "w"), F.lit(parts)).alias("_b"),
                           F.lit(True).alias("asks"))
    return _by_block(held.unionByName(asking).select("id", "v", "w", (F.col("_a") * parts + F.col("_b")).alias("block"), "asks"))


def nearest_cluster(points: DataFrame, clusters: DataFrame, block_rows: int | None = None) -> DataFrame:
    """(id, cluster, distance): for each of ``points`` (id, own, v) the nearest of ``clusters`` (id, v) other than ``own``.

    Clusters are held in blocks, past which all points stream.
    """
    ship_package(points.sparkSession)
    # A point asks under the number of its own cluster, which is left out, and keeps its own number as ``w``.
    rows = _meeting(clusters.select("id", "v", F.lit(1.0).alias("w")),
                    points.select(F.col("own").alias("id"), "v", F.col("id").cast("double").alias("w")), block_rows)

    def run(batches):
        held, current = None, None
        for block, asks, ids, x, w, _ in _blocks(batches):
            if not asks:
                held, current = (ids, x, np.ones(len(ids))), block
            elif block == current:  # a block may be empty where there are few clusters
                i, j, distance = closest(ids, x, np.ones(len(ids)), *held, 1)
                yield _found(w[i].astype(np.int64), held[0][j], distance)
    return rows.mapInArrow(run, _FOUND).groupBy("id").agg(F.min(F.struct("distance", "other")).alias("b")).select(
        "id", F.col("b.other").alias("cluster"), F.col("b.distance").alias("distance"))


def within_reach(points: DataFrame, block_rows: int | None = None) -> DataFrame:
    """(id, other): for each of ``points`` (id, v, reach) all others at most ``reach`` away, and perhaps some just beyond.

    Blocks of points are held, and all points stream past them.
    """
    ship_package(points.sparkSession)
    rows = _meeting(points.select("id", "v", F.lit(0.0).alias("w")), points.select("id", "v", F.col("reach").alias("w")), block_rows)

    def run(batches):
        held, current = None, None
        for block, asks, ids, x, reach, _ in _blocks(batches):
            if not asks:
                held, current = (ids, x), block
                continue
            if block != current:  # a block may be empty where there are few points
                continue
            other_ids, others = held
            other_norm = np.einsum("ij,ij->i", others, others)
            step = max(1, _STEP // len(others))
            for at in range(0, len(ids), step):
                part = x[at:at + step]
                total = np.einsum("ij,ij->i", part, part)[:, None] + other_norm[None, :]
                near = total - 2.0 * (part @ others.T) <= reach[at:at + step, None] ** 2 + total * 1e-12
                i, j = np.nonzero(near & (ids[at:at + step, None] != other_ids[None, :]))
                yield _found(ids[at + i], other_ids[j], np.zeros(len(i)))
    return rows.mapInArrow(run, _FOUND).select("id", "other")


def nearest_by_mean(points: DataFrame, members: DataFrame, block_rows: int = _LEAST_ROWS) -> DataFrame:
    """(id, cluster, distance): for each of ``points`` (id, v) the cluster of ``members`` (cluster, v) with the smallest mean
    distance to its members.

    Blocks of points are held while members stream past, cluster by cluster, so a cluster may have any size.
    """
    ship_package(points.sparkSession)
    blocks, parts = -(-points.count() // block_rows) or 1, -(-members.count() // (8 * block_rows)) or 1

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    held = points.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("_a"), every(parts).alias("_b"),
                         F.lit(False).alias("asks"))
    passing = members.select(F.col("cluster").alias("id"), "v", every(blocks).alias("_a"), F.pmod(
        F.xxhash64("cluster"), F.lit(parts)).alias("_b"), F.lit(True).alias("asks"))

    def run(batches):
        held, best = None, None

        def close():
            mean = total / n
            better = mean < best[1]
            best[0][better], best[1][better] = cluster, mean[better]
        for _, asks, ids, x, _, _ in _blocks(batches):
            if not asks:
                if held and n:
                    close()
                if best:
                    yield _found(held[0], *best)
                held, best = (ids, x), (np.full(len(ids), -1), np.full(len(ids), np.inf))
                cluster, total, n = None, np.zeros(len(ids)), 0
                continue
            if not held:
                continue
            for at in range(len(ids)):
                if ids[at] != cluster:
                    if n:
                        close()
                    cluster, total, n = ids[at], np.zeros(len(held[0])), 0
                total += np.sqrt(((held[1] - x[at]) ** 2).sum(axis=1))
                n += 1
        if held:
            if n:
                close()
            yield _found(held[0], *best)
    rows = held.unionByName(passing).select("id", "v", F.lit(1.0).alias("w"), (F.col("_a") * parts + F.col("_b")).alias("block"), "asks")
    found = rows.repartition("block").sortWithinPartitions("block", "asks", "id").mapInArrow(run, _FOUND).where("other >= 0")
    return found.groupBy("id").agg(F.min(F.struct("distance", "other")).alias("b")).select(
        "id", F.col("b.other").alias("cluster"), F.col("b.distance").alias("distance"))


def _found(ids: np.ndarray, others: np.ndarray, distance: np.ndarray, wide: bool = False) -> pa.RecordBatch:
    """Neighbours found; with ``wide``, also the columns of those that ask, left empty."""
    n = len(ids)
    more = {"blocks": pa.nulls(n, pa.list_(pa.int64())), "v": pa.nulls(n, pa.list_(pa.float64())), "w": pa.nulls(n, pa.float64())}
    return pa.RecordBatch.from_pydict({"id": pa.array(ids), "other": pa.array(others), "distance": pa.array(distance)} | (more if wide else {}))


def _questions(ids: np.ndarray, x: np.ndarray, w: np.ndarray, bound: np.ndarray, asks: np.ndarray, blocks: np.ndarray) -> pa.RecordBatch:
    """Points with the ``blocks`` that each ``asks`` for others nearer than ``bound``."""
    ends = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * x.shape[1])
    asked = pa.array(np.concatenate([[0], asks.sum(axis=1).cumsum()]).astype(np.int32))
    return pa.RecordBatch.from_pydict({
        "id": pa.array(ids), "other": pa.nulls(len(ids), pa.int64()), "distance": pa.array(bound),
        "blocks": pa.ListArray.from_arrays(asked, pa.array(blocks[np.nonzero(asks)[1]])),
        "v": pa.ListArray.from_arrays(ends, pa.array(x.ravel())), "w": pa.array(w)})


def nearest_neighbors(points: DataFrame, k: int = 5, id_col: str = "filename", vec_col: str = "z",
                      block_rows: int | None = None) -> DataFrame:
    """(id_col, rank, neighbor, distance): the k nearest other points of every point; ties go to the smaller id."""
    numbered = materialize(with_global_rank(points.select(F.col(id_col).alias("name"), F.col(vec_col).alias("v")), ["name"], "id"),
                           "numbered")
    found = nearest(numbered.select("id", "v", F.lit(1.0).alias("w")), k, block_rows)
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "other")).alias("rank")
    names = numbered.select("id", "name")
    return (found.select("id", rank, "other", "distance").join(names.withColumnRenamed("name", id_col), "id")
            .join(names.select(F.col("id").alias("other"), F.col("name").alias("neighbor")), "other")
            .select(id_col, "rank", "neighbor", "distance"))
