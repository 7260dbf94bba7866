"""Pairs of points closer than a radius, by a join of bounded blocks.

Points are cut into blocks along their leading coordinate.  A crowded place (a
family of near-copies holding a third of all rows) is split by a hash of the
id, so no block exceeds ``block_size`` points.  First only outlines travel:
each coordinate in one byte, with the length of what that leaves out.  They
tell which points may have a close one in which other block, and only there
does a whole vector travel.  Each task takes one pair of blocks and computes
their distance block with NumPy; only pairs below the cut leave the task.
Every unordered pair of points is seen in exactly one block pair.

The approximate join takes the outlines' remainders for random: they then add up by their squares, and fewer points
travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from logosift.session import ship_package

_BLOCK_BYTES = 1 << 25  # of the vectors of one block
_LEAST_BLOCK, _MOST_BLOCKS = 2048, 16  # small tables are cut into about so many blocks, for parallel tasks
_PAIRS = 1 << 20  # compared at a time
_LEADING = 64  # coordinates that are compared first
_ITSELF = 2  # side of a block that is compared with itself
_OUTLINE_BYTES, _LEAST_GROUPS = 1 << 24, 6  # outlines of one group of blocks; groups for parallel tasks


def euclidean(a: Column, b: Column) -> Column:
    sq = F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)
    return F.sqrt(sq)


def _distances(xa: np.ndarray, xb: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Distances of the rows ``i`` of ``xa`` from the rows ``j`` of ``xb``, from differences."""
    d = np.empty(len(i))
    for s in range(0, len(i), 1 << 14):
        diff = xa[i[s:s + (1 << 14)]] - xb[j[s:s + (1 << 14)]]
        d[s:s + (1 << 14)] = np.sqrt(np.einsum("ij,ij->i", diff, diff))
    return d


def _squares(xa: np.ndarray, xb: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(squared distances by a matrix product, bound of their error)."""
    total = np.einsum("ij,ij->i", xa, xa)[:, None] + np.einsum("ij,ij->i", xb, xb)[None, :]
    return total - 2.0 * (xa @ xb.T), 1e-7 * total + 1e-9


def _parts(xa: np.ndarray, xb: np.ndarray, t: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, columns) of parts of the distance matrix that hold all pairs at most ``t`` apart.

    The distance over some leading coordinates is never above the whole one, so in single precision it rules out most pairs.
    """
    one, other = xa[:, :_LEADING], xb[:, :_LEADING]
    norm, other_norm = np.einsum("ij,ij->i", one, one), np.einsum("ij,ij->i", other, other)
    left = np.column_stack([-2.0 * one, norm, np.ones(len(one))]).astype(np.float32)
    right = np.column_stack([other, np.ones(len(other)), other_norm]).astype(np.float32).T
    slack = 8 * np.finfo(np.float32).eps * right.shape[0] * (norm.max(initial=0) + other_norm.max(initial=0) + t * t) + 1e-9
    step = max(1, _PAIRS // max(len(xb), 1))
    for at in range(0, len(xa), step):
        maybe = ~(left[at:at + step] @ right > t * t + slack)  # also where single precision overflows
        rows, columns = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
        if len(rows):
            yield rows + at, columns


def _exact_pairs(xa, xb, t, inclusive) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(i, j, d) with distance below t (or at most t), exact in float64."""
    for rows, columns in _parts(xa, xb, t):
        d2, slack = _squares(xa[rows], xb[columns])
        i, j = np.nonzero(d2 < t * t + slack)
        i, j = rows[i], columns[j]
        d = _distances(xa, xb, i, j)
        keep = (d <= t) if inclusive else (d < t)
        yield i[keep], j[keep], d[keep]


def _near(xa, xb, t) -> Iterator[tuple[int, np.ndarray]]:
    """(i, all j closer than t) of each row; only pairs right at t are measured from differences."""
    for rows, columns in _parts(xa, xb, t):
        d2, slack = _squares(xa[rows], xb[columns])
        near = d2 < t * t - slack
        i, j = np.nonzero(np.abs(d2 - t * t) <= slack)
        near[i, j] = _distances(xa, xb, rows[i], columns[j]) < t
        for row, close in zip(rows, near):
            yield row, columns[close]


def _block_pair(batches: Iterator[pa.RecordBatch]):
    """(names, one side, other side, whether a block meets itself); a side has places in ``names`` and points."""
    table = pa.Table.from_batches(list(batches))
    side = table["side"].to_numpy()
    names, place = np.unique(table["id"].to_numpy(), return_inverse=True)
    x = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(side), -1)
    itself = bool((side == _ITSELF).any())
    one, other = side != 1, (side != 0)
    return names, (place[one], x[one]), (place[other], x[other]), itself


def _block_task(t: float, inclusive: bool, kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, (a, xa), (b, xb), itself = _block_pair(batches)
        for i, j, d in _exact_pairs(xa, xb, t, inclusive):
            keep = a[i] < b[j] if itself else a[i] != b[j]
            one, other = a[i[keep]], b[j[keep]]
            yield _batch(names, np.minimum(one, other), np.maximum(one, other), d[keep], kind)
    return run


def _forest_task(t: float, kind: pa.DataType):
    """A spanning forest of the close pairs of one block pair: (id_a, id_b), each point with the first of its tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, (a, xa), (b, xb), _ = _block_pair(batches)
        tree = np.arange(len(names))
        for row, near in _near(xa, xb, t):
            mine, found = tree[a[row]], tree[b[near]]
            for other in np.unique(found[found != mine]):
                first, last = min(mine, other), max(mine, other)
                tree[tree == last] = first
                mine = first
        child = np.flatnonzero(tree != np.arange(len(names)))
        yield _batch(names, tree[child], child, np.full(len(child), np.nan), kind)
    return run


def _batch(names: np.ndarray, one: np.ndarray, other: np.ndarray, distance: np.ndarray, kind: pa.DataType) -> pa.RecordBatch:
    names = pa.array(names, kind)
    return pa.RecordBatch.from_arrays([names.take(pa.array(one)), names.take(pa.array(other)), pa.array(distance)],
                                      ["id_a", "id_b", "distance"])


def _pair_schema(id_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("id_a", id_type), T.StructField("id_b", id_type), T.StructField("distance", T.DoubleType())])


def _blocks(p: DataFrame, n: int, block_size: int) -> tuple[DataFrame, int]:
    """(points with their ``block``, number of blocks): ranges of the leading coordinate, split by id where they are crowded."""
    bins = -(-n // block_size)
    first = F.coalesce(F.get("g", F.lit(0)).cast("double"), F.lit(0.0))
    edges = sorted(set(p.select(first.alias("x")).approxQuantile("x", [i / bins for i in range(1, bins)], 0.1 / bins))) if bins > 1 else []
    if edges:
        cut = Bucketizer(splits=[-float("inf"), *edges, float("inf")], inputCol="_first", outputCol="_bin", handleInvalid="keep")
        p = cut.transform(p.withColumn("_first", first)).drop("_first").withColumn("_bin", F.col("_bin").cast("int"))
    else:
        p = p.withColumn("_bin", F.lit(0))
    # One row for each range.
    counts = dict(p.groupBy("_bin").count().collect())
    chunks = [-(-counts.get(i, 0) // block_size) for i in range(max(counts, default=0) + 1)]
    starts = np.concatenate([[0], np.cumsum(chunks)]).tolist()
    spread = F.pmod(F.xxhash64("id"), F.greatest(F.get(F.lit(chunks), F.col("_bin")), F.lit(1)).cast("long"))
    return p.withColumn("block", (F.get(F.lit(starts), F.col("_bin")) + spread).cast("int")).drop("_bin"), starts[-1]


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, block, code, unit, rest): coordinates in bytes, what a step of them means, and the length of the remainder."""
    for batch in batches:
        n = batch.num_rows
        g = batch.column("g").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1) if n else np.zeros((0, 0))
        with np.errstate(all="ignore"):  # whatever doesn't fit has no finite remainder, and is then compared in full
            unit = (np.abs(g).max(axis=1, initial=0) / 127).astype(np.float32)
            code = np.clip(np.rint(g / np.where(unit > 0, unit, 1).astype(np.float64)[:, None]), -127, 127).astype(np.int8)
            rest = np.linalg.norm(g - code * unit.astype(np.float64)[:, None], axis=1) + 1e-6 * np.linalg.norm(g, axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("block"), pa.array([c.tobytes() for c in code], pa.binary()),
                                          pa.array(unit), pa.array(rest)], ["id", "block", "code", "unit", "rest"])


def _may_touch(x: np.ndarray, rest: np.ndarray, y: np.ndarray, other_rest: np.ndarray, t: float, rough: bool = False) -> np.ndarray:
    """Whether rows of two outlines may be within ``t``; unless ``rough``, never false for points that are."""
    slack = 4 * np.finfo(np.float32).eps * (x.shape[1] + 4)
    left_out = rest + other_rest.max(initial=0)
    reach = (t + left_out) ** 2 * (1 + slack)
    if rough:
        reach = np.minimum(reach, (t * t + 2 * left_out ** 2) * (1 + slack))
    norm, other_norm = np.einsum("ij,ij->i", x, x), np.einsum("ij,ij->i", y, y)
    left = np.column_stack([-2 * x, norm * (1 - slack) - reach, np.ones(len(x))]).astype(np.float32)
    right = np.column_stack([y, np.ones(len(y)), other_norm * (1 - slack)]).astype(np.float32)
    return ~(left @ right.T > 0)  # also where single precision overflows


def _touching(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], t: float,
              rough: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Places of the points (outline, rest) of each of two blocks that may have one of the other block within ``t``."""
    (x, rest), (y, other_rest) = one, other
    mine, theirs = np.zeros(len(x), dtype=bool), np.zeros(len(y), dtype=bool)
    step = max(1, _PAIRS // max(len(y), 1))
    for at in range(0, len(x), step):
        rows, columns = np.arange(at, min(at + step, len(x))), np.arange(len(y))
        for width in (_LEADING, x.shape[1]):  # some leading coordinates rule out most
            near = _may_touch(x[rows, :width], rest[rows], y[columns, :width], other_rest[columns], t, rough)
            rows, columns = rows[near.any(axis=1)], columns[near.any(axis=0)]
            if not len(rows):
                break
        mine[rows] = theirs[columns] = True
    return np.flatnonzero(mine), np.flatnonzero(theirs)


def _meeting_task(t: float, rough: bool):
    """(id, block, ca, cb, side) of the points that have to be compared with another block, from two groups of outlines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by("block")
        numbers = table["block"].to_numpy()
        edges = [0, *(np.flatnonzero(numbers[1:] != numbers[:-1]) + 1).tolist(), len(numbers)]
        group = table["group"].to_numpy()

        def read(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
            part = table.slice(a, b - a)
            code = np.frombuffer(b"".join(part["code"].to_pylist()), dtype=np.int8).reshape(b - a, -1)
            return code * part["unit"].to_numpy()[:, None], part["rest"].to_numpy()
        held = [read(a, b) for a, b in zip(edges, edges[1:])]
        alone = group[0] == group[-1] and table["alone"][0].as_py()
        for i, a in enumerate(edges[:-1]):
            for j in range(i + 1, len(held)):
                b = edges[j]
                if not alone and group[a] == group[b]:
                    continue  # compared where the group meets itself
                for side, start, places in zip((0, 1), (a, b), _touching(held[i], held[j], t, rough)):
                    if len(places):
                        n = len(places)
                        yield pa.RecordBatch.from_arrays(
                            [table["id"].take(pa.array(places + start)).combine_chunks(), pa.array(np.full(n, numbers[start], np.int32)),
                             pa.array(np.full(n, numbers[a], np.int32)), pa.array(np.full(n, numbers[b], np.int32)),
                             pa.array(np.full(n, side, np.int32))], ["id", "block", "ca", "cb", "side"])
    return run


def _with_id(id_type: T.DataType, others: str) -> T.StructType:
    return T.StructType([T.StructField("id", id_type), *T.StructType.fromDDL(others).fields])


def _meetings(p: DataFrame, id_type: T.DataType, t: float, blocks: int, rows_per_group: int, block_size: int,
              rough: bool) -> DataFrame:
    """(id, block, meets): the pairs of blocks in which each point may have a close one of another block."""
    per = max(1, min(-(-blocks // _LEAST_GROUPS), rows_per_group // block_size))
    groups = -(-blocks // per)
    outlines = p.select("id", "g", "block").mapInArrow(
        _outline, _with_id(id_type, "block int, code binary, unit float, rest double"))
    group = F.floor(F.col("block") / per).cast("int")
    # A group meets every group, itself included.  Two groups or one fill a task.
    every = F.sequence(F.lit(0), F.lit(groups - 1))
    rows = outlines.withColumn("group", group).withColumn("_with", F.explode(every)).select(
        "*", F.least("group", "_with").alias("_a"), F.greatest("group", "_with").alias("_b"), (F.col("group") == F.col("_with")).alias("alone"))
    found = rows.drop("_with").groupBy("_a", "_b").applyInArrow(
        _meeting_task(t, rough), _with_id(id_type, "block int, ca int, cb int, side int"))
    return found.groupBy("id", "block").agg(F.collect_set(F.struct("ca", "cb", "side")).alias("meets"))


def _prepare(points: DataFrame, id_col: str, vec_col: str, grid_col: str | None, block_size: int | None):
    """(points, their number, length of their outlines, id type, points per block).

    Each point travels once for each block it is compared with, so blocks are as large as a task can hold.
    """
    grid_col = grid_col or vec_col
    n, width, grid_width = points.agg(F.count(F.lit(1)), F.max(F.size(vec_col)), F.max(F.size(grid_col))).first()
    block_size = block_size or min(max(_LEAST_BLOCK, n // _MOST_BLOCKS), max(1, _BLOCK_BYTES // (8 * max(width or 0, 1))))
    p = points.select(F.col(id_col).alias("id"), F.col(vec_col).cast("array<double>").alias("v"),
                      F.col(grid_col).alias("g"))
    return p, n, max(grid_width or 0, 0), points.schema[id_col].dataType, block_size


def radius_pairs(points: DataFrame, t: float, id_col: str = "filename", vec_col: str = "coords",
                 grid_col: str | None = None, inclusive: bool = False,
                 block_size: int | None = None, forest: bool = False, rough: bool = False) -> DataFrame:
    """(id_a, id_b, distance) for every pair with ``id_a < id_b`` and distance below ``t``.

    ``grid_col`` (default ``vec_col``) supplies the coordinates for blocks and
    outlines; its distances must not exceed those of ``vec_col`` (a projection on
    orthonormal axes qualifies).  Exact: every pair is found, whatever the data.

    With ``forest``, each task returns only enough of its pairs (without distances) to connect the same points, so
    the result grows with the points and not with the pairs.  ``rough`` is for :func:`approx_radius_pairs`.
    """
    ship_package(points.sparkSession)
    p, n, width, id_type, block_size = _prepare(points, id_col, vec_col, grid_col, block_size)
    p, blocks = _blocks(p, n, block_size)
    rows = p.select("id", "v", "block")
    own = F.struct(F.col("block").alias("ca"), F.col("block").alias("cb"), F.lit(_ITSELF).alias("side"))
    if blocks > 1:
        meets = _meetings(p, id_type, t, blocks, _OUTLINE_BYTES // max(width, 1), block_size, rough)
        rows = rows.join(meets, ["id", "block"], "left").select("id", "v", F.explode(
            F.concat(F.array(own), F.coalesce("meets", F.array().cast("array<struct<ca:int,cb:int,side:int>>")))).alias("m"))
    else:
        rows = rows.select("id", "v", own.alias("m"))
    kind = to_arrow_type(id_type)
    task = _forest_task(t, kind) if forest else _block_task(t, inclusive, kind)
    return rows.select("id", "v", "m.*").groupBy("ca", "cb").applyInArrow(task, _pair_schema(id_type))


def approx_radius_pairs(points: DataFrame, t: float, id_col: str = "filename", vec_col: str = "coords",
                        grid_col: str | None = None, block_size: int | None = None) -> DataFrame:
    """Most pairs closer than ``t``, each with its exact distance; no false pairs.

    Like :func:`radius_pairs`, but a point travels to another block only where its outline is likely to be close to one
    there.  A close pair can be missed only when its points lie in different blocks, almost ``t`` apart.
    """
    return radius_pairs(points, t, id_col, vec_col, grid_col, block_size=block_size, rough=True)
