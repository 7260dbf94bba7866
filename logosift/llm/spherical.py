"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction on the sphere, and a vector belongs to every filter
whose cap it lies in.  Close vectors share caps; others rarely do.  The directions
are a random product code: one codeword from each half of the (randomly
rotated) dimensions, so that all caps of a vector are list-decoded from two short
tables instead of being tried one by one.  Several independent codes keep the share
of close vectors without a common filter the same at every table size.  Vectors that
share a filter are then compared exactly.

A filter's members are compared in pieces of bounded size.  Each pair is counted
only in the first filter it shares, and what leaves a task is one row per
vector, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logosift.llm.groups import deal, forest, scan_groups
from logosift.operators.graph import connected_components
from logosift.session import discard, materialize, ship_package

FILTERS_PER_VECTOR = 20  # of each code, on average
VECTORS_PER_FILTER = 80  # a code grows with the table, so that a cap's share of unrelated vectors doesn't
MISSED = 0.005  # the share of pairs right at the least cosine that may have no filter in common
TRIALS = 2000
CHUNK = 1024


class ProductCode:
    """Filter directions for vectors of ``dims`` components, from ``words`` codewords for each half."""

    def __init__(self, dims: int, words: int, random: np.random.Generator) -> None:
        self.half = dims // 2
        self.turn = np.linalg.qr(random.standard_normal((dims, dims)))[0]
        self.codes = [self._unit(random.standard_normal((words, d))) for d in (self.half, dims - self.half) if d]
        self.size = words ** len(self.codes)
        self.least = self._cap(self._unit(random.standard_normal((128, dims)))) if words > 1 else -math.inf

    def _cap(self, trial: np.ndarray) -> float:
        """The least product of a cap, so that the trial vectors lie in FILTERS_PER_VECTOR caps on average."""
        products = [np.sort(part, axis=1) for part in self._products(trial)]
        if len(products) == 1:
            products.append(np.zeros((len(trial), 1)))
        wanted = len(trial) * min(FILTERS_PER_VECTOR, self.size / 2)
        low, high = -2.0, 2.0
        for _ in range(30):
            middle = (low + high) / 2
            caps = sum(len(right) * len(left) - np.searchsorted(right, middle - left).sum() for left, right in zip(*products))
            low, high = (middle, high) if caps >= wanted else (low, middle)
        return low

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    def _products(self, vectors: np.ndarray) -> list[np.ndarray]:
        turned = vectors @ self.turn
        parts = [turned[:, :self.half], turned[:, self.half:]] if self.half else [turned]
        return [part @ code.T for part, code in zip(parts, self.codes)]

    def decode(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The sorted numbers of the filters that each unit vector exceeds."""
        products = self._products(vectors)
        if len(products) == 1:
            return [np.flatnonzero(row >= self.least) for row in products[0]]
        found = []
        for left, right in zip(*products):
            order = np.argsort(-right)
            fits = np.searchsorted(-right[order], left - self.least, side="right")
            first = np.repeat(np.arange(len(left)), fits)
            second = np.arange(len(first)) - np.repeat(np.cumsum(fits) - fits, fits)
            found.append(np.sort(first * len(right) + order[second]))
        return found


class CapFilters:
    """Independent product codes, as many as it takes to bring close vectors together.

    The larger a code, the more often two close vectors share none of its caps.  So
    codes are added until at most MISSED of random pairs with a cosine of ``least``
    share no filter.  Where caps would be too narrow for such pairs, as in few
    dimensions, the codes are smaller.
    """

    def __init__(self, dims: int, rows: int, least: float, seed: int = 17) -> None:
        random = np.random.default_rng(seed)
        words = max(16, math.ceil(math.sqrt(FILTERS_PER_VECTOR * rows / VECTORS_PER_FILTER)))
        self.codes: list[ProductCode] = []
        one, other = close_pairs(TRIALS, dims, least, random)
        while len(one) > MISSED * TRIALS:
            code = ProductCode(dims, words, random)
            apart = [not np.intersect1d(a, b, assume_unique=True).size for a, b in zip(code.decode(one), code.decode(other))]
            if not self.codes and words > 1 and np.mean(apart) > 0.75:
                words //= 2
                continue
            self.codes.append(code)
            one, other = one[apart], other[apart]
        self.size = sum(code.size for code in self.codes)

    def decode(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The sorted numbers of the filters of each unit vector, over all codes."""
        found, first = [], 0
        for code in self.codes:
            found.append([own + first for own in code.decode(vectors)])
            first += code.size
        return [np.concatenate(own) for own in zip(*found)]


def close_pairs(n: int, dims: int, cosine: float, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """``n`` random unit vectors, and for each another one at the given cosine (the same one if there is one dimension)."""
    one, side = (random.standard_normal((n, dims)) for _ in range(2))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side -= (side * one).sum(axis=1, keepdims=True) * one
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-9)
    other = cosine * one + math.sqrt(max(0.0, 1 - cosine * cosine)) * side
    return one, other / np.linalg.norm(other, axis=1, keepdims=True)


def usable(vector: str) -> Column:
    """Whether a vector is non-null, finite in every component and not zero."""
    values = F.col(vector)
    return F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
                      & F.exists(values, lambda x: x != 0), F.lit(False))


class Filters(dict):
    """The filters of all vectors: for each length of vectors its first filter number and its filters."""

    def __init__(self, rows_by_length: list[tuple[int, int]], least: float) -> None:
        super().__init__()
        first = 0
        for dims, rows in sorted(rows_by_length):
            self[dims] = first, CapFilters(dims, rows, least)
            first += self[dims][1].size

    def decode(self, units: np.ndarray) -> list[np.ndarray]:
        """The sorted filter numbers of unit vectors of one length."""
        first, filters = self[units.shape[1]]
        return [own + first for own in filters.decode(units)]


def _units(raw: list[bytes], kind: str) -> np.ndarray:
    """Stored vectors of one length as unit vectors in double precision."""
    x = np.frombuffer(b"".join(raw), kind).reshape(len(raw), -1).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _place(classes: DataFrame, codes, kind: str) -> DataFrame:
    """Each vector of ``classes`` (rep, copies, v) in its stored form, with the numbers of its filters."""
    def decode(batches):
        for batch in batches:
            raw = [np.array(v, dtype=kind).tobytes() for v in batch.column("v").to_pylist()]
            lengths = np.array([len(v) for v in raw])
            own = [b""] * len(raw)
            for length in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == length).tolist()
                for i, numbers in zip(at, codes.value.decode(_units([raw[i] for i in at], kind))):
                    own[i] = numbers
            yield pa.RecordBatch.from_arrays([batch.column("rep"), batch.column("copies"), pa.array(raw, pa.binary()),
                                              pa.array(own, pa.list_(pa.int64()))], ["rep", "copies", "v", "filters"])
    return classes.mapInArrow(decode, "rep long, copies long, v binary, filters array<long>")


def _compare(least: float, codes, kind: str):
    def compare(group: pa.Table) -> pa.RecordBatch | None:
        ids = group.column("rep").to_numpy()
        if len(ids) < 2:
            return None
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        raw = group.column("v").to_pylist()
        x = _units([raw[i] for i in order], kind)
        linked = x @ x.T >= least
        np.fill_diagonal(linked, False)
        side = group.column("side").to_numpy()[order]
        if group.column("low")[0] != group.column("high")[0]:  # pairs within a chunk belong to the chunk's own task
            linked &= side[:, None] != side[None, :]
        near = np.flatnonzero(linked.any(axis=1))
        if not len(near):
            return None
        linked, ids = linked[np.ix_(near, near)], ids[near]
        # Found anew for the few vectors with links, so that no list of filters has to travel with every vector.
        current = group.column("filter")[0].as_py()
        earlier = [own[:np.searchsorted(own, current)] for own in codes.value.decode(x[near])]
        owner = np.repeat(np.arange(len(near)), [len(e) for e in earlier])
        _, column, seen = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
        shared = seen[column] > 1
        number = np.cumsum(seen > 1) - 1
        member = np.zeros((len(near), int((seen > 1).sum())), dtype=np.float32)
        member[owner[shared], number[column[shared]]] = 1
        counted = linked & (member @ member.T == 0)
        copies = group.column("copies").to_numpy()[order][near]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(ids[forest(linked)]), pa.array(counted @ copies)], ["dst", "src", "n"])
    return compare


def near_vectors(vectors: DataFrame, least: float = 0.95, chunk: int = CHUNK) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    Two vectors are linked when a filter brings them together and their cosine is
    at least ``least``.  Of isolated pairs right at ``least``, about 1 in 200 is missed
    whatever the number of rows; closer pairs are missed less.  ``n_links`` counts the other rows a row is linked with, and
    ``component_id`` is the smallest vec_id that links reach.

    Vectors that are null, zero, or hold null or non-finite components have no
    links.  Vectors of different lengths are never linked.
    Equal vectors, repeated rows included, are linked with each other.
    """
    ship_package(vectors.sparkSession)
    single = vectors.schema["embedding"].dataType.elementType.typeName() == "float"
    kind, stored = ("<f4", "array<float>") if single else ("<f8", "array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(stored).alias("v"))
    takes_part = usable("v") & F.col("vec_id").isNotNull()
    same = F.struct(F.xxhash64("v"), F.xxhash64(F.lit(1), "v")).alias("same")
    classes = materialize(rows.where(takes_part).groupBy(same).agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v")), "classes")
    lengths = [(r[0], r[1]) for r in classes.groupBy(F.size("v")).count().collect()]
    codes = vectors.sparkSession.sparkContext.broadcast(Filters(lengths, least))
    decoded = materialize(_place(classes.select("rep", "copies", "v"), codes, kind), "filters")
    # Only filters with more members than a task compares need their size; there are few of them.
    crowded = materialize(decoded.select(F.explode("filters").alias("filter")).groupBy("filter").agg(
        F.count(F.lit(1)).alias("members")).where(F.col("members") > chunk), "crowded")
    placed = decoded.select("rep", "copies", "v", F.explode("filters").alias("filter")).join(crowded, "filter", "left")
    met = deal(placed, "rep", F.coalesce("members", F.lit(1)), chunk).drop("members")
    found = materialize(scan_groups(met, ["filter", "low", "high"], "dst long, src long, n long",
                                    _compare(least, codes, kind)), "found")
    discard(decoded, crowded)
    counts = found.groupBy(F.col("dst").alias("rep")).agg(F.sum("n").alias("n"))
    reached = connected_components(None, found.where("src != dst"))
    named = (classes.select("same", "rep", "copies").join(counts, "rep", "left")
             .join(reached.withColumnRenamed("node", "rep"), "rep", "left")
             .select("same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "rep").alias("component")))
    # Vectors that take no part keep a null key, which joins with nothing.
    out = rows.select("vec_id", F.when(takes_part, same).alias("same")).join(named, "same", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
