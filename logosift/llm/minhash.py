"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

1. Each document's distinct word shingles are hashed.  A first permutation
   spreads them over a ring of 2^32 places, and a second one, shifted by one
   place per coordinate, ranks them.  The least rank is that coordinate's
   MinHash, so two permutations give the whole signature.
2. Documents with the same shingle set form a class, and one representative goes on.
3. Representatives that agree on a whole band of the signature meet.  Those whose
   signatures agree on enough coordinates are joined into candidate groups.
4. Within a candidate group every pair is compared on the full shingle sets.
   Only a spanning forest of the true links leaves a task, never the pairs.

A group of any size is compared in pieces of at most ``chunk`` by ``chunk``
documents, so neither memory nor output grows with the square of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logosift.llm.batches import pieces
from logosift.llm.groups import deal, forest, scan_groups
from logosift.llm.words import shingles
from logosift.operators.graph import connected_components
from logosift.session import materialize, ship_package

BANDS, ROWS = 16, 4  # a pair at similarity 0.8 shares a band with probability 0.9998
#: Share of signature coordinates below which a pair isn't compared on its sets.  At similarity 0.8
#: the share falls below this with probability under 1e-5.
LEAST_AGREEMENT = 0.55
CHUNK = 512


def signature(hashes: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash of 64-bit shingle hashes: ``size`` coordinates of 32 bits."""
    ring = (hashes * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)
    least = np.full(size, 0xFFFFFFFF, dtype=np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    for at in range(0, len(ring), 2048):
        x = ring[None, at:at + 2048] + shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        x ^= x >> np.uint32(16)
        np.minimum(least, x.min(axis=1), out=least)
    return least


_SKETCH = "doc_id long, n_shingles long, set_id binary, signature binary"


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, signature): what banding needs of each document.

    ``set_id`` is a 128-bit digest of the shingle set, null when it is empty.
    """
    def sketch(batches):
        for batch in pieces(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                found = shingles(text, width)
                if not len(found):
                    rows.append((0, None, None))
                    continue
                set_id = np.array([found.sum(), (found * found ^ found >> np.uint64(7)).sum()], dtype=np.uint64)
                rows.append((len(found), set_id.tobytes(), signature(found, BANDS * ROWS).tobytes()))
            sizes, ids, signatures = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_id", "signature"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sketch, _SKETCH)


def _links(ids: np.ndarray, linked: np.ndarray) -> pa.RecordBatch | None:
    """A spanning forest of a link matrix, each member linked to the first of its tree."""
    root = forest(linked)
    child = np.flatnonzero(root != np.arange(len(root)))
    if not len(child):
        return None
    return pa.RecordBatch.from_arrays([pa.array(ids[root[child]]), pa.array(ids[child])], ["src", "dst"])


def _agreeing(group: pa.Table) -> pa.RecordBatch | None:
    """Links of one band bucket between signatures that agree on enough coordinates."""
    ids = group.column("doc_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    rows = np.frombuffer(b"".join(group.column("signature").to_pylist()), dtype=np.uint32).reshape(len(ids), -1)[order]
    same = np.zeros((len(ids), len(ids)), dtype=np.uint8)
    for coordinate in np.ascontiguousarray(rows.T):
        same += coordinate[:, None] == coordinate[None, :]
    return _links(ids[order], same >= LEAST_AGREEMENT * rows.shape[1])


def common_counts(sets: list[np.ndarray], held: int = 1 << 20) -> np.ndarray:
    """The matrix of intersection sizes of sorted distinct arrays, found in slices of about ``held`` elements."""
    sizes = np.array([len(s) for s in sets])
    common = np.zeros((len(sets), len(sets)))
    edges = [np.zeros(len(sets), dtype=np.int64)]
    slices = int(sizes.sum()) // held + 1
    edges += [np.array([np.searchsorted(s, np.uint64(k * (1 << 64) // slices)) for s in sets]) for k in range(1, slices)]
    edges.append(sizes)
    for first, last in zip(edges, edges[1:]):
        _add_common([s[a:b] for s, a, b in zip(sets, first, last)], common)
    common[np.arange(len(sets)), np.arange(len(sets))] = sizes
    return common.astype(np.int64)


def _add_common(sets: list[np.ndarray], common: np.ndarray) -> None:
    if len(sets) == 2:
        common += len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = seen[column] > 1
    number = np.cumsum(seen > 1) - 1  # elements of one set alone need no column
    column, owner = number[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    step = 8192
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [first, first + step])
        part = np.zeros((len(sets), step), dtype=np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part @ part.T


def _similar(percent: int):
    """Links between documents of one candidate group whose shingle sets are similar enough."""
    def compare(group: pa.Table) -> pa.RecordBatch | None:
        ids = group.column("doc_id").to_numpy()
        if len(ids) < 2:
            return None
        order = np.argsort(ids, kind="stable")
        raw = group.column("hashes").to_pylist()
        sets = [np.frombuffer(raw[i], dtype=np.uint64) for i in order]
        common = common_counts(sets)
        sizes = np.diag(common)
        return _links(ids[order], 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))
    return compare


def _shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` (doc_id, part, n, text) with the text replaced by its sorted shingle hashes."""
    def convert(batches):
        for batch in pieces(batches, "text"):
            sets = [shingles(t, width).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "part", "n")),
                                              pa.array(sets, pa.binary())], ["doc_id", "part", "n", "hashes"])
    return docs.mapInArrow(convert, "doc_id long, part long, n long, hashes binary")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths.  ``component_id`` is
    the smallest doc_id that links reach, and ``kept`` marks that document.

    A null or empty text, or one without words, has no shingles and stays
    alone.  A text of fewer than ``width`` words counts as one shingle.  Rows
    without a doc_id are returned with a null component and kept.  Repeated rows
    give repeated result rows.  Other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    found = materialize(sketches(docs, width), "sketches")
    whole = found.where(F.col("doc_id").isNotNull() & F.col("set_id").isNotNull())
    classes = materialize(whole.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"),
                                                      F.first("signature").alias("signature")), "classes")
    bands = [F.substring("signature", 4 * ROWS * i + 1, 4 * ROWS) for i in range(BANDS)]
    placed = classes.select("doc_id", F.posexplode(F.array(*[F.xxhash64(b) for b in bands])).alias("band", "bucket"))
    buckets = placed.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = placed.join(buckets, ["band", "bucket"]).join(classes.select("doc_id", "signature"), "doc_id")
    agreeing = scan_groups(deal(met, "doc_id", F.col("n"), chunk).select(
        "band", "bucket", "low", "high", "doc_id", "signature"), ["band", "bucket", "low", "high"],
        "src long, dst long", _agreeing)
    candidates = connected_components(None, agreeing)
    groups = candidates.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    members = candidates.join(groups, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("part"), "n")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Near-duplicates can be a large share of a corpus, so their ids aren't broadcast.
    sets = _shingle_sets(members.join(texts.hint("merge"), "doc_id").select("doc_id", "part", "n", "text"), width)
    links = scan_groups(deal(sets, "doc_id", F.col("n"), chunk).select("part", "low", "high", "doc_id", "hashes"),
                        ["part", "low", "high"], "src long, dst long", _similar(percent))
    linked = connected_components(None, links)
    named = classes.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component"))
    out = found.join(named, "set_id", "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id",
                      F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns: one document of each group.

    Of repeated rows with one doc_id, all stay or none.
    """
    dropped = near_duplicates(docs, width, percent).where(~F.col("kept")).select(
        F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, F.col("doc_id").cast("long") == F.col("_dropped"), "left_anti")
