"""Distributed agglomerative clustering (average and Ward linkage) below a cut.

1. An exact join of blocks finds which points are closer than ``t``.  Each of its tasks
   returns a spanning forest of its close pairs, so a family of near-copies gives
   no quadratic table.
2. Under average or Ward linkage no merge below ``t`` crosses a connected
   component of that pair graph (Lance-Williams: merging two clusters that are
   both at least ``t`` from a third keeps the new cluster at least ``t`` away).
3. Components up to ``local_cap`` points are clustered exactly inside one
   task each (``applyInPandas`` with NumPy).
4. Under average linkage a larger component whose points are all closer to each other than the
   smallest cut is one cluster at every cut, since no mean of its distances reaches the cut.
   So a family of near-copies needs no pairs, whatever its size.
5. Other large components are clustered in rounds that merge every reciprocal pair of
   nearest clusters below ``t``; for reducible linkages this gives the same merges as
   the sequential algorithm (Sumengen et al., 2021).  Ward linkage searches the nearest
   cluster by centroids.  Average linkage has no such short cut: there, the close
   pairs of the component are written and their distances summed up.

Every result row carries ``label``: the smallest member id of its cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logosift.operators import hac
from logosift.operators.dendrogram import merge_equal, merge_round
from logosift.operators.graph import connected_components
from logosift.operators.ordering import with_global_rank
from logosift.operators.radius import euclidean, radius_pairs
from logosift.session import discard, materialize, ship_package

DEFAULT_LOCAL_CAP = 3000

MERGE_SCHEMA = T.StructType([
    T.StructField("left", T.StringType()),
    T.StructField("right", T.StringType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("made", T.StringType()),
])


def _label_schema(thresholds):
    fields = [T.StructField("id", T.StringType())]
    for i, _ in enumerate(thresholds):
        fields.append(T.StructField(f"label_{i}", T.StringType()))
    return T.StructType(fields)


def _local_labels(method: str, thresholds: list[float]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id", kind="stable").reset_index(drop=True)
        ids = pdf["id"].tolist()
        x = np.array([np.asarray(v, dtype=np.float64) for v in pdf["v"]])
        m = len(ids)
        merges = hac.nn_chain(x, method)
        out = {"id": ids}
        for i, t in enumerate(thresholds):
            roots = hac.labels_below(merges, m, t)
            first = {}
            for leaf, r in enumerate(roots):
                first.setdefault(int(r), ids[leaf])  # ids are sorted, so the first is the smallest
            out[f"label_{i}"] = [first[int(r)] for r in roots]
        return pd.DataFrame(out)
    return run


def _components(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """(id, component, csize) for every point."""
    nodes = points.select(F.col("id").alias("node"))
    edges = pairs.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("csize"))
    return comp.join(sizes, "component").select(F.col("node").alias("id"), "component", "csize")


def _reciprocal(link: DataFrame) -> DataFrame:
    """Cluster pairs (c1, c2, d, n1, n2) that are each other's nearest candidate: (left, right, height, size, made)."""
    both = link.select(F.col("c1").alias("c"), F.col("c2").alias("o"), "d").unionByName(
        link.select(F.col("c2").alias("c"), F.col("c1").alias("o"), "d"))
    best = both.groupBy("c").agg(F.min(F.struct("d", "o")).alias("b")).select("c", F.col("b.o").alias("o"))
    return (link.join(best.select(F.col("c").alias("c1"), F.col("o").alias("b1")), "c1")
            .join(best.select(F.col("c").alias("c2"), F.col("o").alias("b2")), "c2")
            .where((F.col("b1") == F.col("c2")) & (F.col("b2") == F.col("c1")))
            .select(F.col("c1").alias("left"), F.col("c2").alias("right"), F.col("d").alias("height"),
                    (F.col("n1") + F.col("n2")).cast("long").alias("size"), F.col("c1").alias("made")))


def _average_rounds(members: DataFrame, pairs: DataFrame, t: float, max_rounds: int = 100000):
    """Average-linkage merging with joins, keeping each candidate pair's sum of cross distances.

    A cluster pair is a candidate while some point pair between them is
    closer than ``t``; no other pair can have an average below ``t``.  For
    each candidate the exact sum of all cross distances is kept.  After a
    merge the sums of the parts are added, and only a part pair that was not a
    candidate before has its distances computed from the points, so each
    point pair is measured at most once.
    """
    spark = members.sparkSession
    vecs = members.select("id", "v")
    assign = materialize(members.select("id", F.col("id").alias("label")))
    sizes = materialize(members.select(F.col("id").alias("label"), F.lit(1).cast("long").alias("n")))
    link = materialize(pairs.select(F.least("id_a", "id_b").alias("c1"), F.greatest("id_a", "id_b").alias("c2"),
                                    F.col("distance").alias("s")))
    merges = spark.createDataFrame([], MERGE_SCHEMA)
    for _ in range(max_rounds):
        n1 = sizes.select(F.col("label").alias("c1"), F.col("n").alias("n1"))
        n2 = sizes.select(F.col("label").alias("c2"), F.col("n").alias("n2"))
        cand = (link.join(n1, "c1").join(n2, "c2")
                .select("c1", "c2", "n1", "n2", (F.col("s") / (F.col("n1") * F.col("n2"))).alias("d"))
                .where(F.col("d") < t))
        recip = materialize(_reciprocal(cand))
        if recip.limit(1).count() == 0:
            return assign, merges
        merges = materialize(merges.unionByName(recip))
        remap = recip.select(F.col("right").alias("label"), F.col("left").alias("new"))
        parts = materialize(sizes.select("label").join(remap, "label", "left")
                            .select(F.col("label").alias("old"), F.coalesce("new", "label").alias("new")))
        old_assign = assign
        assign = materialize(assign.join(remap, "label", "left").select("id", F.coalesce("new", "label").alias("label")))
        sizes = materialize(sizes.join(parts.withColumnRenamed("old", "label"), "label")
                            .groupBy("new").agg(F.sum("n").alias("n")).withColumnRenamed("new", "label"))
        p1 = parts.select(F.col("old").alias("c1"), F.col("new").alias("m1"))
        p2 = parts.select(F.col("old").alias("c2"), F.col("new").alias("m2"))
        moved = (link.join(p1, "c1").join(p2, "c2").where(F.col("m1") != F.col("m2"))
                 .select(F.least("m1", "m2").alias("k1"), F.greatest("m1", "m2").alias("k2"), "c1", "c2", "s"))
        present = moved.groupBy("k1", "k2").agg(F.sum("s").alias("s"))
        # Every part pair of a new candidate pair; at most two parts per cluster and round.
        olds = parts.groupBy("new").agg(F.collect_list("old").alias("olds"))
        expected = (present.select("k1", "k2")
                    .join(olds.select(F.col("new").alias("k1"), F.col("olds").alias("o1")), "k1")
                    .join(olds.select(F.col("new").alias("k2"), F.col("olds").alias("o2")), "k2")
                    .select("k1", "k2", F.explode("o1").alias("x"), "o2")
                    .select("k1", "k2", "x", F.explode("o2").alias("y"))
                    .select("k1", "k2", F.least("x", "y").alias("c1"), F.greatest("x", "y").alias("c2")))
        missing = expected.join(moved.select("c1", "c2"), ["c1", "c2"], "left_anti")
        a = old_assign.select(F.col("label").alias("c1"), F.col("id").alias("p1")).join(
            vecs.select(F.col("id").alias("p1"), F.col("v").alias("v1")), "p1")
        b = old_assign.select(F.col("label").alias("c2"), F.col("id").alias("p2")).join(
            vecs.select(F.col("id").alias("p2"), F.col("v").alias("v2")), "p2")
        filled = (missing.join(a, "c1").join(b, "c2")
                  .groupBy("k1", "k2").agg(F.sum(euclidean(F.col("v1"), F.col("v2"))).alias("extra")))
        link = materialize(present.join(filled, ["k1", "k2"], "left")
                           .select(F.col("k1").alias("c1"), F.col("k2").alias("c2"),
                                   (F.col("s") + F.coalesce("extra", F.lit(0.0))).alias("s")))
    raise RuntimeError("clustering rounds did not settle")


def _tight(large: DataFrame, cut: float) -> DataFrame:
    """(component, label) of the components of ``large`` (component, id, v) with all distances surely below ``cut``.

    No two points are farther apart than twice the largest distance from one of them.
    """
    first = large.groupBy("component").agg(F.min(F.struct("id", "v")).alias("first")).select(
        "component", F.col("first.id").alias("label"), F.col("first.v").alias("centre"))
    reach = large.join(first, "component").groupBy("component", "label").agg(F.max(euclidean(F.col("v"), F.col("centre"))).alias("reach"))
    return reach.where(F.col("reach") * (2 + 1e-9) < cut).select("component", "label")


def _ward_rounds(members: DataFrame, t: float) -> DataFrame:
    """Merges (left, right, height) below ``t`` of ``members`` (id, v), by rounds over exact nearest clusters."""
    numbered = materialize(with_global_rank(members, ["id"], "n"), "members")
    merges, clusters = merge_equal(numbered.select(F.col("n").alias("id"), "v"))
    number = 0
    while True:
        made, after = merge_round(clusters, number, below=t)
        discard(clusters)
        merges, clusters, number = merges.unionByName(made), after, number + 1
        if not made.limit(1).count():
            discard(clusters)
            break
    names = numbered.select("n", "id")
    return (merges.join(names.select(F.col("n").alias("left"), F.col("id").alias("a")), "left")
            .join(names.select(F.col("n").alias("right"), F.col("id").alias("b")), "right")
            .select(F.col("a").alias("left"), F.col("b").alias("right"), "height"))


def cluster_below(points: DataFrame, t: float, method: str = hac.AVERAGE, id_col: str = "filename",
                  vec_col: str = "coords", grid_col: str | None = None, thresholds: list[float] | None = None,
                  local_cap: int = DEFAULT_LOCAL_CAP) -> DataFrame:
    """Labels after all merges below each threshold (default ``[t]``); ``t`` is the largest.

    Returns (id_col, label_0, ..., size_0, ...) with label_i the smallest id of
    the row's cluster at ``thresholds[i]`` and size_i its row count.
    """
    ship_package(points.sparkSession)
    thresholds = sorted(set(thresholds or [t]))
    t = max(thresholds + [t])
    grid = [F.col(grid_col).alias("g")] if grid_col else []
    pts = materialize(points.select(F.col(id_col).alias("id"), F.col(vec_col).alias("v"), *grid), "points")
    close = radius_pairs(pts, t, id_col="id", vec_col="v", grid_col="g" if grid else None, forest=True)
    comp = materialize(_components(pts, close), "components")
    names = [f"label_{i}" for i in range(len(thresholds))]
    singles = comp.where(F.col("csize") == 1).select("id", *[F.col("id").alias(name) for name in names])
    # Vectors are only needed where there is something to merge, and are joined to their components once.
    labelled = materialize(pts.select("id", "v").join(comp.where(F.col("csize") > 1), "id"), "labelled")
    discard(pts)
    local = labelled.where(F.col("csize") <= local_cap).select("component", "id", "v").groupBy("component").applyInPandas(
        _local_labels(method, thresholds), _label_schema(thresholds))
    parts = [singles, local]
    large_ids = labelled.where(F.col("csize") > local_cap).select("component", "id", "v")
    if method == hac.AVERAGE:
        tight = materialize(_tight(large_ids, thresholds[0]), "tight")
        parts.append(large_ids.join(tight, "component").select(
            "id", *[F.col("label").alias(name) for name in names]))
        large_ids = large_ids.join(tight, "component", "left_anti")
    if large_ids.limit(1).count():
        if method == hac.WARD:
            merges = _ward_rounds(large_ids.select("id", "v"), t)
        else:
            pairs = materialize(radius_pairs(large_ids, t, id_col="id", vec_col="v"))
            _, merges = _average_rounds(large_ids, pairs, t)
        big = large_ids.select("id")
        for i, ti in enumerate(thresholds):
            # Heights are monotone, so the merges below ti link exactly the clusters at ti.
            edges = merges.where(F.col("height") < ti).select(F.col("left").alias("src"), F.col("right").alias("dst"))
            cc = connected_components(large_ids.select(F.col("id").alias("node")), edges)
            big = big.join(cc.select(F.col("node").alias("id"), F.col("component").alias(f"label_{i}")), "id")
        parts.append(big.select("id", *names))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = materialize(out, "labels")
    discard(comp, labelled)
    for i in range(len(thresholds)):
        sizes = out.groupBy(f"label_{i}").agg(F.count(F.lit(1)).alias(f"size_{i}"))
        out = out.join(sizes, f"label_{i}")
    return out.withColumnRenamed("id", id_col)
