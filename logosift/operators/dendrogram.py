"""The full Ward merge tree over many points, by rounds of reciprocal nearest clusters.

Two clusters that are each other's nearest are merged sooner or later whatever happens
elsewhere, so each round finds the exact nearest cluster of every cluster and merges all
such pairs at once.  Equal points come first, all in one step: they share one nearest
point, so rounds would merge only one pair of them each.  A round writes one row for each cluster, never the pairs.  Once
few clusters are left, the same rounds go on within one task.  Merges are then ordered
by height and numbered the way SciPy's linkage matrices are: leaves 0..n-1, the
cluster made at step s is n+s.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logosift.operators.neighbors import closest, nearest
from logosift.operators.ordering import with_global_rank
from logosift.session import discard, materialize, ship_package

IN_ONE_TASK = 3000
_MERGES = "left long, right long, height double, size long, round int"


def _finish(first_round: int):
    """All remaining merges of the clusters (id, v, w, h) of one group."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id")
        ids, w, h = pdf["id"].to_numpy(), pdf["w"].to_numpy(), pdf["h"].to_numpy()
        x = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["v"]])
        found, number = [], first_round
        while len(ids) > 1:
            _, other, distance = closest(ids, x, w, ids, x, w, 1)
            at = np.arange(len(ids))
            a = np.flatnonzero((other[other] == at) & (at < other))
            b = other[a]
            height = np.maximum(distance[a], np.maximum(h[a], h[b]))
            total = w[a] + w[b]
            found.append(pd.DataFrame({"left": ids[a], "right": ids[b], "height": height, "size": total.astype(np.int64),
                                       "round": number}))
            x[a] = (x[a] * w[a, None] + x[b] * w[b, None]) / total[:, None]
            w[a], h[a] = total, height
            stays = np.ones(len(ids), dtype=bool)
            stays[b] = False
            ids, x, w, h = ids[stays], x[stays], w[stays], h[stays]
            number += 1
        return pd.concat(found)
    return run


def merge_equal(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merges, clusters after them) of equal ``points`` (id, v): each joins the cluster of the first one, at height 0."""
    groups = materialize(points.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "groups")
    first, size = F.get("ids", F.lit(0)), F.size("ids")
    # Numbered below 0, so that they precede the merges of all rounds.
    merges = groups.where(size > 1).select(first.alias("left"), size.alias("n"), F.posexplode("ids").alias("at", "right")).where(
        "at > 0").select("left", "right", F.lit(0.0).alias("height"), (F.col("at") + 1).cast("long").alias("size"),
                         (F.col("at") - F.col("n")).alias("round"))
    return merges, materialize(groups.select(first.alias("id"), "v", size.cast("double").alias("w"), F.lit(0.0).alias("h")), "clusters")


def merge_round(clusters: DataFrame, number: int, below: float = float("inf")) -> tuple[DataFrame, DataFrame]:
    """(merges, clusters after them) of one round over ``clusters`` (id, v, w, h): pairs nearer than ``below`` merge."""
    best = nearest(clusters.select("id", "v", "w"))
    back = best.select(F.col("id").alias("other"), F.col("other").alias("id"))
    pairs = materialize(best.join(back, ["id", "other"]).where((F.col("id") < F.col("other")) & (F.col("distance") < below)), "pairs")
    left = pairs.join(clusters, "id")
    right = clusters.select(F.col("id").alias("other"), F.col("v").alias("v2"), F.col("w").alias("w2"), F.col("h").alias("h2"))
    total = F.col("w") + F.col("w2")
    merged = materialize(left.join(right, "other").select(
        "id", "other", F.zip_with("v", "v2", lambda a, b: (a * F.col("w") + b * F.col("w2")) / total).alias("v"),
        total.alias("w"), F.greatest("distance", "h", "h2").alias("h")), "merged")
    gone = pairs.select(F.explode(F.array("id", "other")).alias("id"))
    after = materialize(clusters.join(gone, "id", "left_anti").unionByName(merged.select("id", "v", "w", "h")), "clusters")
    # What stays until the end has no vectors.
    made = materialize(merged.select(F.col("id").alias("left"), F.col("other").alias("right"), F.col("h").alias("height"),
                                     F.col("w").cast("long").alias("size"), F.lit(number).alias("round")), "made")
    discard(best, pairs, merged)
    return made, after


def ward_tree(points: DataFrame, id_col: str = "filename", vec_col: str = "coords", in_one_task: int = IN_ONE_TASK) -> DataFrame:
    """(step, left_id, right_id, height, size): all n-1 Ward merges of ``points``, in order of height.

    Leaves are numbered in the order of ``id_col``.  Of equally near clusters the one with the smallest leaf counts
    as nearest.  The result doesn't depend on ``in_one_task``, the number of clusters that a single task finishes.
    """
    ship_package(points.sparkSession)
    ranked = with_global_rank(points.select(F.col(id_col).alias("name"), F.col(vec_col).cast("array<double>").alias("v")),
                              ["name"], "rank")
    leaves = materialize(ranked.select((F.col("rank") - 1).alias("id"), "v"), "leaves")
    n = leaves.count()
    merges, clusters = merge_equal(leaves)
    left = clusters.count()
    number = 0
    while left > max(1, in_one_task):
        made, after = merge_round(clusters, number)
        merges = merges.unionByName(made)
        discard(clusters)
        clusters, left, number = after, after.count(), number + 1
    if left > 1:
        merges = merges.unionByName(clusters.groupBy().applyInPandas(_finish(number), _MERGES))
    return number_merges(materialize(merges, "merges"), n)


def number_merges(merges: DataFrame, n: int) -> DataFrame:
    """SciPy-style numbering of merges (left, right, height, size, round), clusters named by their smallest leaf."""
    ordered = materialize(with_global_rank(merges, ["height", "round", "left"], "_r").withColumn("step", F.col("_r") - 1))
    refs = (ordered.select(F.col("left").alias("label"), "step", F.lit(0).alias("kind"), F.lit("l").alias("side"))
            .unionByName(ordered.select(F.col("right").alias("label"), "step", F.lit(0).alias("kind"),
                                        F.lit("r").alias("side")))
            .unionByName(ordered.select(F.col("left").alias("label"), "step", F.lit(1).alias("kind"),
                                        F.lit("m").alias("side"))))
    # A cluster that no earlier merge made is a leaf.
    resolved = previous_make(refs).select("step", "side", F.coalesce(F.col("prev") + F.lit(n), F.col("label")).alias("cid"))
    sides = resolved.groupBy("step").agg(
        F.max(F.when(F.col("side") == "l", F.col("cid"))).alias("a"),
        F.max(F.when(F.col("side") == "r", F.col("cid"))).alias("b"))
    out = ordered.select("step", "height", "size").join(sides, "step")
    return out.select("step", F.least("a", "b").alias("left_id"), F.greatest("a", "b").alias("right_id"),
                      "height", "size")


_PREV = T.StructType([
    T.StructField("label", T.LongType()), T.StructField("step", T.LongType()),
    T.StructField("side", T.StringType()), T.StructField("prev", T.LongType()),
    T.StructField("open", T.BooleanType()), T.StructField("part", T.IntegerType()),
])


def _prev_in_partition(frames):
    """Within one sorted range partition: each reference's latest earlier make of its label.

    Emits references (``open`` when no make of the label precedes it in this
    partition) and one summary row per partition (side None): its last
    label and that label's last make here.
    """
    label, last, part, rows = None, None, None, []
    for pdf in frames:
        for lab, step, kind, side, prt in zip(pdf["label"], pdf["step"], pdf["kind"], pdf["side"], pdf["part"]):
            part = int(prt)
            if lab != label:
                label, last = lab, None
            if kind == 1:
                last = int(step)
            else:
                rows.append((lab, int(step), side, last, last is None, part))
    if part is not None:
        rows.append((label, None, None, last, False, part))
    yield pd.DataFrame(rows, columns=_PREV.fieldNames())


def previous_make(refs: DataFrame) -> DataFrame:
    """(label, step, side, prev) for each reference row (kind 0): the latest make (kind 1) of its label at a smaller step.

    Rows are range-partitioned by (label, step, kind) and scanned in order
    inside each partition, so a label with very many merges spreads over many
    tasks.  A reference whose label's earlier makes lie in earlier partitions
    takes the last make of the nearest earlier partition that ends with that
    label and made it; those summaries are one row per partition.
    """
    ship_package(refs.sparkSession)
    n = int(refs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (refs.repartitionByRange(n, "label", "step", "kind").sortWithinPartitions("label", "step", "kind")
              .withColumn("part", F.spark_partition_id()))
    scanned = materialize(ranged.mapInPandas(_prev_in_partition, _PREV))
    rows = scanned.where(F.col("side").isNotNull())
    # One row per partition: bounded by the partition count.
    ends = scanned.where(F.col("side").isNull() & F.col("prev").isNotNull()).select(
        F.col("label").alias("end_label"), F.col("part").alias("end_part"), F.col("prev").alias("end_prev"))
    pending = rows.where("open").select("label", "step", "side", "part")
    carried = (pending.join(F.broadcast(ends), (F.col("end_label") == F.col("label")) & (F.col("end_part") < F.col("part")))
               .groupBy("label", "step", "side").agg(F.max_by("end_prev", "end_part").alias("carried")))
    return (rows.join(carried, ["label", "step", "side"], "left")
            .select("label", "step", "side", F.coalesce("prev", "carried").alias("prev")))
