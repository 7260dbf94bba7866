"""Connected components of an edge table by iterated min-label joins.

Each round a node takes the smallest label among itself and its neighbours,
then jumps to its label's label (pointer jumping), which roughly halves the
remaining distance to the component minimum.  Each round is written to the
checkpoint folder to cut lineage, and the round before it is deleted; the
driver only sees whether a label changed.  Joins are sort-merge joins: a broadcast
would send the labels through the driver in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logosift.session import discard, materialize


def connected_components(nodes: DataFrame | None, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, component): the smallest node id of each node's component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` over the
    same ids, in either or both directions.  Isolated nodes are their own component.
    Without ``nodes``, the result has the nodes with an edge.
    """
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    e = materialize(e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(), "edges")
    nodes = e.select(F.col("src").alias("node")).distinct() if nodes is None else nodes
    # The first round needs no join: a node's neighbours are still their own labels.
    own = nodes.select("node", F.col("node").alias("label"), F.col("node").alias("old"))
    near = e.select(F.col("src").alias("node"), F.col("dst").alias("label"), F.lit(None).alias("old"))
    labels = None
    for _ in range(max_rounds):
        step = materialize(own.unionByName(near).groupBy("node").agg(
            F.min("label").alias("label"), F.min("old").alias("old")).where(F.col("old").isNotNull()), "labels")
        after = step.select(F.col("node").alias("_at"), F.col("label").alias("_next"))
        jumped = materialize(step.join(after.hint("merge"), step["label"] == after["_at"], "left").select(
            "node", "old", F.least("label", F.coalesce("_next", "label")).alias("label")), "labels")
        discard(step, *([labels] if labels is not None else []))
        labels = jumped
        if not labels.where(F.col("old") != F.col("label")).limit(1).count():
            discard(e)
            return labels.select("node", F.col("label").alias("component"))
        own = labels.select("node", "label", F.col("label").alias("old"))
        near = e.join(labels.select(F.col("node").alias("dst"), "label").hint("merge"), "dst").select(
            F.col("src").alias("node"), "label", F.lit(None).alias("old"))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
