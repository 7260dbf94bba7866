"""The review of clusters against all distances between points."""

import numpy as np
import pytest

from logosift.operators import neighbors
from logosift.plans import jobs

COLUMNS = "filename string, cluster_id long, coords array<double>"


def brute_force(names, labels, x):
    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    out = {}
    for c in sorted(set(labels.tolist())):
        own = np.flatnonzero(labels == c)
        mean = apart[np.ix_(own, own)].sum(axis=1) / max(len(own) - 1, 1)
        typical = min(names[i] for i, m in zip(own, mean) if m <= mean.min() * (1 + 1e-6))
        misfit = max(names[i] for i, m in zip(own, mean) if m >= mean.max() * (1 - 1e-6)) if len(own) > 1 else None
        gaps = {o: apart[np.ix_(own, labels == o)].mean() for o in sorted(set(labels.tolist())) if o != c}
        near = min((o for o in gaps if gaps[o] <= min(gaps.values()) * (1 + 1e-6)), default=None)
        out[c] = (len(own), typical, misfit, near, gaps.get(near))
    return out


def check(found, expected):
    assert {r.cluster_id for r in found} == expected.keys() and len(found) == len(expected)
    for r in found:
        assert tuple(r)[1:5] == expected[r.cluster_id][:4]
        assert r.nearest_distance == pytest.approx(expected[r.cluster_id][4])


def test_points_within_reach_are_found_over_several_blocks(spark):
    x = np.random.default_rng(5).normal(size=(50, 2))
    df = spark.createDataFrame([(i, v.tolist(), 0.1 * (i % 9)) for i, v in enumerate(x)], "id long, v array<double>, reach double")
    found = {(r.id, r.other) for r in neighbors.within_reach(df, block_rows=8).collect()}
    assert found == {(i, j) for i in range(50) for j in range(50) if i != j and np.linalg.norm(x[i] - x[j]) <= 0.1 * (i % 9)}


def test_stored_logos_match_brute_force(spark, table_root):
    root = table_root("odd")
    clusters = {r.filename: r.cluster_id for r in jobs.number_clusters(spark, root).collect()}
    rows = jobs.pca_by_variance(spark, root).collect()
    names = [r.filename for r in rows]
    found = jobs.review_clusters(spark, root).collect()
    check(found, brute_force(names, np.array([clusters[n] for n in names]), np.array([r.coords for r in rows])))
    assert all(r.nearest_distance is None or r.nearest_distance >= 5 for r in found)
