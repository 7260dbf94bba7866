"""Distributed agglomerative clustering and merge trees against a brute-force NumPy definition."""

import itertools
import pathlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from logosift.operators.dendrogram import ward_tree
from logosift.operators.vectors import fit_components, reduce_features, scatter_matrix


def _linkage(method, a, b, x):
    if method == "average":
        return np.mean([np.linalg.norm(x[i] - x[j]) for i in a for j in b])
    ca, cb = x[a].mean(axis=0), x[b].mean(axis=0)
    return np.sqrt(2.0 * len(a) * len(b) / (len(a) + len(b))) * np.linalg.norm(ca - cb)


def _brute(x, ids, method, t=np.inf):
    """Sequential agglomeration: (labels by smallest id, merge heights)."""
    clusters = [[i] for i in range(len(x))]
    heights = []
    while len(clusters) > 1:
        best = None
        for p in range(len(clusters)):
            for q in range(p + 1, len(clusters)):
                d = _linkage(method, clusters[p], clusters[q], x)
                if best is None or d < best[0]:
                    best = (d, p, q)
        if best[0] >= t:
            break
        d, p, q = best
        heights.append(d)
        clusters[p] = clusters[p] + clusters[q]
        del clusters[q]
    labels = {}
    for c in clusters:
        lab = min(ids[i] for i in c)
        for i in c:
            labels[ids[i]] = (lab, len(c))
    return labels, heights


def _points(seed, n=24, dim=4):
    rng = np.random.default_rng(seed)
    centres = rng.normal(scale=6.0, size=(4, dim))
    x = centres[rng.integers(0, 4, n)] + rng.normal(scale=1.5, size=(n, dim))
    ids = [f"p{i:03d}" for i in range(n)]
    return x, ids


def _tree(spark, x, ids, in_one_task):
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x)], "filename string, coords array<double>")
    return sorted(map(tuple, ward_tree(df, in_one_task=in_one_task).collect()))


def test_equal_points_merge_without_rounds(spark, monkeypatch):
    from logosift.operators import dendrogram

    rounds = []
    whole = dendrogram.merge_round
    monkeypatch.setattr(dendrogram, "merge_round", lambda *a, **k: rounds.append(1) or whole(*a, **k))
    x = np.repeat([[0.0, 0.0], [9.0, 1.0]], 6, axis=0)
    rows = _tree(spark, x, [f"p{i:02d}" for i in range(12)], 2)
    assert not rounds and [r[3] for r in rows[:10]] == [0.0] * 10
    assert rows[-1][4] == 12 and abs(rows[-1][3] - np.sqrt(6 * 82)) < 1e-9


@pytest.mark.parametrize("block_rows", [2048, 6])
def test_nearest_neighbors_match_brute_force(spark, block_rows):
    from logosift.operators.neighbors import nearest_neighbors

    x, ids = _points(5, n=40)
    x[:15] = np.round(x[:15] / 3.0)  # some ties and equal points
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x)], "filename string, z array<double>")
    found = {(r.filename, r["rank"]): r.neighbor for r in nearest_neighbors(df, 3, block_rows=block_rows).collect()}
    for i, name in enumerate(ids):
        near = sorted((np.sqrt(((x[i] - x[j]) ** 2).sum()), ids[j]) for j in range(len(ids)) if j != i)
        assert [found[name, r] for r in (1, 2, 3)] == [n for _, n in near[:3]]


def test_wide_points_ask_few_blocks():
    """A point travels once for each block, so 200,000 vectors of 576 values must not meet a hundred blocks."""
    from logosift.operators import neighbors

    rows = neighbors._rows_per_block(200_000, 576)
    assert 200_000 / rows <= 16 and rows * 576 * 8 <= 1 << 26


def test_known_bound_leaves_out_only_farther_points():
    from logosift.operators.neighbors import closest

    x = np.round(np.random.default_rng(2).normal(size=(60, 2)), 1)  # some ties
    ids, w = np.arange(60), np.ones(60)
    i, j, distance = closest(ids, x, w, ids, x, w, 3)
    found = closest(ids, x, w, ids, x, w, 3, within=distance[2::3])
    assert all(np.array_equal(a, b) for a, b in zip(found, (i, j, distance)))


@pytest.mark.parametrize("block_size", [2048, 5])
def test_radius_pairs_match_brute_force(spark, block_size):
    from logosift.operators.radius import approx_radius_pairs, radius_pairs

    x, ids = _points(13, n=40, dim=5)
    x[:12] = x[0] + np.random.default_rng(1).normal(scale=0.3, size=(12, 5))  # one crowded cell
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x)], "filename string, coords array<double>")
    got = {(r.id_a, r.id_b): r.distance for r in radius_pairs(df, 3.0, block_size=block_size).collect()}
    want = {(ids[i], ids[j]): np.linalg.norm(x[i] - x[j])
            for i in range(len(ids)) for j in range(i + 1, len(ids)) if np.linalg.norm(x[i] - x[j]) < 3.0}
    assert set(got) == set(want)
    for k, d in want.items():
        assert abs(got[k] - d) <= 1e-9 * max(1.0, d)
    approx = approx_radius_pairs(df, 3.0, block_size=block_size).collect()
    keys = [(r.id_a, r.id_b) for r in approx]
    assert len(keys) == len(set(keys)) and set(keys) <= set(want)


def test_radius_join_sends_points_only_where_a_close_one_may_be(spark, monkeypatch):
    from logosift.operators import radius

    def count(*_):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = float(sum(batch.num_rows for batch in batches))
            yield pa.RecordBatch.from_arrays([pa.array(["a"]), pa.array(["b"]), pa.array([rows])], ["id_a", "id_b", "distance"])
        return run
    monkeypatch.setattr(radius, "_block_task", count)
    centres = np.array(list(itertools.product((0.0, 6.0, 12.0), repeat=3)))  # farther apart than the radius of 5
    x = np.repeat(centres, 4, axis=0) + np.random.default_rng(5).normal(scale=0.01, size=(108, 3))
    df = spark.createDataFrame([(f"p{i:03d}", v.tolist()) for i, v in enumerate(x)], "filename string, coords array<double>")
    sent = sum(r.distance for r in radius.radius_pairs(df, 5.0, block_size=36).collect())
    assert len(x) <= sent <= 2 * len(x)


def test_approximate_join_finds_most_pairs_without_copying_points_for_each_cell(spark, monkeypatch):
    from logosift.operators import radius

    centres = np.array(list(itertools.product((0.0, 6.0, 12.0), repeat=3)))
    x = np.repeat(centres, 4, axis=0) + np.random.default_rng(8).normal(scale=0.6, size=(108, 3))
    df = spark.createDataFrame([(f"p{i:03d}", v.tolist()) for i, v in enumerate(x)], "filename string, coords array<double>")
    exact, most = ({(r.id_a, r.id_b, r.distance) for r in join(df, 5.0, block_size=36).collect()}
                   for join in (radius.radius_pairs, radius.approx_radius_pairs))
    assert most <= exact and len(most) >= 0.9 * len(exact) > 0

    def count(*_):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = float(sum(batch.num_rows for batch in batches))
            yield pa.RecordBatch.from_arrays([pa.array(["a"]), pa.array(["b"]), pa.array([rows])], ["id_a", "id_b", "distance"])
        return run
    monkeypatch.setattr(radius, "_block_task", count)
    assert sum(r.distance for r in radius.approx_radius_pairs(df, 5.0, block_size=36).collect()) <= 3 * len(x)


def test_ward_rounds_keep_no_vectors_of_finished_rounds(spark):
    from logosift.operators.agglomerative import _ward_rounds
    from logosift.session import checkpoint_root

    x, ids = _points(14, n=60, dim=3)
    root = pathlib.Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.iterdir())
    merges = _ward_rounds(spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x)], "id string, v array<double>"), 4.0)
    left = {p.name.partition("-")[0] for p in set(root.iterdir()) - before}
    assert not left & {"merged", "clusters"}
    assert merges.count() > 0


@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e30])
def test_outlines_never_hide_a_close_pair(scale):
    from logosift.operators import radius

    x = np.random.default_rng(6).normal(size=(80, 70)) * scale
    x[40:] = x[:40] + np.random.default_rng(7).normal(size=(40, 70)) * scale * np.linspace(0, 0.2, 40)[:, None]
    batch = pa.RecordBatch.from_pydict({"id": pa.array(range(80)), "block": pa.array([0] * 40 + [1] * 40), "g": pa.array(x.tolist())})
    table = next(radius._outline(iter([batch])))
    code = np.array([np.frombuffer(c, np.int8) for c in table["code"].to_pylist()]) * table["unit"].to_numpy()[:, None]
    rest = table["rest"].to_numpy()
    t = 1.0 * scale
    with np.errstate(all="ignore"):
        one, other = radius._touching((code[:40], rest[:40]), (code[40:], rest[40:]), t)
    near = np.linalg.norm(x[:40, None] - x[None, 40:], axis=2) < t
    assert near.any() and set(np.flatnonzero(near.any(axis=1))) <= set(one) and set(np.flatnonzero(near.any(axis=0))) <= set(other)


def test_previous_make_across_partitions(spark):
    import random

    from logosift.operators.dendrogram import previous_make

    rng = random.Random(8)
    rows, step = [], 0
    for label, n in ((1, 3), (2, 400), (3, 5), (4, 2)):  # label 2 spreads over several partitions
        for _ in range(n):
            kind = rng.choice([0, 0, 1])
            rows.append((label, step, kind, "l" if kind == 0 else "m"))
            step += 1
    refs = spark.createDataFrame(rows, "label long, step long, kind int, side string")
    got = {(r.label, r.step): r.prev for r in previous_make(refs).collect()}
    want, last = {}, {}
    for label, st, kind, _ in rows:
        if kind == 0:
            want[(label, st)] = last.get(label)
        else:
            last[label] = st
    assert got == want


def test_one_pass_moments_match_numpy(spark):
    x = np.random.default_rng(9).normal(loc=1e4, size=(300, 5)) * [1, 2, 3, 4, 0] + [0, 0, 0, 0, 0.1]  # the last is constant
    df = spark.createDataFrame([(f"f{i:03d}", v.tolist()) for i, v in enumerate(x)], "filename string, features array<double>")
    n, mean, scatter = scatter_matrix(df.repartition(7), "features")
    np.testing.assert_allclose(mean, x.mean(axis=0), rtol=1e-12)
    np.testing.assert_allclose(scatter / n, np.cov(x, rowvar=False, bias=True), rtol=1e-7, atol=1e-7)
    assert n == 300 and not scatter[4].any()
    _, dev, weights = fit_components(df, 0.9)
    assert dev[4] == 0 and weights.shape == (5, 4) and np.allclose(weights[4], 0)
    for rows, width in ((df.limit(0), None), (df.limit(1), 0)):
        assert [len(r.coords) for r in reduce_features(rows).collect()] == ([] if width is None else [width])
