"""Whitened embeddings against NumPy on small made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from logosift.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def whitened(spark, rows, components=16):
    df = spark.createDataFrame(rows, SCHEMA)
    return whitening.whiten(df.withColumn("x", whitening.fixed_point("embedding")), components).collect()


def test_matches_numpy(spark):
    rng = np.random.default_rng(4)
    made = (rng.standard_normal((60, 5)) * [9, 5, 3, 2, 1]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(made)]
    rows += [(100 + i, made[0].tolist(), None) for i in range(40)]  # copies count once in the fit
    rows += [(200, None, None), (201, [1.0, None, 0.0, 0.0, 0.0], None), (202, [float("nan")] * 5, None),
             (203, [float("inf")] * 5, None), (204, [1.0, 2.0], None), (205, [], None), (None, made[1].tolist(), None)]
    found = whitened(spark, rows, components=3)
    x = np.floor(made.astype(np.float64) * 64).astype(np.int64) + 1_000_000
    centred = x - x.sum(axis=0) / 60
    values, turned = np.linalg.eigh(centred.T @ centred / 60)
    values, turned = values[::-1], turned[:, ::-1]
    assert len(found) == 3 * 100 and {r.n for r in found} == {60}
    by_row = {(r.vec_id, r.component): r for r in found}
    for c in range(3):
        column = np.array([by_row[i, c + 1].whitened for i in range(60)])
        expected = centred @ turned[:, c] / np.sqrt(values[c])
        assert np.allclose(column * np.sign(column @ expected), expected, atol=1e-9)
        assert np.isclose(
            by_row[5, c + 1].explained, values[c] / values.sum())
        assert by_row[110, c + 1].whitened == by_row[0, c + 1].whitened
    assert all(r.deviation == int(((60 * x[r.vec_id] - x.sum(axis=0)) ** 2).sum()) for r in found if r.vec_id < 60)
    assert max(r.identity_error for r in found) < 1e-9


def test_many_blocks_give_the_same_scatter(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_BYTES", 8 * 3 * 7)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    made = np.random.default_rng(2).standard_normal((100, 3)).round(3)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "index long, values array<double>")
    assert np.allclose(whitening._scatter(whitening._row_matrix(rows, 100, 3)), made.T @ made)


def test_tables_without_variance(spark):
    assert whitened(spark, []) == []
    assert whitened(spark, [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)]) == []
    assert len(whitened(spark, [(1, [1.0, 2.0], None), (2, [5.0, 2.0], None)])) == 2  # one direction varies


def test_large_deviations_are_null_beyond_64_bits(spark):
    rows = spark.createDataFrame([(1, [0]), (2, [1 << 40])], "vec_id long, x array<long>")
    assert {r.deviation for r in whitening.whiten(rows).collect()} == {None}
    assert whitening.whiten(rows.where(F.lit(False))).columns[-1] == "identity_error"
