"""Embedding table operators: refresh, feature assembly, standardization and PCA.

Column moments come from MLlib's ``Summarizer``.  PCA of standardized features
needs one pass over the raw ones: each task sums up its rows around their own
mean, and such sums can be merged.  The driver only holds d means, d deviations
and the d x d covariance, which it decomposes with NumPy.
Projection runs in Arrow batches with NumPy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logosift.functions.hashes import to_bit_doubles
from logosift.operators.scrapes import latest_per_key
from logosift.session import ship_package

VECTOR_WIDTH = 512
CLUSTER_MODEL = "resnet34-avgpool"


def is_valid_vector_row() -> F.Column:
    return (F.size("vector") == VECTOR_WIDTH) & F.col("phash").isNotNull()


def split_valid_vectors(logo_vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) rows: valid rows have 512 values and a hash."""
    valid = F.coalesce(is_valid_vector_row(), F.lit(False))
    return logo_vectors.where(valid), logo_vectors.where(~valid)


def refresh_logo_vectors(logo_vectors: DataFrame) -> DataFrame:
    """The latest valid row per filename (tie: larger vector_id), columns unchanged."""
    valid, _ = split_valid_vectors(logo_vectors)
    latest = latest_per_key(valid, "filename", ["extracted_at", "vector_id"])
    return latest.select("filename", "vector_id", "domain", "model", "vector", "phash", "extracted_at")


def clustering_set(logo_vectors: DataFrame, model: str = CLUSTER_MODEL) -> DataFrame:
    """Current rows of one model."""
    return refresh_logo_vectors(logo_vectors).where(F.col("model") == model)


def grouping_input(logo_vectors: DataFrame, model: str = CLUSTER_MODEL) -> DataFrame:
    """Valid rows of one model, the latest per filename."""
    valid, _ = split_valid_vectors(logo_vectors)
    latest = latest_per_key(valid.where(F.col("model") == model), "filename", ["extracted_at", "vector_id"])
    return latest.select("filename", "vector_id", "domain", "model", "vector", "phash", "extracted_at")


def assemble_features(rows: DataFrame) -> DataFrame:
    """Add ``features``: the vector as doubles followed by the 64 hash bits."""
    return rows.withColumn("features", F.concat(F.col("vector").cast("array<double>"), to_bit_doubles(F.col("phash"))))


def assemble_vectors(logo_vectors: DataFrame) -> DataFrame:
    return assemble_features(clustering_set(logo_vectors)).select("filename", "features")


def column_moments(df: DataFrame, col: str) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, mean, population deviation) of an array column."""
    if df.select(col).first() is None:  # MLlib's summary fails without rows
        return 0, np.zeros(0), np.zeros(0)
    vec = df.select(array_to_vector(F.col(col)).alias("_v"))
    row = vec.select(Summarizer.metrics("count", "mean", "variance").summary(F.col("_v")).alias("s")).first()
    s = row["s"]
    n = int(s["count"])
    mean = s["mean"].toArray()
    var = s["variance"].toArray() * ((n - 1) / n) if n > 1 else np.zeros_like(mean)
    return n, mean, np.sqrt(np.maximum(var, 0.0))


def standardize(df: DataFrame, col: str = "features", out: str = "z") -> DataFrame:
    """z = (x - mean) / population deviation per position; zero-deviation positions give 0."""
    n, mean, dev = column_moments(df, col)
    if n == 0:
        return df.withColumn(out, F.array().cast("array<double>"))
    return scale(df, mean, dev, col, out)


def scale(df: DataFrame, mean: np.ndarray, dev: np.ndarray, col: str = "features", out: str = "z") -> DataFrame:
    """Add ``out``: ``col`` as z-scores by known means and deviations."""
    safe = np.where(dev > 0, dev, 1.0)
    factor = np.where(dev > 0, 1.0 / safe, 0.0)
    # Arrays of d doubles: a bounded literal, shipped with the plan.
    m = F.lit(mean.tolist())
    s = F.lit(factor.tolist())
    z = F.zip_with(F.zip_with(F.col(col), m, lambda x, mu: x - mu), s, lambda c, k: c * k)
    return df.withColumn(out, z)


def _choose_k(ratios: np.ndarray, variance: float) -> int:
    cum = np.cumsum(ratios)
    return int(min(np.searchsorted(cum, variance, side="right") + 1, len(ratios)))


def covariance(df: DataFrame, col: str = "z") -> tuple[int, np.ndarray]:
    """(n, d x d sample covariance) of an array column.

    The Gramian is summed across the cluster with a tree aggregation; only
    the d x d result reaches the driver.
    """
    from pyspark.mllib.linalg.distributed import RowMatrix
    from pyspark.mllib.util import MLUtils

    vec = df.select(array_to_vector(F.col(col)).alias("_v"))
    n = vec.count()
    if n < 2:
        return n, np.zeros((0, 0))
    rows = MLUtils.convertVectorColumnsFromML(vec, "_v")
    return n, RowMatrix(rows).computeCovariance().toArray()


def pca_components(df: DataFrame, col: str = "z", variance: float = 0.90) -> np.ndarray:
    """d x k matrix of the fewest principal components whose cumulative ratio exceeds ``variance``.

    ``df[col]`` must be centred.  The covariance is computed by Spark and
    decomposed on the driver with a symmetric eigensolver.  Returns a d x 0
    matrix with fewer than two rows or no variance.
    """
    first = df.select(F.size(col).alias("d")).first()
    if first is None:
        return np.zeros((0, 0))
    d = int(first["d"])
    n, cov = covariance(df, col)
    if n < 2 or d == 0:
        return np.zeros((d, 0))
    return _leading(cov, variance)


def _leading(cov: np.ndarray, variance: float) -> np.ndarray:
    """The fewest eigenvectors of a covariance, as columns, whose cumulative ratio exceeds ``variance``."""
    d = len(cov)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = np.maximum(values[order], 0.0)
    if not np.isfinite(values).all() or values.sum() <= 0:
        return np.zeros((d, 0))
    k = _choose_k(values / values.sum(), variance)
    return vectors[:, order[:k]]


def _merged(one: tuple | None, other: tuple) -> tuple:
    """(n, mean, scatter) of two sets of rows together; the scatter is the sum of products of deviations from the mean."""
    if one is None:
        return other
    (n, mean, scatter), (m, other_mean, other_scatter) = one, other
    apart = other_mean - mean
    return n + m, mean + apart * (m / (n + m)), scatter + other_scatter + np.outer(apart, apart) * (n * m / (n + m))


def scatter_matrix(df: DataFrame, col: str) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, mean, d x d scatter) of an array column in one pass; constant positions have a scatter of exactly 0."""
    ship_package(df.sparkSession)
    schema = "n long, mean array<double>, scatter binary"

    def row(state: tuple | None):
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([state[0]]), pa.array([state[1].tolist()], pa.list_(pa.float64())),
                                              pa.array([state[2].tobytes()], pa.binary())], ["n", "mean", "scatter"])

    def read(n: int, mean: list, scatter: bytes) -> tuple:
        return n, np.array(mean), np.frombuffer(scatter).reshape(len(mean), len(mean))

    def measure(batches):
        state = None
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                away = x - x[0]  # exactly 0 where all rows are equal
                mean = away.mean(axis=0)
                away -= mean
                state = _merged(state, (len(x), x[0] + mean, away.T @ away))
        yield from row(state)

    def merge(batches):
        state = None
        for batch in batches:
            for i in range(batch.num_rows):
                state = _merged(state, read(*(c[i].as_py() for c in batch.columns)))
        yield from row(state)
    # One row for each task, merged into at most 16.
    parts = df.select(F.col(col).cast("array<double>")).mapInArrow(measure, schema).repartition(16).mapInArrow(merge, schema)
    state = None
    for part in parts.collect():
        state = _merged(state, read(*part))
    return state or (0, np.zeros(0), np.zeros((0, 0)))


def fit_components(df: DataFrame, variance: float = 0.90, col: str = "features") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(mean, population deviation, d x k components) of raw features; the components are those of their z-scores."""
    n, mean, scatter = scatter_matrix(df, col)
    dev = np.sqrt(np.diag(scatter) / max(n, 1))
    safe = np.where(dev > 0, dev, np.inf)
    weights = _leading(scatter / max(n, 1) / np.outer(safe, safe), variance) if n > 1 else np.zeros((len(mean), 0))
    return mean, dev, weights


def reduce_features(df: DataFrame, variance: float = 0.90) -> DataFrame:
    """(filename, k, coords): standardized ``features`` on the fewest components explaining over ``variance``."""
    mean, dev, weights = fit_components(df, variance)
    if not len(mean):
        return df.select("filename", F.lit(0).alias("k"), F.array().cast("array<double>").alias("coords"))
    return project(scale(df.select("filename", "features"), mean, dev), weights, "z", keep=["filename"]).select(
        "filename", F.lit(weights.shape[1]).cast("int").alias("k"), "coords")


def project(df: DataFrame, components: np.ndarray, col: str = "z", out: str = "coords", keep: list[str] | None = None) -> DataFrame:
    """Add ``out`` = row @ components, computed batch-wise with NumPy."""
    ship_package(df.sparkSession)
    keep = keep or [c for c in df.columns if c != col]
    pc = df.sparkSession.sparkContext.broadcast(np.ascontiguousarray(components, dtype=np.float64))
    k = components.shape[1]

    def run(batches):
        p = pc.value
        for batch in batches:
            arr = batch.column(col)
            n = len(arr)
            if k == 0 or n == 0:
                coords = pa.array([[] for _ in range(n)], pa.list_(pa.float64()))
            else:
                flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                mat = flat.reshape(n, -1) @ p
                coords = pa.FixedSizeListArray.from_arrays(pa.array(mat.ravel()), k).cast(pa.list_(pa.float64()))
            cols = [batch.column(c) for c in keep] + [coords]
            yield pa.RecordBatch.from_arrays(cols, names=keep + [out])

    schema = df.select(*keep).schema.add(out, T.ArrayType(T.DoubleType()))
    return df.select(*dict.fromkeys([*keep, col])).mapInArrow(run, schema)


def pca_by_variance(df: DataFrame, variance: float = 0.90, col: str = "z", keep_input: bool = False) -> DataFrame:
    """Add ``k`` and ``coords``: projections on the fewest components explaining over ``variance``.

    ``col`` itself is dropped unless ``keep_input`` is set.
    """
    comps = pca_components(df, col, variance)
    k = comps.shape[1]
    keep = list(df.columns) if keep_input else None
    return project(df, comps, col, keep=keep).withColumn("k", F.lit(k).cast("int"))


def standardized_rows(logo_vectors: DataFrame) -> DataFrame:
    """(filename, z) over the clustering set."""
    return standardize(assemble_vectors(logo_vectors)).select("filename", "z")


def reduced_rows(logo_vectors: DataFrame, variance: float = 0.90) -> DataFrame:
    """(filename, k, coords) over the clustering set."""
    return reduce_features(assemble_vectors(logo_vectors), variance)
