"""Whitening of embeddings with distributed block matrices.

The distinct vectors are centred, numbered and cut into the blocks of a BlockMatrix.
Its transpose times itself gives their scatter, a small matrix whose eigenvectors are
found on the driver.  The same block matrix times the whitening matrix then projects
every vector, so that its components are uncorrelated and have unit variance.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logosift.operators.ordering import with_global_rank
from logosift.session import materialize

BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 8
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def fixed_point(vector: str | Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Each component c as the whole number floor(scale * c) + offset; null if the vector or a component isn't finite."""
    values = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return F.when(finite, F.transform(values, lambda c: F.floor(c.cast("double") * scale) + offset))


def _row_matrix(rows: DataFrame, n: int, width: int, rows_per_block: int | None = None) -> BlockMatrix:
    """Rows (index, values) as a block matrix with one column of blocks."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("values").alias("values")), "values")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(rows_per_block or max(1, BLOCK_BYTES // (8 * width)), width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times the matrix.

    The product is a single block, which Spark would compute in a single task.  Only the JVM method
    takes the number of parts into which the long inner dimension is split, so it is called directly.
    """
    parts = math.ceil(matrix.numRows() / matrix.rowsPerBlock / BLOCKS_PER_TASK)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _project(matrix: BlockMatrix, weights: DataFrame, shape: tuple[int, int]) -> DataFrame:
    """(index, values): the rows of a block matrix times a small matrix of the given shape."""
    product = matrix.multiply(_row_matrix(weights, *shape, rows_per_block=shape[0])).toIndexedRowMatrix()
    # The same call as behind ``product.rows``, which would turn every row into a Python object.
    rows = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    return MLUtils.convertVectorColumnsToML(rows, "vector").select("index", vector_to_array("vector").alias("values"))


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """The leading whitened components of each row of ``vectors`` (vec_id, x), x an array of whole numbers.

    Returns (vec_id, component, n, deviation, whitened, explained, identity_error).  The covariance is that of the
    ``n`` distinct vectors, each counted once, so copies don't weigh more.  ``component`` counts from 1 by falling
    variance and ``explained`` is its share of all variance.  ``deviation`` is the exact squared distance from the
    mean times n squared, null beyond 64 bits.  ``identity_error`` is the largest difference between the covariance
    of the whitened vectors and the identity matrix.

    Null vectors and those with null components have no result; of vectors of several lengths, only those of the
    commonest take part (ties: the longest).  Directions without variance are left out, so that a single distinct
    vector has no components.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    key = F.struct(F.xxhash64("x"), F.xxhash64(F.lit(1), "x")).alias("key")
    known = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(F.forall("x", lambda c: c.isNotNull()), F.lit(False))).select(
        "vec_id", F.transform("x", lambda c: c.cast("long")).alias("x"))
    sizes = known.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).limit(1).collect()
    width = sizes[0]["width"] if sizes else 0
    known = known.where(F.size("x") == width).select("vec_id", key, "x")
    # Numbered in the order of their hashes, so a block mixes all kinds of vectors.
    distinct = with_global_rank(known.groupBy("key").agg(F.first("x").alias("x")), ["key"], "index")
    distinct = materialize(distinct.select((F.col("index") - 1).alias("index"), "key", "x"), "distinct")
    n = distinct.count() if width else 0
    sums = list(distinct.agg(*[F.sum(F.col("x")[i]) for i in range(width)]).first()) if n else []
    apart = F.zip_with("x", F.lit(sums) if n else F.array().cast("array<long>"), lambda x, s: x * n - s)

    values, turned = np.zeros(0), np.zeros((width, 0))
    if n > 1:
        centred = distinct.select("index", F.transform(apart, lambda a: a.cast("double") / n).alias("values"))
        matrix = _row_matrix(centred, n, width)
        values, turned = np.linalg.eigh(_scatter(matrix) / n)
        values, turned = values[::-1], turned[:, ::-1]
    total = values.sum()
    kept = int((values[:components] > total * 1e-12).sum())
    if not kept:
        return spark.createDataFrame([], RESULT)
    weights = turned[:, :kept] / np.sqrt(values[:kept])
    weights = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(weights)], "index long, values array<double>")
    whitened = materialize(_project(matrix, weights, (width, kept)), "whitened")
    error = float(np.abs(_scatter(_row_matrix(whitened, n, kept)) / n - np.eye(kept)).max())

    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, a: (
        total + a.cast("decimal(19,0)") * a.cast("decimal(19,0)")).cast("decimal(38,0)"))
    found = distinct.select("index", "key", squares.try_cast("long").alias("deviation")).join(whitened, "index")
    shares = F.lit((values[:kept] / total).tolist())
    return known.select("vec_id", "key").join(found, "key").select(
        "vec_id", "deviation", F.posexplode(F.arrays_zip("values", shares.alias("explained"))).alias("at", "c")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.col("c.values").alias("whitened"), F.col("c.explained").alias("explained"), F.lit(error).alias("identity_error"))
