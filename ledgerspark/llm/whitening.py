"""Whitening of embeddings: components without correlation, each with variance one.

The centred vectors form the rows of a distributed block matrix.  Multiplied
with its own transpose it gives the scatter of the dimensions, a small matrix
whose eigenvectors are found on the driver; multiplied with those, scaled, it
gives the whitened rows.  Vectors are first turned into integers, so their sums
and deviations are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.session import materialize
from ledgerspark.tables import read_table

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
# Rows of a block, and blocks whose products one task adds up.
BLOCK_ROWS = 4096
BLOCKS_AT_ONCE = 16
# Eigenvalues below this part of the largest count as zero.
SMALLEST = 1e-12


@dataclass
class Whitening:
    """``rows(index, id, deviation, whitened)`` with the figures of the whole fit."""

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, x)`` of the rows whose vector is complete and finite, as integers.

    Where vectors differ in length, those of the most frequent length count.
    """
    entries = F.col(vector_col).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    found = vectors.where(F.coalesce(finite, F.lit(False))).select(F.col(id_col).cast("long").alias("id"), entries.alias("c"))
    sizes = found.groupBy(F.size("c").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    whole = found.where(F.size("c") == (sizes["size"] if sizes else 0))
    return whole.select("id", F.transform("c", lambda c: F.floor(c * SCALE) + SHIFT).alias("x"))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` written once, with an ``index`` from 0 without gaps."""
    staged = materialize(rows.withColumn("place", F.monotonically_increasing_id()), "vectors")
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    # One row for each written part.
    earlier = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = staged.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("offset"))
    return staged.join(F.broadcast(offsets), part == F.col("part")).withColumn("index", F.col("offset") + within).drop("part", "offset", "place")


def _row_matrix(rows: DataFrame, values: str | Column, n: int, width: int) -> IndexedRowMatrix:
    frame = rows.select("index", array_to_vector(values).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(frame, "vector"), n, width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times the matrix.

    The middle dimension, which holds all rows, is split, so that no task
    receives every block; the Python class has no argument for that.
    """
    splits = 1 + matrix.numRowBlocks // BLOCKS_AT_ONCE
    left, right = matrix.transpose()._java_matrix_wrapper, matrix._java_matrix_wrapper
    product = left.call("multiply", right._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _projected(matrix: BlockMatrix, weights: np.ndarray) -> DataFrame:
    """``(index, whitened)``: the rows of the matrix times the small matrix ``weights``."""
    height, width = weights.shape
    local = ((0, 0), DenseMatrix(height, width, weights.ravel("F")))
    product = matrix.multiply(BlockMatrix(SparkSession.active().sparkContext.parallelize([local], 1), height, width))
    rows = callMLlibFunc("getIndexedRows", product.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.toDF("index", "vector").select("index", vector_to_array("vector").alias("whitened"))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Whitens all usable vectors; None where nothing varies.

    An entry ``c`` counts as ``floor(SCALE * c) + SHIFT``.  ``deviation`` is the
    exact sum over the dimensions of ``(n * x - S)**2``, S being the sums over
    all ``n`` vectors (null beyond 64 bits).  ``whitened`` holds at most
    ``components`` values, those of the largest variances first; directions
    without variance are left out.  Vectors that are null, hold null, NaN or
    infinite entries or differ in length from most others are dropped.
    Repeated rows, and rows that share an id or have none, each count.
    Further columns are not read.
    """
    rows = _numbered(usable_vectors(vectors, id_col, vector_col))
    n = rows.count()
    sums = [r["total"] for r in rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()]
    if not sums:
        return None
    off = F.zip_with("x", F.lit(sums), lambda x, total: x * n - total)
    square = lambda total, x: (total + x.cast("decimal(19,0)") * x.cast("decimal(19,0)")).cast("decimal(38,0)")
    deviation = F.aggregate("off", F.lit(0).cast("decimal(38,0)"), square).try_cast("long")
    centred = rows.withColumn("off", off)

    matrix = _row_matrix(centred, F.transform("off", lambda x: x / n), n, len(sums)).toBlockMatrix(BLOCK_ROWS, len(sums))
    variances, directions = np.linalg.eigh(_scatter(matrix) / n)
    largest = [k for k in np.argsort(-variances) if variances[k] > SMALLEST * variances.max()][:components]
    if not largest:
        return None
    whitened = _projected(matrix, directions[:, largest] / np.sqrt(variances[largest]))
    found = materialize(centred.select("index", "id", deviation.alias("deviation")).join(whitened, "index"), "whitened")
    products = _row_matrix(found, "whitened", n, len(largest)).computeGramianMatrix().toArray()
    error = float(np.abs(products / n - np.eye(len(largest))).max())
    return Whitening(found, n, (variances[largest] / variances.sum()).tolist(), error)


def whitened_components(found: Whitening | None, id_col: str = "vec_id") -> DataFrame:
    """One row per vector and component, numbered from 1, with the figures of the fit beside it."""
    if found is None:
        columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return SparkSession.active().createDataFrame([], f"{id_col} long, {columns}")
    values = found.rows.select("id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return values.select(
        F.col("id").alias(id_col),
        (F.col("k") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(found.explained), F.col("k")).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first whitened components of all embeddings."""
    return whitened_components(whiten(read_table(spark, sf_dir, "embeddings")))
