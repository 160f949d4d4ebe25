"""Whitening of embeddings with distributed block matrices.

The centred rows are indexed and cut into blocks of a ``BlockMatrix``.  The
product of its transpose and itself gives the scatter matrix, whose size is the
square of the vectors' length only; its eigenvectors are found locally.  A second
product, with the whitening matrix, projects all rows.

Coordinates are whole numbers, so that sums over any number of rows are exact
and the same in every run.  ``on_grid`` makes them from real ones.

Rows: a vector that is null, or has null or non-finite entries, is left out by
``on_grid``.  Equal vectors count once in mean and covariance and are all
projected; ids may repeat or be null.  Vectors must have one length.  A
direction without variance can't be scaled to 1 and is no component, so there
are fewer components than asked for when vectors are few or equal, and none
without rows.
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

from geonest.operators.staging import stage
from geonest.sources.tables import read_table

COMPONENTS = 16
# Numbers in a block: 2 MB.
BLOCK_VALUES = 262_144
# A variance below this share of the largest one is rounding.
LEAST_VARIANCE = 1e-13


@dataclass
class Whitening:
    """What was learned from the distinct vectors."""

    n: int
    sums: list[int]
    # Columns are components, by falling variance.
    matrix: np.ndarray
    explained: np.ndarray
    # Largest entry by which the covariance of the whitened vectors differs from the identity.
    identity_error: float


def on_grid(vector: Column, steps: int = 64, origin: int = 1_000_000) -> Column:
    """Whole coordinates: ``steps`` of them to a unit, zero at ``origin``; null if any entry is null or not finite."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + origin))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows``, staged, with a column ``row`` that counts from 0 without gaps."""
    rows = stage(rows.withColumn("at", F.monotonically_increasing_id()), "numbered-rows")
    # The upper bits of ``at`` name the task that wrote the row: a small table has the rows before each task's.
    task = F.shiftright("at", 33)
    sizes = rows.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("task", F.coalesce(before, F.lit(0)).alias("before"))
    found = rows.join(F.broadcast(starts), task == F.col("task"))
    return found.withColumn("row", F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).drop("at", "task", "before")


def _blocks(rows: DataFrame, n_rows: int, n: int, sums: list[int]) -> BlockMatrix:
    """The centred ``x`` of ``rows(row, x)`` as blocks; rows that are missing are zero."""
    middle = F.array(*map(F.lit, sums))
    centred = F.zip_with("x", middle, lambda x, s: (x * n - s) / F.lit(float(n)))
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n_rows, len(sums)).toBlockMatrix(max(1, BLOCK_VALUES // len(sums)), len(sums))


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """Transpose times matrix, with the rows dealt out to many tasks."""
    other, splits = blocks._java_matrix_wrapper, max(1, blocks.numRowBlocks)
    # Only the Scala method takes the number of splits. Without it one task would get all rows.
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", other._java_model, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def _times(blocks: BlockMatrix, matrix: np.ndarray) -> BlockMatrix:
    """Every row times a small local matrix."""
    local = DenseMatrix(*matrix.shape, matrix.ravel(order="F"))
    return blocks.multiply(BlockMatrix(SparkSession.active().sparkContext.parallelize([((0, 0), local)], 1), *matrix.shape))


def fit(rows: DataFrame, n_rows: int, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of ``rows(row, x)``, whose ``row`` is below ``n_rows``; None without rows."""
    distinct = stage(rows.groupBy("x").agg(F.min("row").alias("row")), "distinct-vectors")
    totals = distinct.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("s"), F.count("*").alias("n")).orderBy("at").collect()
    if not totals:
        return None
    n, sums = totals[0].n, [t.s for t in totals]
    if any(t.n != n for t in totals):
        raise ValueError("vectors have different lengths")
    blocks = _blocks(distinct, n_rows, n, sums)
    covariance = _scatter(blocks) / n
    variances, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > LEAST_VARIANCE * variances.max()]
    matrix = vectors[:, order] / np.sqrt(variances[order])
    error = np.abs(_scatter(_times(blocks, matrix)) / n - np.eye(len(order))).max() if len(order) else 0.0
    return Whitening(n, sums, matrix, variances[order] / np.trace(covariance) if len(order) else variances[:0], float(error))


def project(rows: DataFrame, n_rows: int, learned: Whitening) -> DataFrame:
    """``row, whitened`` for each of ``rows(row, x)``."""
    product = _times(_blocks(rows, n_rows, learned.n, learned.sums), learned.matrix)
    found = callMLlibFunc("getIndexedRows", product.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return found.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened"))


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = COMPONENTS) -> DataFrame:
    """A row for each usable embedding and component, with what was learned from all of them."""
    table = read_table(spark, data_dir, "embeddings")
    rows = numbered(table.select("vec_id", on_grid(F.col("embedding")).alias("x")).where("x is not null"))
    n_rows = rows.count()
    learned = fit(rows, n_rows, components)
    if learned is None or not learned.matrix.size:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    off = F.zip_with("x", F.array(*map(F.lit, learned.sums)), lambda x, s: x * learned.n - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: total + d * d)
    found = rows.select("row", "vec_id", deviation.alias("deviation")).join(project(rows, n_rows, learned), "row")
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(learned.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, learned.explained.tolist())), F.col("at")).alias("explained"),
        F.lit(learned.identity_error).alias("identity_error"),
    )
