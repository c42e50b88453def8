"""Whitening of embeddings with distributed block matrices.

Whitened vectors have mean 0, and their components are uncorrelated with
variance 1.  The centred vectors are the rows of a matrix that is cut into
blocks of rows.  Its transpose times itself gives the covariance, which is as
small as one vector squared and is decomposed on the driver.  The rows times the
scaled eigenvectors are the whitened vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
TASK_BLOCKS = 8  # blocks of rows that one task multiplies with themselves
LEAST_VARIANCE = 1e-10  # share of the total below which a direction holds rounding errors only
SCHEMA = ("{} long, n long, centred array<double>, whitened array<double>, explained array<double>, identity_error double")


def _covariance(rows: BlockMatrix, n: int) -> np.ndarray:
    """The transposed matrix times itself, divided by n.

    Python's ``multiply`` would gather all blocks of rows in one task; the same
    method of the Java class can deal them out and add up the products.
    """
    tasks = -(-n // (BLOCK_ROWS * TASK_BLOCKS))
    flat = rows.transpose()
    product = flat._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, flat.rowsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray() / n


def _indexed(rows: DataFrame) -> DataFrame:
    """Number checkpointed rows from 0 on, without gaps, in a column ``row``."""
    placed = rows.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))})
    sizes = sorted((r[0], r[1]) for r in placed.groupBy("part").count().collect())
    begins = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    table = rows.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, begins)], "part int, begin long")
    return placed.join(F.broadcast(table), "part").withColumn("row", F.col("row") + F.col("begin")).drop("part", "begin")  # one row per partition


def whitened(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project vectors on their strongest components, each scaled to variance 1.

    Returns one row per vector: the id column, ``n`` (vectors that take part),
    ``centred`` (the vector less the mean), ``whitened``, ``explained`` (each
    component's share of the total variance) and ``identity_error`` (the largest
    difference between the covariance of the whitened vectors and the identity).

    Components come by falling variance.  There are fewer than asked for if the
    vectors have fewer dimensions, or vary in fewer directions; equal vectors
    have none.  Vectors that are null, empty or hold null or non-finite entries
    are left out, as are those of another length than most.  Repeated rows count
    each.  Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = rows.where("size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usual = sound.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], SCHEMA.format(f"`{id_col}`"))
    size, n = usual
    held = sound.where(F.size("vector") == size).checkpoint()
    sums = [r[1] for r in held.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()]
    # multiplied before the sums are taken off, so that whole numbers are rounded only once
    centred = F.zip_with("vector", F.array(*map(F.lit, sums)), lambda x, s: (x * n - s) / n)
    placed = _indexed(held).select("row", "id", centred.alias("centred")).checkpoint()

    entries = MLUtils.convertVectorColumnsFromML(placed.select("row", array_to_vector("centred").alias("vector")), "vector")
    matrix = IndexedRowMatrix(entries, n, size).toBlockMatrix(BLOCK_ROWS, size)
    variances, directions = np.linalg.eigh(_covariance(matrix, n))
    total = float(variances.clip(0).sum())
    order = [k for k in np.argsort(-variances)[:components] if variances[k] > LEAST_VARIANCE * total]
    if not order:
        nothing = F.array().cast("array<double>")
        return placed.select(F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "centred", nothing.alias("whitened"),
                             nothing.alias("explained"), F.lit(0.0).alias("identity_error"))
    scaled = directions[:, order] / np.sqrt(variances[order])
    block = Matrices.dense(size, len(order), scaled.ravel(order="F").tolist())
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), size, len(order)))
    error = float(np.abs(_covariance(projected, n) - np.eye(len(order))).max())
    found = spark.createDataFrame(
        projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist())), "row long, whitened array<double>")
    explained = F.array(*(F.lit(float(variances[k] / total)) for k in order))
    return placed.join(found, "row").select(
        F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "centred", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
