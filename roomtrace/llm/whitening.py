"""Whitening of embeddings: uncorrelated components of unit variance.

The centred vectors become an MLlib block matrix.  Its transpose times itself
gives the scatter matrix, which has one row and column per dimension and is
taken apart on the driver.  Multiplying the blocks by the whitening matrix
projects every vector.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtrace.llm.tables import saved
from roomtrace.operators.ordered import running_totals

#: Vectors in a block, and blocks whose products one task adds up.
BLOCK_ROWS = 1024
BLOCKS_PER_TASK = 16

def scaled(vector: Column, scale: int = 1024, shift: int = 100_000) -> Column:
    """Entries as whole numbers: each times ``scale``, rounded down, plus ``shift``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + shift)


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite entries."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & (F.size(vector) > 0), F.lit(False))


def indexed(vectors: DataFrame, order: list[str]) -> DataFrame:
    """Rows of ``vectors`` (with ``x``), stored, with ``index``, their place from 0 by ``order``.

    Vectors can only be compared at one length: those of the most common one
    stay, the longest of them on a tie.
    """
    lengths = vectors.groupBy(F.size("x").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    same = vectors.where(F.size("x") == (most["length"] if most else 0)).withColumn("_all", F.lit(0))
    placed = running_totals(same, ["_all"], order, {"index": F.lit(1).cast("long")})
    return saved(placed.withColumn("index", F.col("index") - 1).drop("_all"), "vectors")


def sums(rows: DataFrame) -> np.ndarray:
    """Exact sum of each dimension of the whole numbers ``x``."""
    found = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect()
    return np.array([total for _, total in sorted(found)], np.int64)


def _literal(values: np.ndarray) -> Column:
    return F.array(*[F.lit(v) for v in values.tolist()])


def deviation(sums: np.ndarray, n: int) -> Column:
    """Squared distance of ``x`` from the mean times ``n`` squared, exact; null where no long holds it."""
    differences = F.zip_with("x", _literal(sums), lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(n)), total))
    return F.aggregate(differences, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))


def blocks_of(rows: DataFrame, centred: Column, dimensions: int) -> BlockMatrix:
    """The rows' vectors ``centred`` as a matrix in blocks of rows, by ``index``."""
    vectors = rows.select("index", array_to_vector(centred).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"))
    return matrix.toBlockMatrix(BLOCK_ROWS, dimensions)


def scatter(blocks: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself, added up in many tasks."""
    splits = max(1, -(-blocks.numRowBlocks // BLOCKS_PER_TASK))
    product = blocks.transpose()._java_matrix_wrapper.call(
        "multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def projected(rows: DataFrame, blocks: BlockMatrix, onto: np.ndarray) -> DataFrame:
    """``index`` and ``whitened``, the products of each vector with the columns of ``onto``."""
    height, width = onto.shape
    block = ((0, 0), DenseMatrix(height, width, onto.ravel(order="F")))
    matrix = BlockMatrix(rows.sparkSession.sparkContext.parallelize([block], 1), height, width)
    found = blocks.multiply(matrix).toIndexedRowMatrix()
    return (callMLlibFunc("getIndexedRows", found._java_matrix_wrapper._java_model)
            .select("index", vector_to_array("vector").alias("whitened")))


def identity_error(rows: DataFrame, width: int) -> float:
    """The largest entry of the covariance of ``whitened`` minus the identity."""
    entries = [F.col("whitened")[i] for i in range(width)]
    means = rows.agg(*map(F.avg, entries)).first()
    centred = [entry - mean for entry, mean in zip(entries, means)]
    pairs = [(i, j) for i in range(width) for j in range(i + 1)]
    found = rows.agg(*[F.avg(centred[i] * centred[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whitened(rows: DataFrame, components: int = 8) -> DataFrame:
    """``rows`` with ``n``, ``deviation``, ``component``, ``whitened``, ``explained`` and ``identity_error``.

    rows: as from `indexed`, with whole numbers ``x``.  Each row comes once for
    each component, numbered from 1 by falling variance; ``explained`` is its
    share of all variance.  ``identity_error`` is how far the covariance of the
    results is from the identity at most.  Components without variance, as those of
    equal vectors, have null results.  No rows give no rows.
    """
    n = rows.count()
    total = sums(rows)
    if n:
        blocks = blocks_of(rows, F.zip_with("x", _literal(total / n), lambda x, mean: x - mean), len(total))
        covariance = scatter(blocks) / n
        variances, vectors = np.linalg.eigh(covariance)
        variances, vectors = variances[::-1][:components], vectors[:, ::-1][:, :components]
        trace = float(np.trace(covariance))
        varied = int((variances > trace * 1e-12).sum())
        shares = (variances / trace).tolist() if trace else [None] * len(variances)
    else:
        varied, shares = 0, [None] * components
    if varied:
        found = saved(projected(rows, blocks, vectors[:, :varied] / np.sqrt(variances[:varied])), "whitened")
        error = identity_error(found, varied)
    else:
        found, error = rows.select("index", F.array().cast("array<double>").alias("whitened")), None
    each = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("component"), F.lit(share).cast("double").alias("explained"))
                               for i, share in enumerate(shares)]))
    kept = [c for c in rows.columns if c not in ("index", "x")]
    return (rows.select("index", *kept, deviation(total, n).alias("deviation")).join(found, "index")
            .select("*", each.alias("of"))
            .select(*kept, F.lit(n).cast("long").alias("n"), "deviation", "of.component",
                    F.get("whitened", F.col("of.component") - 1).alias("whitened"), "of.explained",
                    F.lit(error).cast("double").alias("identity_error")))
