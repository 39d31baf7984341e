"""Whitening of vectors: decorrelated components of unit variance.

Equal vectors are grouped first.  The covariance is a weighted, centred matrix
product over the distinct vectors, each weighing one or as often as it occurs;
each distinct vector is whitened once, and the rows fetch their result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvane.llm.matrices import matrix, summed, whole_numbers
from logvane.llm.tables import stored

SCALE = 64
SHIFT = 1_000_000
LIMIT = float(1 << 40)  # scaled components stay below
HOT = 256  # vectors that hold over a 256th of all rows each travel to the rows


def _weights(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("weight").to_numpy()[:, None]


def sums(groups: DataFrame, column: str, kind: str) -> np.ndarray:
    """Sum of the weights, then the weighted sum of each component of ``column``."""
    return summed(groups, lambda b: np.append(_weights(b).sum(), (_weights(b) * matrix(b, column)).sum(0)), kind)


def centred(x: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``n * x - S``, exact for whole numbers, for the sum of weights ``n`` and the sums ``S``."""
    return total[0] * x - total[1:]


def covariance(groups: DataFrame, column: str, total: np.ndarray) -> np.ndarray:
    """Weighted covariance of ``column``, centred before multiplying."""
    def product(batch: pa.RecordBatch) -> np.ndarray:
        apart = centred(matrix(batch, column), total) / float(total[0])
        return (_weights(batch) * apart).T @ apart

    return summed(groups, product).reshape(len(total) - 1, -1) / float(total[0])


def whiten_vectors(vectors: DataFrame, components: int = 16, by_count: bool = False, id_column: str = "vec_id",
                   vector_column: str = "embedding") -> DataFrame:
    """One row per usable vector with its ``whitened`` components, widest first.

    Components are whole numbers, ``floor(64 * x) + 1000000``.  Each distinct
    vector weighs one, or with ``by_count`` as often as it occurs.  Returns
    ``id``, the sum of weights ``n``, ``deviation`` (squared distance of ``n``
    times the vector from the sum of all; null beyond 64 bits), ``whitened``
    and ``explained`` (arrays) and ``identity_error``, the largest departure of
    the whitened vectors' covariance from the identity.

    Left out are vectors that are null, hold null or non-finite entries or
    entries of 2**34 or more, or differ in length from most others (if two
    lengths are as common, the longer one counts).  Directions without any
    variance give no component, so equal vectors alone give empty arrays.
    """
    spark = vectors.sparkSession
    x = F.transform(whole_numbers(F.col(vector_column), SCALE, LIMIT), lambda v: v + SHIFT)
    rows = stored(vectors.select(F.col(id_column).alias("id"), x.alias("x")).where("x IS NOT NULL"), "whole_vectors")
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if not lengths or not lengths["dims"]:
        return spark.createDataFrame([], rows.selectExpr("id", "0L n", "0L deviation", "array(0D) whitened",
                                                         "array(0D) explained", "0D identity_error").schema)
    rows = rows.where(F.size("x") == lengths["dims"])
    groups = stored(rows.groupBy("x").agg(F.count("*").alias("copies"))
                    .withColumn("weight", F.col("copies") if by_count else F.lit(1).cast("long")), "distinct_vectors")
    total = sums(groups, "x", "long")
    spread, axes = np.linalg.eigh(covariance(groups, "x", total))
    spread, axes = spread[::-1], axes[:, ::-1]
    kept = min(components, int((spread > max(spread[0], 0) * len(spread) * np.finfo(float).eps).sum()))
    turn = axes[:, :kept] / np.sqrt(spread[:kept])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = centred(matrix(batch, "x"), total)  # squares wrap around 2**64, which sums that fit undo
            fits = (apart.astype(np.float64) ** 2).sum(1) < 2.0 ** 63
            found = {"deviation": pa.array((apart ** 2).sum(1), mask=~fits),
                     "whitened": pa.array(list(apart / float(total[0]) @ turn), pa.list_(pa.float64()))}
            yield pa.RecordBatch.from_arrays([*batch.columns, *found.values()], names=[*batch.schema.names, *found])

    done = stored(groups.mapInArrow(whiten, groups.selectExpr("*", "0L deviation", "array(0D) whitened").schema),
                  "whitened_vectors")
    error = 0.0
    if kept:
        error = float(np.abs(covariance(done, "whitened", sums(done, "whitened", "double")) - np.eye(kept)).max())
    hot = F.col("copies") * HOT > lengths["count"]
    shared = F.broadcast(done.where(hot).drop("weight", "copies"))
    often = rows.join(shared, "x")
    seldom = rows.join(shared.select("x"), "x", "left_anti").join(done.where(~hot).drop("weight", "copies"), "x")
    explained = F.array(*[F.lit(float(e)) for e in spread[:kept] / spread.sum()]).cast("array<double>")
    return often.unionByName(seldom).select("id", F.lit(int(total[0])).cast("long").alias("n"), "deviation", "whitened",
                                            explained.alias("explained"), F.lit(error).alias("identity_error"))
