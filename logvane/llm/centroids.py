"""Clustering of vectors around centroids in whole numbers, with distances bounded before they are computed.

Vectors are rotated to their principal axes once and keep their leading
coordinates and the length of what is left.  The distance between two leading
parts plus the squared difference of the two lengths never exceeds the full
squared distance, so most centroids are ruled out by a few numbers; only the
others are compared in full, in exact whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvane.llm.matrices import matrix, summed, whole_numbers
from logvane.llm.tables import stored

AXES = 8  # leading coordinates kept per vector
SLACK = 1e-12  # rounding of a bound, as a share of the squared lengths


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """All principal axes of column ``x`` as columns, the widest first."""
    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch, "x").astype(np.float64)
        x = np.column_stack([np.ones(len(x)), x])
        return x.T @ x

    sums = summed(vectors, moments).reshape(dims + 1, dims + 1)
    mean = sums[0, 1:] / sums[0, 0]
    return np.linalg.eigh(sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean))[1][:, ::-1]


def split_length(x: np.ndarray, axes: np.ndarray, leading: int) -> np.ndarray:
    """Leading rotated coordinates of each vector, then the length of the rest."""
    turned = x.astype(np.float64) @ axes
    return np.column_stack([turned[:, :leading], np.linalg.norm(turned[:, leading:], axis=1)])


def nearest(x: np.ndarray, leading: np.ndarray, centroids: np.ndarray,
            centroid_leading: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of the nearest centroid of each vector; ties go to the smaller number."""
    lengths = np.linalg.norm(leading, axis=1)[:, None] + np.linalg.norm(centroid_leading, axis=1)
    bound = ((leading[:, None, :] - centroid_leading) ** 2).sum(2) - SLACK * lengths ** 2
    cluster = bound.argmin(1)
    apart = x - centroids[cluster]
    distance = np.einsum("ij,ij->i", apart, apart)
    for c in range(len(centroids)):
        rows = np.flatnonzero((bound[:, c] <= distance) & (cluster != c))
        apart = x[rows] - centroids[c]
        other = np.einsum("ij,ij->i", apart, apart)
        better = (other < distance[rows]) | ((other == distance[rows]) & (c < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = c, other[better]
    return cluster, distance


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, dims: int = 64,
                    scale: int = 1024, leading: int = AXES, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """Every usable vector with its cluster after ``rounds`` rounds.

    Returns ``id``, ``cluster``, squared ``distance``, its sums over the
    cluster (``cluster_inertia``) and over all (``inertia``), and the digest
    of the final centroid.  A vector is usable if it has ``dims`` components,
    all finite, whose squared distances fit 64 bits once scaled; others are
    left out.  The first centroids are the vectors with the smallest SHA-256
    of ``<seed>:<id>``; rows without an id are taken last.  Repeated rows count
    each.  With fewer vectors than ``clusters`` there are fewer centroids.
    """
    spark = vectors.sparkSession
    limit = 2.0 ** ((62 - np.log2(dims)) / 2 - 1)
    usable = F.when(F.size(vector_column) == dims, whole_numbers(F.col(vector_column), scale, limit))
    rows = stored(vectors.select(F.col(id_column).alias("id"), usable.alias("x")).where("x IS NOT NULL"), "whole_vectors")
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(chance.asc_nulls_last(), "x").select("x").limit(clusters).collect()
    schema = rows.selectExpr("id", "0 cluster", "0L distance").schema
    if not first:
        return spark.createDataFrame([], schema).selectExpr(
            "*", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    centroids = np.array([r["x"] for r in first], np.int64)
    axes = principal_axes(rows, dims)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = split_length(matrix(batch, "x"), axes, leading)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(near), pa.list_(pa.float64()))],
                                             names=["id", "x", "leading"])

    turned = stored(rows.mapInArrow(turn, rows.selectExpr("*", "array(0D) leading").schema), "rotated_vectors")
    for _ in range(rounds):
        def totals(batch: pa.RecordBatch, centroids=centroids, near=split_length(centroids, axes, leading)) -> np.ndarray:
            x = matrix(batch, "x")
            cluster, _ = nearest(x, matrix(batch, "leading"), centroids, near)
            sums = np.zeros((len(centroids), dims + 1), np.int64)
            np.add.at(sums, cluster, np.column_stack([np.ones(len(x), np.int64), x]))
            return sums

        sums = summed(turned, totals, "long").reshape(-1, dims + 1)
        filled = sums[:, 0] > 0
        centroids = centroids.copy()
        centroids[filled] = sums[filled, 1:] // sums[filled, :1]

    near = split_length(centroids, axes, leading)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(matrix(batch, "x"), matrix(batch, "leading"), centroids, near)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["id", "cluster", "distance"])

    assigned = stored(turned.mapInArrow(assign, schema), "assigned_vectors")
    sizes = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(c, sizes[c], sum(sizes.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
             for c in sorted(sizes)]
    final = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(final), "cluster").select("id", "cluster", "distance", *final.columns[1:])
