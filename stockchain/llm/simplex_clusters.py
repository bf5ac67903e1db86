"""Centroid clustering of vectors with distance bounds from a simplex projection.

The distances of a vector to a few fixed pivots are measured once and kept.  Pivots and vector span a simplex whose apex
stands for the vector: its first coordinates place it along the pivots, the last is its height over them.  The distance
between two apexes is never more than that of their vectors, and with one height turned over never less.  In each round
only centroids that these bounds cannot rule out are compared exactly, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockchain.llm.corpus import stored
from stockchain.sources.parquet import read_table

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
#: Largest whole-number component for which squared distances are exact in 64 bits.
LARGEST = 1 << 27
#: Rounding errors of the bounds, as a share of the distances they come from.
SLACK = 1e-6

RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


class Simplex(NamedTuple):
    """Pivots and their coordinates in the space they span, as a lower triangular matrix."""

    pivots: np.ndarray
    corners: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Simplex:
        """The simplex of those points that do not lie in the space of the ones before."""
        chosen, basis = [points[0]], []
        for point in points[1:].astype(float):
            rest = point - chosen[0]
            for axis in basis * 2:
                rest = rest - (rest @ axis) * axis
            size = np.linalg.norm(rest)
            if size > 1e-3 * (1 + np.linalg.norm(point - chosen[0])):
                chosen.append(point.astype(np.int64))
                basis.append(rest / size)
        sides = (np.array(chosen[1:]) - chosen[0]).reshape(len(basis), points.shape[1]).astype(float)
        return cls(np.array(chosen), sides @ np.array(basis).reshape(len(basis), points.shape[1]).T)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Apex coordinates from the distances to the pivots: one row per vector, the height last."""
        squares = np.stack([squared(vectors, pivot) for pivot in self.pivots], axis=1).astype(float)
        right = (squares[:, :1] + (self.corners ** 2).sum(axis=1) - squares[:, 1:]) / 2
        along = np.linalg.solve(self.corners, right.T).T if len(self.corners) else right
        height = np.sqrt(np.maximum(squares[:, 0] - (along ** 2).sum(axis=1), 0))
        return np.column_stack([along, height])


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to a point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smallest among equals, and its squared distance."""
    corners = simplex.apexes(centroids)
    along = ((apexes[:, None, :-1] - corners[None, :, :-1]) ** 2).sum(axis=2)
    low = np.sqrt(along + (apexes[:, None, -1] - corners[None, :, -1]) ** 2)
    high = np.sqrt(along + (apexes[:, None, -1] + corners[None, :, -1]) ** 2)
    slack = SLACK * (1 + np.linalg.norm(apexes, axis=1, keepdims=True) + np.linalg.norm(corners, axis=1))
    possible = low - slack <= (high + slack).min(axis=1, keepdims=True)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    number = np.zeros(len(vectors), dtype=np.int64)
    for i, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, i])
        distance = squared(vectors[rows], centroid)
        closer = distance < best[rows]
        best[rows[closer]], number[rows[closer]] = distance[closer], i
    return number, best


def _matrix(column: pa.Array, width: int, kind) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), width)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``whole``, the components times ``SCALE`` rounded down, of vectors with ``DIMENSIONS`` components,
    none null or not finite.  A component too large for exact distances fails the job."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    fits = F.forall("whole", lambda x: x.between(-LARGEST, LARGEST))
    return (vectors.where((F.size("embedding") == DIMENSIONS) & finite).select("vec_id", scaled.alias("whole"))
            .select("vec_id", F.when(fits, F.col("whole")).otherwise(
                F.raise_error(F.lit("a vector has components too large to cluster"))).cast("array<int>").alias("whole")))


def first_centroids(whole: DataFrame, seed: int, clusters: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:vec_id``, in that order."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = whole.orderBy(name, "whole").limit(clusters).select("whole").collect()
    return np.array([r.whole for r in rows], dtype=np.int64).reshape(len(rows), DIMENSIONS)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays.

    A task returns a sum for each centroid and component, whatever the number of its vectors.  Sums are exact.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, dtype=np.int64), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            whole = _matrix(batch.column(0), DIMENSIONS, np.int64)
            number, _ = nearest(whole, _matrix(batch.column(1), len(simplex.pivots), float), centroids, simplex)
            for i in np.unique(number):
                sums[i] += whole[number == i].sum(axis=0)
            counts += np.bincount(number, minlength=len(centroids))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(some, DIMENSIONS), "component": np.tile(np.arange(DIMENSIONS), len(some)),
            "total": sums[some].ravel(), "n": np.repeat(counts[some], DIMENSIONS)})

    exact = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    rows = (vectors.select("whole", "apex").mapInArrow(summed, "cluster long, component long, total long, n long")
            .groupBy("cluster", "component").agg(exact, F.sum("n").alias("n")).collect())
    moved = centroids.copy()
    for r in rows:
        moved[r.cluster, r.component] = int(r.total) // r.n
    return moved


def clusters(vectors: DataFrame, seed: int = 3, number: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) around ``number`` centroids in ``rounds`` rounds.

    Columns: ``vec_id, cluster, distance`` (squared, to the final centroid), ``cluster_inertia`` and ``inertia`` (its sums
    over the cluster and over all vectors) and ``centroid_sha256`` (of the final centroid's components joined by commas).

    Vectors that are null, of another length than ``DIMENSIONS`` or with a component that is null or not finite are left
    out.  Equal vectors count each; of equally near centroids the first wins; with fewer vectors than centroids there are
    fewer of these; without any the result is empty.  Other columns are ignored.

    The whole-number vectors and their apexes are written once and read in every round.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors)
    centroids = first_centroids(whole, seed, number)
    if not len(centroids):
        return spark.createDataFrame([], RESULT)
    simplex = Simplex.of(centroids)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column(1), DIMENSIONS, np.int64))
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column(0), "whole": batch.column(1),
                                              "apex": pa.array(list(apexes), pa.list_(pa.float64()))})

    kept = stored(whole.mapInArrow(projected, "vec_id long, whole array<int>, apex array<double>"), "apexes")
    for _ in range(rounds):
        moved = moved_centroids(kept, centroids, simplex)
        if (moved == centroids).all():
            break  # every later round would find the same
        centroids = moved
    last = centroids

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distance = nearest(_matrix(batch.column(1), DIMENSIONS, np.int64),
                                      _matrix(batch.column(2), len(simplex.pivots), float), last, simplex)
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column(0), "cluster": pa.array(found, pa.int32()),
                                              "distance": distance})

    placed = stored(kept.mapInArrow(assigned, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in last.tolist()]
    summary = spark.createDataFrame([(i, total, sum(inertia.values()), names[i]) for i, total in inertia.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid.
    return placed.join(F.broadcast(summary), "cluster").select(*[c.split()[0] for c in RESULT.split(", ")])


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clusters of all embeddings."""
    return clusters(read_table(spark, tables_dir, "embeddings"))
