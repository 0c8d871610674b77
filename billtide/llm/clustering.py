"""Centroid clustering in whole numbers, pruned by a table of distances to fixed pivots.

Each vector's distances to a few fixed pivots are computed once and stored beside
it. A centroid's distances to the same pivots bound its distance to the vector
from below: it is at least the largest difference between the two. In every
iteration each vector is compared in full with its most promising centroid, and
then only with those whose bound doesn't rule them out.

All distances and means are exact integers, so reruns agree to the last digit
however Spark splits the table. Only sums per centroid reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.llm.common import stage

PIVOTS = 16
#: Rows from which the pivots are chosen.
PIVOT_SAMPLE = 1_024
ROWS_AT_ONCE = 8_192


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows at the same places."""
    apart = vectors - others
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each vector to each pivot."""
    columns = [np.sqrt(squared_distances(vectors, pivot[None, :]).astype(np.float64)) for pivot in pivots]
    return np.stack(columns, 1) if columns else np.zeros((len(vectors), 0))


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Pivots far from each other: each next one has the largest summed distance to those before it."""
    chosen, total = [], np.zeros(len(sample))
    for _ in range(min(count, len(sample))):
        chosen.append(int(np.argmax(total)))
        total = total + pivot_distances(sample, sample[chosen[-1:]])[:, 0]
        total[chosen] = -np.inf
    return sample[chosen]


def nearest(vectors: np.ndarray, table: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    of_centroids = pivot_distances(centroids, pivots)
    bounds = np.zeros((len(vectors), len(centroids)))
    for pivot in range(len(pivots)):
        np.maximum(bounds, np.abs(table[:, pivot, None] - of_centroids[None, :, pivot]), out=bounds)
    bounds = np.maximum(bounds * (1 - 1e-9) - 1e-6, 0) ** 2  # leaves room for rounding
    best = bounds.argmin(1)
    distance = squared_distances(vectors, centroids[best])
    first = best.copy()
    for number in range(len(centroids)):
        open_ = np.flatnonzero((bounds[:, number] <= distance) & (first != number))
        apart = squared_distances(vectors[open_], centroids[number][None, :])
        nearer = (apart < distance[open_]) | ((apart == distance[open_]) & (number < best[open_]))
        best[open_[nearer]], distance[open_[nearer]] = number, apart[nearer]
    return best, distance


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), width)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    iterations: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Assign each vector to one of ``clusters`` centroids after ``iterations`` of k-means.

    A component x counts as the whole number floor(scale * x). The vectors whose
    ``seed:id`` has the smallest SHA-256 start as centroids. Each iteration
    assigns all vectors, then moves each centroid to the rounded-down mean of its
    vectors; one without vectors stays. Returns vec_id, cluster, distance
    (squared), cluster_inertia and inertia (distances summed over the cluster and
    over all) and centroid_sha256 (of the centroid's components, comma-joined).

    Rows take no part if their vector is null, has another length or holds a null
    or non-finite component. Repeated rows all count; with fewer vectors than
    ``clusters``, each starts one. Components too large for exact 64-bit
    distances stop the job.
    """
    spark = vectors.sparkSession
    value = F.col(vector_col)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = int((2**62 / max(dimensions, 1)) ** 0.5) // 2
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("vector", lambda x: F.abs(x) <= largest)
    too_large = F.raise_error(F.lit(f"a component is too large for exact distances: beyond {largest} after scaling"))
    sound = vectors.where(value.isNotNull() & (F.size(value) == dimensions)).where(finite)
    rows = sound.select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("vector"))
    rows = stage(rows.withColumn("vector", F.when(fits, F.col("vector")).otherwise(too_large.cast("array<long>"))), "whole-vectors")

    def collected(order: list, count: int) -> np.ndarray:
        return np.array([row["vector"] for row in rows.orderBy(*order, "vector").limit(count).collect()], np.int64).reshape(-1, dimensions)

    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    centroids = collected([start.asc_nulls_last()], clusters)
    if not len(centroids):
        return rows.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    pivots = choose_pivots(collected([F.xxhash64("vec_id", "vector")], PIVOT_SAMPLE))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pivot_distances(_matrix(batch.column(1), dimensions, np.int64), pivots)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, table.size + 1, len(pivots)), pa.int32()), pa.array(table.ravel()))
            yield pa.record_batch([*batch.columns, lists], names=["vec_id", "vector", "to_pivots"])

    measured = stage(rows.mapInArrow(measure, "vec_id long, vector array<long>, to_pivots array<double>"), "pivot-table")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            some = _matrix(part.column("vector"), dimensions, np.int64)
            yield part, some, *nearest(some, _matrix(part.column("to_pivots"), len(pivots), np.float64), centroids, pivots)

    for _ in range(iterations):

        def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), dimensions), np.int64)
            for batch in batches:
                for _, some, best, _ in assigned(batch, centroids):
                    counts += np.bincount(best, minlength=len(centroids))
                    for number in np.unique(best):
                        sums[number] += some[best == number].sum(0)
            yield pa.record_batch([pa.array(range(len(centroids)), pa.int32()), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

        parts = measured.mapInArrow(add_up, "cluster int, n long, sums array<long>").where("n > 0")
        by_component = parts.select("cluster", "n", F.posexplode("sums").alias("component", "sum"))
        totals = by_component.groupBy("cluster", "component").agg(F.sum(F.col("n")).alias("n"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"))
        centroids = centroids.copy()
        for row in totals.collect():  # one row per centroid and component
            centroids[row["cluster"], row["component"]] = int(row["sum"]) // row["n"]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, best, distance in assigned(batch, centroids):
                yield pa.record_batch([part.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    final = stage(measured.mapInArrow(finish, "vec_id long, cluster int, distance long"), "clustered")
    inertias = dict(final.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())  # one row per centroid
    described = [
        (number, int(inertias.get(number, 0)), int(sum(inertias.values())), hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
        for number, centroid in enumerate(centroids)
    ]
    centroid_rows = spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    joined = final.join(F.broadcast(centroid_rows), "cluster")  # one row per centroid
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
