"""Centroid clustering in exact integers, with Orchard's search for the nearest centroid.

Every centroid has a list of all others, nearest first. The search for a vector
walks the list of the best centroid so far; a closer one takes over with its own
list, and centroids seen before are skipped. Once the next one in the list lies
more than twice as far from the best centroid as the vector does, neither it nor
any later one can be as close to the vector, so the search ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.session import fresh_work_path

SCALE = 256
#: Components below this size keep squared distances of up to 4,096 dimensions within 64 bits.
LARGEST = 1 << 24
#: Vectors that are searched together.
AT_ONCE = 4096


class NearestCentroid:
    """Finds the nearest centroid of many vectors at a time; equal distances go to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = np.stack([np.square(centroids - own).sum(axis=1) for own in centroids])
        np.fill_diagonal(gaps, -1)  # each centroid heads its own list
        self.order = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid and the squared distance to it, for each vector."""
        n, last = len(vectors), len(self.centroids) - 1
        best = np.zeros(n, np.int64)
        distance = np.square(vectors - self.centroids[0]).sum(axis=1)
        visited = np.zeros((n, last + 1), bool)
        visited[:, 0] = True
        place = np.zeros(n, np.int64)
        active = np.arange(n if last else 0)
        while len(active):
            now, at = best[active], place[active]
            goes_on = self.gaps[now, at] <= 4 * distance[active]
            active, now, at = active[goes_on], now[goes_on], at[goes_on]
            other = self.order[now, at]
            place[active] += 1
            fresh = ~visited[active, other]
            rows, other = active[fresh], other[fresh]
            visited[rows, other] = True
            found = np.square(vectors[rows] - self.centroids[other]).sum(axis=1)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (other < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = other[closer], found[closer], 0
            active = active[place[active] < last]
        return best, distance


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of AT_ONCE rows, each with its vectors as a matrix."""
    for batch in batches:
        for first in range(0, batch.num_rows, AT_ONCE):
            part = batch.slice(first, AT_ONCE)
            yield part, part.column("vector").flatten().to_numpy().astype(np.int64).reshape(part.num_rows, -1)


def _next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; a centroid without vectors stays."""
    search = NearestCentroid(centroids)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, matrix in _blocks(batches):
            nearest, _ = search(matrix)
            np.add.at(totals, nearest, matrix)
            counts += np.bincount(nearest, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(totals[used]), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "totals"])

    sums = (vectors.select("vector").mapInArrow(add_up, "cluster long, n long, totals array<long>")
            .groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("totals")[k]).alias(f"t{k}") for k in range(centroids.shape[1])]))
    moved = centroids.copy()
    for row in sums.collect():  # one row for each centroid
        moved[row["cluster"]] = np.array(row[2:], np.int64) // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, seed: int = 2) -> DataFrame:
    """The cluster of every vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    ``vectors`` has vec_id and embedding. Components count as floor(256 * x) and distances are
    squared; inertia sums them, over the cluster and over all. The first centroids are the vectors
    with the smallest SHA-256 of "seed:vec_id"; each round moves every centroid to the floor of its
    vectors' mean. The hash in the result is that of the centroid's components, joined by commas.

    Vectors that are null, of another length, or hold null or non-finite components are left out.
    With fewer vectors than clusters, each starts one. Repeated rows are clustered each; rows with
    a null id are clustered, but start no cluster while others can. An empty table gives no rows.
    A component of 65,536 or more raises an error, as distances might leave 64 bits.
    """
    spark = vectors.sparkSession
    folder = fresh_work_path(spark, "clusters")
    whole = F.coalesce((F.size("embedding") == width) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                       F.lit(False))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall("embedding", lambda x: F.abs(x) < LARGEST // SCALE)
    (vectors.where(whole)
     .select("vec_id", F.when(fits, scaled).otherwise(F.raise_error(F.lit("a vector's component is too large"))).cast("array<int>").alias("vector"))
     .write.parquet(f"{folder}/vectors"))
    stored = spark.read.parquet(f"{folder}/vectors")
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = stored.select("vector", mark.alias("mark")).orderBy(F.asc_nulls_last("mark"), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        centroids = _next_centroids(stored, centroids)
    search = NearestCentroid(centroids) if first else None
    id_type = dict(stored.dtypes)["vec_id"]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in _blocks(batches):
            nearest, distance = search(matrix)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    stored.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long").write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertia.values())
    about = [(k, inertia[k], total, hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest()) for k in sorted(inertia)]
    described = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select(  # one row for each centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
