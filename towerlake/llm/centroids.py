"""Clusters of embedding vectors by k-means over whole numbers.

Components become integers, so sums, means and distances are exact and do not
depend on how the vectors are dealt among tasks.  Distances come from lookup
tables: for each dimension, the squared difference between every integer that
occurs and every centroid is computed once, then gathered for all vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.llm.corpus import read_table, small_batches

DIMENSIONS = 64
CENTROIDS = 40
ROUNDS = 5
STEPS = 256
"""Whole numbers per unit of a component."""
SEED = 2
LIMIT = 1 << 27
"""Largest integer of a component; larger ones count as this, so that distances fit 64 bits."""
ROWS = 8192
"""Vectors whose distances are in memory at once."""

ASSIGNED = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64()),
                      ("cluster_inertia", pa.int64()), ("inertia", pa.int64()),
                      ("centroid_sha256", pa.string())])


def whole_vectors(batch: pa.RecordBatch, dimensions: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and integer components of the vectors that are complete and finite."""
    vectors = batch["embedding"]
    batch = batch.filter(pc.equal(pc.list_value_length(vectors), dimensions))
    values = batch["embedding"].flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = values.reshape(-1, dimensions)
    good = np.isfinite(values).all(axis=1)
    whole = np.floor(np.clip(values[good] * STEPS, -LIMIT, LIMIT)).astype(np.int64)
    return batch["vec_id"].filter(pa.array(good)), whole


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid; the smaller number wins ties."""
    distances = np.zeros((len(vectors), len(centroids)), dtype=np.int64)
    for values, places in zip(vectors.T, centroids.T):
        occurring, row = np.unique(values, return_inverse=True)
        table = (occurring[:, None] - places[None, :]) ** 2
        distances += table[row]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def first_centroids(vectors: DataFrame, count: int, dimensions: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, ROWS):
            ids, whole = whole_vectors(batch, dimensions)
            yield pa.record_batch([ids, pa.array(list(whole), pa.list_(pa.int64()))],
                                  names=["vec_id", "whole"])

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = (vectors.where("vec_id is not null").mapInArrow(run, "vec_id long, whole array<long>")
              .orderBy(order, "whole").limit(count).collect())
    return np.array([row["whole"] for row in chosen], dtype=np.int64).reshape(-1, dimensions)


def _sums_by_cluster(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``cluster``, ``place``, ``total``: sums of each component over a cluster's vectors.

    Behind the components stand two more places, the number of vectors and the
    sum of their distances.  Each task adds up its own vectors first.
    """
    dimensions = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), dimensions + 2), dtype=np.int64)
        for batch in small_batches(batches, ROWS):
            whole = whole_vectors(batch, dimensions)[1]
            cluster, distance = nearest(whole, centroids)
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            if len(found):
                members = np.column_stack([whole, np.ones(len(whole), np.int64), distance])
                sums[found] += np.add.reduceat(members[order], starts)
        number, place = np.indices(sums.shape)
        yield pa.record_batch([number.ravel(), place.ravel(), sums.ravel()],
                              names=["cluster", "place", "total"])

    return (vectors.mapInArrow(run, "cluster long, place long, total long")
            .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))
                                             .alias("total")))


def _totals(vectors: DataFrame, centroids: np.ndarray) -> list[list[int]]:
    """The sums of ``_sums_by_cluster`` as one list for each centroid."""
    totals = [[0] * (centroids.shape[1] + 2) for _ in centroids]
    for row in _sums_by_cluster(vectors, centroids).collect():
        totals[row["cluster"]][row["place"]] = int(row["total"])
    return totals


def cluster_vectors(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS, seed: int = SEED) -> DataFrame:
    """One row per vector: its cluster, the squared distance to it, and the clusters' inertia.

    Takes ``vec_id`` and ``embedding``; other columns are ignored.  Vectors that
    are null, have another number of components, or hold a null or non-finite one
    are left out.  Repeated rows count as often as they occur; a vector without an
    id is assigned but never a first centroid.  With fewer vectors than
    ``centroids``, each is one; an empty table gives no rows.

    Each round reads the vectors once and sends only the sums of the clusters to
    the driver, so nothing is shuffled but ``centroids * (dimensions + 2)`` numbers
    per task.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    places = first_centroids(vectors, centroids, dimensions, seed)
    if not len(places):
        return vectors.sparkSession.createDataFrame([], _columns())
    for _ in range(rounds):
        totals = _totals(vectors, places)
        places = np.array([[total // sums[-2] for total in sums[:-2]] if sums[-2] else old
                           for sums, old in zip(totals, places.tolist())], dtype=np.int64)
    inertia = [sums[-1] for sums in _totals(vectors, places)]
    digests = [hashlib.sha256(",".join(map(str, place)).encode()).hexdigest()
               for place in places.tolist()]
    return vectors.mapInArrow(_assigner(places, inertia, digests), _columns())


def _columns() -> str:
    return ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
            "centroid_sha256 string")


def _assigner(centroids: np.ndarray, inertia: list[int], digests: list[str]):
    sums, names = np.array(inertia, dtype=np.int64), pa.array(digests)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, ROWS):
            ids, whole = whole_vectors(batch, centroids.shape[1])
            cluster, distance = nearest(whole, centroids)
            yield pa.record_batch(
                [ids, cluster.astype(np.int32), distance, sums[cluster],
                 np.full(len(ids), sums.sum()), names.take(pa.array(cluster))], schema=ASSIGNED)
    return run


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Clusters of all complete embedding vectors."""
    return cluster_vectors(read_table(spark, tables, "embeddings"))
