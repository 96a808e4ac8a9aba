"""Group embedding vectors around centroids, in whole numbers and therefore repeatably.

Vectors are turned into integers once and stored in chunks: per dimension the integers
that occur in the chunk, and for every vector which of them it has. In each round a
table holds the squared difference between each occurring integer and each
centroid, so a vector's distances are sums of table entries that are looked up, not
computed. Integer sums don't depend on the order of rows, so results are the same
however the vectors are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsmith.llm.columns import map_batches
from reelsmith.session import stored

# Vectors of a chunk; few enough for 16-bit places in the list of occurring integers.
CHUNK_VECTORS = 8192


def whole_components(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, kept small enough for distances to fit 64 bits."""
    limit = isqrt((1 << 62) // vectors.shape[1]) // 2
    with np.errstate(over="ignore"):
        return np.clip(np.floor(scale * vectors.astype(np.float64)), -limit, limit).astype(np.int64)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _chunks(kept: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Chunks of vectors: ids, occurring integers of each dimension and their places per vector."""

    def work(batch):
        for begin in range(0, batch.num_rows, CHUNK_VECTORS):
            part = batch.slice(begin, CHUNK_VECTORS)
            found = [np.unique(c, return_inverse=True) for c in whole_components(_matrix(part.column("embedding"), dimensions), scale).T]
            yield {
                "ids": pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                "occurring": pa.array([[values.tobytes() for values, _ in found]], pa.list_(pa.binary())),
                "places": pa.array([[at.astype(np.uint16).tobytes() for _, at in found]], pa.list_(pa.binary())),
            }

    return map_batches(kept, "ids array<long>, occurring array<binary>, places array<binary>", work)


def _read_chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]]:
    """Ids of each chunk, and per dimension its occurring integers and their places."""
    for i in range(batch.num_rows):
        occurring, places = (batch.column(name)[i].as_py() for name in ("occurring", "places"))
        yield batch.column("ids")[i].values, [
            (np.frombuffer(v, np.int64), np.frombuffer(p, np.uint16)) for v, p in zip(occurring, places, strict=True)]


def nearest(columns: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and its squared distance; the smaller number wins ties."""
    distances = np.zeros((len(columns[0][1]), len(centroids)), dtype=np.int64)
    for (values, places), own in zip(columns, centroids.T, strict=True):
        distances += ((values[:, None] - own) ** 2)[places]
    return distances.argmin(axis=1), distances.min(axis=1)


def _moved(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; empty ones stay."""
    clusters, dimensions = centroids.shape

    def work(batches):
        # Dimension ``dimensions`` counts the vectors. One set of sums leaves each task.
        sums = np.zeros((dimensions + 1, clusters), dtype=object)
        for batch in batches:
            for _, columns in _read_chunks(batch):
                cluster = nearest(columns, centroids)[0]
                for d, (values, places) in enumerate([*columns, (np.ones(1, np.int64), np.zeros(len(cluster), np.int64))]):
                    met = np.bincount(cluster * len(values) + places, minlength=clusters * len(values))
                    sums[d] += (met.reshape(clusters, -1) @ values).astype(object)
        yield pa.RecordBatch.from_pydict({
            "dimension": pa.array(np.repeat(np.arange(dimensions + 1), clusters), pa.int32()),
            "cluster": pa.array(np.tile(np.arange(clusters), dimensions + 1), pa.int32()),
            "total": pa.array([str(v) for v in sums.ravel()], pa.string())})

    parts = chunks.mapInArrow(work, "dimension int, cluster int, total string")
    totals = parts.groupBy("dimension", "cluster").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    moved = centroids.copy()
    found = {(r["dimension"], r["cluster"]): int(r["total"]) for r in totals.collect()}  # one number per centroid and dimension
    for (d, k), total in found.items():
        if d < dimensions and found[dimensions, k]:
            moved[k, d] = total // found[dimensions, k]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64,
                    scale: int = 1024, seed: int = 3) -> DataFrame:
    """Per vector: vec_id, cluster, distance, cluster_inertia, inertia and centroid.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Vectors are
    left out that are null, have another number of components or one that is null or not
    finite. Components count as ``floor(scale * x)``; beyond 2**27 in size (with 64
    dimensions) they count as that, so that squared distances fit a long. The first centroids are the vectors with
    the smallest SHA-256 of seed and id. Each round assigns every vector to the nearest
    centroid, the smaller number on ties, and moves the centroids to the mean of their vectors, rounded down.
    ``cluster_inertia`` and ``inertia`` sum the squared distances of the cluster and of all.
    Repeated rows count each time. With fewer vectors than clusters, each starts one. No rows in give no rows out.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(
        (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: F.abs(x) < float("inf")))
    chunks = stored(_chunks(usable, dimensions, scale), "vector-chunks")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(drawn, "embedding").limit(clusters).collect()
    centroids = whole_components(np.array([r["embedding"] for r in first], dtype=np.float64).reshape(-1, dimensions), scale)
    for _ in range(rounds if first else 0):
        centroids = _moved(chunks, centroids)

    def assign(batch):
        for ids, columns in _read_chunks(batch):
            cluster, distance = nearest(columns, centroids)
            yield {"vec_id": ids, "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance)}

    assigned = map_batches(chunks, "vec_id long, cluster int, distance long", assign)
    places = spark.createDataFrame([(k, c.tolist()) for k, c in enumerate(centroids)], "cluster int, centroid array<long>")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # A row per cluster, so one window may hold them all.
    summary = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0)))).join(places, "cluster")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings in ``folder``, with a digest of each one's centroid."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
