"""Centroid clustering in whole numbers, with every vector's dot products kept from one round to the next.

The squared distance to a centroid is |x|^2 - 2 x.c + |c|^2, so a round needs only the products x.c.  They are stored
with each vector; when a centroid moves, only its components that changed are multiplied and added to them.  All sums
are exact, so the clusters are the same on any number of machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.context import scratch_path, shared_root

#: Larger components (after scaling) would let a squared distance outgrow 64 bits.
MOST = 1 << 26
STATE = "vec_id bigint, x array<int>, dots array<bigint>, cluster int, distance bigint"


class Clusters(NamedTuple):
    """``members`` has ``vec_id, x, cluster, distance``; ``centroids`` one row of whole numbers for each cluster."""
    members: DataFrame
    centroids: np.ndarray


def whole_vectors(vectors: DataFrame, size: int, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """``vec_id, x``: the vectors of exactly ``size`` finite components, each scaled and rounded down."""
    values = F.col(vector).cast("array<double>")
    unfit = F.exists(values, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (vectors.filter((F.size(values) == size) & ~unfit)
            .select(F.col(vec_id).cast("bigint").alias("vec_id"), F.transform(values, lambda v: F.floor(v * scale)).alias("x")))


def nearest(state: DataFrame, moved: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """``state`` with its dot products brought up to date for centroids ``moved`` by so much, and the nearest of them."""
    size, norms = centroids.shape[1], (centroids * centroids).sum(axis=1)
    changed = [np.flatnonzero(m) for m in moved]

    def numbers(column: pa.Array, width: int) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)

    def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel(), kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, dots = numbers(batch["x"], size), numbers(batch["dots"], len(centroids))
                if np.abs(x).max() > MOST:
                    raise ValueError(f"components above {MOST} after scaling have no 64-bit distances")
                for c, at in enumerate(changed):
                    dots[:, c] += x[:, at] @ moved[c, at]
                apart = norms - 2 * dots
                cluster = apart.argmin(axis=1)
                distance = (x * x).sum(axis=1) + apart[np.arange(len(x)), cluster]
                yield pa.RecordBatch.from_arrays([batch["vec_id"], lists(x, pa.int32()), lists(dots, pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "x", "dots", "cluster", "distance"])

    return state.select("vec_id", "x", "dots").mapInArrow(run, STATE)


def cluster_vectors(vectors: DataFrame, size: int = 64, k: int = 16, rounds: int = 3, seed: int = 1, vec_id: str = "vec_id",
                    vector: str = "embedding", scale: int = 64) -> Clusters:
    """Put each vector in the nearest of ``k`` centroids, which move to their vectors' mean, rounded down, ``rounds`` times.

    The first centroids are the vectors whose ids, with the seed, have the smallest SHA-256.  Of equally near centroids
    the first counts; one without vectors stays where it is.  Each round's state is a Parquet table in the shared folder.

    Vectors that are null, of another length or not finite throughout are left out.  Repeated rows count each; those
    without an id are clustered too, but start no cluster unless there are fewer than ``k`` others.  With fewer vectors
    than ``k`` there are fewer centroids, with none an empty result.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    rows = whole_vectors(vectors, size, vec_id, vector, scale)
    by = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    # The checkpoint lets a task merge the candidates of all partitions, instead of the driver.
    first = rows.orderBy(by.asc_nulls_last(), "x").limit(k).select(by.alias("by"), "x").checkpoint().collect()
    first = sorted(first, key=lambda r: (r["by"] is None, r["by"], r["x"]))
    centroids = np.array([r["x"] for r in first], np.int64).reshape(-1, size)
    state, moved = rows.withColumn("dots", F.array_repeat(F.lit(0).cast("bigint"), len(centroids))), centroids
    for left in reversed(range(rounds + 1)):
        path = scratch_path(spark, "clusters")
        nearest(state, moved, centroids).write.parquet(path)
        state = spark.read.schema(STATE).parquet(path)
        if left:
            new = centroids.copy()
            for r in state.groupBy("cluster").agg(F.count(F.lit(1)), *[F.sum(F.col("x")[i]) for i in range(size)]).collect():
                new[r[0]] = [total // r[1] for total in r[2:]]
            moved, centroids = new - centroids, new
    return Clusters(state.select("vec_id", "x", "cluster", "distance"), centroids)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every 64-component embedding, its squared distance, and what identifies and measures the clusters."""
    members, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    sums = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(c, sums[c], sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c in sums]
    table = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return members.drop("x").join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
