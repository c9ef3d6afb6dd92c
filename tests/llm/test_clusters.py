import hashlib
import math

import pytest

from ridgeline.llm import clusters

SHAPE = "vec_id bigint, embedding array<float>, cluster string, x int"


def plain(rows, size, k, rounds):
    """The clusters in Python integers, from full distances in every round."""
    kept = [(i, [math.floor(64 * v) for v in e]) for i, e in rows
            if e is not None and len(e) == size and all(v is not None and math.isfinite(v) for v in e)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [x for _, x in first]
    for left in reversed(range(rounds + 1)):
        found = [min((sum((a - b) ** 2 for a, b in zip(x, c)), n) for n, c in enumerate(centroids)) for _, x in kept]
        for n in range(len(centroids) if left else 0):
            own = [x for (_, x), (_, at) in zip(kept, found) if at == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return [(i, at, far) for (i, _), (far, at) in zip(kept, found)], centroids


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").select("vec_id", "embedding")
    expected, centroids = plain([tuple(r) for r in table.collect()], 64, 16, 3)
    rows = clusters.embedding_clusters(spark, f"{data_root}/{folder}").collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in rows) == sorted(expected)
    for r in rows:
        assert r["inertia"] == sum(far for *_, far in expected)
        assert r["cluster_inertia"] == sum(far for _, at, far in expected if at == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


@pytest.mark.parametrize("k", [1, 3, 40])
def test_ties_repeats_and_unfit_vectors(spark, k):
    grid = [(i, [float(i % 3), float(i % 2) - 0.5]) for i in range(24)]
    rows = [*grid, *grid[:5], (None, [1.0, 1.0]), (None, [9.0, 9.0]), (50, None), (51, [1.0]), (52, [1.0, None]), (53, [1.0, math.nan]), (54, [math.inf, 0.0])]
    table = spark.createDataFrame([(*r, "text", None) for r in rows], SHAPE)
    members, centroids = clusters.cluster_vectors(table, size=2, k=k, rounds=2)
    expected, means = plain(rows, 2, k, 2)
    assert sorted(map(str, expected)) == sorted(str((r["vec_id"], r["cluster"], r["distance"])) for r in members.collect())
    assert centroids.tolist() == means


def test_no_vectors(spark):
    members, centroids = clusters.cluster_vectors(spark.createDataFrame([], SHAPE))
    assert members.count() == 0 and len(centroids) == 0


def test_components_without_a_distance_in_64_bits(spark):
    table = spark.createDataFrame([(1, [1e9, 0.0], None, None)], SHAPE)
    with pytest.raises(Exception, match="64-bit"):
        clusters.cluster_vectors(table, size=2)
