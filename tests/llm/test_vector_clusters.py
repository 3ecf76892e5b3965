"""Vector clusters against comparing every vector with every centroid."""

import hashlib
import os

import numpy as np
import pytest

from episodic.llm.vector_clusters import cluster_vectors, contenders, hilbert_keys
from tests.conftest import data_dir, spark

__all__ = ["data_dir", "spark"]

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def usable(vector):
    return vector is not None and len(vector) == 64 and all(x is not None and np.isfinite(x) for x in vector)


def plain_clusters(rows):
    rows = sorted((hashlib.sha256(f"1:{number}".encode()).hexdigest(), number, vector) for number, vector in rows if usable(vector))
    points = np.floor(64 * np.array([vector for *_, vector in rows], float)).astype(np.int64)
    centroids = points[:16].copy()
    for moves in range(4):
        apart = ((points[:, None] - centroids) ** 2).sum(axis=2)
        cluster = apart.argmin(axis=1)
        for number in np.unique(cluster) if moves < 3 else []:
            own = points[cluster == number]
            centroids[number] = [int(total) // len(own) for total in own.sum(axis=0)]
    distance = apart.min(axis=1)
    return {number: (int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()),
                     hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
            for (_, number, _), c, d in zip(rows, cluster, distance)}


def clusters(df):
    return {row[0]: tuple(row[1:]) for row in cluster_vectors(df).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings(spark, data_dir, folder):
    df = spark.read.parquet(os.path.join(data_dir, folder, "embeddings.parquet")).dropDuplicates(["vec_id"]).where("vec_id IS NOT NULL")
    assert clusters(df) == plain_clusters([(row.vec_id, row.embedding) for row in df.collect()])


def test_tight_clusters_copies_and_odd_vectors(spark):
    """Made-up vectors around a few centres, many equal ones, and rows that have no usable vector."""
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 3, (5, 64))
    rows = [(n, (centres[n % 5] + rng.normal(0, 0.01, 64)).tolist()) for n in range(300)]
    rows += [(n, centres[0].tolist()) for n in range(300, 500)]
    odd = [(500, None), (501, []), (502, [0.0] * 63), (503, [0.0] * 65), (504, [None] + [0.0] * 63),
           (505, [float("nan")] * 64), (506, [0.0] * 63 + [float("-inf")])]
    found = clusters(spark.createDataFrame([(*row, "x") for row in rows + odd], SCHEMA))
    assert found == plain_clusters(rows)


def test_few_repeated_and_huge_vectors(spark):
    df = spark.createDataFrame([(1, [1e300] * 64, ""), (1, [1e300] * 64, ""), (None, [-1e300] * 64, "")], SCHEMA)
    assert [row.distance for row in cluster_vectors(df).collect()] == [0, 0, 0]
    assert cluster_vectors(df.limit(0)).collect() == []


@pytest.mark.parametrize("size, bits", [(2, 2), (3, 2), (2, 3), (5, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(size, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * size), axis=-1).reshape(-1, size)
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    curve = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(curve, axis=0)).sum(axis=1) == 1).all()


def test_a_box_keeps_every_nearest_centroid():
    rng = np.random.default_rng(4)
    centroids = rng.integers(-50, 50, (16, 6))
    for _ in range(200):
        corner = rng.integers(-50, 50, 6)
        points = corner + rng.integers(0, 12, (50, 6))
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert set(nearest) <= set(contenders(points.min(axis=0), points.max(axis=0), centroids))
