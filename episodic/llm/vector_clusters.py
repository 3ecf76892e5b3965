"""Exact k-means over vectors, with min/max boxes of blocks that lie together in Hilbert order."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.llm.common import stored

SCALE = 64  # grid steps per unit
LIMIT = 1 << 27  # grid values stop here, so that a squared distance always fits in a long
BLOCK = 4096  # vectors behind one box
QUARTILE = 0.6745  # a normal distribution has a quarter of its values beyond this many deviations
LONG_MAX = (1 << 63) - 1


def hilbert_keys(levels: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``levels`` (values below ``2 ** bits``) on the Hilbert curve, as rows of bytes.

    The coordinates are turned level by level, from coarse to fine, all rows at
    once; the turned coordinates' bits, read across, are the place.
    """
    axes = levels.T.astype(np.uint8)
    for bit in range(bits - 1, 0, -1):
        below = np.uint8((1 << bit) - 1)
        for axis in axes:
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, np.uint8(0), (axes[0] ^ axis) & below)
            axis ^= swap
            axes[0] ^= np.where(upper, below, swap)
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(axes.shape[1], np.uint8)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, np.uint8((1 << bit) - 1), np.uint8(0))
    axes ^= turn
    across = np.concatenate([(axes >> bit) & 1 for bit in range(bits - 1, -1, -1)])
    return np.packbits(across, axis=0).T


def grid_vectors(embeddings: DataFrame, size: int) -> DataFrame:
    """(vec_id, vector) of the rows with exactly ``size`` components, all of them finite; whole grid steps."""
    x = F.expr("transform(embedding, x -> cast(x AS double))")
    whole = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    steps = F.transform("vector", lambda v: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(v * SCALE))).cast("int"))
    return (embeddings.select("vec_id", x.alias("vector")).where((F.size("vector") == size) & whole)
            .select("vec_id", steps.alias("vector")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def blocks_in_hilbert_order(vectors: DataFrame, size: int) -> DataFrame:
    """Store the vectors as blocks with their boxes; neighbours on the curve share a block.

    Each component is cut into four levels at its mean and quartiles.  A block
    holds the offsets from its lowest corner in as few bytes as they need.
    """
    figures = vectors.agg(*[f(F.col("vector")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    mean = np.array([value or 0.0 for value in figures[:size]])
    spread = np.array([value or 0.0 for value in figures[size:]]) * QUARTILE
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(1), size)
            levels = (values > mean - spread).astype(np.uint8) + (values > mean) + (values > mean + spread)
            keys = [row.tobytes() for row in hilbert_keys(levels, 2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array([row.tobytes() for row in values], pa.binary())],
                names=["vec_id", "place", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int32).reshape(-1, size).astype(np.int64)
                low, high = values.min(axis=0), values.max(axis=0)
                offsets = (values - low).astype(np.min_scalar_type(int((high - low).max())))
                ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array([a.tobytes()], pa.binary()) for a in (low, high, values.sum(axis=0), offsets))],
                    names=["ids", "low", "high", "total", "offsets"])

    # Equal vectors have one place, so the id's hash spreads a large group of them.
    ordered = (vectors.mapInArrow(key, f"vec_id {kind}, place binary, vector binary")
               .repartitionByRange("place", F.xxhash64("vec_id")).sortWithinPartitions("place"))
    return stored(ordered.select("vec_id", "vector").mapInArrow(
        pack, f"ids array<{kind}>, low binary, high binary, total binary, offsets binary"), "vector-blocks")


def contenders(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a point of the box.

    Across the box, the difference between the squared distances to two
    centroids is largest in a corner.  A centroid that is farther than the one
    nearest to the box's middle even there is out.
    """
    middle = (low + high) // 2
    best = centroids[((centroids - middle) ** 2).sum(axis=1).argmin()]
    corner = np.where(centroids > best, high, low)
    lead = (2 * corner * (centroids - best)).sum(axis=1) + (best ** 2).sum() - (centroids ** 2).sum(axis=1)
    return np.flatnonzero(lead >= 0)


class Block:
    """One stored block."""

    def __init__(self, low: bytes, high: bytes, total: bytes, offsets: bytes, count: int):
        self.low, self.high, self.total = (np.frombuffer(part, np.int64) for part in (low, high, total))
        self.count, self._offsets = count, offsets

    def vectors(self) -> np.ndarray:
        size = len(self.low)
        kind = f"u{len(self._offsets) // (self.count * size)}"
        return np.frombuffer(self._offsets, kind).reshape(self.count, size) + self.low

    def assign(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of each vector, and the squared distance to it; the smaller number wins a tie."""
        numbers, values = contenders(self.low, self.high, centroids), self.vectors()
        apart = np.stack([np.einsum("ij,ij->i", gap, gap) for gap in (values - centroids[n] for n in numbers)])
        nearest = apart.argmin(axis=0)
        return numbers[nearest], apart[nearest, np.arange(self.count)]


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, Block]]:
    for row in range(batch.num_rows):
        ids = batch.column(0)[row].values
        yield ids, Block(*(batch.column(n)[row].as_py() for n in range(1, 5)), len(ids))


def cluster_figures(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Size, summed squared distance and summed components of each non-empty cluster."""
    size = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        inertia = [0] * len(centroids)
        for batch in batches:
            for _, block in _blocks(batch):
                cluster, apart = block.assign(centroids)
                present = np.unique(cluster)
                for n in present:
                    # Summed in two halves, as a block's sum can exceed a long.
                    own = apart[cluster == n]
                    inertia[n] += (int((own >> 31).sum()) << 31) + int((own & 0x7FFFFFFF).sum())
                    totals[n] += block.total if len(present) == 1 else block.vectors()[cluster == n].sum(axis=0)
                counts += np.bincount(cluster, minlength=len(centroids))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int32()), pa.array(counts[some]), pa.array([Decimal(inertia[n]) for n in some], pa.decimal128(38)),
             pa.array(totals[some].tolist(), pa.list_(pa.int64()))], names=["cluster", "count", "inertia", "total"])

    parts = blocks.mapInArrow(add_up, "cluster int, count long, inertia decimal(38,0), total array<long>")
    sums = parts.groupBy("cluster").agg(F.sum("count"), F.sum("inertia"), *[F.sum(F.col("total")[i]) for i in range(size)])
    return {row[0]: (row[1], int(row[2]), list(row[3:])) for row in sums.collect()}


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64) -> DataFrame:
    """k-means clusters of ``embeddings(vec_id, embedding)``, in whole numbers and so the same on every run.

    A component x counts as floor(64 * x), at most 2^27 either way.  Rows whose
    vector is NULL, has another number of components than ``size``, or holds a
    NULL, NaN or infinity are left out.  The first centroids are the vectors
    with the smallest SHA-256 of ``1:<vec_id>``; each round assigns every vector
    and moves each centroid to the floor of its vectors' mean.  A centroid
    without vectors stays.  Rows that repeat an id or a vector count each, a
    NULL vec_id is hashed last, and fewer rows than clusters give fewer clusters.

    * The vectors are stored once, in Hilbert order, as blocks with a min/max box.
    * In each round a block's box rules out the centroids that are nearest to
      none of its vectors; the others are compared exactly.
    * Only the centroids and their sums pass through the driver.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all, NULL beyond a long) and
    centroid_sha256 (of the final centroid's components, joined by commas).
    """
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    vectors = grid_vectors(embeddings, size)
    draw = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, size)
    blocks = blocks_in_hilbert_order(vectors, size)
    for _ in range(rounds):
        centroids = centroids.copy()
        for cluster, (count, _, total) in cluster_figures(blocks, centroids).items():
            centroids[cluster] = [part // count for part in total]
    inertia = {cluster: figures[1] for cluster, figures in cluster_figures(blocks, centroids).items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in _blocks(batch):
                cluster, apart = block.assign(centroids)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(apart)],
                                                 names=["vec_id", "cluster", "distance"])

    def fitting(value: int) -> int | None:
        return value if value <= LONG_MAX else None

    described = embeddings.sparkSession.createDataFrame(
        [(cluster, fitting(value), fitting(sum(inertia.values())), ",".join(map(str, centroids[cluster].tolist())))
         for cluster, value in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid string")
    return (blocks.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long")
            .join(F.broadcast(described), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                    F.sha2("centroid", 256).alias("centroid_sha256")))
