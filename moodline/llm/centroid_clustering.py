"""Exact k-means in whole numbers, with most distances never computed.

Each vector remembers its centroid, the second nearest one, and two bounds: it is
at most ``upper`` away from its centroid and at least ``lower`` from all others.
When centroids move, the bounds move with them, and a vector whose bounds still
part stays where it is.  Otherwise the search starts from the closer of its two
remembered centroids and looks at that one's neighbours in order of distance.  It
ends where a neighbour is too far away to be the nearest or second nearest, and
that limit shrinks with every closer centroid found.  Survivors are compared by
squared distances in integers, so that rounding never decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from moodline.session import cut_lineage

#: Components beyond this, in steps of 1 / 256, could make a squared distance pass 64 bits.
LARGEST = 1 << 27

#: Floating-point bounds are widened by this share, far more than their rounding errors.
SLACK = 1e-9

STATE = "id long, point array<int>, near int, second int, upper double, lower double"


def squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each point to the centroid in the same row."""
    apart = points - centroids
    return np.einsum("ij,ij->i", apart, apart)


class Centroids:
    """Centroids, the distances between them, and how far each has moved since the round before."""

    def __init__(self, points: np.ndarray, before: np.ndarray | None = None) -> None:
        self.points = points
        count = len(points)
        between = np.sqrt([squared(np.broadcast_to(p, points.shape), points).astype(float) for p in points]).reshape(count, count)
        self.order = np.argsort(between, axis=1, kind="stable")
        # A centroid is its own first neighbour, even where another equals it.
        self.order = np.array([[i, *row[row != i]] for i, row in enumerate(self.order)]).reshape(count, count)
        self.gaps = np.take_along_axis(between, self.order, axis=1) * (1 - SLACK)
        self.moved = np.zeros(count) if before is None else np.sqrt(squared(points, before).astype(float)) * (1 + SLACK)

    def farthest_other_move(self) -> np.ndarray:
        """For each centroid, the longest way that any other one went."""
        first = int(np.argmax(self.moved))
        out = np.full(len(self.moved), self.moved[first])
        out[first] = np.delete(self.moved, first).max(initial=0.0)
        return out

    def assign(self, points: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, ...]:
        """near, second, upper and lower after the move."""
        if len(self.points) == 1:
            return np.zeros_like(near), np.zeros_like(near), np.full_like(upper, np.inf), np.full_like(lower, np.inf)
        near, second = near.copy(), second.copy()
        upper, lower = upper + self.moved[near], lower - self.farthest_other_move()[near]
        safe = np.maximum(lower, self.gaps[:, 1][near] / 2)
        at = np.flatnonzero(upper >= safe)
        own = squared(points[at], self.points[near[at]])
        upper[at] = np.sqrt(own.astype(float)) * (1 + SLACK)
        open_ = upper[at] >= safe[at]
        at, own = at[open_], own[open_]
        self._search(points[at], at, own, near, second, upper, lower)
        return near, second, upper, lower

    def _search(self, points: np.ndarray, at: np.ndarray, own: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Write the two nearest centroids of the given vectors, and their distances, at ``at``."""
        a, b, b_apart = near[at], second[at], squared(points, self.points[second[at]])
        swap = (b_apart < own) | ((b_apart == own) & (b < a))
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        own, b_apart = np.where(swap, b_apart, own), np.where(swap, own, b_apart)
        start, to_start = a.copy(), np.sqrt(own.astype(float))
        going = np.arange(len(at))
        for rank in range(1, len(self.points)):
            reach = (to_start[going] + np.sqrt(b_apart[going].astype(float))) * (1 + SLACK)
            going = going[self.gaps[start[going], rank] <= reach]
            if not len(going):
                break
            c = self.order[start[going], rank]
            apart = squared(points[going], self.points[c])
            first = (apart < own[going]) | ((apart == own[going]) & (c < a[going]))
            next_ = ~first & (c != a[going]) & ((apart < b_apart[going]) | ((apart == b_apart[going]) & (c < b[going])))
            won = going[first]
            b[won], b_apart[won] = a[won], own[won]
            a[won], own[won] = c[first], apart[first]
            b[going[next_]], b_apart[going[next_]] = c[next_], apart[next_]
        near[at], second[at] = a, b
        upper[at], lower[at] = np.sqrt(own.astype(float)) * (1 + SLACK), np.sqrt(b_apart.astype(float)) * (1 - SLACK)


def _points(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _assigned(state: DataFrame, centroids: Centroids) -> DataFrame:
    size = centroids.points.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("near", "second", "upper", "lower")]
            found = centroids.assign(_points(batch, size), *held)
            columns = [batch.column("id"), batch.column("point"), *(pa.array(x, pa.int32()) for x in found[:2]), *(pa.array(x) for x in found[2:])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "point", "near", "second", "upper", "lower"])

    return state.mapInArrow(run, STATE)


def _with_distance(state: DataFrame, centroids: Centroids) -> DataFrame:
    size = centroids.points.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near")
            apart = squared(_points(batch, size), centroids.points[near.to_numpy()])
            yield pa.RecordBatch.from_arrays([batch.column("id"), near, pa.array(apart)], ["id", "cluster", "distance"])

    return state.mapInArrow(run, "id long, cluster int, distance long")


def whole_points(vectors: DataFrame, size: int, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """id and point (components in steps of 1 / 256, rounded down) of the vectors that can be compared."""
    fits = (F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST // 256, F.lit(False)))
    point = F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("int"))
    return vectors.where(fits).select(F.col(vector_id).cast("long").alias("id"), point.alias("point"))


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, seed: str = "2:", vector_id: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's id, cluster and squared distance to its centroid; and the centroids.

    Vectors that have not ``size`` components, or have one that is null, not
    finite or not below 524,288 either way, give no row.  The first centroids are
    the vectors whose ids have the smallest SHA-256 after ``seed``; there are
    fewer than ``clusters`` where there are fewer vectors.  Each round assigns all
    vectors (ties: to the smaller number) and moves every centroid to the mean of
    its vectors, rounded down; an empty one stays.  Repeated rows count each
    time.  Rows without an id are assigned as well, and are the last to become centroids.
    """
    points = whole_points(vectors, size, vector_id, vector)
    rank = F.sha2(F.concat(F.lit(seed), F.col("id").cast("string")), 256)
    first = points.orderBy(rank.asc_nulls_last(), "point").limit(clusters).collect()
    places = np.array([row.point for row in first], dtype=np.int64).reshape(-1, size)
    if not len(places):
        return points.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), places
    now = Centroids(places)
    unknown = (F.lit(0).alias("near"), F.lit(min(1, len(places) - 1)).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(float("-inf")).alias("lower"))
    state, held = points.select("id", "point", *unknown), None
    for _ in range(rounds):
        # Kept on the executors' disks; what a lost executor held is computed again from the vectors.
        state = _assigned(state, now).persist(StorageLevel.DISK_ONLY)
        sums = state.groupBy("near").agg(F.count("*").alias("n"), *(F.sum(F.col("point")[i]).alias(f"s{i}") for i in range(size))).collect()
        if held is not None:
            held.unpersist()
        held, places = state, now.points.copy()
        for near, count, *total in sums:
            places[near] = [t // count for t in total]
        now = Centroids(places, now.points)
    found = cut_lineage(_with_distance(_assigned(state, now), now))
    if held is not None:
        held.unpersist()
    return found, places


def with_inertia(found: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds each cluster's sum of distances, the sum of all, and a digest of the centroid (null where a sum passes 64 bits)."""
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    named = found.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38, 0)")).alias("exact"))
    total = sums.agg(F.sum("exact").alias("all"))
    of_cluster = sums.join(named, "cluster").crossJoin(total)
    as_long = {"cluster_inertia": F.expr("try_cast(exact as long)"), "inertia": F.expr("try_cast(`all` as long)")}
    # One row for each centroid.
    return found.join(F.broadcast(of_cluster.withColumns(as_long).drop("exact", "all")), "cluster")
