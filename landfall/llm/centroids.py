"""Centroid clustering of vectors, with exact integer distances.

In each round every vector goes to its nearest centroid, and centroids move to the mean of
their vectors.  The centroids form a vantage-point tree: a node holds one centroid, and the
ranges of distances from it to the centroids of its two branches.  Such a range and the
distance of a vector to the node bound the vector's distance to a whole branch from below.  Each vector looks at
its most promising branch first and stops when no branch can hold a centroid at most as far as
its best one, so ties are seen and go to the smaller number.

The tree is small and goes to all tasks; each task returns one sum per centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import read_table, staged

CENTROIDS = 40
ROUNDS = 5
WIDTH = 64
SCALE = 256
# Larger components would take squared distances beyond 64 bits.
LARGEST = 1 << 27
# Vectors that look through the tree together.
BATCH = 4096


class Tree:
    """Vantage-point tree over the rows of ``centroids``; node k's branches are ``inner[k]`` and ``outer[k]``, or -1."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.number: list[int] = []
        self.branches: list[list[int]] = []
        self.ranges: list[list[tuple[float, float]]] = []
        if len(centroids):
            self._grow(np.arange(len(centroids)))
        self.number, self.branches, self.ranges = np.array(self.number, "i8"), np.array(self.branches, "i8"), np.array(self.ranges, "f8")

    def _grow(self, members: np.ndarray) -> int:
        node, vantage, rest = len(self.number), members[0], members[1:]
        self.number.append(int(vantage))
        self.branches.append([-1, -1])
        self.ranges.append([(0.0, 0.0), (0.0, 0.0)])
        away = np.sqrt(((self.centroids[rest] - self.centroids[vantage]) ** 2).sum(axis=1).astype("f8"))
        order = np.argsort(away, kind="stable")
        for side, part in enumerate(np.array_split(order, 2)):
            if len(part):
                self.ranges[node][side] = (away[part].min(), away[part].max())
                self.branches[node][side] = self._grow(rest[part])
        return node

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of every row of ``x``."""
        best = np.full(len(x), np.iinfo("i8").max)
        found = np.full(len(x), len(self.centroids))
        # Lower bounds of the branches that each vector may still enter.
        bound = np.full((len(x), len(self.number)), np.inf)
        bound[:, 0] = 0
        at = np.arange(len(x))
        while len(at):
            node = np.argmin(bound[at], axis=1)
            low = bound[at, node]
            # Bounds are rounded, so the radius is wider by a little; a branch as far as the best is entered.
            near = (low <= np.sqrt(best[at]) * (1 + 1e-9) + 1e-6) & (low < np.inf)
            at, node, low = at[near], node[near], low[near]
            bound[at, node] = np.inf
            number = self.number[node]
            squared = ((x[at] - self.centroids[number]) ** 2).sum(axis=1)
            nearer = (squared < best[at]) | ((squared == best[at]) & (number < found[at]))
            best[at[nearer]], found[at[nearer]] = squared[nearer], number[nearer]
            distance = np.sqrt(squared)
            for side in (0, 1):
                branch = self.branches[node, side]
                has = branch >= 0
                nearest, farthest = self.ranges[node[has], side].T
                bound[at[has], branch[has]] = np.maximum(low[has], np.maximum(nearest - distance[has], distance[has] - farthest))
        return found, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """vec_id and ``x``, the vector as integers, of every vector that takes part."""
    scaled = F.transform("embedding", lambda v: v.cast("double") * scale)
    fits = F.forall(scaled, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST))
    return vectors.filter((F.size("embedding") == width) & fits).select(
        F.col("vec_id").cast("long"), F.transform(scaled, lambda v: F.floor(v)).alias("x"))


def clusters(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 2, width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """One row per vector: vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256.

    ``vectors`` has vec_id and embedding.  Components are taken as floor(scale * component).  Vectors
    of another length than ``width``, and those that hold a NULL, a non-finite component or one that exceeds 2**27
    once scaled, take no part and have no row.  The first centroids are the ``k`` vectors with the smallest
    sha256 of "seed:vec_id", equal ones by their components; with fewer vectors, there are fewer centroids.
    Repeated rows count each.  An empty table gives an empty one.
    """
    spark = vectors.sparkSession
    rows = staged(whole_vectors(vectors, width, scale))
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(start.asc_nulls_last(), "x").limit(k).select("x").collect()
    centroids = np.array([r["x"] for r in first], "i8").reshape(-1, width)

    for _ in range(rounds if len(centroids) else 0):
        tree = spark.sparkContext.broadcast(Tree(centroids))

        def add_up(batches: Iterator[pa.RecordBatch], tree=tree) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(len(tree.value.centroids), "i8"), np.zeros_like(tree.value.centroids)
            for batch in batches:
                for at in range(0, batch.num_rows, BATCH):
                    x = _matrix(batch["x"][at:at + BATCH], width)
                    own = tree.value.nearest(x)[0]
                    count += np.bincount(own, minlength=len(count))
                    np.add.at(total, own, x)
            held = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(count[held]), pa.array(list(total[held]), pa.list_(pa.int64()))],
                                             ["cluster", "n", "total"])

        sums = rows.select("x").mapInArrow(add_up, "cluster long, n long, total array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[j]) for j in range(width))).alias("total"))
        # One row per centroid.
        for r in sums.collect():
            centroids[r["cluster"]] = np.array(r["total"], "i8") // r["n"]
        tree.unpersist()

    tree = spark.sparkContext.broadcast(Tree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                own, squared = tree.value.nearest(_matrix(batch["x"][at:at + BATCH], width))
                yield pa.RecordBatch.from_arrays([batch["vec_id"][at:at + BATCH], pa.array(own.astype("i4")), pa.array(squared)],
                                                 ["vec_id", "cluster", "distance"])

    placed = staged(rows.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c in sorted(inertia)]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector with 64 components, and how far it is from the centroid."""
    return clusters(read_table(spark, tables_dir, "embeddings"))
