"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

Vectors are put into lists around centres fitted on a sample, and a query looks only into
the lists nearest to it.  Within a list, rotated vectors lie in blocks of columns.  After
each block the partial distance of a candidate, scaled up to all columns, is tested against
the distance of the worst neighbour found so far; a candidate that is almost surely
farther is given up, so most candidates cost a few columns only.

An inner product is turned into a distance by one more column: with every candidate padded to
the same length, and queries with zero, the largest inner product is the smallest distance.

A list that is large is dealt over many tiles, and each (query, tile) gives its best rows only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.common import read_table, staged

K = 20
# Vectors that fit the centres and the rotation's scale, in hash order of their ids.
SAMPLE_VECTORS = 20_000
MAX_LISTS = 1024
# Share of the lists that a query looks into, and the fewest.  Vectors without clusters, as random ones, need
# many lists for a recall above 0.9; a smaller share does for clustered ones.
PROBED_SHARE = 0.7
MIN_PROBED = 16
# Candidates and queries that meet in one tile at most, on average.
TILE_ROWS = 8192
TILE_QUERIES = 2048
# Columns per block, and how many standard errors a partial distance must be off before a candidate is given up.
COLUMNS = 16
ERRORS = 3.0


class Lists:
    """Centres and rotation fitted on a sample; ``longest`` is the greatest squared length of all vectors."""

    def __init__(self, sample: np.ndarray, longest: float, seed: int = 7):
        random = np.random.default_rng(seed)
        self.longest = longest
        padded = self.pad(sample)
        self.rotation = np.linalg.qr(random.normal(size=(padded.shape[1],) * 2))[0]
        rows = padded @ self.rotation
        n = int(min(MAX_LISTS, max(1, round(len(rows) ** 0.5 / 2))))
        self.centres = rows[random.choice(len(rows), n, replace=False)]
        for _ in range(8):
            near = self.nearest_lists(rows, 1)[:, 0]
            sums = np.zeros_like(self.centres)
            np.add.at(sums, near, rows)
            counts = np.bincount(near, minlength=n)
            self.centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
        self.probes = min(n, max(MIN_PROBED, int(PROBED_SHARE * n)))

    def pad(self, rows: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest - np.einsum("ij,ij->i", rows, rows), 0))
        return np.column_stack([rows, rest])

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Rotated candidates."""
        return self.pad(rows) @ self.rotation

    def aim(self, queries: np.ndarray) -> np.ndarray:
        """Rotated queries; their distance to a candidate falls as the inner product grows."""
        return queries @ self.rotation[:-1]

    def nearest_lists(self, rotated: np.ndarray, n: int) -> np.ndarray:
        far = np.einsum("ij,ij->i", self.centres, self.centres) - 2 * rotated @ self.centres.T
        return np.argpartition(far, n - 1, axis=1)[:, :n] if n < far.shape[1] else np.tile(np.arange(n), (len(rotated), 1))


def vectors_of(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(column), -1)


def scan(query: np.ndarray, rotated: np.ndarray, worst: float) -> np.ndarray:
    """Positions of the rows whose distance to the query may be at most ``worst``."""
    width = rotated.shape[1]
    alive, partial = np.arange(len(rotated)), np.zeros(len(rotated))
    for at in range(0, width, COLUMNS):
        block = rotated[alive, at:at + COLUMNS] - query[at:at + COLUMNS]
        partial = partial + np.einsum("ij,ij->i", block, block)
        seen = min(at + COLUMNS, width)
        # For a random rotation the part seen holds seen/width of the distance, give or take ERRORS/sqrt(seen).
        slack = (1 + ERRORS / seen ** 0.5) ** 2 if seen < width else 1 + 1e-9
        near = partial <= worst * seen / width * slack + 1e-9
        alive, partial = alive[near], partial[near]
    return alive


def search(vectors: DataFrame, is_query, k: int = K) -> DataFrame:
    """The ``k`` nearest rows of every row for which ``is_query`` holds, itself left out.

    ``vectors`` has vec_id and embedding.  Rows whose vector is NULL, empty, zero or has a NULL or
    non-finite component take no part, nor do those whose length differs from the most common one;
    rows with a NULL id neither.  Ties go to the smaller id.  A repeated row counts once.
    Returns query_id, rank from 1, vec_id and score, the inner product in double precision.
    """
    x = F.transform(F.col("embedding"), lambda v: v.cast("double"))
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.filter(F.col("vec_id").isNotNull() & fine).select(F.col("vec_id").cast("long"), x.alias("x"), F.size("embedding").alias("width"))
    width = rows.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if width is None:
        return empty
    rows = rows.filter(F.col("width") == width["width"]).select("vec_id", "x", is_query.alias("is_query")).distinct()
    longest = rows.agg(F.max(F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v))).first()[0]
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("x").toArrow()
    lists = Lists(vectors_of(sample["x"]), longest)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = vectors_of(batch["x"])
                own = pa.array(lists.nearest_lists(lists.place(x), 1)[:, 0].astype("i4"))
                probes = pa.array(list(lists.nearest_lists(lists.aim(x), lists.probes).astype("i4")), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["x"], batch["is_query"], own, probes],
                                                 ["vec_id", "x", "is_query", "list", "probes"])

    placed = staged(rows.mapInArrow(assign, "vec_id long, x array<double>, is_query boolean, list int, probes array<int>"))
    asked = placed.filter("is_query").select(F.col("vec_id").alias("query_id"), F.col("x").alias("asked"), F.explode("probes").alias("list"))
    # At most MAX_LISTS rows say over how many tiles each list and its queries are dealt.
    tiles = placed.groupBy("list").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("row_parts")).join(
        asked.groupBy("list").agg(F.ceil(F.count("*") / TILE_QUERIES).cast("int").alias("query_parts")), "list")
    tiles = F.broadcast(tiles)
    base = placed.join(tiles, "list").select(
        "list", F.pmod(F.xxhash64("vec_id"), "row_parts").alias("row_part"),
        F.explode(F.expr("sequence(0L, query_parts - 1L)")).alias("query_part"), "vec_id", "x")
    asked = asked.join(tiles, "list").select(
        "list", F.explode(F.expr("sequence(0L, row_parts - 1L)")).alias("row_part"),
        F.pmod(F.xxhash64("query_id"), "query_parts").alias("query_part"), "query_id", "asked")

    def meet(key, left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if left.num_rows and right.num_rows:
            left = left.sort_by("vec_id")
            ids, plain = left["vec_id"].to_numpy(), vectors_of(left["x"])
            rotated = np.asfortranarray(lists.place(plain))
            asking = vectors_of(right["asked"])
            turned = lists.aim(asking)
            first = min(len(ids), 4 * k)
            for query_id, query, q in zip(right["query_id"].to_pylist(), asking, turned):
                start = rotated[:first] - q
                start = np.sort(np.einsum("ij,ij->i", start, start))
                # One more than k, as the query may be among them.
                worst = start[k] if first > k else np.inf
                near = scan(q, rotated, worst)
                near = near[ids[near] != query_id]
                # Summed row by row, so that equal vectors have equal scores.
                scores = (plain[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                out += zip([query_id] * len(best), ids[near[best]].tolist(), scores[best].tolist())
        columns = zip(*out) if out else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    by = ["list", "row_part", "query_part"]
    found = base.groupBy(*by).cogroup(asked.groupBy(*by)).applyInArrow(meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
