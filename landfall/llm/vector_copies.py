"""Near-duplicate vectors: all pairs whose cosine reaches a threshold, and the groups they form.

Vectors are scaled to length one and rounded to 8 bits.  They are packed into blocks, and any two
blocks that can hold a link meet in a tile, where one product of small integers estimates all
cosines.  Each vector carries the length of its rounding error, which bounds how far the estimate
can be off.  Where that leaves open whether pairs reach the threshold, their tile gets the vectors
in full precision and multiplies these pairs again.  No link is missed.

Blocks hold vectors of one region.  Two regions whose centres are so far apart that no
link can join them never meet, which spares most tiles where vectors are clustered.  For vectors
spread evenly, work grows with the square of their number, as for any exact comparison.

Equal vectors are compared once.  A tile returns, for each vector with links, their number and
one other vector of its group, so that large groups don't cost all their pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.llm.common import read_table, staged
from landfall.llm.components import components

MIN_COSINE = 0.9
# Components in a block; with 64 columns it holds 8192 vectors.
BLOCK_VALUES = 1 << 19
# Regions and vectors that fit their centres; both only decide which tiles can be spared.
MAX_REGIONS = 512
SAMPLE_VECTORS = 20_000
# Rows of a tile that are tested at once.
STRIP = 256


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that squares neither vanish nor overflow.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def region_centres(sample: np.ndarray, n: int) -> np.ndarray:
    centres = sample[np.linspace(0, len(sample) - 1, n).astype(int)]
    for _ in range(6):
        own = np.argmax(sample @ centres.T, axis=1)
        for c in np.unique(own):
            total = sample[own == c].sum(axis=0)
            if np.abs(total).max() > 1e-9:
                centres[c] = unit(total[None])[0]
    return centres


def rounded(x: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """8-bit integers, their scale, and the length of each row's rounding error."""
    scale = float(np.abs(x).max()) / 127
    small = np.rint(x / scale).astype("i1")
    error = x - small * scale
    return small, scale, np.sqrt(np.einsum("ij,ij->i", error, error))


class Groups:
    """Which of ``n`` items hang together; an item's group is named by its smallest member."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def join(self, items: np.ndarray) -> None:
        tops = items
        while (above := self.up[tops]).tolist() != tops.tolist():
            tops = above
        self.up[tops] = self.up[items] = tops.min()

    def tops(self) -> np.ndarray:
        while (above := self.up[self.up]).tolist() != self.up.tolist():
            self.up = above
        return self.up


def links_in_tile(sides: list[tuple[np.ndarray, float, np.ndarray]], weights: np.ndarray, threshold: float,
                  whole: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray] | None:
    """For the vectors of both sides in a row: the weight of all that they are linked to across, and a group each.

    A side is what ``rounded`` returns; a single one is compared with itself.  Without the ``whole``
    vectors, the result is None if rounding leaves a pair open.
    """
    own = len(sides) == 1
    (a, a_scale, a_error), (b, b_scale, b_error) = sides[0], sides[-1]
    shift = 0 if own else len(a)
    # |x.y - a.b| <= |x - a| |b| + |y - b|, where |b| <= 1 + |y - b|; sums of single precision are off by a little more.
    slack = a_error * (1 + b_error.max()) + b_error.max() + 1e-6 * a.shape[1]
    least, surely = ((threshold + sign * slack) / (a_scale * b_scale) for sign in (-1, 1))
    a, b = a.astype("f4"), np.ascontiguousarray(b.astype("f4").T)
    found, groups = np.zeros(len(weights), "i8"), Groups(len(weights))
    for at in range(0, len(a), STRIP):
        estimate = a[at:at + STRIP] @ b
        maybe = estimate >= least[at:at + STRIP, None].astype("f4")
        rows, columns = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
        if not len(rows):
            continue
        linked = maybe[np.ix_(rows, columns)]
        if whole is not None:
            linked = whole[0][at + rows] @ whole[-1][columns].T >= threshold
        elif (linked & (estimate[np.ix_(rows, columns)] < surely[at + rows, None])).any():
            return None
        if own:
            linked &= columns != (at + rows)[:, None]
        found[at + rows] += linked @ weights[shift + columns]
        if not own:
            found[shift + columns] += weights[at + rows] @ linked
        for row, hits in zip((at + rows).tolist(), linked):
            if hits.any():
                groups.join(np.append(shift + columns[hits], row))
    return found, groups.tops()


def near_copies(vectors: DataFrame, threshold: float = MIN_COSINE, block_values: int = BLOCK_VALUES) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id and kept.

    ``vectors`` has vec_id and embedding.  n_links counts the other vectors whose cosine with this one
    is at least ``threshold``; component_id is the smallest vec_id that links reach; kept is true where that is the vector itself.
    Vectors that are NULL, empty, zero or hold a NULL or non-finite component link with nothing, nor do
    those whose length differs from the most common one, and rows without an id.  Rows that repeat an
    id and its vector count once as a link.  An empty table gives an empty one.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    every = vectors.select(F.col("vec_id").cast("long"), x.alias("x"), F.coalesce(fine & F.col("vec_id").isNotNull(), F.lit(False)).alias("fine"))
    width = every.filter("fine").groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    block_rows = max(STRIP, block_values // width["width"])
    fine = F.col("fine") & (F.size("x") == width["width"])
    sample = every.filter(fine).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("x").toArrow()
    regions = min(MAX_REGIONS, len(sample), max(1, width["count"] // block_rows))
    centres = region_centres(unit(_matrix(sample["x"].combine_chunks())), regions)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                held = unit(_matrix(batch["x"]))
                near = held @ centres.T
                own = np.argmax(near, axis=1)
                angle = np.arccos(np.clip(near[np.arange(len(own)), own], -1, 1))
                # Adding zero makes -0.0 equal 0.0.
                prints = [hashlib.blake2b(row.tobytes(), digest_size=16).digest() for row in held + 0.0]
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array(prints, pa.binary()), pa.array(own.astype("i4")), pa.array(angle),
                     pa.array([row.tobytes() for row in held], pa.binary())], ["vec_id", "print", "region", "angle", "x"])

    described = staged(every.filter(fine).select("vec_id", "x").mapInArrow(
        describe, "vec_id long, print binary, region int, angle double, x binary"))
    # Equal vectors: the smallest id stands for all.
    alike = staged(described.select("vec_id", "print").distinct().groupBy("print").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    single = described.join(alike, (described["print"] == alike["print"]) & (described["vec_id"] == alike["first"])).select(
        "first", "copies", "region", "angle", "x").dropDuplicates(["first"])
    single = staged(single)

    # At most MAX_REGIONS rows: how many blocks each region has, and which others its links can reach.
    about = {r["region"]: r for r in single.groupBy("region").agg(F.count("*").alias("n"), F.max("angle").alias("angle")).collect()}
    parts = {c: -(-r["n"] // block_rows) for c, r in about.items()}
    begin = dict(zip(parts, np.cumsum([0, *parts.values()]).tolist()))
    between = np.arccos(np.clip(centres @ centres.T, -1, 1))
    reach = np.arccos(threshold) + 1e-6
    meets = {c: [(begin[d], begin[d] + parts[d] - 1) for d in parts if between[c, d] <= about[c]["angle"] + about[d]["angle"] + reach] for c in parts}
    of_region = vectors.sparkSession.createDataFrame(
        [(c, begin[c], parts[c], meets[c]) for c in parts], "region int, begin long, parts long, meets array<struct<low: long, high: long>>")

    def block(table: pa.Table) -> pa.Table:
        x = b"".join(table["x"].to_pylist())
        small, scale, error = rounded(np.frombuffer(x, "f8").reshape(-1, width["width"]))
        row = (table["block"][0].as_py(), table["meets"][0].as_py(), table["first"].to_pylist(), table["copies"].to_pylist(), small.tobytes(), scale, error.tolist(), x)
        return pa.table([pa.array([v], t) for v, t in zip(row, to_arrow_schema(block_type).types)], block_type.names)

    ranges = of_region.schema["meets"].dataType.simpleString()
    block_type = StructType.fromDDL(f"block long, meets {ranges}, ids array<long>, copies array<long>, small binary, scale double, error array<double>, x binary")
    dealt = single.join(F.broadcast(of_region), "region").select(
        (F.col("begin") + F.pmod(F.xxhash64("first"), "parts")).alias("block"), "meets", "first", "copies", "x")
    blocks = staged(dealt.groupBy("block").applyInArrow(block, block_type))

    def tiles(*columns: str) -> DataFrame:
        """Both blocks of every tile, with these columns."""
        other = blocks.select("block", *columns, F.explode("meets").alias("range")).select("*", F.explode(F.sequence("range.low", "range.high")).alias("other"))
        return other.select(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", *columns)

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        shaped = lambda column, kind: [np.frombuffer(x, kind).reshape(-1, width["width"]) for x in table[column].to_pylist()]
        ids, copies = (np.concatenate([np.array(v, "i8") for v in table[c].to_pylist()]) for c in ("ids", "copies"))
        sides = [*zip(shaped("small", "i1"), table["scale"].to_pylist(), map(np.array, table["error"].to_pylist()))]
        out = links_in_tile(sides, copies, threshold, shaped("x", "f8") if "x" in table.column_names else None)
        if out is None:
            return pa.table([[key[0].as_py()], [key[1].as_py()], pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64())], link_names)
        found, group = out
        held = np.flatnonzero(found)
        return pa.table([pa.nulls(len(held), pa.int64()), pa.nulls(len(held), pa.int64()), pa.array(ids[held]), pa.array(ids[group[held]]), pa.array(found[held])], link_names)

    link_names = ["low", "high", "a", "b", "n"]
    links = ", ".join(f"{c} long" for c in link_names)
    packed = ["ids", "copies", "small", "scale", "error"]
    linked = staged(tiles(*packed).groupBy("low", "high").applyInArrow(compare, links))
    left = tiles(*packed, "x").join(linked.filter("a is null").select("low", "high"), ["low", "high"], "left_semi")
    linked = staged(linked.filter("a is not null").unionByName(left.groupBy("low", "high").applyInArrow(compare, links)))
    counts = linked.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    group = components(linked.select("a", "b"))
    known = alike.join(counts, "first", "left").join(group, alike["first"] == group["node"], "left").select(
        "print", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "first").alias("component"))
    of_vector = described.select("vec_id", "print").distinct().join(known, "print").groupBy("vec_id").agg(
        F.max("n").alias("n"), F.min("component").alias("component"))
    out = every.select("vec_id").join(of_vector, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_copy_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with the number of its near copies and the group they form."""
    return near_copies(read_table(spark, tables_dir, "embeddings"))
