"""N-gram Jaccard join: documents whose word shingles overlap almost entirely.

Two documents are linked when their sets of shingles have a Jaccard similarity of at
least the threshold; the result is the group that links connect.  No link is missed:

1. Shingles have one order for all documents, common ones last.  Two similar sets must
   share one of the first few shingles of that order, so only these are joined.
2. Documents that share such a shingle meet in tiles of similar size (a size band and the next).
3. In a tile, two bitmaps bound the overlap from above: every shingle flips one bit, so
   sets that differ in d shingles differ in at most d bits.  Pairs that pass a short bitmap
   are tested by longer ones, whose length follows the size of the set.
4. Pairs that pass are compared exactly, as arrays of shingles.

Equal sets are joined once.  To spare large groups of near copies all their pairs, each
document is first compared with the best connected one of its tiles, and afterwards only
with documents that are not in its group yet.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.common import read_table, release, staged
from landfall.llm.components import components
from landfall.llm.hashing import hashed_words, mixed, slices, windows
from landfall.llm.marks import marked, marks_of

SHINGLE_WORDS = 4
MIN_PERCENT = 85
# Slots in which common shingles are counted, and 64-bit words of a document's bitmap.
COMMON_BITS = 20
BITMAP_LONGS = 4
BITMAP = [f"bits{k}" for k in range(BITMAP_LONGS)]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; a shorter text is one shingle, an empty one has none."""
    words, bounds = hashed_words(texts, fold_case=True)
    found = windows(words, size)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= size:
            yield np.unique(found[first:last - size + 1])
        elif last > first:
            yield mixed(windows(words[first:last], last - first) + np.uint64(last - first))
        else:
            yield np.empty(0, "u8")


def bitmap_of(held: np.ndarray, bits: int) -> np.ndarray:
    """Bytes of a bitmap in which every shingle flips one bit; ``bits`` is a power of two."""
    return np.packbits((np.bincount((held & np.uint64(bits - 1)).astype("i8"), minlength=bits) & 1).astype("u1"))


def differing_bits(x: bytes, y: bytes) -> int:
    """In how many bits two bitmaps differ, the longer one folded to the length of the shorter."""
    short, long = sorted((np.frombuffer(x, "u1"), np.frombuffer(y, "u1")), key=len)
    return int(np.bitwise_count(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)))).sum())


def common_slots(docs: DataFrame, size: int) -> np.ndarray:
    """Which of 2**COMMON_BITS slots hold shingles that are frequent somewhere in the corpus."""
    shift = np.uint64(64 - COMMON_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COMMON_BITS, "i8")
        for batch in batches:
            for part in slices(batch["text"]):
                total += np.bincount((windows(hashed_words(batch["text"][part], True)[0], size) >> shift).astype("i8"), minlength=len(total))
        usual = total.mean()
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total > usual + 8 * usual ** 0.5 + 8))], ["slot"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "slot long").distinct().toArrow()
    common = np.zeros(1 << COMMON_BITS, bool)
    common[found["slot"].to_numpy()] = True
    return common


def profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, fingerprint of the set, first shingles in the common order, and bitmap of every document."""
    common, shift = common_slots(docs, size), np.uint64(64 - COMMON_BITS)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                counts, prints, firsts, bits, sketches = [], [], [], [], []
                for held in shingle_sets(batch["text"][part], size):
                    late = common[(held >> shift).astype("i8")]
                    n = len(held)
                    counts.append(n)
                    prints.append(hashlib.blake2b(held.tobytes(), digest_size=16).digest())
                    firsts.append(np.concatenate((held[~late], held[late]))[:n + -percent * n // 100 + 1 if n else 0].view("i8"))
                    bits.append(bitmap_of(held, 64 * BITMAP_LONGS).view("i8"))
                    sketches.append(bitmap_of(held, max(64, 1 << n.bit_length())).tobytes())
                bitmap = np.array(bits).reshape(-1, BITMAP_LONGS)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part], pa.array(counts, pa.int64()), pa.array(prints, pa.binary()), pa.array(firsts, pa.list_(pa.int64())),
                     pa.array(sketches, pa.binary()),
                     *(pa.array(np.ascontiguousarray(column)) for column in bitmap.T)], names)

    names = ["doc_id", "n_shingles", "print", "first", "sketch", *BITMAP]
    schema = "doc_id long, n_shingles long, print binary, first array<long>, sketch binary, " + ", ".join(f"{b} long" for b in BITMAP)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(describe, schema)


def _may_link(percent: int) -> Column:
    """Whether rows ``x`` and ``y`` can reach the threshold, by their sizes and bitmaps."""
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    differ = functools.reduce(Column.__add__, (F.bit_count(F.col(f"x.{b}").bitwiseXOR(F.col(f"y.{b}"))) for b in BITMAP))
    # |difference| = union - overlap <= (1 - t) / (1 + t) * (n + m) for linked sets.
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * differ <= (100 - percent) * (n + m))


def promising(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of ids whose sketches leave the threshold open."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch["n"].to_numpy() + batch["m"].to_numpy()
            differ = [differing_bits(x.as_py(), y.as_py()) for x, y in zip(batch["x"], batch["y"])]
            keep = (100 + percent) * np.array(differ, "i8") <= (100 - percent) * total
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    both = pairs.join(known.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n"), F.col("sketch").alias("x")), "a").join(
        known.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("m"), F.col("sketch").alias("y")), "b")
    return both.mapInArrow(test, "a long, b long")


def linked(pairs: DataFrame, known: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of ids whose sets meet the threshold exactly; ``known`` has their sketches."""
    pairs = staged(promising(pairs, known, percent))
    marks = marks_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), "id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(marked(batch["doc_id"].to_numpy(), marks)))
            for part in slices(batch["text"]):
                held = [x.view("i8") for x in shingle_sets(batch["text"][part], size)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][part], pa.array(held, pa.list_(pa.int64()))], ["id", "held"])

    rows = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    held = rows.mapInArrow(sets, "id long, held array<long>")
    both = pairs.join(held.select(F.col("id").alias("a"), F.col("held").alias("x")), "a").join(
        held.select(F.col("id").alias("b"), F.col("held").alias("y")), "b")
    overlap = F.size(F.array_intersect("x", "y"))
    counted = both.select("a", "b", overlap.alias("overlap"), (F.size("x") + F.size("y")).alias("total"))
    return counted.filter(100 * F.col("overlap") >= percent * (F.col("total") - F.col("overlap"))).select("a", "b").distinct()


def near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id its links reach.

    A text without words (or NULL) has no shingles and no links.  Rows with the same id count as one
    document that has all their links; a row without an id has no component.  An empty table gives
    an empty one.
    """
    every = staged(profiles(docs, size, percent))
    known = every.filter("doc_id is not null and n_shingles > 0")
    # Equal sets: the smallest id stands for all.
    ids = known.groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    alike = staged(known.join(ids, ["print", "doc_id"]).dropDuplicates(["print", "doc_id"]))
    same = known.select("doc_id", "print").join(alike.select(F.col("doc_id").alias("b"), "print"), "print").filter(
        "doc_id <> b").select(F.col("doc_id").alias("a"), "b")

    shared = alike.select("doc_id", "n_shingles", F.explode("first").alias("shingle")).withColumn(
        "held_by", F.count("*").over(Window.partitionBy("shingle"))).filter("held_by > 1")
    shared = staged(shared)
    band = F.floor(F.log(F.col("n_shingles")) / F.lit(-math.log(percent / 100)) + 1e-9).cast("int")
    centre = shared.groupBy("doc_id").agg(F.sum("held_by").alias("reach"))
    rows = staged(shared.join(centre, "doc_id").join(alike.drop("n_shingles", "first", "print", "sketch"), "doc_id").withColumn("band", band))
    release(shared)

    # Each document and the best connected one of its tiles, the most frequent such pair only.
    best = rows.groupBy("shingle").agg(F.max_by(F.struct("doc_id", "n_shingles", *BITMAP), F.struct("reach", "doc_id")).alias("best")).select("shingle", "best.*")
    near = rows.alias("x").join(best.alias("y"), "shingle").filter(F.col("x.doc_id") != F.col("y.doc_id")).filter(_may_link(percent))
    near = near.groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).agg(F.count("*").alias("n"))
    near = near.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))
    links = staged(linked(near, alike, docs, size, percent))

    # What is left: documents that meet in a tile and are in different groups.
    group = components(links)
    before = rows
    rows = staged(rows.join(group, rows["doc_id"] == group["node"], "left").withColumn(
        "own", F.coalesce("component", "doc_id")).drop("node", "component", "reach", "held_by"))
    release(before)
    several = rows.groupBy("shingle").agg(F.min("own").alias("low"), F.max("own").alias("high")).filter("low < high").select("shingle")
    left = staged(rows.join(several, "shingle"))
    release(rows)
    lower = left.withColumn("tile", F.explode(F.array(F.col("band"), F.col("band") + 1)))
    once = (F.col("y.band") < F.col("x.band")) | (F.col("x.doc_id") < F.col("y.doc_id"))
    met = left.alias("x").join(lower.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.band") == F.col("y.tile"))
                               & once & (F.col("x.own") != F.col("y.own")) & _may_link(percent))
    met = met.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    more = staged(linked(met, alike, docs, size, percent))
    release(left)

    group = components(links.unionByName(more).unionByName(same))
    return every.join(group, every["doc_id"] == group["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    Documents without words or without an id stay.
    """
    copies = near_copies(docs, size, percent).filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: the size of its shingle set and the group of near copies it is in."""
    return near_copies(read_table(spark, tables_dir, "documents"))
