"""Ranked lexical search: the best documents of a whole corpus for many queries at once.

An index holds documents in blocks.  A block is a matrix of bits with one column per document; a
document sets some bits for each of its terms, and more for each level of frequency that the term reaches.  The rows
that belong to a query's term show at once which documents may hold it, and how often at most, for
a bit can also be set by another term.  Weighted by the terms' weights, these rows add up to
upper bounds of all scores.

The documents with the highest bounds are scored first, which gives each query a score that
its last result must reach.  Then every document whose bound reaches it is scored exactly, from its text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.common import read_table, staged
from landfall.llm.hashing import NOT_ALPHANUMERIC, hashed_words, mixed, slices

RESULTS = 50
# Queries answered in one pass; more of them take more passes.
QUERIES_AT_ONCE = 2000
# Documents of a block, bits per key and how many of them a key sets; a very long text has fewer bits, which makes its bounds less tight.
BLOCK_DOCS = 256
BITS_PER_KEY = 16
BITS_SET = 4
MAX_BITS = 1 << 20
# A term that occurs n times has a key for each level up to n.
LEVELS = [1, 2, 3, 5, *(2**k + 1 for k in range(3, 40))]
# Sums of single precision stay within this factor.
ROUNDING = 1.001

BLOCK_SCHEMA = "ids array<long>, lengths array<long>, held binary, terms array<int>, counts array<int>"


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hashed_words(texts, fold_case=True, between=NOT_ALPHANUMERIC)


def places(terms: np.ndarray, level: int, bits: int) -> list[np.ndarray]:
    """The rows that a term's key for a level sets in a matrix with ``bits`` rows."""
    key = mixed(terms + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    step = key >> np.uint64(32) | np.uint64(1)
    return [(key + np.uint64(k) * step & np.uint64(bits - 1)).astype("i8") for k in range(BITS_SET)]


def positions(sorted_terms: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` stand in ``sorted_terms``, and where."""
    if not len(sorted_terms):
        return np.empty(0, "i8"), np.empty(0, "i8")
    at = np.minimum(np.searchsorted(sorted_terms, terms), len(sorted_terms) - 1)
    held = np.flatnonzero(sorted_terms[at] == terms)
    return held, at[held]


def index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Blocks of documents that have terms: their ids and lengths, and the matrix of bits.

    ``terms`` are sorted hashes; some blocks also say how many documents hold them, so that these
    numbers add up over all blocks.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                ids, lengths, keys, frequency = batch["doc_id"][part].to_pylist(), [], [], np.zeros(len(terms), "i4")
                found, bounds = term_hashes(batch["text"][part])
                for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    own, times = np.unique(found[first:last], return_counts=True)
                    lengths.append(last - first)
                    keys.append((own, times))
                    frequency[positions(terms, own)[1]] += 1
                # Documents of similar size share a block.
                wanted = [BITS_PER_KEY * sum(int((times >= n).sum()) for n in LEVELS[:5]) for _, times in keys]
                sizes = np.array([min(MAX_BITS, max(64, 1 << n.bit_length())) for n in wanted])
                rows = []
                for bits in np.unique(sizes).tolist():
                    members = [k for k in np.flatnonzero(sizes == bits).tolist() if lengths[k]]
                    for at in range(0, len(members), BLOCK_DOCS):
                        held = members[at:at + BLOCK_DOCS]
                        matrix = np.zeros((bits, len(held)), bool)
                        for column, k in enumerate(held):
                            own, times = keys[k]
                            for level, least in enumerate(LEVELS):
                                own = own[times >= least]
                                times = times[times >= least]
                                if not len(own):
                                    break
                                for row in places(own, level, bits):
                                    matrix[row, column] = True
                        rows.append(([ids[k] for k in held], [lengths[k] for k in held], np.packbits(matrix, axis=1).tobytes(), [], []))
                if rows:
                    seen = np.flatnonzero(frequency)
                    rows[0] = (*rows[0][:3], seen.tolist(), frequency[seen].tolist())
                    types = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32())]
                    # One block at a time, as a block can have megabytes.
                    for row in rows:
                        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], ["ids", "lengths", "held", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(build, BLOCK_SCHEMA)


class Queries:
    """Queries ready for scoring: each one's terms, and the weights that the corpus gives them."""

    def __init__(self, terms: np.ndarray, owners: list, members: list[np.ndarray], n_docs: int, n_words: int, frequency: np.ndarray):
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) if df else 0 for df in frequency], "i8")
        useful = np.flatnonzero(weights)
        place = np.full(len(terms), -1)
        place[useful] = np.arange(len(useful))
        self.terms, self.weights = terms[useful], weights[useful]
        self.n_docs, self.n_words = n_docs, n_words
        kept = [(owner, own[own >= 0]) for owner, own in ((owner, place[m]) for owner, m in zip(owners, members)) if (own >= 0).any()]
        self.owners = [owner for owner, _ in kept]
        self.members = [own for _, own in kept]
        # Numbers of the terms of all queries in a row, and where each query's begin.
        self.flat = np.concatenate(self.members) if kept else np.empty(0, "i8")
        self.starts = np.cumsum([0, *map(len, self.members)])[:-1]

    def shrink(self, length: int) -> int:
        """How much a document's length lowers the weight of its terms."""
        return 50 + 50 * length * self.n_docs // self.n_words

    def bounds(self, lengths: np.ndarray, held: bytes) -> np.ndarray:
        """For every query and document of a block, a score that the true one does not exceed."""
        # Rounding down takes less than 1 from the true value.
        shrink = np.maximum(50, 49 + 50.0 * lengths * self.n_docs / self.n_words)
        matrix = np.frombuffer(held, "u1").reshape(-1, -(-len(lengths) // 8))
        most = np.zeros((len(self.terms), len(lengths)), "f4")
        rows, before = np.arange(len(self.terms)), np.zeros(len(lengths))
        shown = None
        for level in range(len(LEVELS) - 1):
            for place in places(self.terms[rows], level, len(matrix)):
                shown = matrix[place] if shown is None else shown & matrix[place]
            some = shown.any(axis=1)
            rows, shown = rows[some], shown[some]
            if not len(rows):
                break
            times = LEVELS[level + 1] - 1.0
            gain = 1e9 * times / (1000 * times + 20 * shrink)
            most[rows] += np.unpackbits(shown, axis=1, count=len(lengths)) * (gain - before).astype("f4")
            before = gain
        most *= self.weights[:, None].astype("f4")
        return np.add.reduceat(most[self.flat], self.starts, axis=0) * np.float32(ROUNDING)

    def score(self, found: np.ndarray, asked: list[int]) -> list[int]:
        """Exact scores of a document, given as its terms, for the queries with these numbers."""
        own, times = np.unique(found, return_counts=True)
        held, at = positions(self.terms, own)
        shrink, value = self.shrink(len(found)), [0] * len(self.terms)
        for k, n in zip(at.tolist(), times[held].tolist()):
            value[k] = int(self.weights[k]) * (1_000_000_000 * n // (1000 * n + 20 * shrink))
        return [sum(value[t] for t in self.members[q].tolist()) for q in asked]


def highest_bounds(blocks: DataFrame, queries, k: int) -> DataFrame:
    """``query`` and ``doc_id`` of at least the ``k`` documents with the highest bounds."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(queries.value.owners)
        top, of = np.zeros((n, k), "f4"), np.zeros((n, k), "i8")
        for batch in batches:
            for ids, lengths, held in zip(*(batch[c].to_pylist() for c in ("ids", "lengths", "held"))):
                bounds = np.hstack([top, queries.value.bounds(np.array(lengths), held)])
                every = np.hstack([of, np.broadcast_to(np.array(ids), (n, len(ids)))])
                order = np.argpartition(-bounds, k - 1, axis=1)[:, :k]
                top, of = np.take_along_axis(bounds, order, 1), np.take_along_axis(every, order, 1)
        query, at = np.nonzero(top)
        yield pa.RecordBatch.from_arrays([pa.array(query.astype("i4")), pa.array(of[query, at]), pa.array(top[query, at])], ["query", "doc_id", "bound"])

    found = blocks.select("ids", "lengths", "held").mapInArrow(best, "query int, doc_id long, bound float")
    order = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k).select("query", "doc_id")


def not_excluded(blocks: DataFrame, queries, least: np.ndarray) -> DataFrame:
    """``query`` and ``doc_id`` wherever a document's bound reaches the query's least score."""

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, lengths, held in zip(*(batch[c].to_pylist() for c in ("ids", "lengths", "held"))):
                query, at = np.nonzero(queries.value.bounds(np.array(lengths), held) >= least[:, None])
                yield pa.RecordBatch.from_arrays([pa.array(query.astype("i4")), pa.array(np.array(ids, "i8")[at])], ["query", "doc_id"])

    return blocks.select("ids", "lengths", "held").mapInArrow(reach, "query int, doc_id long")


def exact_scores(docs: DataFrame, pairs: DataFrame, queries) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of the pairs with a score above 0."""

    def rescore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                out: list[tuple[int, int, int]] = []
                found, bounds = term_hashes(batch["text"][part])
                for doc_id, asked, first, last in zip(batch["doc_id"][part].to_pylist(), batch["asked"][part].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    out += [(q, doc_id, s) for q, s in zip(asked, queries.value.score(found[first:last], asked)) if s > 0]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else ([], [], []), (pa.int32(), pa.int64(), pa.int64()))],
                                                 ["query", "doc_id", "score"])

    # A document has at most QUERIES_AT_ONCE queries, on average over the passes.
    asked = pairs.groupBy("doc_id").agg(F.collect_set("query").alias("asked"))
    return docs.join(asked, "doc_id").select("doc_id", "text", "asked").mapInArrow(rescore, "query int, doc_id long, score long")


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = RESULTS, at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: item_id, rank from 1, doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Terms are runs of letters, digits and
    non-ASCII characters, with A-Z lower-cased, compared by 64-bit hashes.  Only scores above 0 count, and ties go to the smaller
    doc_id.  A NULL or empty text has no terms: such a document is never found, and such an item finds
    nothing.  Rows with the same item_id (or without one) are one item with the terms of all; repeated documents are ranked
    each; documents without an id take no part.  Without items or documents the result is empty.
    """
    spark = docs.sparkSession
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    item_id = f"item_id {items.schema['item_id'].dataType.simpleString()}"
    out = spark.createDataFrame([], f"{item_id}, rank int, doc_id long, score long")
    passes = -(-items.select("item_id").distinct().count() // at_once)
    for n in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).select("item_id", F.col("text").cast("string"))

        def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found, bounds = term_hashes(batch["text"])
                own = [np.unique(found[a:b]).view("i8") for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(own, pa.list_(pa.int64()))], ["item_id", "terms"])

        of_item: dict = {}
        for r in part.mapInArrow(terms_of, f"{item_id}, terms array<long>").collect():
            of_item.setdefault(r["item_id"], []).append(np.array(r["terms"], "i8").view("u8"))
        members = [np.unique(np.concatenate(v)) for v in of_item.values()]
        terms = np.unique(np.concatenate([np.empty(0, "u8"), *members]))

        blocks = staged(index(docs, terms))
        n_docs, n_words = blocks.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, v: a + v))).first()
        frequency = np.zeros(len(terms), "i8")
        for r in blocks.select(F.explode(F.arrays_zip("terms", "counts")).alias("x")).groupBy("x.terms").agg(F.sum("x.counts").alias("n")).collect():
            frequency[r["terms"]] = r["n"]
        queries = Queries(terms, list(of_item), [np.searchsorted(terms, m) for m in members], n_docs or 0, n_words or 0, frequency)
        if not queries.owners:
            continue
        shared = spark.sparkContext.broadcast(queries)
        first = _best(exact_scores(docs, highest_bounds(blocks, shared, k), shared), k)
        least = np.ones(len(queries.owners), "f8")
        for r in first.filter(F.col("rank") == k).collect():
            least[r["query"]] = r["score"]
        scores = exact_scores(docs, staged(not_excluded(blocks, shared, least)), shared)
        names = spark.createDataFrame([*enumerate(queries.owners)], f"query int, {item_id}")
        out = out.unionByName(_best(scores, k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return out


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
