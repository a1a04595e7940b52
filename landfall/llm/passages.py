"""Substring dedup: remove passages that stand earlier in the corpus.

A window of WINDOW words is a repeat when the same words start earlier, in a document with a
smaller id or further up in the same one.  Every word of a repeat goes; the first copy stays.

Comparing every window of a corpus with all others would shuffle a row per word.  So each
window is first known by its anchor, the least hash of the short phrases in it: equal windows have
equal anchors, and neighbouring windows mostly share theirs.  Anchors are counted, those that
recur are marked in a bitmap, and only windows with a marked anchor are compared in full.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.common import read_table, staged
from landfall.llm.hashing import hashed_words, slices, windows
from landfall.llm.marks import marked, marks_of

WINDOW = 20
PHRASE = 6
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _running(x: np.ndarray, width: int, best) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours."""
    have = 1
    while 2 * have <= width:
        x = best(x[:len(x) - have], x[have:])
        have *= 2
    return best(x[:len(x) - (width - have)], x[width - have:]) if width > have else x


def anchors(words: np.ndarray, bounds: np.ndarray, size: int = WINDOW, phrase: int = PHRASE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the windows inside one text, their anchors, and the anchor of every place that is one."""
    if len(words) < size:
        return np.empty(0, "i8"), np.empty(0, "u8"), np.empty(0, "u8")
    phrases, width = windows(words, phrase), size - phrase + 1
    least = _running(phrases, width, np.minimum)
    ends = np.repeat(bounds[1:], np.diff(bounds))[:len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + size <= ends)
    inside = np.zeros(len(least) + 2 * (width - 1), "u8")
    inside[starts + width - 1] = least[starts]
    # A place is an anchor when it is the least of some window around it: then the greatest of their anchors is its own.
    return starts, least[starts], phrases[_running(inside, width, np.maximum) == phrases]


def repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Starts of the windows that repeat an earlier one: doc_id, text_hash and the list ``starts``, for documents that have any."""
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                found, n = np.unique(anchors(*hashed_words(batch["text"][part]), size)[2], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view("i8")), pa.array(n)], ["anchor", "n"])

    recurring = texts.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1")
    marks = marks_of(recurring, "anchor")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                words, bounds = hashed_words(batch["text"][part])
                starts, least, _ = anchors(words, bounds, size)
                starts = starts[marked(least, marks)]
                row = np.searchsorted(bounds, starts, side="right") - 1
                same = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows(words, size)[starts].view("i8")), batch["doc_id"][part].take(same),
                     batch["text_hash"][part].take(same), pa.array((starts - bounds[row]).astype("i4"))],
                    ["words", "doc_id", "text_hash", "start"])

    found = texts.mapInArrow(spread, "words long, doc_id long, text_hash long, start int")
    # Rows equal in id and text stand for one document, so they rank alike.
    order = Window.partitionBy("words").orderBy(F.col("doc_id").asc_nulls_last(), "text_hash", "start")
    later = found.withColumn("place", F.rank().over(order)).filter("place > 1")
    return staged(later.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("start")).alias("starts")))


def _with_starts(docs: DataFrame, size: int) -> DataFrame:
    """``docs`` as the struct ``doc``, with the list ``starts`` or NULL."""
    found = repeats(docs, size).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "starts")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("_text"))
    return rows.join(found, (F.col("_text") == F.col("_hash")) & F.col("doc.doc_id").cast("long").eqNullSafe(F.col("_id")), "left")


def covered(n_words: int, starts, size: int) -> np.ndarray:
    """Which words stand in a window that begins at one of ``starts``."""
    change = np.zeros(n_words + 1, "i8")
    starts = np.asarray(starts, "i8")
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0


def cut_text(text: str, starts, size: int) -> str:
    """The text without the covered words and the white space before them."""
    places = [m.span() for m in _WORD.finditer(text)]
    gone = covered(len(places), starts, size)
    out, at = [], 0
    for k, (_, end) in enumerate(places):
        if not gone[k]:
            out.append(text[at:end])
        at = end
    return "".join(out)


def removals(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the SHA-256 of the words kept, joined by single spaces.

    A NULL text has no words.  Rows equal in id and text are one document and lose the same words; among
    different texts of one id the order is fixed but arbitrary.  Rows without an id come last.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts in zip(batch["doc_id"].to_pylist(), batch["text"], batch["starts"]):
                kept = words = (text.as_py() or "").encode().split()
                if starts.is_valid:
                    gone = covered(len(words), starts.values.to_numpy(), size).tolist()
                    kept = [w for w, g in zip(words, gone) if not g]
                rows.append((doc_id, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types, names = [pa.int64(), pa.int64(), pa.int64(), pa.string()], ["doc_id", "n_words", "n_removed", "kept_sha256"]
    rows = _with_starts(docs, size).select(F.col("doc.doc_id").cast("long").alias("doc_id"), F.col("doc.text").cast("string").alias("text"), "starts")
    return rows.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def without_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` (and ``n_chars`` counted anew); documents left without a word go."""

    @F.pandas_udf("string")
    def cut(text, starts):
        return text.combine(starts, lambda t, s: t if s is None else cut_text(t, s, size))

    rows = _with_starts(docs, size).withColumn("_cut", cut("doc.text", "starts"))
    new = {"text": F.col("_cut"), "n_chars": F.length("_cut").cast("long")}
    return rows.filter(F.col("starts").isNull() | F.col("_cut").rlike(r"[^\x20\x09-\x0D]")).select(
        *(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: how many of its words repeat an earlier passage, and a digest of the rest."""
    return removals(read_table(spark, tables_dir, "documents"))
