"""Packing documents into sequences of a fixed number of tokens.

Each document becomes tokens and an end mark.  Only documents longer than a sequence
are cut.  The pieces are packed by minimum bin slack: the longest piece left opens a
sequence, a subset-sum over the lengths still available finds the fullest combination
that fits the rest, and these pieces are removed.  The subset-sum is a bitset in which
bit n says that n tokens can be reached.

Pieces are packed in groups of bounded size, each in one task; more data means more groups.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import read_table, staged
from landfall.llm.hashing import slices

CAPACITY = 2048
VOCABULARY = "word_bpe_49k.json"
END_ID = 0
# Pieces packed together in one task.
GROUP_PIECES = 50_000
# Bytes of words and ids that a Python process remembers, and what each word takes besides.
CACHED_BYTES = 40_000_000
WORD_BYTES = 150
# Bytes of text cut into words at once; each word is an object many times its size.
SLICE_BYTES = 500_000
# Words that the whole tokenizer takes at once.
BATCH_WORDS = 1000
# The vocabulary writes each byte as a printable character: these as they are, the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))}

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


# A part of a text as the vocabulary cuts it (SPLIT below), made of lower-case letters of UTF-8 up to U+00FF or of ASCII marks.
_LETTERS = rb"[a-z]++(?:\xc3[\x9f-\xb6\xb8-\xbf][a-z]*+)*+|(?:\xc3[\x9f-\xb6\xb8-\xbf][a-z]*+)++"
_PART = rb"(?>" + _LETTERS + rb"|[0-9]|'(?:[stmd]|re|ve|ll)|[!-/:-@\[-`{-~]+)"


class WordIds:
    """Token ids of texts as little-endian 32-bit numbers.

    The vocabulary drops white space and never joins characters across it, so a text's ids
    are its words' ids in a row, and each different word is looked up once.  It ignores case,
    but for special tokens, which start with a mark.

    It also cuts words into parts that never join.  Plain parts are found here, and new ones need
    only the vocabulary's model; from any other character on, the rest of a word takes the whole tokenizer.
    """

    MARK = b"<|"
    SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    PART = re.compile(_PART)
    # A part is only sure if no character follows that could belong to it.
    PARTS = re.compile(_PART + rb"(?![\x00-\x08\x0e-\x1f\x7f-\xff])|[^ \t\n\x0b\f\r]+")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        steps = (json.loads(definition).get("pre_tokenizer") or {}).get("pretokenizers", [])
        self.has_parts = [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["pattern"] == {"Regex": self.SPLIT}
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        raw = [(t or "").encode() for t in texts]
        split = [t.split() if self.MARK in t else self.PARTS.findall(t.lower()) if self.has_parts else t.lower().split() for t in raw]
        if self.held > CACHED_BYTES:
            self.known.clear()
            self.held = 0
        others = []
        for word in set().union(*split).difference(self.known):
            if self.has_parts and self.PART.fullmatch(word):
                part = word.decode() if word.isascii() else word.decode("latin-1").translate(BYTE_CHARACTERS)
                self._keep(word, [t.id for t in self.model.tokenize(part)])
            else:
                others.append(word)
        for at in range(0, len(others), BATCH_WORDS):
            batch = others[at:at + BATCH_WORDS]
            for word, found in zip(batch, self.tokenizer.encode_batch([w.decode() for w in batch], add_special_tokens=False)):
                self._keep(word, found.ids)
        return [b"".join(map(self.known.__getitem__, w)) for w in split]

    def _keep(self, word: bytes, ids: list[int]) -> None:
        self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
        self.held += len(word) + 4 * len(ids) + WORD_BYTES


@functools.lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The tokenizer of this process, shared by the tasks that run in it one after another."""
    return WordIds(definition)


def tokenize(docs: DataFrame, definition: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document.

    ``definition`` is the tokenizer's JSON text.  A NULL text is an empty one: a single piece with
    only the end mark.  ``with_ids`` adds the tokens themselves as little-endian 32-bit numbers.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(definition)
        for batch in batches:
            for part in slices(batch["text"], SLICE_BYTES):
                rows = []
                ids_of = words.encode(batch["text"][part].to_pylist())
                for doc_id, ids in zip(batch["doc_id"][part].to_pylist(), ids_of):
                    view = memoryview(ids + end)
                    for piece, at in enumerate(range(0, len(view), 4 * capacity)):
                        held = view[at:at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(held) // 4, zlib.crc32(held), *([bytes(held)] if with_ids else [])))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names[:len(rows[0])])

    schema = PIECE_SCHEMA + (", ids binary" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def fullest(room: int, lengths: list[int], counts: list[int]) -> list[int]:
    """Lengths whose sum comes nearest to ``room`` from below; ``lengths`` is sorted, counts[n] pieces of length n are left."""
    reach, steps, goal = 1, [], 1 << room
    for k in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[k]
        for _ in range(min(counts[length], room // length)):
            more = (reach | reach << length) & (2 * goal - 1)
            if more == reach:
                break
            steps.append((length, reach))
            reach = more
        if reach & goal:
            break
    at, used = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> at & 1:
            used.append(length)
            at -= length
    return used


def fill(sizes: list[int], capacity: int) -> list[list[int]]:
    """Positions in ``sizes`` of the pieces of each sequence."""
    at: list[list[int]] = [[] for _ in range(capacity + 1)]
    for k in range(len(sizes) - 1, -1, -1):
        at[sizes[k]].append(k)
    counts = [len(x) for x in at]
    lengths = [n for n in range(1, capacity + 1) if counts[n]]
    bins = []

    def take(length: int) -> int:
        counts[length] -= 1
        if not counts[length]:
            lengths.pop(bisect_right(lengths, length) - 1)
        return at[length].pop()

    while lengths:
        first = lengths[-1]
        bins.append([take(first)])
        if first < capacity:
            bins[-1] += [take(n) for n in fullest(capacity - first, lengths, counts)]
    return bins


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    Repeated pieces are packed each, and an empty table gives an empty one.  Columns that already have these names are replaced.
    Only row numbers and lengths are grouped; what else the pieces hold is joined to their places.
    """
    # Half of the bytes of a token are zero, which zstd nearly removes.
    pieces = staged(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "zstd")
    groups = max(1, -(-pieces.count() // group_pieces))

    def place(table: pa.Table) -> pa.Table:
        sizes = table["length"].to_pylist()
        sequence, offset = np.empty(len(sizes), "i8"), np.empty(len(sizes), "i8")
        group = table["_group"][0].as_py()
        for n, held in enumerate(fill(sizes, capacity)):
            sequence[held] = group << 40 | n
            offset[held] = np.cumsum([0, *(sizes[k] for k in held[:-1])])
        return pa.table([table["_row"], pa.array(sequence), pa.array(offset)], ["_row", "sequence_id", "offset"])

    # Rows are dealt evenly, as no column's values matter.
    dealt = pieces.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"))
    places = dealt.groupBy("_group").applyInArrow(place, "_row long, sequence_id long, offset long")
    return pieces.join(places, "_row").drop("_row")


def tokenizer_definition(folder: str | None = None, name: str = VOCABULARY) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per piece of a document: its tokens' place in the document and in a sequence."""
    return pack(tokenize(read_table(spark, tables_dir, "documents"), tokenizer_definition()))
