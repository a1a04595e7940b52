"""Scoring texts with a probabilistic suffix tree over bytes.

The model reads a text as its lower-case words joined by single spaces, with an end mark,
and predicts each byte from the bytes before it.  How far it looks back varies: a
context is kept when it occurs often enough to judge and when what follows it differs from
what follows its shorter form (a test on the divergence of the two).  What follows a context is
smoothed towards its shorter form, and the longest kept suffix of what was read is used.

Counts come from every training document, and the tree grows with them, so no process holds
it whole.  It is split by the last bytes of the contexts, which keeps each context with its
longer forms.  Documents are read in chunks: a chunk sends each of its different runs of bytes
to the part of the tree that knows it and gets the run's probability back.

A second score needs no model: the frequency of each word alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import read_table, staged
from landfall.llm.hashing import hashed_words, mixed, slices

# Longest context: with the byte that follows, it fills a 64-bit number.
DEPTH = 7
# Contexts up to this length are few whatever the corpus; longer ones are split among the parts by their last SHORT + 1 bytes.
SHORT = 2
# Parts of the tree: this many at least, and more with more chunks, so that a part stays small enough for one task.
PARTS = 512
PARTS_PER_CHUNK = 2
# Parts that a chunk asks in one batch.
PARTS_AT_ONCE = 32
# Least number of places at which a kept context occurs.
MIN_COUNT = 20
# Least divergence (in nats) from the shorter context, and how many places the shorter one counts for in smoothing.
MIN_DIVERGENCE = 0.02
PRIOR_PLACES = 4.0
# Bytes of text that look up their runs together.
CHUNK_BYTES = 16_000_000
# Words at least this share of all are scored where the text is read; the others are looked up with a join.
COMMON_SHARE = 1e-6
END = 10


def held_out() -> Column:
    """A fifth of all documents, by id, from which nothing is learnt."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as the model reads them, each after DEPTH end marks, and where each starts (one entry more)."""
    read = [b" ".join((t.as_py() or "").encode().lower().split()) for t in texts]
    start = bytes([END]) * DEPTH
    data = np.frombuffer(start + (bytes([END]) + start).join(read) + bytes([END]), "u1") if read else np.empty(0, "u1")
    return data, np.cumsum([0, *(len(r) + DEPTH + 1 for r in read)])


def placed(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which bytes belong to a text and not to the marks before it."""
    inside = np.ones(len(data), bool)
    inside[(bounds[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return inside


def runs_of(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each byte of the texts in the lowest place, below the DEPTH bytes before it, the nearest one highest."""
    runs = data[DEPTH:].astype("u8")
    for back in range(1, DEPTH + 1):
        runs |= data[DEPTH - back:len(data) - back].astype("u8") << np.uint64(64 - 8 * back)
    return runs[placed(data, bounds)[DEPTH:]]


def short_runs(runs: np.ndarray) -> np.ndarray:
    """The runs without what stands more than SHORT bytes back."""
    return runs & ~np.uint64((1 << 64 - 8 * SHORT) - 256)


def different(runs: np.ndarray) -> np.ndarray:
    """The different runs, sorted; np.unique alone would hash them, which takes several times as long."""
    runs = np.sort(runs)
    return runs[np.concatenate((np.ones(min(len(runs), 1), bool), runs[1:] != runs[:-1]))]


def tallied(runs: np.ndarray, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different runs, sorted, and how often each occurs where ``learnt``."""
    every, (known, n) = different(runs), np.unique(runs[learnt], return_counts=True)
    total = np.zeros(len(every), "i8")
    total[np.searchsorted(every, known)] = n
    return every, total


def summed(runs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of several sorted lists, and their counts added up."""
    every = np.concatenate(runs)
    order = np.argsort(every, kind="stable")
    every = every[order]
    starts = np.flatnonzero(np.concatenate((np.ones(min(len(every), 1), bool), every[1:] != every[:-1])))
    return every[starts], np.add.reduceat(np.concatenate(counts)[order], starts) if len(every) else np.empty(0, "i8")


def learnt_places(held: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Which runs of ``runs_of`` belong to training texts."""
    return np.repeat(~held.to_numpy(zero_copy_only=False), np.diff(bounds) - DEPTH)


def counts(docs: DataFrame) -> DataFrame:
    """How often each short run (kind 0) and each word's hash (kind 1) occurs in training texts; kind 2 counts these texts.

    Short runs of other texts are listed as well, with the count 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = 0
        for batch in batches:
            keys: list[list] = [[], []]
            sums: list[list] = [[], []]
            for part in slices(batch["text"]):
                text, held = batch["text"][part], batch["held_out"][part]
                data, bounds = as_bytes(text)
                words = hashed_words(text.filter(pc.invert(held)), True)[0]
                for kind, found in ((0, tallied(short_runs(runs_of(data, bounds)), learnt_places(held, bounds))),
                                    (1, np.unique(words, return_counts=True))):
                    keys[kind].append(found[0])
                    sums[kind].append(found[1])
                texts += len(held) - held.true_count
            for kind in (0, 1):
                if keys[kind]:
                    key, n = summed(keys[kind], sums[kind])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind, "i4")), pa.array(key.view("i8")), pa.array(n)], names)
        yield pa.RecordBatch.from_arrays([pa.array([2], pa.int32()), pa.array([0], pa.int64()), pa.array([texts], pa.int64())], names)

    names = ["kind", "key", "n"]
    found = docs.select("held_out", "text").mapInArrow(count, "kind int, key long, n long")
    return staged(found.groupBy("kind", "key").agg(F.sum("n").alias("n")))


def look_back(runs: np.ndarray, n: np.ndarray, chance: np.ndarray, kept: np.ndarray, sizes: range) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each run's last byte after its contexts of ``sizes`` bytes, shortest first.

    ``runs`` are different and hold all runs with these contexts, ``n`` times each.  ``chance`` is the
    probability after the next shorter context, ``kept`` that after the longest kept one; both are returned anew.
    """
    for size in sizes if len(runs) else ():
        context = runs >> np.uint64(64 - 8 * size) if size else np.zeros(len(runs), "u8")
        pairs, place = np.unique(context << np.uint64(8) | runs & np.uint64(255), return_inverse=True)
        one = np.empty(len(pairs), "i8")
        one[place] = np.arange(len(runs))
        times = np.bincount(place, n, len(pairs))
        edge = np.concatenate(([True], pairs[1:] >> np.uint64(8) != pairs[:-1] >> np.uint64(8)))
        starts, of = np.flatnonzero(edge), np.cumsum(edge) - 1
        total = np.add.reduceat(times, starts)
        shorter, before = chance[one], kept[one]
        own = (times + PRIOR_PLACES * shorter) / (total + PRIOR_PLACES)[of]
        # Bytes that never follow the context keep the same share of their former probability.
        share = PRIOR_PLACES / (total + PRIOR_PLACES)
        unseen = 1 - np.add.reduceat(np.where(times > 0, shorter, 0), starts)
        divergence = np.add.reduceat(np.where(times > 0, own * np.log(own / shorter), 0), starts) + unseen * share * np.log(share)
        often = total >= MIN_COUNT
        chance = np.where(often[of], own, shorter)[place]
        kept = np.where((often & (divergence >= MIN_DIVERGENCE))[of], own, before)[place]
    return chance, kept


def by_part(runs: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the runs by the part of the tree that knows them, and where each part starts in it (one entry more)."""
    part = (mixed(runs >> np.uint64(56 - 8 * SHORT)) % np.uint64(parts)).astype("u2" if parts < 1 << 16 else "u4")
    return np.argsort(part, kind="stable").astype("i4"), np.concatenate(([0], np.cumsum(np.bincount(part, minlength=parts))))


def to_planes(values: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, which compresses well."""
    return values.view("u1").reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, "u1").reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def run_scores(docs: DataFrame, counted: DataFrame, parts: int) -> DataFrame:
    """log10 probability by the tree of the different runs of each chunk, in the order of ``by_part``."""
    short = counted.filter("kind = 0").select("key", "n").toArrow()
    keys, n = short["key"].to_numpy().view("u8"), short["n"].to_numpy()
    order = np.argsort(keys)
    keys, even = keys[order], np.full(len(keys), 1 / 256)
    known = docs.sparkSession.sparkContext.broadcast((keys, *look_back(keys, n[order], even, even, range(SHORT + 1))))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, found = None, []
        for batch in batches:
            for part in slices(batch["text"]):
                chunk = batch["chunk"][0].as_py()
                data, bounds = as_bytes(batch["text"][part])
                runs, n = tallied(runs_of(data, bounds), learnt_places(batch["held_out"][part], bounds))
                order, edges = by_part(runs, parts)
                found.append((runs[order], n.astype("u4")[order], edges))
        for first in range(0, parts, PARTS_AT_ONCE):
            rows = []
            for k in range(first, min(first + PARTS_AT_ONCE, parts)):
                runs, n = summed([runs[e[k]:e[k + 1]] for runs, _, e in found], [n[e[k]:e[k + 1]] for _, n, e in found])
                if len(runs):
                    rows.append((chunk, k, to_planes(runs), to_planes(n.astype("u4"))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["chunk", "part", "runs", "n"])

    def answer(table: pa.Table) -> pa.Table:
        asked = [from_planes(r.as_py(), "u8") for r in table["runs"]]
        runs, place = np.unique(np.concatenate(asked), return_inverse=True)
        n = np.bincount(place, np.concatenate([from_planes(r.as_py(), "u4") for r in table["n"]]), len(runs))
        keys, chance, kept = known.value
        at = np.searchsorted(keys, short_runs(runs))
        found = np.log10(look_back(runs, n, chance[at], kept[at], range(SHORT + 1, DEPTH + 1))[1]).astype("f4")[place]
        edges = np.cumsum([0, *map(len, asked)])
        return pa.table({"chunk": table["chunk"], "part": table["part"],
                         "log10": pa.array([to_planes(found[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.binary())})

    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    asked = docs.select("chunk", "held_out", "text").groupBy("chunk").applyInArrow(ask, "chunk long, part int, runs binary, n binary")
    return staged(asked.groupBy("part").applyInArrow(answer, "chunk long, part int, log10 binary"))


def tree_scores(texts: pa.Array, answers: pa.Table, parts: int) -> np.ndarray:
    """log10 probability of each text of a chunk, from the chunk's rows of ``run_scores``."""
    read = []
    for part in slices(texts):
        data, bounds = as_bytes(texts[part])
        runs, place = np.unique(runs_of(data, bounds), return_inverse=True)
        order, edges = by_part(runs, parts)
        read.append((runs[order], order, edges, np.empty(len(runs), "f4"), place.astype("i4"), np.concatenate(([0], np.cumsum(np.diff(bounds) - DEPTH)))))
    for k, answer in zip(answers["part"].to_pylist(), answers["log10"]):
        asked = [runs[edges[k]:edges[k + 1]] for runs, _, edges, *_ in read]
        every, known = different(np.concatenate(asked)), from_planes(answer.as_py(), "f4")
        for runs, (_, order, edges, log10, *_) in zip(asked, read):
            log10[order[edges[k]:edges[k + 1]]] = known[np.searchsorted(every, runs)]
    return np.concatenate([np.diff(np.concatenate(([0.0], np.cumsum(log10[place], dtype="f8")))[bounds]) for *_, log10, place, bounds in read])


def score(docs: DataFrame) -> DataFrame:
    """One row per document with its log10 probability by the tree (score) and by word frequencies (base_score).

    Tokens are the words and one end mark; n_known of the n_tokens occur in the training documents,
    which have train_tokens.  A NULL text is an empty one, with the end mark only.  Repeated rows are
    scored alike, a row without an id counts as training text, and an empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    parts = max(PARTS, PARTS_PER_CHUNK * chunks)
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))
    counted = counts(docs)
    answers = run_scores(docs, counted, parts)
    total, distinct, texts = counted.filter("kind > 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("kind") == 1, 1)),
        F.coalesce(F.sum(F.when(F.col("kind") == 2, F.col("n"))), F.lit(0))).first()
    below = total + 0.5 * (distinct + (texts > 0) + 1)
    # At most 1 / COMMON_SHARE words.
    common = counted.filter((F.col("kind") == 1) & (F.col("n") >= max(1.0, COMMON_SHARE * total))).select("key", "n").toArrow().sort_by("key")
    common = docs.sparkSession.sparkContext.broadcast((common["key"].to_numpy(), np.log10((common["n"].to_numpy() + 0.5) / below)))
    end = float(np.log10((texts + 0.5) / below))

    def read(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, logs = common.value
        texts = table["text"].combine_chunks()
        found_in = []
        for part in slices(texts):
            words, bounds = hashed_words(texts[part], True)
            words = words.view("i8")
            at = np.minimum(np.searchsorted(keys, words), max(len(keys) - 1, 0))
            found = keys[at] == words if len(keys) else np.zeros(len(words), bool)
            total_at = np.concatenate(([0.0], np.cumsum(np.where(found, logs[at], 0.0) if len(keys) else np.zeros(len(words)))))
            rest_at = np.concatenate(([0], np.cumsum(~found)))[bounds]
            rest = pa.ListArray.from_arrays(pa.array(rest_at.astype("i4")), pa.array(words[~found]))
            found_in.append(pa.table([pa.array(np.diff(bounds) + 1), pa.array(np.diff(total_at[bounds]) + end), rest], ["n_tokens", "common_score", "rest"]))
        scored = pa.concat_tables(found_in)
        return pa.table({"doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": scored["n_tokens"],
                         "common_score": scored["common_score"], "score": pa.array(tree_scores(texts, answers, parts)), "rest": scored["rest"]})

    rows = docs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        read, "doc_id long, held_out boolean, n_tokens long, common_score double, score double, rest array<long>")
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.explode("rest").alias("key")).join(counted.filter("kind = 1").select("key", "n"), "key", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / below)).alias("rare_score"), F.count(F.when(F.col("n").isNull(), 1)).alias("unknown"))
    return rows.drop("rest").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) - (0 if texts else 1)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: its log10 probability by the suffix tree and by word frequencies."""
    return score(read_table(spark, tables_dir, "documents"))
