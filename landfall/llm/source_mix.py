"""Mixing sources to target weights.

A mix takes words from each source up to a target.  The order in which sources
alternate comes from golden-ratio points: point k of the schedule is the fractional
part of k / phi, and the source whose interval of cumulative weights holds it gets the
slot.  Such points are spread evenly, so every stretch of the mix, and not only the
whole, follows the weights.  The n-th slot of a source reads its n-th block: the
documents of a source are shuffled by a hash, laid end to end and cut into blocks of
equal length; a source that must give more than it has starts again at its first block.

Only ids, sizes and hashes are shuffled.  Running totals are taken in two steps (within
a chunk, then over chunks), so one source may hold most of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.common import read_table, staged, words

# Weights given in turn to the sources, sorted by name.
WEIGHTS = (3, 1, 2)
# Words the mix takes, as a share of all words.
SHARE = 1.5
# Most times a source may be read.
MAX_PASSES = 2
BLOCK_WORDS = 1024
GOLDEN = 0.6180339887498949
# Chunks of a source's shuffled documents, and schedule points in a chunk, for running totals.
N_CHUNKS = 4096
POINTS_PER_CHUNK = 1 << 16
# Cells of the unit interval on which schedule points meet the sources' intervals.
N_CELLS = 1024


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE) -> DataFrame:
    """Target words of each source, given its ``source`` and ``size``.

    Weights go in turn to the sources by code point, NULL last.  No target is above MAX_PASSES
    times the source's size; what such sources cannot give is shared by weight among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    picked = F.array(*map(F.lit, weights))
    ranked = sizes.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn(
        "weight", picked[F.col("source_no") % len(weights)]).withColumn("most", (MAX_PASSES * F.col("size")).cast("double"))
    everything = Window.partitionBy()
    by_need = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    # With sources filled in this order, the level rises while sources are capped and falls after: its peak holds.
    level = (share * F.sum("size").over(everything) - F.coalesce(F.sum("most").over(by_need), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_need), F.lit(0)))
    return ranked.withColumn("level", level).select(
        "source_no", "source", F.col("size").alias("source_size"),
        F.least("most", F.max("level").over(everything) * F.col("weight")).alias("target"))


def _with_start(df: DataFrame, group: str, chunk: str, order: list, value: Column) -> DataFrame:
    """Add ``start``: the sum of ``value`` over the rows of the same group that come before."""
    chunks = df.groupBy(group, chunk).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(group, chunk, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(chunks, [group, chunk]).withColumn("start", F.col("_before") + F.col("_within"))
            .drop("_before", "_within"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: slot, source_no, turn (times the source was read before), block of the source and words to read from its start."""
    size, want = F.col("source_size"), F.floor("target")
    passes, blocks = F.floor(want / size), F.ceil(size / block_words)
    needs = staged(targets.filter("target >= 1").withColumn("blocks", blocks).withColumn(
        "needed", (passes * blocks + F.ceil((want - passes * size) / block_words)).cast("long")))
    n_points = needs.agg(F.coalesce(F.sum("needed"), F.lit(0))).first()[0]
    up_to = Window.orderBy("source_no")
    high = F.sum("needed").over(up_to) / F.lit(float(max(n_points, 1)))
    parts = needs.withColumn("high", high).withColumn("low", F.coalesce(F.lag("high").over(up_to), F.lit(0.0)))
    cells = parts.select("source_no", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * N_CELLS), F.least(F.floor(F.col("high") * N_CELLS), F.lit(N_CELLS - 1)))).alias("cell"))
    turn = F.col("id") * GOLDEN
    points = needs.sparkSession.range(n_points).withColumn("at", turn - F.floor(turn)).withColumn(
        "cell", F.floor(F.col("at") * N_CELLS))
    hits = points.join(cells, "cell").filter("at >= low and at < high").select(
        "source_no", F.col("id").alias("slot"), F.floor(F.col("id") / POINTS_PER_CHUNK).alias("chunk"))
    ranked = _with_start(hits, "source_no", "chunk", ["slot"], F.lit(1)).select("source_no", "slot", F.col("start").alias("rank"))
    # The points give a source a few slots more or fewer than it needs: extra ones lapse, missing ones come last.
    found = ranked.groupBy("source_no").agg(F.count("*").alias("found"))
    late = needs.join(found, "source_no", "left").withColumn("found", F.coalesce("found", F.lit(0))).filter(
        "found < needed").select("source_no", F.explode(F.expr("sequence(found, needed - 1)")).alias("rank"))
    ranked = ranked.unionByName(late.withColumn("slot", F.col("rank") + n_points))
    turn_no, block = F.floor(F.col("rank") / F.col("blocks")), F.col("rank") % F.col("blocks")
    left = F.floor("target") - turn_no * F.col("source_size") - block * block_words
    return ranked.join(needs, "source_no").filter("rank < needed").select(
        "slot", "source_no", turn_no.alias("turn"), block.alias("block"), F.least(F.lit(block_words), left).alias("words"))


def laid_out(docs: DataFrame) -> DataFrame:
    """Place every document in its source's shuffled stream of words.

    One row per distinct (doc_id, source, text) with ``copies``, the number of such rows, which
    the stream holds together.  A NULL text has no words.
    """
    rows = staged(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                              F.size(words(F.col("text"))).cast("long").alias("size"))
                  .groupBy("doc_id", "source", "text_hash", "size").agg(F.count("*").alias("copies")))
    targets = staged(source_targets(rows.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("size"))))
    shuffle = F.xxhash64("text_hash", "doc_id")
    known = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop(targets["source"]).withColumn(
        "chunk", F.pmod(shuffle, F.lit(N_CHUNKS)))
    order = [shuffle, "doc_id", "text_hash"]
    return staged(_with_start(known, "source_no", "chunk", order, F.col("size") * F.col("copies")).drop("chunk"))


def mixture(placed: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as pieces of documents: slot, turn, source_no, start (names the document) and words taken."""
    targets = placed.select("source_no", "source_size", "target").distinct()
    end = F.col("start") + F.col("size") * F.col("copies")
    pieces = placed.filter("size > 0").select("source_no", "start", end.alias("end"), F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"))
    edge = F.col("block") * block_words
    taken = F.least(F.col("end"), edge + F.col("words")) - F.greatest(F.col("start"), edge)
    return pieces.join(schedule(targets, block_words), ["source_no", "block"]).select(
        "slot", "turn", "source_no", "start", taken.alias("taken")).filter("taken > 0")


def mix(docs: DataFrame) -> DataFrame:
    """Words the mix takes from each distinct (doc_id, source, text), repeats counted, as ``taken``.

    ``slots`` has the slot at which the document begins in each turn of its source that takes it, so the
    mix can be read in the order of its schedule.  Documents without words are taken 0 times and have no
    slots; an empty table gives an empty one.
    """
    placed = laid_out(docs)
    begins = (F.min(F.when(F.col("turn") == k, F.col("slot"))) for k in range(MAX_PASSES))
    taken = mixture(placed).groupBy("source_no", "start").agg(F.sum("taken").alias("taken"), F.array_compact(F.array(*begins)).alias("slots"))
    sized = placed.filter("size > 0").join(taken, ["source_no", "start"], "left")
    every = sized.unionByName(placed.filter("size = 0"), allowMissingColumns=True)
    return every.withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long")).withColumn(
        "slots", F.coalesce("slots", F.array().cast("array<long>")))


def repeat_to_targets(docs: DataFrame) -> DataFrame:
    """The mixed corpus in whole documents: each row of ``docs`` as often as the mix takes it, to the nearest time.

    Rows come in the order of the schedule, so that every stretch of them follows the weights.  Rows without
    words (NULL, empty) are not taken, repeated rows are taken alike, and an empty table gives an empty one.
    """
    times = mix(docs).select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_hash").alias("_hash"),
                             F.round(F.col("taken") / F.greatest(F.col("size") * F.col("copies"), F.lit(1))).cast("int").alias("_times"), F.col("slots").alias("_slots"))
    rows = docs.select(F.struct("*").alias("doc"))
    same = (F.col("doc.doc_id").eqNullSafe(F.col("_id")) & F.col("doc.source").eqNullSafe(F.col("_source"))
            & (F.xxhash64("doc.text") == F.col("_hash")))
    turns = F.sequence(F.lit(0), F.col("_times") - 1)
    slot = F.get("_slots", F.least(F.col("_turn"), F.size("_slots") - 1))
    return rows.join(times.filter("_times > 0"), same).select("doc", "_slots", F.explode(turns).alias("_turn")).orderBy(
        slot, F.xxhash64("doc.doc_id")).select("doc.*")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: its words, its source's words and target, the words the mix takes from it and where in the mix it begins."""
    rows = mix(read_table(spark, tables_dir, "documents")).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    share = F.floor((F.col("taken") + F.col("copy")) / F.col("copies")).cast("long")
    return rows.select("doc_id", "size", "source_size", "target", share.alias("taken"), "source", F.get("slots", F.lit(0)).alias("first_slot"))
