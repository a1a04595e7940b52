"""Quality rules: which documents look like the trusted part of the corpus.

Every document is scored by the log-likelihood ratio of its hashed n-grams (words and word pairs) between two multinomials: the documents people marked as good, and
the raw corpus.  The sum is divided by the number of n-grams, so length does not
matter, and a fixed threshold on it decides.  A few plain rules on length and
repetition come first.

Everything runs as column expressions inside the scan: documents are never shuffled,
and only the list of n-gram weights, whose length is a parameter, is sent to the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import let, read_table, words

# Weight slots shared by all hashed n-grams.
N_BUCKETS = 1 << 16
# Most documents that stand for the trusted target, taken in hash order of their ids.
MAX_TRUSTED = 20_000
# The raw multinomial counts each slot once more; the trusted one starts from this many n-grams spread as in
# the corpus, so that few trusted documents give weights near 0 and not noise.
PRIOR_NGRAMS = 1 << 18
# Least mean log-likelihood ratio per n-gram of a kept document.
THRESHOLD = -0.13
# Few trusted documents shrink all weights towards 0; no document may then be this near to one that shares no n-gram with them.
UNLIKE = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"


def word_hashes(tokens: Column) -> Column:
    return F.transform(tokens, lambda w: F.xxhash64(w))


def pair_hashes(hashes: Column) -> Column:
    """A hash for each two neighbouring words, from the words' hashes."""
    return F.transform(F.slice(hashes, 2, F.size(hashes)), lambda x, i: F.shiftright(x, 17).bitwiseXOR(F.get(hashes, i)))


def slot_of(ngram: Column, n_buckets: int = N_BUCKETS) -> Column:
    return ngram.bitwiseAND(F.lit(n_buckets - 1)).cast("int")


def trusted_ids(labels: DataFrame, limit: int = MAX_TRUSTED) -> DataFrame:
    """Ids of documents marked good and not toxic, at most ``limit`` of them."""
    good = labels.filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col("doc_id").isNotNull())
    return good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def ngram_weights(docs: DataFrame, labels: DataFrame, n_buckets: int = N_BUCKETS, limit: int = MAX_TRUSTED) -> DataFrame:
    """One row, ``model``: ``weights``, for each slot log P(slot | trusted) - log P(slot | corpus), and ``least``, the
    mean weight of a text of which the share UNLIKE has n-grams that no trusted document has.

    The corpus counts cover every document.  Without trusted documents all weights are 0, but for rounding.
    """
    trusted = trusted_ids(labels, limit).withColumn("trusted", F.lit(1))
    counts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(trusted), "doc_id", "left")  # at most ``limit`` ids
        .select(F.coalesce("trusted", F.lit(0)).alias("trusted"),
                F.explode(let(word_hashes(words(F.col("text"))), lambda h: F.concat(h, pair_hashes(h)))).alias("ngram"))
        .groupBy(slot_of(F.col("ngram"), n_buckets).alias("id")).agg(F.count("*").alias("raw"), F.sum("trusted").alias("target"))
    )
    slots = docs.sparkSession.range(n_buckets).join(counts, "id", "left").select(
        "id", F.coalesce("raw", F.lit(0)).alias("raw"), F.coalesce("target", F.lit(0)).alias("target"))
    totals = slots.agg(F.sort_array(F.collect_list(F.struct("id", "raw", "target"))).alias("slots"),
                       F.sum("raw").alias("n_raw"), F.sum("target").alias("n_target"))

    def ratio(slot: Column) -> Column:
        share = (slot["raw"] + 1) / (F.col("n_raw") + n_buckets)
        return F.log((slot["target"] + PRIOR_NGRAMS * share) / (F.col("n_target") + PRIOR_NGRAMS) / share)

    # A little lower, so that rounding decides nothing where all weights are 0.
    least = UNLIKE * F.log(PRIOR_NGRAMS / (F.col("n_target") + PRIOR_NGRAMS)) - 1e-9
    return totals.select(F.struct(F.transform("slots", ratio).alias("weights"), least.alias("least")).alias("model"))


def repeated_words(tokens: Column, pairs: Column, position_bits: int = 24) -> Column:
    """How many words stand in a three-word window that occurs twice or more in the text.

    Windows are sorted by a hash and their position, so equal ones become neighbours; neighbours are then
    compared by their words.  Both fit one number, which sorts fast, with ``position_bits`` for the position;
    longer texts sort pairs of numbers.
    """
    def hashed(x: Column, i: Column) -> Column:
        return x.bitwiseXOR(F.shiftright(F.get(pairs, i), 11))

    def count(windows: Column, place, same_hash) -> Column:
        return let(F.sort_array(windows), lambda s: let(repeated(s, place, same_hash), covered))

    def repeated(s: Column, place, same_hash) -> Column:
        near = F.transform(s, lambda x, i: F.when(same_hash(x, F.get(s, i + 1)), i))
        both = F.transform(F.filter(near, lambda i: i.isNotNull()), lambda i: F.array(place(F.get(s, i)), place(F.get(s, i + 1))))
        same = F.filter(both, lambda p: F.slice(tokens, p[0] + 1, 3) == F.slice(tokens, p[1] + 1, 3))
        return F.sort_array(F.array_distinct(F.flatten(same)))

    def covered(p: Column) -> Column:
        # Each window adds its three words, less those that the next repeated window covers.
        return F.aggregate(F.transform(p, lambda x, i: F.least(F.get(p, i + 1) - x, F.lit(3))),
                           F.lit(0).cast("long"), lambda a, x: a + x)

    later = F.slice(pairs, 2, F.size(pairs))
    one_number = count(F.transform(later, lambda x, i: F.shiftleft(hashed(x, i), position_bits).bitwiseOR(i)),
                       lambda x: x.bitwiseAND(F.lit((1 << position_bits) - 1)).cast("int"),
                       lambda x, y: F.shiftright(x.bitwiseXOR(y), position_bits) == 0)
    two_numbers = count(F.transform(later, lambda x, i: F.struct(hashed(x, i).alias("hash"), i.alias("at"))),
                        lambda x: x["at"], lambda x, y: x["hash"] == y["hash"])
    return F.when(F.size(tokens) <= 1 << position_bits, one_number).otherwise(two_numbers)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t\x0B\f\r]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def judge(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Measure every document and decide on it; keeps the columns of ``docs`` in the struct ``doc``.

    Adds ``verdict``: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    llr (mean log-likelihood ratio per n-gram, 0 for a text without words) and kept.  A NULL text
    counts as empty and so fails the length rule.  Each row is judged on its own, so repeated
    rows get equal verdicts, and documents without labels are judged like the others.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))

    def measures(w: Column, hashes: Column, pairs: Column) -> Column:
        def add(total: Column, x: Column) -> Column:
            return total + F.get(F.col("model.weights"), slot_of(x))

        ratio = F.aggregate(pairs, F.aggregate(hashes, F.lit(0.0), add), add)
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"),
            repeated_words(w, pairs).alias("n_repeat_words"),
            (ratio / F.greatest(F.size(hashes) + F.size(pairs), F.lit(1))).alias("llr"),
        )

    def decide(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        return F.struct(*(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                        failed.alias("base_failed"), m["llr"].alias("llr"),
                        (~failed & (m["llr"] >= F.greatest(F.lit(threshold), F.col("model.least")))).alias("kept"))

    rows = docs.select(F.struct("*").alias("doc")).withColumn("model", ngram_weights(docs, labels).scalar())
    return rows.select("doc", let(let(words(text), lambda w: let(
        word_hashes(w), lambda h: let(pair_hashes(h), lambda p: measures(w, h, p)))), decide).alias("verdict"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.  NULL, empty and short texts do not pass; repeated rows pass alike."""
    return judge(docs, labels).filter("verdict.kept").select("doc.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: its measures, whether a plain rule failed, and whether it is kept."""
    judged = judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc.doc_id", "verdict.*")
