"""Quality by compression: which labelled texts help more to compress a document.

Two zstandard dictionaries are trained, on text labelled good and on text labelled bad.
A document is compressed with either one, in blocks, so that a long text does not become its
own dictionary.  The difference of the two sizes per byte, put through a logistic curve
fitted on labelled texts that no dictionary has seen, is the score.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import read_table

# Most labelled texts taken of each class, in hash order of their ids; each is read whole.
SAMPLE_TEXTS = 3000
DICTIONARY_BYTES = 256 * 1024
LEVEL = 3
BLOCK_BYTES = 4096
# One row in this many of the sample fits the curve, the others the dictionaries.
FIT_ONE_IN = 4


def held_out() -> Column:
    """A third of all documents, by id, from which nothing is learnt."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes):
    import zstandard

    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_content_size=False, write_dict_id=False)


def difference(text: str | None, good: bytes, bad: bytes) -> float:
    """(size with the bad dictionary - size with the good one) / bytes; 0 for an empty text."""
    data = (text or "").encode()
    with_good, with_bad = _compressor(good), _compressor(bad)
    gain = 0
    for at in range(0, len(data), BLOCK_BYTES):
        block = data[at:at + BLOCK_BYTES]
        gain += len(with_bad.compress(block)) - len(with_good.compress(block))
    return gain / max(len(data), 1)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> list[tuple[int, str]]:
    """(quality, text) of at most SAMPLE_TEXTS texts of each class."""
    known = labels.filter(F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    shuffle = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = functools.reduce(DataFrame.unionByName, (
        known.filter(F.col("quality") == q).distinct().orderBy(*shuffle).limit(SAMPLE_TEXTS) for q in (0, 1)))
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").filter("text is not null").collect()
    return [(r["quality"], r["text"]) for r in sorted(rows, key=lambda r: (r["doc_id"] * 2654435761 % 2**32, r["text"]))]


def train_dictionary(texts: list[str]) -> bytes:
    """A dictionary from the texts; from their plain content when there are too few to train on."""
    import zstandard

    blocks = [data[at:at + BLOCK_BYTES] for data in map(str.encode, texts) for at in range(0, len(data), BLOCK_BYTES)]
    size = sum(map(len, blocks))
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(size // 8, 1024)), blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(good | x) by Newton's method with a small penalty, so that any input has a solution."""
    scale = float(np.std(x)) if len(x) and np.ptp(x) else 1.0
    rows = np.column_stack([x / scale, np.ones(len(x))])
    theta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ theta, -30, 30)))
        slope = rows.T @ (y - p) - 0.01 * theta
        theta += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2), slope)
    return float(theta[0] / scale), float(theta[1])


def train(docs: DataFrame, labels: DataFrame) -> tuple[bytes, bytes, float, float]:
    """Good and bad dictionary, slope and offset.  A class without texts has an empty dictionary."""
    sample = labelled_sample(docs, labels)
    kept = [row for k, row in enumerate(sample) if k % FIT_ONE_IN]
    good, bad = (train_dictionary([t for q, t in kept if q == wanted]) for wanted in (1, 0))
    fit = sample[::FIT_ONE_IN]
    x = np.array([difference(t, good, bad) for _, t in fit])
    return good, bad, *fit_curve(x, np.array([float(q) for q, _ in fit]))


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: held_out, score (0 to 1, higher is better) and predicted (1 from a score of 0.5).

    Only the text decides.  A NULL text is an empty one, whose score is the curve's value at 0.
    Without labels every score is 0.5.
    """
    good, bad, slope, offset = train(docs, labels)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = (slope * difference(t.as_py(), good, bad) + offset for t in batch["text"])
            scores = pa.array([1 / (1 + math.exp(-min(max(x, -30.0), 30.0))) for x in logits], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], scores], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("text").cast("string"))
    return rows.mapInArrow(rate, "doc_id long, held_out boolean, score double").withColumn(
        "predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def compression_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: its quality score from compression."""
    return score(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
