"""Clusters, near-copy vectors and ranked search against brute force on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import centroids, ranked_search, vector_copies

SCHEMA = "vec_id long, embedding array<double>, x string, cluster string, component string"


def with_odd_rows(rows, width):
    """The rows, a repeated one, and rows that can take no part; further columns have clashing names."""
    bad = [(9000, None), (9001, []), (9002, [0.0] * width), (9003, [float("nan")] * width), (9004, [1.0]), (9005, [None] + [1.0] * (width - 1)),
           (9006, [float("inf")] * width)]
    return [(*r, "clash", None, "") for r in [*rows, rows[3], *bad]]


def test_clusters_equal_brute_force(spark):
    r = np.random.default_rng(1)
    x = np.round(r.normal(size=(400, 8)), 1)
    x[50:90] = x[50]  # ties between equal vectors and between centroids
    table = spark.createDataFrame(with_odd_rows([(k, v.tolist()) for k, v in enumerate(x)], 8), SCHEMA)
    got = centroids.clusters(table, k=12, rounds=3, width=8).collect()

    kept = [*enumerate(x.tolist()), (3, x[3].tolist()), (9002, [0.0] * 8)]
    rows = [(k, [math.floor(256 * c) for c in v]) for k, v in kept]
    centres = [v for _, v in sorted(rows, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:12]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(3):
        own = [nearest(v)[1] for _, v in rows]
        for n in set(own):
            held = [v for (_, v), o in zip(rows, own) if o == n]
            centres[n] = [sum(c) // len(held) for c in zip(*held)]
    want = [(k, *reversed(nearest(v))) for k, v in rows]
    inertia = Counter()
    for _, n, far in want:
        inertia[n] += far
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    assert sorted(map(tuple, got)) == sorted((k, n, far, inertia[n], sum(inertia.values()), sha[n]) for k, n, far in want)


def test_few_and_no_vectors_to_cluster(spark):
    few = spark.createDataFrame([(1, [0.5, 0.5]), (2, [1.5, 0.5])], "vec_id long, embedding array<double>")
    assert {(r["vec_id"], r["distance"]) for r in centroids.clusters(few, width=2).collect()} == {(1, 0), (2, 0)}
    assert centroids.clusters(few.limit(0), width=2).count() == 0
    assert centroids.clusters(few, width=3).count() == 0


@pytest.mark.parametrize("block_values", [1 << 19, 256 * 12])
def test_near_copy_vectors_equal_all_pairs(spark, block_values):
    r = np.random.default_rng(2)
    x = r.normal(size=(700, 12))
    x[100:160] = x[100] + r.normal(size=(60, 12)) * 0.35  # many cosines around the threshold
    x[200:230] = x[200]
    x[230:240] = 3 * x[231]
    x[300:500] = x[300] + r.normal(size=(200, 12)) * 0.05
    table = spark.createDataFrame(with_odd_rows([(k, v.tolist()) for k, v in enumerate(x)], 12), SCHEMA)
    got = vector_copies.near_copies(table, block_values=block_values).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    group = np.arange(700)
    while True:
        least = np.minimum(group, np.where(links, group, 700).min(axis=1))
        if (least == group).all():
            break
        group = least
    want = {k: (int(links[k].sum()), int(group[k]), int(group[k]) == k) for k in range(700)} | {k: (0, k, True) for k in range(9000, 9007)}
    assert len(got) == 708 and {r["vec_id"]: tuple(r)[1:] for r in got} == want


def test_no_vectors_to_compare(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, vector_copies.near_copies(table).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert vector_copies.near_copies(table.limit(0)).count() == 0


def ranking(docs, items, k):
    """The best documents of each item by scoring all of them."""
    terms = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    held = [(d, Counter(terms(t))) for d, t in docs if terms(t)]
    n_docs, n_words = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, count in held:
            m = 50 + 50 * sum(count.values()) * n_docs // n_words
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 20 * m))
                    for t in set(terms(text)) if count[t])
            if s > 0:
                scores.append((-s, doc_id))
        out += [(item, n + 1, d, -s) for n, (s, d) in enumerate(sorted(scores)[:k])]
    return out


@pytest.mark.parametrize("at_once", [1000, 7])
def test_search_equals_scoring_everything(spark, at_once):
    r = random.Random(4)
    vocabulary = ["".join(r.choices("abcdeéÀ9", k=r.randint(1, 5))) for _ in range(300)]
    text = lambda n: "".join(r.choice([w, w, w.upper()]) + r.choice(" .\n-_") for w in (vocabulary[int(300 * r.random() ** 3)] for _ in range(n)))
    docs = [(k, text(r.randint(1, 200))) for k in range(300)] + [(500, text(20_000)), (501, None), (502, ""), (503, "...")]
    docs += [(600 + k, docs[5][1]) for k in range(9)]
    items = [(k, text(30)) for k in range(25)] + [(30, docs[7][1]), (31, None), (32, "-"), (33, "unseenterm"), (34, vocabulary[299] + " the")]
    table = spark.createDataFrame([(*d, 0, "clash") for d in docs] + [(None, "a b c", 0, "")], "doc_id long, text string, query int, asked string").repartition(4)
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    got = ranked_search.search(table, asked, k=10, at_once=at_once).collect()
    assert sorted(map(tuple, got)) == sorted(ranking(docs, items, 10))


def test_search_bounds_exceed_scores():
    r = np.random.default_rng(3)
    terms = np.unique(r.integers(1, 2**63, 60, dtype="u8"))
    docs = [r.choice(terms, size=int(n)) for n in r.integers(1, 400, 40)]
    queries = ranked_search.Queries(terms, [*range(5)], [np.sort(r.choice(60, 12, replace=False)) for _ in range(5)], 1000, 90_000, r.integers(1, 900, len(terms)))
    matrix = np.zeros((256, len(docs)), bool)
    for column, found in enumerate(docs):
        own, times = np.unique(found, return_counts=True)
        for level, least in enumerate(ranked_search.LEVELS):
            for row in ranked_search.places(own[times >= least], level, 256):
                matrix[row, column] = True
    bounds = queries.bounds(np.array([*map(len, docs)]), np.packbits(matrix, axis=1).tobytes())
    exact = np.array([queries.score(found, [*range(len(queries.owners))]) for found in docs]).T
    assert (bounds >= exact).all() and (exact > 0).any()


def test_search_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


def test_columns_of_float_vectors(spark):
    table = spark.range(40).select(F.col("id").alias("vec_id"), F.array(*(F.sin(F.col("id") * k).cast("float") for k in range(1, 65))).alias("embedding"))
    assert centroids.clusters(table).count() == 40
    assert vector_copies.near_copies(table).filter("kept").count() == 40
