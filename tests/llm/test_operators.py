"""The corpus operators against brute force, on small made-up texts with odd rows among them."""

import hashlib
import os
import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import (compression_quality, jaccard, licenses, nearest, packing, passages, quality_rules, source_mix,
                          suffix_tree, url_lists)
from landfall.llm.common import words as words_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


def made_up_texts():
    """Invented texts: near copies, shared passages, repeated lines, empty, NULL, short and long ones."""
    r = random.Random(3)
    vocabulary = ["".join(r.choices("abcdeé", k=r.randint(1, 6))) for _ in range(400)]
    text = lambda n: "".join(w + r.choice("    \n\t") for w in r.choices(vocabulary, k=n))
    shared, base = text(30), text(120)
    out = [text(r.randint(1, 150)) for _ in range(40)]
    for k in range(12):
        words = base.split(" ")
        for _ in range(k // 2):
            words[r.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    out += [text(20) + shared + text(20) for _ in range(6)] + [text(3000), out[3], out[3].upper(), shared * 3, "a\nb\na\nb\nb \n\n"]
    return [*out, None, "", " \n ", "one", "no-break space   wide", "Released under the MIT License. MIT license"]


@pytest.fixture(scope="module")
def rows():
    return [(k + 1, t, "en", [None, "a", "b", "c"][k % 4], 0, "clash") for k, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark, rows):
    return spark.createDataFrame([(r[0], r[0] % 5 and 1, 0) for r in rows], "doc_id long, quality int, toxic int")


def words(text):
    return (text or "").encode().split()


def test_quality_measures(docs, labels, rows):
    got = {r["doc_id"]: r for r in quality_rules.judge(docs, labels).select("doc.doc_id", "verdict.*").collect()}
    for doc_id, text, *_ in rows:
        w = words(text)
        seen = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k, x in enumerate(zip(w, w[1:], w[2:])) if seen[x] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        r = got[doc_id]
        assert (r["n_words"], r["n_dup_lines"], r["n_repeat_words"]) == (len(w), len(lines) - len(set(lines)), len(repeated))
        assert r["word_chars"] == sum(len(x.decode()) for x in w)
        assert r["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    assert quality_rules.keep_good(docs, labels).columns == docs.columns


@pytest.mark.parametrize("position_bits", [3, 24])
def test_repeated_words_of_short_and_long_texts(docs, rows, position_bits):
    read = docs.select("doc_id", words_of(F.col("text")).alias("tokens")).withColumn("pairs", quality_rules.pair_hashes(quality_rules.word_hashes(F.col("tokens"))))
    got = dict(read.cache().select("doc_id", quality_rules.repeated_words(F.col("tokens"), F.col("pairs"), position_bits)).collect())
    for doc_id, text, *_ in rows:
        w = words(text)
        seen = Counter(zip(w, w[1:], w[2:]))
        assert got[doc_id] == len({k + j for k, x in enumerate(zip(w, w[1:], w[2:])) if seen[x] > 1 for j in range(3)})


def test_few_trusted_documents_still_reject_junk(spark):
    """Made-up prose and made-up junk; 20 of the 400 documents are labelled good."""
    r = random.Random(7)
    prose, junk = (["".join(r.choices(letters, k=6)) for _ in range(500)] for letters in ("abcdefgh", "0123456789#$"))
    table = [(k, " ".join(r.choices(prose if k % 2 else junk, k=120))) for k in range(400)]
    labels = spark.createDataFrame([(k, 1, 0) for k in range(1, 41, 2)], "doc_id long, quality int, toxic int")
    got = quality_rules.judge(spark.createDataFrame(table, "doc_id long, text string"), labels).select("doc.doc_id", "verdict.*").collect()
    assert not any(x["base_failed"] for x in got)
    assert all(x["kept"] == bool(x["doc_id"] % 2) for x in got)


def test_mixture_is_read_in_the_order_of_its_schedule(spark):
    """Every stretch of the mix follows the weights 3, 1 and 2, not only the whole."""
    table = [(k, " ".join(["word"] * 1000), "abc"[k % 3]) for k in range(900)]
    docs = spark.createDataFrame(table, "doc_id long, text string, source string")
    mixed = [r["source"] for r in source_mix.repeat_to_targets(docs).select("source").collect()]
    shares = [n / len(mixed) for n in map(mixed.count, "abc")]
    for at in range(0, len(mixed) - 120, 120):
        assert [mixed[at:at + 120].count(s) / 120 for s in "abc"] == pytest.approx(shares, abs=0.08)


def test_mixture_meets_targets(docs, rows):
    got = source_mix.mix(docs).collect()
    assert sorted(r["doc_id"] for r in got) == [r[0] for r in rows]
    assert all(r["taken"] <= 2 * r["size"] for r in got)
    targets = {r["source"]: (r["source_size"], r["target"]) for r in got}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * sum(s for s, _ in targets.values()))
    for source, (size, target) in targets.items():
        assert target <= 2 * size and abs(sum(r["taken"] for r in got if r["source"] == source) - target) < 1
    assert sorted(map(repr, got)) == sorted(map(repr, source_mix.mix(docs).collect()))
    assert source_mix.repeat_to_targets(docs).columns == docs.columns


def test_suffix_tree_base_scores_and_sum(docs, rows):
    got = {r["doc_id"]: r for r in suffix_tree.score(docs).collect()}
    out = lambda k: zlib.crc32(str(k).encode()) % 5 == 1
    tokens = {r[0]: [*(r[1] or "").encode().lower().split(), None] for r in rows}
    count = Counter(t for k, ts in tokens.items() if not out(k) for t in ts)
    total = sum(count.values())
    for doc_id, ts in tokens.items():
        r = got[doc_id]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (out(doc_id), len(ts), sum(t in count for t in ts), total)
        assert r["base_score"] == pytest.approx(sum(log10((count[t] + .5) / (total + .5 * (len(count) + 1))) for t in ts))
        assert r["score"] < 0


def longest_suffix_scores(rows, least, divergence, prior, depth):
    """Scores by id with every context in one dictionary, and the contexts kept."""
    read = {k: b"\n" * depth + b" ".join((t or "").encode().lower().split()) + b"\n" for k, t, *_ in rows}
    follows = {}
    for k, text in read.items():
        if zlib.crc32(str(k).encode()) % 5 != 1:
            for at in range(depth, len(text)):
                for size in range(depth + 1):
                    follows.setdefault(text[at - size:at], Counter())[text[at]] += 1
    chance, kept = {None: np.full(256, 1 / 256)}, set()
    for name in sorted(follows, key=len):
        n = np.array([follows[name][b] for b in range(256)])
        if n.sum() >= least:
            before = chance[name[1:] if name else None]
            chance[name] = (n + prior * before) / (n.sum() + prior)
            assert chance[name].sum() == pytest.approx(1)
            if (chance[name] * np.log(chance[name] / before)).sum() >= divergence:
                kept.add(name)
    longest = lambda text, at: next((text[at - size:at] for size in range(depth, -1, -1) if text[at - size:at] in kept), None)
    return {k: sum(log10(chance[longest(t, at)][t[at]]) for at in range(depth, len(t))) for k, t in read.items()}, kept


def test_suffix_tree_scores_equal_longest_suffixes(docs, rows, monkeypatch):
    monkeypatch.setattr(suffix_tree, "CHUNK_BYTES", 10_000)
    want, kept = longest_suffix_scores(rows, suffix_tree.MIN_COUNT, suffix_tree.MIN_DIVERGENCE, suffix_tree.PRIOR_PLACES, suffix_tree.DEPTH)
    assert max(map(len, kept)) == suffix_tree.DEPTH
    got = {r["doc_id"]: r["score"] for r in suffix_tree.score(docs).collect()}
    assert got == pytest.approx(want, rel=1e-5)


def test_rare_contexts_are_learnt_in_a_large_corpus(spark):
    """What follows "zq" is learnt from 40 places, however much other text there is."""
    texts = ["zqx"] * 40 + ["lorem ipsum dolor sit amet " * 4000] * 30
    known = [k for k in range(1, 200) if zlib.crc32(str(k).encode()) % 5 != 1]
    table = [*zip(known, texts), (1000, "zqx"), (1001, "zqm")]
    got = {r["doc_id"]: r["score"] for r in suffix_tree.score(spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert got[1000] - got[1001] > 2.5


def test_listed_when_fetched(spark):
    day = lambda d: F.to_timestamp(F.lit(f"2025-01-{d:02}"))
    entries = spark.range(1).select(F.explode(F.array(*(F.struct(F.lit(h).alias("domain"), F.lit(x).alias("listed"), day(d).alias("at")) for h, x, d in (
        ("bad.org", True, 5), ("bad.org", False, 10), ("bad.org", True, 20), ("x.ok.org", True, 1)))))).select("col.*")
    cases = {("http://www.Bad.org/a", 4): False, ("http://bad.org:80", 5): True, ("https://a.b.bad.org?q", 9): True, ("http://bad.org", 10): False,
             ("http://bad.org", 25): True, ("http://notbad.org", 25): False, ("http://ok.org/x.ok.org", 9): False, ("no url", 9): False}
    captures = spark.createDataFrame(list(cases), "url string, d int").select("url", "d", F.make_timestamp(F.lit(2025), F.lit(1), "d", F.lit(0), F.lit(0), F.lit(0)).alias("fetched_at"))
    assert {(r[0], r[1]): r[2] for r in url_lists.judge(captures, entries).select("capture.url", "capture.d", "blocked").collect()} == cases


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer
    definition = packing.tokenizer_definition()
    whole = Tokenizer.from_str(definition)
    got = packing.pack(packing.tokenize(docs, definition, 256, with_ids=True), 256, 40).collect()
    ids, filled = {}, {}
    for r in sorted(got, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids.setdefault(r["doc_id"], [])) and r["ids_crc32"] == zlib.crc32(r["ids"])
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert ids == {r[0]: whole.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in rows}
    for held in filled.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))] and sum(n for _, n in held) <= 256


def test_pieces_wait_in_less_room_than_their_tokens(spark):
    # Two bytes of each token are zero, the others random numbers made up for the test.
    r = random.Random(5)
    rows = [(k, 2000, np.array([r.randrange(49_000) for _ in range(2000)], "<u4").tobytes()) for k in range(50)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, length long, ids binary").coalesce(1))
    size = sum(os.path.getsize(f.removeprefix("file:").replace("///", "/")) for f in packed.inputFiles() if "part-" in f)
    assert 0 < size < 0.8 * 50 * 8000
    assert {(x["doc_id"], x["length"], x["ids"]) for x in packed.collect()} == set(rows)


def test_words_share_the_ids_of_their_parts():
    words = packing.WordIds(packing.tokenizer_definition())
    words.encode(["stone wall"])
    words.encode(["Wall,stone stone,WALL wall"])
    assert set(words.known) == {b"stone", b"wall", b","}
    # Characters on which parts join or change, in random order, made up for the test.
    r = random.Random(3)
    texts = ["".join(r.choice("ab'sdtrevml09.,<|>\u00c9\u00e9 \u00df\u00d7\u00f7\u00b5\u00b2\u00a0\x85\x00\u0301\u0338\u03a3\u4e2d\n=_-") for _ in range(r.randint(0, 40)))
             for _ in range(2000)] + ["<|endoftext|> a<|STARTOFTEXT|>b"]
    whole = words.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in words.encode(texts)] == [x.ids for x in whole]


def test_pipeline_keeps_the_tokens(spark, docs, rows):
    import corpus_pipeline
    got = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert len({r["doc_id"] for r in got}) == len(rows)
    assert all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in got)


def test_fullest_combination_is_the_best():
    r = random.Random(1)
    for _ in range(200):
        sizes = [r.randint(1, 20) for _ in range(r.randint(1, 8))]
        room, counts = r.randint(1, 40), [sizes.count(n) for n in range(41)]
        found = packing.fullest(room, sorted(set(sizes)), counts)
        reach = {0}
        for n in sizes:
            reach |= {x + n for x in reach if x + n <= room}
        assert sum(found) == max(reach) and not Counter(found) - Counter(sizes)


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 50)])
def test_near_copies_equal_all_pairs(docs, rows, size, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        w = words((text or "").encode().lower().decode())
        sets[doc_id] = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_copies(docs, size, percent).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}


def test_nearest_vectors(spark):
    x = np.random.default_rng(5).normal(size=(600, 24))
    x[10:40] = x[10]
    bad = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [1.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(x)), *bad], "vec_id long, embedding array<double>")
    got = nearest.search(table, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = (x * x[q]).sum(axis=1)  # equal for equal vectors
        best = [k for k in np.lexsort((np.arange(600), -scores)) if k != q][:20]
        mine = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert all(r["score"] == pytest.approx(scores[r["vec_id"]], abs=1e-12) for r in mine)
        hits += len({r["vec_id"] for r in mine} & set(best))
    assert hits >= 0.9 * 600


def test_compression_tells_good_from_bad(spark):
    r = random.Random(9)
    good, bad = (["".join(r.choices(letters, k=5)) for _ in range(60)] for letters in ("abcde", "ABC*#"))
    table = [(k, " ".join(r.choices(good if k % 2 else bad, k=80)), k % 2) for k in range(300)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in table] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q, 0) for k, _, q in table], "doc_id long, quality int, toxic int")
    got = {x["doc_id"]: x for x in compression_quality.score(docs, labels).collect()}
    assert len(got) == 302 and all(0 <= x["score"] <= 1 for x in got.values())
    held = [k for k, _, _ in table if got[k]["held_out"]]
    assert sum(got[k]["predicted"] == k % 2 for k in held) >= 0.95 * len(held) > 0


def test_repeated_passages_equal_all_windows(docs, rows):
    seen, want = set(), {}
    for doc_id, text, *_ in rows:
        w = words(text)
        gone = set()
        for k in range(len(w) - 19):
            if tuple(w[k:k + 20]) in seen:
                gone.update(range(k, k + 20))
            seen.add(tuple(w[k:k + 20]))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        want[doc_id] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in passages.removals(docs).collect()} == want
    cut = passages.without_repeats(docs)
    assert cut.columns == docs.columns
    assert all(hashlib.sha256(b" ".join(words(r["text"]))).hexdigest() == want[r["doc_id"]][2] for r in cut.collect())


def test_license_names_and_notices(docs, rows):
    got = {r["doc_id"]: r for r in licenses.scan(docs).collect()}
    last = got[rows[-1][0]]
    assert (last["n_words"], last["n_base"], last["first_word"], last["last_word"]) == (7, 2, 3, 5)
    assert (last["base_labels"], last["labels"], last["score"]) == ("mit", "mit,notice:mit", 1.0)
    assert all(r["n_base"] == 0 and r["first_word"] is None and r["labels"] == "" for k, r in got.items() if k != rows[-1][0])


def test_wrapped_license_notices(spark):
    """Made-up documents with common notices, broken over lines in several places."""
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    texts = ["filler " * 50 + bsd.replace("without ", "without\n * ") + " provided that", "\n".join(bsd.split()),
             "Page 3\nAll rights reserved.\n", "All rights\nreserved", "reserved " + "word " * 9 + "\nall rights", bsd[:40] + "\n" * 3 + "word " * 30 + bsd[40:]]
    got = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["labels"] for r in sorted(got, key=lambda r: r["doc_id"])] == [
        "grant:bsd", "grant:bsd", "notice:all-rights-reserved", "notice:all-rights-reserved", "", ""]


def test_runs_of_words_equal_all_windows():
    import random
    r = random.Random(5)
    notices = licenses.Notices({"x": "a b c d e", "y": "f g a"}, {b"a": 9, b"b": 5}, 0.8)
    for _ in range(500):
        words = [w.encode() for w in r.choices("abcdefghijklmnop", k=r.randint(1, 60))]
        want = {}
        for label, (wanted, size) in notices.runs.items():
            best = max(len(wanted.intersection(words[k:k + size])) for k in range(len(words)))
            if best >= notices.templates[label][1]:
                want[label] = best / len(wanted)
        assert notices.match_runs(words) == want


def test_empty_tables(docs, labels):
    none = docs.limit(0)
    for result in (quality_rules.judge(none, labels), source_mix.mix(none), suffix_tree.score(none), jaccard.near_copies(none),
                   compression_quality.score(none, labels), passages.removals(none), licenses.scan(none),
                   packing.pack(packing.tokenize(none, packing.tokenizer_definition()))):
        assert result.count() == 0
