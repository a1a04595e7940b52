"""License scans: find license notices in documents by exact set similarity.

A text block matches a template when it holds at least CONTAINMENT of the template's
distinct words.  Blocks are the lines, and all runs of words about as long as the template,
wherever lines end in them, so that wrapped notices are found.  Template words are ordered by how often they occur in the
whole corpus, rarest first.  A matching block must hold one of a template's first words
in that order (prefix filter), have enough distinct words (length filter), and, given
where its first common word stands in both orders, still be able to reach the
threshold (positional filter); only then are the words counted.  Nothing is missed.

Plain license names that stand as consecutive words are found as well.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import read_table

CONTAINMENT = 0.8

# License names and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Common wordings of license notices, by label.
TEMPLATES = {
    "notice:apache-2.0": "Licensed under the Apache License, Version 2.0",
    "notice:gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "notice:mit": "Released under the MIT License",
    "notice:cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "notice:cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "grant:mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "grant:bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "notice:all-rights-reserved": "All rights reserved",
    "reserved": "All rights reserved. No part of this publication may be reproduced without permission",
}

# Maps A-Z to a-z and every ASCII character that is no letter or digit to a space; other bytes stay.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


class Notices:
    """Templates ready for matching, with their words in corpus order."""

    def __init__(self, templates: dict[str, str], frequency: dict[bytes, int], containment: float):
        words = {label: set(plain_words(text)) for label, text in templates.items()}
        order = sorted(set().union(*words.values()), key=lambda w: (frequency.get(w, 0), w))
        self.rank = {w: k for k, w in enumerate(order)}
        self.templates = {}
        # The template's words and the length of a run that may hold them with others between.
        self.runs = {label: (words[label], math.ceil(len(plain_words(text)) / containment)) for label, text in templates.items()}
        self.starts: dict[bytes, list[str]] = {}
        for label, found in words.items():
            ranks = sorted(self.rank[w] for w in found)
            need = max(1, -int(-containment * len(ranks) // 1))
            self.templates[label] = (ranks, need)
            for k in ranks[:len(ranks) - need + 1]:
                self.starts.setdefault(order[k], []).append(label)

    def match(self, block: list[bytes]) -> dict[str, float]:
        """Containment of each template that the block meets."""
        words = set(block)
        labels = {label for w in self.starts.keys() & words for label in self.starts[w]}
        held = sorted(self.rank[w] for w in self.rank.keys() & words) if labels else []
        found = {}
        for label in labels:
            ranks, need = self.templates[label]
            if len(words) < need:
                continue
            first = next(k for k, r in enumerate(ranks) if r in held)
            if min(len(ranks) - first, len(held) - held.index(ranks[first])) < need:
                continue
            common = len(set(ranks).intersection(held))
            if common >= need:
                found[label] = common / len(ranks)
        return found

    def match_runs(self, words: list[bytes]) -> dict[str, float]:
        """Best containment of each template that a run of the text's words meets."""
        starts: dict[str, list[int]] = {}
        for k, word in enumerate(words):
            for label in self.starts.get(word, ()):
                starts.setdefault(label, []).append(k)
        found = {}
        for label, at in starts.items():
            wanted, size = self.runs[label]
            best = begin = end = 0
            held: Counter = Counter()
            for start in at:
                # Only runs that hold a first word can match; stretches that overlap are read once.
                if start - size + 1 > end:
                    held.clear()
                    begin = end = start - size + 1
                for k in range(end, min(start + size, len(words))):
                    if k - size >= begin and (old := words[k - size]) in wanted:
                        held[old] -= 1
                        if not held[old]:
                            del held[old]
                    if words[k] in wanted:
                        held[words[k]] += 1
                        best = max(best, len(held))
                end = min(start + size, len(words))
            if best >= self.templates[label][1]:
                found[label] = best / len(wanted)
        return found


def template_frequency(docs: DataFrame, templates: dict[str, str]) -> dict[bytes, int]:
    """How often each template word occurs in all documents; as many entries as the templates have words."""
    wanted = {w for text in templates.values() for w in plain_words(text)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(filter(wanted.__contains__, plain_words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where the phrase's words stand one after another."""
    found, at = [], -1
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if words[at:at + len(phrase)] == phrase:
                found.append(at)
    except ValueError:
        return found


def scan(docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES,
         containment: float = CONTAINMENT) -> DataFrame:
    """One row per document with the license names and notices it holds.

    n_words; n_base, first_word and last_word: places of license names; base_labels; labels, which
    also has the matched templates'; score: the best containment, 0 without a match.  A NULL text is
    an empty one, repeated rows give equal results, and an empty table gives an empty one.
    """
    notices = Notices(templates, template_frequency(docs, templates), containment)
    names = [(plain_words(p), label) for p, label in phrases.items()]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                words = plain_words(text)
                at = {label: found for phrase, label in names if (found := places(words, phrase))}
                starts = [k for found in at.values() for k in found]
                best: dict[str, float] = {}
                if not notices.starts.keys().isdisjoint(words):
                    best = notices.match_runs(words)
                    for block in text.split("\n"):
                        for label, share in notices.match(plain_words(block)).items():
                            best[label] = max(share, best.get(label, 0.0))
                rows.append((doc_id, len(words), len(starts), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(at)), ",".join(sorted({*at, *best})), max(best.values(), default=0.0)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names_out)

    types = [pa.int64()] * 5 + [pa.string(), pa.string(), pa.float64()]
    names_out = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        look, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: the license names and notices found in its whole text."""
    return scan(read_table(spark, tables_dir, "documents"))
