"""Column functions on small rows built here, odd values included, against the plain-Python model."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from landfall.functions.dates import parse_timestamp
from landfall.functions.names import placeholder_name
from landfall.functions.records import (
    CONTRACT, CONTRACT_ITEM, TRANSACTION, is_plain, read_values, record_key, reject_reason, typed_value,
)
from landfall.operators.decode import check_records
from landfall.operators.envelope import label_exchanges
from tests import model as M
from tests.compare import norm

DATES = [
    "2026-03-01T12:34:56Z", "2026-3-1T1:2:3Z", "2024-02-29T00:00:00Z", "0001-01-01T00:00:00Z",
    "2026-03-01T12:34:56.123Z", "2026-03-01T12:34:56+00:00", "2026-03-01 12:34:56Z", "2026-02-30T00:00:00Z",
    "", "yesterday", "0000-01-01T00:00:00Z", "2026-03-01T24:00:00Z", "2026-03-01T12:60:00Z",
    "2026-03-01T12:00:60Z", " 2026-03-01T12:00:00Z", "2026-03-01T12:00:00z", "2026-03-01T12:00:00", "26-03-01T1:2:3Z",
    "2026-003-01T12:00:00Z", "2023-02-29T00:00:00Z", None,
]


def test_date_rule(spark):
    df = spark.createDataFrame([(d,) for d in DATES], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_timestamp(F.col("s")).alias("t")).collect()}
    for d in DATES:
        assert got[d] == (M.parse_date(d) if d is not None else None), d


def test_placeholder_name(spark):
    df = spark.createDataFrame([(5,), (None,)], "t int")
    assert [r[0] for r in df.select(placeholder_name(F.col("t"))).collect()] == ["Unknown (5)", "Unknown (None)"]


def _random_value(rng, kind):
    # Values are made up for the test: every JSON type, edge ranges and odd strings.
    choices = [
        None, True, False, 0, 7, -3, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**63 - 1, 2**40, 1.5, 2.0, -0.25,
        "12", "", "x" * 51, "y" * 256, "Gálvöryx ", "2026-03-01T12:34:56Z", "2026-02-30T00:00:00Z",
        "outstanding", "item_exchange", [1], {"a": 1},
    ]
    if kind in ("bigint", "int"):
        choices += [rng.randint(-(2**31), 2**31), rng.randint(0, 2**62)] * 3
    if kind == "double":
        choices += [rng.random() * 1e6, rng.randint(0, 10**6)] * 3
    if kind == "boolean":
        choices += [True, False] * 4
    if kind in ("string", "date"):
        choices += ["2026-03-0%dT0%d:1%d:2%dZ" % (rng.randint(1, 9), rng.randint(0, 9), rng.randint(0, 5),
                                                  rng.randint(0, 9))] * 6
    return rng.choice(choices)


def _random_records(layout, n, seed):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        if rng.random() < 0.03:
            out.append(rng.choice([7, "text", [1, 2], None, True]))
            continue
        rec = {}
        for f in layout.fields:
            r = rng.random()
            if r < 0.08:
                continue  # absent key
            rec[f.key] = _random_value(rng, f.kind) if r < 0.35 else _good_value(rng, f)
        out.append(rec)
    return out


def _good_value(rng, f):
    return {
        "bigint": rng.randint(1, 2**50), "int": rng.randint(0, 70000), "double": round(rng.random() * 1000, 2),
        "boolean": rng.random() < 0.5, "string": "ok", "date": "2026-03-01T12:34:56Z",
    }[f.kind]


LAYOUTS = [(TRANSACTION, M.TX), (CONTRACT, M.CT), (CONTRACT_ITEM, M.IT)]


@pytest.mark.parametrize("layout,model_layout", LAYOUTS, ids=lambda v: getattr(v, "feed", ""))
def test_validation_and_typing_match_model(spark, layout, model_layout):
    records = _random_records(layout, 1500, seed=len(layout.feed))
    body = json.dumps(records)
    pages = spark.createDataFrame(
        [(1, 1, 1, layout.feed, 1, None, 1, 1, 200, 1, body, None)],
        "response_id long, poll_id long, character_id long, endpoint string, request_no int, from_id long, "
        "page int, contract_id long, http_status int, total_pages int, body string, landed_at timestamp",
    )
    labeled = label_exchanges(pages)
    exploded = labeled.select(F.posexplode("elements").alias("pos", "e"))
    cols = [typed_value(F.col("e"), f).alias(f.column) for f in layout.fields]
    got = exploded.select("pos", reject_reason(F.col("e"), layout).alias("reason"),
                          record_key(F.col("e"), layout).alias("key"), *cols).orderBy("pos").collect()
    assert len(got) == len(records)
    for row, rec in zip(got, records):
        want = M.reason(rec, model_layout)
        assert row["reason"] == want, (rec, row)
        key = rec.get(layout.key) if isinstance(rec, dict) else None
        assert row["key"] == (key if M.is_int(key) else None)
        if want is None:
            typed = M.typed(rec, model_layout)
            for f in layout.fields:
                assert norm(row[f.column]) == norm(typed[f.column]), (f.column, rec)


@pytest.mark.parametrize("layout,model_layout", LAYOUTS, ids=lambda v: getattr(v, "feed", ""))
def test_records_read_in_one_pass_match_model(spark, layout, model_layout):
    # Records are made up for the test: good ones with one odd value or one absent key each, and wholly random ones.
    rng = random.Random(11)
    odd = [None, True, 7, 2**31, 2**63, 1.5, 2.0, 1e300, "NaN", "Infinity", "12", "true", "null", "{}", "", "Z", "a:null", "Gálvö\"\n", "y" * 256, [1], ["Z"], {"a": "Z"}]
    records = [{f.key: _good_value(rng, f) for f in layout.fields} for _ in range(3)] + _random_records(layout, 300, seed=5)
    for f in layout.fields:
        good = {g.key: _good_value(rng, g) for g in layout.fields}
        records += [good | {f.key: value} for value in odd] + [{k: v for k, v in good.items() if k != f.key}]
    scanned = spark.createDataFrame([(n, json.dumps(r)) for n, r in enumerate(records)], "pos int, body string").select("pos", F.parse_json("body").alias("element"))
    got = check_records(scanned, layout).orderBy("pos").collect()
    assert len(got) == len(records)
    for row, rec in zip(got, records):
        want = M.reason(rec, model_layout)
        assert row["reason"] == want, (rec, row)
        key = rec.get(layout.key) if isinstance(rec, dict) else None
        assert row["record_key"] == (key if M.is_int(key) else None)
        if want is None:
            typed = M.typed(rec, model_layout)
            assert {f.column: norm(row["typed"][f.column]) for f in layout.fields} == {f.column: norm(typed[f.column]) for f in layout.fields}, rec


def test_good_records_are_plain(spark):
    rng = random.Random(3)
    for layout, _ in LAYOUTS:
        records = [(json.dumps({f.key: _good_value(rng, f) for f in layout.fields}),) for _ in range(20)]
        text = F.col("text")
        plain = spark.createDataFrame(records, "text string").select(is_plain(F.parse_json(text), text, read_values(text, layout), layout))
        assert all(row[0] for row in plain.collect())


def test_labels_of_odd_bodies(spark):
    # Bodies are made up for the test: arrays, error objects, HTML, truncated JSON, text after an array.
    rows = [
        (1, "transactions", 200, "[]"), (2, "transactions", 200, ' [{"a": 1}] \n'), (3, "transactions", 200, "{}"),
        (4, "transactions", 200, "<html>502</html>"), (5, "transactions", 200, "[1,"), (6, "transactions", 200, None),
        (7, "transactions", 420, '{"error": "limit"}'), (8, "transactions", None, None),
        (9, "contract_items", 404, '{"error": "not found"}'), (10, "contract_items", 503, "[]"),
        (11, "contract_items", 420, "[]"), (12, "names", 400, "{}"), (13, "names", 200, "[1]"),
        (14, "contracts", 500, "[]"), (15, "transactions", 200, "[1,2] trailing"),
    ]
    df = spark.createDataFrame(
        [(i, 1, 1, ep, 1, None, None, 5, st, None, body, None) for i, ep, st, body in rows],
        "response_id long, poll_id long, character_id long, endpoint string, request_no int, from_id long, "
        "page int, contract_id long, http_status int, total_pages int, body string, landed_at timestamp",
    )
    got = {r["response_id"]: (r["label"], r["records"]) for r in label_exchanges(df).collect()}
    want = {}
    for i, ep, st, body in rows:
        label, items = M.Model._label({"endpoint": ep, "http_status": st, "body": body})
        want[i] = (label, len(items) if label == "ok" else None)
    assert got == want
