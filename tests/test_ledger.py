"""The ingest plan, stage by stage, against the plain-Python model on the small and the odd tables."""

from __future__ import annotations

import json
import os

import pytest

from landfall import jobs
from landfall.schemas import CONTRACT_ITEMS, CONTRACTS, MARKET_TRANSACTIONS, names
from tests import model_reports as MR
from tests.compare import model_for, norm, read_rows, rows_of, tuples

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, model_for(folder)


def srt(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def test_load_landed_responses(spark, case):
    folder, m = case
    got = {r["response_id"]: r for r in jobs.load_landed_responses(spark, folder).collect()}
    assert set(got) == {x["response_id"] for x in m.exchanges}
    for x in m.exchanges:
        assert got[x["response_id"]]["body"] == x["body"]
        assert got[x["response_id"]]["endpoint"] == x["endpoint"]


def test_classify_responses(spark, case):
    folder, m = case
    got = rows_of(jobs.classify_responses(spark, folder), ["response_id", "label", "records"])
    assert got == srt((x["response_id"], x["_label"], x["_records"]) for x in m.exchanges)


def test_keyset_cursors_and_pending_pages(spark, case):
    folder, m = case
    assert rows_of(jobs.keyset_cursors(spark, folder)) == srt(k + v for k, v in m.cursors.items())
    assert rows_of(jobs.pending_pages(spark, folder)) == srt(k + (p,) for k, v in m.pending.items() for p in v)


def test_feed_status(spark, case):
    folder, m = case
    assert rows_of(jobs.feed_status(spark, folder)) == srt(k + v for k, v in m.status.items())


def test_drop_failed_feeds(spark, case):
    folder, m = case
    got = rows_of(jobs.drop_failed_feeds(spark, folder), ["response_id", "account_no", "label"])
    assert got == srt((x["response_id"], m.accounts[x["character_id"]], x["_label"]) for x in m.kept)


def _records(df, extra=()):
    return sorted(((r["response_id"], r["pos"]) + tuple(r[c] for c in extra), json.loads(r["record"]))
                  for r in df.collect())


def test_scans(spark, case):
    folder, m = case
    assert _records(jobs.scan_transactions(spark, folder)) == sorted(
        ((r["response_id"], r["pos"]), r["rec"]) for r in m.scan_tx)
    assert _records(jobs.scan_contracts(spark, folder), ("page",)) == sorted(
        ((r["response_id"], r["pos"], r["page"]), r["rec"]) for r in m.scan_ct)
    assert _records(jobs.scan_contract_items(spark, folder), ("contract_id",)) == sorted(
        (k + (cid,), rec) for k, cid, rec in MR.scan_items(m))
    assert _records(jobs.attach_items(spark, folder), ("contract_id", "account_no")) == sorted(
        ((r["response_id"], r["pos"], r["contract_id"], r["account_no"]), r["rec"]) for r in m.attached)


def test_scan_type_names_and_name_map(spark, case):
    folder, m = case
    got = rows_of(jobs.scan_type_names(spark, folder), ["response_id", "pos", "id", "name", "category"])
    assert got == srt((r["response_id"], r["pos"], r["id"], r["name"], r["category"]) for r in m.scan_names)
    assert rows_of(jobs.name_map(spark, folder)) == srt(k + (v,) for k, v in m.name_map.items())


def test_parse_record_dates(spark, case):
    folder, m = case
    assert rows_of(jobs.parse_record_dates(spark, folder)) == srt(MR.record_dates(m))


def test_decoded_rows(spark, case):
    folder, m = case
    cols = ["response_id", "pos"] + names(MARKET_TRANSACTIONS)
    assert rows_of(jobs.decode_transactions(spark, folder), cols) == tuples(
        [dict(r, **t) for r, t in m.decoded_tx()], cols)
    cols = ["response_id", "pos"] + names(CONTRACTS)
    assert rows_of(jobs.decode_contracts(spark, folder), cols) == tuples(
        [dict(r, **t) for r, t in m.decoded_ct()], cols)
    cols = ["response_id", "pos"] + names(CONTRACT_ITEMS)
    assert rows_of(jobs.decode_contract_items(spark, folder), cols) == tuples(
        [dict(r, **t) for r, t in m.decoded_items()], cols)


def test_rejected_records(spark, case):
    folder, m = case
    cols = ["feed", "response_id", "pos", "poll_id", "character_id", "record_key", "reason"]
    assert rows_of(jobs.rejected_records(spark, folder), cols) == srt(m.rejected())


def test_item_requests(spark, case):
    folder, m = case
    got = rows_of(jobs.item_requests(spark, folder), ["poll_id", "character_id", "contract_id", "account_no"])
    assert got == srt(k + (v,) for k, v in m.item_requests.items())


def test_next_tables(spark, case):
    folder, m = case
    for df, want, schema, key in (
        (jobs.ingest_transactions(spark, folder), m.market_transactions(), MARKET_TRANSACTIONS, "transaction_id"),
        (jobs.ingest_contracts(spark, folder), m.contracts(), CONTRACTS, "contract_id"),
        (jobs.ingest_contract_items(spark, folder), m.contract_items(), CONTRACT_ITEMS, "record_id"),
    ):
        cols = names(schema)
        assert rows_of(df, cols) == tuples(want.values(), cols)
        assert df.count() == df.select(key).distinct().count()


def test_migrate_stored_transactions(spark, case):
    folder, m = case
    got = jobs.migrate_stored_transactions(spark, folder)
    assert got.columns == names(MARKET_TRANSACTIONS)
    assert got.count() == len(read_rows(folder, "stored_transactions"))
