"""Audit reports and lookup planning against the plain-Python model, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from landfall import jobs
from tests import model_reports as MR
from tests.compare import model_for, norm, read_rows, rows_of

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, model_for(folder)


def _sorted(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def check(df, want, cols=None):
    got = rows_of(df, cols)
    assert got == _sorted(want)


def test_tag_accounts(spark, case):
    folder, m = case
    check(jobs.tag_accounts(spark, folder), MR.tag_accounts(m))


def test_known_contract_ids(spark, case):
    folder, m = case
    check(jobs.known_contract_ids(spark, folder), MR.known_contract_ids(m))


def test_failed_item_requests(spark, case):
    folder, m = case
    check(jobs.failed_item_requests(spark, folder), MR.failed_item_requests(m))


def test_distinct_type_ids(spark, case):
    folder, m = case
    check(jobs.distinct_type_ids(spark, folder), MR.type_id_requests(m))


def test_name_lookup_batches(spark, case):
    folder, m = case
    check(jobs.name_lookup_batches(spark, folder), MR.name_lookup_batches(m))


def test_name_coverage(spark, case):
    folder, m = case
    check(jobs.name_coverage(spark, folder), MR.name_coverage(m))


def test_unresolved_type_ids(spark, case):
    folder, m = case
    check(jobs.unresolved_type_ids(spark, folder), MR.unresolved_type_ids(m))


def test_name_changes(spark, case):
    folder, m = case
    check(jobs.name_changes(spark, folder), MR.name_changes(m))


def test_ingest_counts(spark, case):
    folder, m = case
    got = jobs.ingest_counts(spark, folder)
    check(got, MR.ingest_counts(m))
    assert got.filter("fetched != saved + skipped").count() == 0


def test_reject_summary(spark, case):
    folder, m = case
    check(jobs.reject_summary(spark, folder), MR.reject_summary(m))


def test_orphan_contract_items(spark, case):
    folder, m = case
    check(jobs.orphan_contract_items(spark, folder), MR.orphan_contract_items(m))


def test_contract_first_sighting(spark, case):
    folder, m = case
    check(jobs.contract_first_sighting(spark, folder), MR.contract_first_sighting(m))


def test_shared_contracts(spark, case):
    folder, m = case
    check(jobs.shared_contracts(spark, folder), MR.shared_contracts(m))


def test_transaction_owner_changes(spark, case):
    folder, m = case
    check(jobs.transaction_owner_changes(spark, folder), MR.transaction_owner_changes(m))


def test_contract_status_changes(spark, case):
    folder, m = case
    check(jobs.contract_status_changes(spark, folder), MR.contract_status_changes(m))


def test_stale_stored_rows(spark, case):
    folder, m = case
    latest = max(r["poll_id"] for r in read_rows(folder, "responses"))
    check(jobs.stale_stored_rows(spark, folder), MR.stale_stored_rows(m, latest))


def test_repeated_page_records(spark, case):
    folder, m = case
    check(jobs.repeated_page_records(spark, folder), MR.repeated_page_records(m))


def test_batch_key_conflicts(spark, case):
    folder, m = case
    check(jobs.batch_key_conflicts(spark, folder), MR.batch_key_conflicts(m))


def test_late_responses(spark, case):
    folder, m = case
    want = MR.late_responses(read_rows(folder, "responses"), read_rows(folder, "polls"))
    check(jobs.late_responses(spark, folder).drop("landed_at"), [w for w in want])


def test_repeated_landings(spark, case):
    folder, m = case
    check(jobs.repeated_landings(spark, folder), MR.repeated_landings(read_rows(folder, "responses")))


def test_account_coverage(spark, case):
    folder, m = case
    want = MR.account_coverage(read_rows(folder, "responses"), read_rows(folder, "accounts"))
    check(jobs.account_coverage(spark, folder), want)


def test_repairable_placeholder_names(spark, case):
    folder, m = case
    got = jobs.repairable_placeholder_names(spark, folder)
    check(got.drop("name"), MR.repairable_placeholder_names(m))
    named = {(p, i, n) for (p, c, i), n in m.name_map.items()}
    for r in got.collect():
        assert (r["last_poll_id"], r["type_id"], r["name"]) in named


def test_keyset_chain_walk(spark, case):
    folder, m = case
    check(jobs.keyset_chain_walk(spark, folder), MR.keyset_chain_walk(m))


def test_approx_distinct_type_ids(spark, case):
    folder, m = case
    exact = MR.distinct_type_ids_per_poll(m)
    got = {r["poll_id"]: r["estimate"] for r in jobs.approx_distinct_type_ids(spark, folder).collect()}
    assert set(got) == set(exact)
    for poll, n in exact.items():
        if n < 1000:
            assert got[poll] == n
        else:
            assert abs(got[poll] - n) <= 0.05 * n


def test_approx_heavy_accounts(spark, case):
    folder, m = case
    shares = MR.transaction_shares(m)
    got = {r["character_id"]: r["share"] for r in jobs.approx_heavy_accounts(spark, folder).collect()}
    for c, s in shares.items():
        if s >= 0.05:
            assert c in got
        if s < 0.04:
            assert c not in got
    for c, s in got.items():
        assert abs(s - shares[c]) <= 0.1 * shares[c]
