"""What the ingest jobs write: versions per poll, and tables beside the returned one."""

import pytest

from landfall import jobs
from landfall.sources.versions import VersionedStore

WHOLE = {"market_transactions": jobs.ingest_transactions, "contracts": jobs.ingest_contracts, "contract_items": jobs.ingest_contract_items,
         "rejected_records": jobs.rejected_records, "ingest_counts": jobs.ingest_counts}


@pytest.mark.parametrize("tables", ["odd"])
def test_versions_per_poll(spark, data_dir, tmp_path, tables):
    folder, root = f"{data_dir}/{tables}", str(tmp_path / "store")
    log = jobs.ledger_versions(spark, folder, root).collect()
    polls = sorted({r["poll_id"] for r in log})
    assert len(log) == 5 * len(polls) and polls == [r["poll_id"] for r in sorted(log, key=lambda r: r["version"])][::5]
    assert len({(r["version"], r["committed_at"]) for r in log}) == len(polls)
    store = VersionedStore(spark, root)
    for r in log:
        assert store.read(r["table"], r["version"]).count() == r["rows"]
    # Poll by poll leads to the same tables as one run over all polls.
    last = max(r["version"] for r in log)
    for table, job in WHOLE.items():
        got, want = store.read(table, last), job(spark, folder)
        got = got.select(*want.columns)
        assert got.exceptAll(want).count() == 0 == want.exceptAll(got).count(), table
    # A second run finds every poll committed.
    assert sorted(jobs.ledger_versions(spark, folder, root).collect()) == sorted(log)


def test_absent_tables_are_created(spark, tmp_path):
    root = str(tmp_path / "store")
    assert jobs.migrate_stored_transactions(spark, str(tmp_path / "nothing"), root).count() == 0
    assert [len(VersionedStore(spark, root).read(t).columns) for t in ("market_transactions", "contracts", "contract_items")] == [10, 23, 8]
