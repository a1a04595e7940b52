"""Jobs whose result plain SQL can state, compared with that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from landfall import jobs
from landfall.operators.accounts import TAG_ACCOUNTS_SQL
from landfall.operators.envelope import LANDED_EXCHANGES_SQL
from landfall.operators.reports import ACCOUNT_COVERAGE_SQL, LATE_RESPONSES_SQL, MARKET_HISTORY_SQL, REPEATED_LANDINGS_SQL
from tests.compare import norm, rows_of

TABLES = ["responses", "accounts", "polls", "stored_transactions", "stored_contracts", "stored_contract_items"]
CASES = [
    ("load_landed_responses", LANDED_EXCHANGES_SQL),
    ("tag_accounts", TAG_ACCOUNTS_SQL),
    ("repeated_landings", REPEATED_LANDINGS_SQL),
    ("account_coverage", ACCOUNT_COVERAGE_SQL),
    ("late_responses", LATE_RESPONSES_SQL),
    ("market_history", MARKET_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_sql(spark, data_dir, folder, name, sql):
    path = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    result = con.sql(sql)
    cols = result.columns
    want = sorted((tuple(norm(v) for v in row) for row in result.fetchall()), key=repr)
    got = rows_of(getattr(jobs, name)(spark, path), cols)
    assert got == want
