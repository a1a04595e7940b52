"""Changes per poll: single rows, and all of them applied in order."""

from __future__ import annotations
from landfall.operators.changes import changed_rows
from landfall.sources.tables import read_table

STORED = {"market_transactions": "stored_transactions", "contracts": "stored_contracts", "contract_items": "stored_contract_items"}


def test_changed_rows(spark):
    layout = "id long, a string, b double"
    before = spark.createDataFrame([(1, "x", None), (2, "x", float("nan")), (3, "x", 1.0), (4, None, 1.0)], layout)
    after = spark.createDataFrame([(1, "x", None), (2, "x", float("nan")), (3, "X", None), (4, "", 1.0), (5, None, None)], layout)
    got = {r["id"]: tuple(r)[1:] for r in changed_rows(before, after, "id").collect()}
    assert got == {3: ("X", None, "update", ["a", "b"]), 4: ("", 1.0, "update", ["a"]), 5: (None, None, "insert", None)}
    assert changed_rows(before, after.limit(0), "id").count() == 0
    assert changed_rows(before.limit(0), after, "id").filter("change = 'insert'").count() == 5
