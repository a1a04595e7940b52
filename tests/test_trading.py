"""The trading reports against plain loops, on the stored tables and on made-up rows of few accounts and types."""

from collections import defaultdict, deque
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
import random

import pytest

from landfall.operators import trading
from landfall.schemas import ACCOUNTS, CONTRACT_ITEMS, CONTRACTS, MARKET_TRANSACTIONS
from landfall.sources.tables import TABLE_SCHEMAS, read_or_create, table_path

TABLES = ("accounts", "stored_transactions", "stored_contracts", "stored_contract_items")


def made_up_tables(spark):
    """One account and one type hold most rows; many share a time, and every column has NULLs."""
    r = random.Random(8)
    some = lambda v: None if r.random() < 0.04 else v
    often = lambda values: r.choice(values[:1] * 5 + values)
    when = lambda: datetime(2026, 1, 1) + timedelta(hours=r.randint(0, 60))
    trade = lambda k: dict(transaction_id=k, character_id=some(often([7, 8, 9, 10])), date=some(when()), type_id=some(often([1, 2, 3])),
                           unit_price=some(r.choice([0.005, 1.0, 2.675, 99.99, float("nan"), float("inf")] if r.random() < 0.2 else [10.25, 11.0])),
                           quantity=some(r.choice([0, -1, 1, 2, 5, 50])), is_buy_order=some(r.random() < 0.5))
    contract = lambda k: dict(contract_id=k, issuer_id=some(often([7, 8, 9])), acceptor_id=some(often([8, 7, 9])), date_issued=some(when()),
                              date_completed=some(when()), status=r.choice(["finished", "finished", "Finished", "outstanding"]),
                              type=r.choice(["item_exchange", "auction", "courier"]), price=some(r.choice([5.5, 1e6])), reward=some(r.choice([0.0, 7.25])))
    item = lambda k: dict(record_id=k, contract_id=often([*range(40)]), type_id=some(often([1, 2, 3, 4])), quantity=some(r.choice([0, 1, 3, 40])),
                          is_included=some(r.random() < 0.7))
    fill = lambda rows, layout: spark.createDataFrame([tuple(row.get(f.name) for f in layout) for row in rows], layout)
    return (fill([dict(account_no=n, character_id=c) for n, c in enumerate([7, 8, 8, 11])], ACCOUNTS), fill(map(trade, range(900)), MARKET_TRANSACTIONS),
            fill(map(contract, range(60)), CONTRACTS), fill(map(item, range(500)), CONTRACT_ITEMS))


@pytest.fixture(scope="module", params=["made up", "sf0.001", "odd", "empty"])
def tables(request, spark, data_dir):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    # Without this, small tables have a single chunk.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    if request.param == "made up":
        yield made_up_tables(spark)
    elif request.param == "empty":
        yield tuple(spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in TABLES)
    else:
        yield tuple(read_or_create(spark, table_path(f"{data_dir}/{request.param}", name), TABLE_SCHEMAS[name]) for name in TABLES)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def same(got, want):
    """Rows as tuples that start with their key; numbers may differ by rounding."""
    by_key = lambda rows: sorted(rows, key=lambda r: [(x is None, str(type(x)), x if isinstance(x, (int, str)) else 0) for x in r])
    got, want = by_key(map(tuple, got)), by_key(want)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert all(x == y if not isinstance(y, float) else x == pytest.approx(y, rel=1e-9, abs=1e-9, nan_ok=True) for x, y in zip(a, b)), (a, b)


def traded(rows):
    return sorted((r for r in rows if r.date and r.type_id is not None and r.unit_price is not None and (r.quantity or 0) >= 1), key=lambda r: (r.date, r.transaction_id))


def test_cost_of_sales(tables):
    stock, want = defaultdict(deque), []
    for r in traded(tables[1].collect()):
        held = stock[r.character_id, r.type_id]
        if r.is_buy_order:
            held.append([r.quantity, r.unit_price])
        elif r.is_buy_order is False:
            left, cost = r.quantity, 0.0
            while left and held:
                n = min(left, held[0][0])
                left, cost = left - n, cost + n * held[0][1]
                held[0][0] -= n
                if not held[0][0]:
                    held.popleft()
            want.append((r.transaction_id, r.character_id, r.type_id, r.quantity - left, (r.quantity - left) * r.unit_price, cost))
    same(trading.cost_of_sales(tables[1]).collect(), want)


def test_contract_appraisal(tables):
    trades = sorted((r for r in tables[1].collect() if r.date and r.type_id is not None and r.unit_price is not None), key=lambda r: (r.date, r.transaction_id))
    contracts, found = {r.contract_id: r for r in tables[2].collect()}, {}
    for r in tables[3].collect():
        if r.contract_id in contracts:
            c = contracts[r.contract_id]
            row = found.setdefault(r.contract_id, [r.contract_id, c.price, 0.0, 0.0, 0, 0])
            going = [t.unit_price for t in trades if c.date_issued and t.type_id == r.type_id and t.date <= c.date_issued][-1:]
            row[4] += 1
            if not going or r.quantity is None or r.is_included is None:
                row[5] += 1
            else:
                row[2 if r.is_included else 3] += r.quantity * going[0]
    same(trading.contract_appraisal(tables[2], tables[3], tables[1]).collect(), found.values())


def settled(contracts):
    return [r for r in contracts if r.status == "finished" and r.date_completed and r.issuer_id != r.acceptor_id]


def test_account_statement(tables):
    def cents(value):
        if value is None or value != value or abs(value) == float("inf"):
            return None
        return Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    moves = [(r.character_id, r.date, "market_transactions", r.transaction_id, cents(r.unit_price) * r.quantity * (-1 if r.is_buy_order else 1))
             for r in tables[1].collect() if r.date and r.is_buy_order is not None and (r.quantity or 0) >= 1 and cents(r.unit_price) is not None]
    for r in settled(tables[2].collect()):
        gain = (cents(r.price) or 0) - (cents(r.reward) or 0)
        moves += [(r.issuer_id, r.date_completed, "contracts", r.contract_id, gain), (r.acceptor_id, r.date_completed, "contracts", r.contract_id, -gain)]
    own, balance, want = {r.character_id for r in tables[0].collect()}, defaultdict(Decimal), []
    for character, at, table, key, amount in sorted((m for m in moves if m[0] in own), key=lambda m: m[:4]):
        balance[character] += amount
        want.append((character, table, key, at, amount, balance[character]))
    same(trading.account_statement(*tables[:3]).collect(), want)


def test_stock_on_hand(tables):
    accounts, transactions, contracts, items = (t.collect() for t in tables)
    moves = [(r.date, not r.is_buy_order, r.character_id, r.type_id, r.quantity) for r in transactions
             if r.date and r.type_id is not None and r.is_buy_order is not None and (r.quantity or 0) >= 1]
    by_id = {r.contract_id: r for r in settled(contracts) if r.type in ("item_exchange", "auction")}
    for r in items:
        c = by_id.get(r.contract_id)
        if c and r.type_id is not None and r.is_included is not None and (r.quantity or 0) >= 1:
            moves += [(c.date_completed, r.is_included, c.issuer_id, r.type_id, r.quantity), (c.date_completed, not r.is_included, c.acceptor_id, r.type_id, r.quantity)]
    own, stock = {r.character_id for r in accounts}, {}
    for _, loses, character, type_id, n in sorted((m for m in moves if m[2] in own), key=lambda m: m[:2]):
        held = stock.get((character, type_id), 0)
        stock[character, type_id] = max(0, held - n) if loses else held + n
    price = {r.type_id: r.unit_price for r in traded(transactions)}
    want = [(*key, n, price.get(key[1]), None if key[1] not in price else n * price[key[1]]) for key, n in stock.items()]
    same(trading.stock_on_hand(*tables).collect(), want)
