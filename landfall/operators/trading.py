"""What the stored tables say about trading: cost of sales, value of contracts, money and stock of accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.ordered import Ordered
from landfall.operators.reports import market_history

GOODS_CONTRACT_TYPES = ("item_exchange", "auction")


def _present(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows without NULL in these columns; unlike ``dropna``, NaN stays."""
    for c in columns:
        rows = rows.filter(F.col(c).isNotNull())
    return rows


def cost_of_sales(transactions: DataFrame) -> DataFrame:
    """What the goods of every sale had cost, first in, first out, per account and item type.

    Units are numbered in the order in which an account bought them.  Each purchase then covers a
    range of units, and so does each sale: it ends at all units sold so far, less those that sales found no
    stock for, which is the highest excess of sales over purchases so far.  The ends of all ranges in one order cut
    the units into pieces, each from one purchase and for one sale.

    Rows without a date, type, price, direction or positive quantity are left out.
    """
    traded = _present(transactions, "date", "type_id", "unit_price", "is_buy_order").filter("quantity >= 1")
    keys, order = ["character_id", "type_id"], ["date", "transaction_id"]
    units, buys = F.col("quantity").cast("long"), F.col("is_buy_order")
    flow = Ordered(traded.select(*keys, *order, "unit_price", "quantity", "is_buy_order"), keys, order).running(
        bought=("sum", F.when(buys, units).otherwise(0)), sold=("sum", F.when(~buys, units).otherwise(0))
    ).running(excess=("max", F.col("sold") - F.col("bought")))
    end = F.when(buys, F.col("bought")).otherwise(F.col("sold") - F.greatest("excess", F.lit(0)))
    ends = Ordered(flow.rows.select(*keys, end.alias("unit"), *order, "unit_price", "is_buy_order"), keys, ["unit", *order]).running(
        start=("previous", F.col("unit")),
        paid=("next", F.when(buys, F.col("unit_price"))),
        sale=("next", F.when(~buys, F.struct("transaction_id", "unit_price"))),
    )
    length = F.col("unit") - F.coalesce("start", F.lit(0))
    matched = F.sum(length)
    return ends.rows.filter(F.col("sale").isNotNull()).groupBy("sale", *keys).agg(
        matched.alias("matched_quantity"), F.sum(F.when(length > 0, length * F.col("paid")).otherwise(0.0)).alias("cost")
    ).select("sale.transaction_id", *keys, "matched_quantity", (F.col("matched_quantity") * F.col("sale.unit_price")).alias("proceeds"), "cost")


def contract_appraisal(contracts: DataFrame, items: DataFrame, transactions: DataFrame) -> DataFrame:
    """Value of every contract's items at the prices last traded when it was issued.

    offered_value counts items the issuer hands over, asked_value those wanted in return.  Items
    without an earlier trade, a quantity or a direction, and all items of undated contracts, add nothing and are counted in unpriced.
    """
    trades = _present(transactions, "date", "type_id", "unit_price").select(
        "type_id", F.col("date").alias("at"), F.lit(0).alias("after_trades"), F.col("transaction_id").alias("id"), "unit_price")
    held = items.join(contracts.select("contract_id", "date_issued", "price"), "contract_id").select(
        "type_id", F.col("date_issued").alias("at"), F.lit(1).alias("after_trades"), F.col("record_id").alias("id"),
        "contract_id", "price", "quantity", "is_included")
    # Items without a type or date come before all trades, so they find no price.
    priced = Ordered(trades.unionByName(held, allowMissingColumns=True), ["type_id"], ["at", "after_trades", "id"]).running(
        going=("last", F.col("unit_price"))).rows.filter("after_trades = 1")
    value = F.when(F.col("is_included").isNotNull(), F.col("quantity") * F.col("going"))
    total = lambda included: F.coalesce(F.sum(F.when(F.col("is_included") == included, value)), F.lit(0.0))
    return priced.groupBy("contract_id").agg(
        F.first("price").alias("price"), total(True).alias("offered_value"), total(False).alias("asked_value"),
        F.count(F.lit(1)).alias("items"), F.count_if(value.isNull()).alias("unpriced"))


def _cents(value: Column) -> Column:
    """Money rounded to the cent, halves away from zero; NaN, infinite and unmanageable values give NULL."""
    return value.try_cast("decimal(27,2)")


def _between_characters(contracts: DataFrame) -> DataFrame:
    """Finished contracts between two characters."""
    return _present(contracts, "date_completed").filter((F.col("status") == "finished") & ~F.col("issuer_id").eqNullSafe(F.col("acceptor_id")))


def money_movements(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """What trades and finished contracts bring (or, negative, cost) each character."""
    amount = _cents(F.col("unit_price")) * F.col("quantity") * F.when(F.col("is_buy_order"), -1).otherwise(1)
    trades = _present(transactions, "date", "is_buy_order").filter("quantity >= 1").select(
        "character_id", F.lit("market_transactions").alias("table"), F.col("transaction_id").alias("record_key"),
        F.col("date").alias("moved_at"), amount.cast("decimal(38,2)").alias("amount"))
    zero = F.lit(0).cast("decimal(27,2)")
    gain = (F.coalesce(_cents(F.col("price")), zero) - F.coalesce(_cents(F.col("reward")), zero)).cast("decimal(38,2)")
    sides = F.array(F.struct(F.col("issuer_id").alias("character_id"), gain.alias("amount")), F.struct(F.col("acceptor_id").alias("character_id"), (-gain).alias("amount")))
    settled = _between_characters(contracts).select("contract_id", "date_completed", F.explode(sides).alias("side")).select(
        "side.character_id", F.lit("contracts").alias("table"), F.col("contract_id").alias("record_key"),
        F.col("date_completed").alias("moved_at"), "side.amount")
    return _present(trades.unionByName(settled), "amount")


def account_statement(accounts: DataFrame, transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every movement of money of each configured account with the balance after it, starting from 0."""
    own = money_movements(transactions, contracts).join(accounts.select("character_id").distinct(), "character_id")
    moved = Ordered(own, ["character_id"], ["moved_at", "table", "record_key"]).running(balance=("sum", F.col("amount"))).rows
    return moved.select("character_id", "table", "record_key", "moved_at", "amount", F.col("balance").cast("decimal(38,2)").alias("balance"))


def goods_movements(transactions: DataFrame, contracts: DataFrame, items: DataFrame) -> DataFrame:
    """Units of each item type that trades and finished contracts give to (or, negative, take from) each character."""
    trades = _present(transactions, "date", "type_id", "is_buy_order").filter("quantity >= 1").select(
        "character_id", "type_id", F.col("date").alias("at"),
        (F.col("quantity").cast("long") * F.when(F.col("is_buy_order"), 1).otherwise(-1)).alias("units"))
    goods = _between_characters(contracts).filter(F.col("type").isin(*GOODS_CONTRACT_TYPES)).select(
        "contract_id", F.col("date_completed").alias("at"), "issuer_id", "acceptor_id")
    units = F.col("quantity").cast("long") * F.when(F.col("is_included"), 1).otherwise(-1)
    sides = F.array(F.struct(F.col("acceptor_id").alias("character_id"), units.alias("units")), F.struct(F.col("issuer_id").alias("character_id"), (-units).alias("units")))
    handed = _present(items, "type_id", "is_included").filter("quantity >= 1").join(goods, "contract_id").select(
        "type_id", "at", F.explode(sides).alias("side")).select("side.character_id", "type_id", "at", "side.units")
    return trades.unionByName(handed)


def stock_on_hand(accounts: DataFrame, transactions: DataFrame, contracts: DataFrame, items: DataFrame) -> DataFrame:
    """Units of each item type that every configured account should hold, and their value at the last closing price.

    Stock starts at 0 and never falls below it: a loss takes what is there.  Movements of one moment
    add before they take.
    """
    moves = goods_movements(transactions, contracts, items).join(accounts.select("character_id").distinct(), "character_id")
    keys = ["character_id", "type_id"]
    moves = moves.groupBy(*keys, "at", (F.col("units") < 0).alias("loses")).agg(F.sum("units").alias("units"))
    flow = Ordered(moves, keys, ["at", "loses"]).running(net=("sum", F.col("units"))).rows
    # Whatever losses found no stock for shows as the lowest net total below 0.
    stock = flow.groupBy(*keys).agg((F.sum("units") - F.least(F.min("net"), F.lit(0))).alias("quantity"))
    price = market_history(transactions).groupBy("type_id").agg(F.max_by("closing", "day").alias("price"))
    return stock.join(price, "type_id", "left").select(*keys, "quantity", "price", (F.col("quantity") * F.col("price")).alias("value"))
