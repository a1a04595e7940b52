"""Declared schemas of the landing table, the configuration tables and the three stored tables.

Inputs are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG, INT, STR, DBL, BOOL = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType()
TS, TS_NTZ = T.TimestampType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One row per landed HTTP exchange.
RESPONSES = _struct(
    ("response_id", LONG), ("poll_id", LONG), ("character_id", LONG), ("endpoint", STR),
    ("request_no", INT), ("from_id", LONG), ("page", INT), ("contract_id", LONG),
    ("http_status", INT), ("total_pages", INT), ("body", STR), ("landed_at", TS),
)

# Configured accounts; account_no is the processing order within a poll.
ACCOUNTS = _struct(("account_no", LONG), ("character_id", LONG))

# Collector cycles.
POLLS = _struct(("poll_id", LONG), ("started_at", TS), ("interval_hours", INT))

MARKET_TRANSACTIONS = _struct(
    ("transaction_id", LONG), ("character_id", LONG), ("date", TS_NTZ), ("type_id", INT),
    ("type_name", STR), ("unit_price", DBL), ("quantity", INT), ("client_id", LONG),
    ("location_id", LONG), ("is_buy_order", BOOL),
)

CONTRACTS = _struct(
    ("contract_id", LONG), ("character_id", LONG), ("issuer_id", LONG), ("issuer_corporation_id", LONG),
    ("assignee_id", LONG), ("acceptor_id", LONG), ("start_location_id", LONG), ("end_location_id", LONG),
    ("type", STR), ("status", STR), ("title", STR), ("for_corporation", BOOL), ("availability", STR),
    ("date_issued", TS_NTZ), ("date_expired", TS_NTZ), ("date_accepted", TS_NTZ), ("date_completed", TS_NTZ),
    ("days_to_complete", INT), ("price", DBL), ("reward", DBL), ("collateral", DBL), ("buyout", DBL),
    ("volume", DBL),
)

CONTRACT_ITEMS = _struct(
    ("record_id", LONG), ("contract_id", LONG), ("type_id", INT), ("type_name", STR), ("quantity", INT),
    ("raw_quantity", INT), ("is_included", BOOL), ("is_singleton", BOOL),
)

# The three stored tables by name, with their one-column keys.
STORED_TABLES = {
    "market_transactions": (MARKET_TRANSACTIONS, "transaction_id"),
    "contracts": (CONTRACTS, "contract_id"),
    "contract_items": (CONTRACT_ITEMS, "record_id"),
}

# The four contract columns that a later sighting overwrites; all others keep the first value.
CONTRACT_STATE_COLUMNS = ("status", "date_accepted", "date_completed", "acceptor_id")

# Endpoints the collector calls.
ENDPOINTS = ("transactions", "contracts", "contract_items", "names")

# Quarantine of records that fail validation.
REJECTED = _struct(
    ("feed", STR), ("response_id", LONG), ("pos", INT), ("poll_id", LONG), ("character_id", LONG),
    ("record_key", LONG), ("reason", STR),
)


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
