"""Record layouts of the three feeds and the rules that validate and type them.

A layout lists the JSON keys of a record in the column order of its stored table.
Validation reports the first failing check, in this order:

``not_object`` -- the element is not a JSON object;
``missing:K`` -- the first absent required key, in the feed's required-key order;
``null:K`` -- the table key or a required date holds JSON null;
``type:K`` -- the first key, in column order, whose value has the wrong JSON type or range;
``length:K`` -- the first text value longer than its column allows (Unicode characters).

An absent optional key takes the layout's default; a present JSON null stays NULL.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions import json as J
from landfall.functions.dates import parse_timestamp


@dataclass(frozen=True)
class Field:
    key: str                 # JSON key
    column: str              # stored column
    kind: str                # bigint, int, double, boolean, string, date
    default: object = None   # value when the key is absent
    max_len: int | None = None
    optional_date: bool = False  # '' reads as NULL without being a bad date


@dataclass(frozen=True)
class Layout:
    feed: str
    key: str                         # JSON key of the record id
    fields: tuple[Field, ...]        # in stored column order
    required: tuple[str, ...]        # in the order they are checked
    not_null: tuple[str, ...]        # required keys that must not hold null


TRANSACTION = Layout(
    feed="transactions",
    key="transaction_id",
    fields=(
        Field("transaction_id", "transaction_id", "bigint"),
        Field("date", "date", "date"),
        Field("type_id", "type_id", "int"),
        Field("unit_price", "unit_price", "double"),
        Field("quantity", "quantity", "int"),
        Field("client_id", "client_id", "bigint"),
        Field("location_id", "location_id", "bigint"),
        Field("is_buy", "is_buy_order", "boolean"),
    ),
    required=("type_id", "transaction_id", "date", "unit_price", "quantity", "client_id", "location_id", "is_buy"),
    not_null=("transaction_id", "date"),
)

CONTRACT = Layout(
    feed="contracts",
    key="contract_id",
    fields=(
        Field("contract_id", "contract_id", "bigint"),
        Field("issuer_id", "issuer_id", "bigint"),
        Field("issuer_corporation_id", "issuer_corporation_id", "bigint"),
        Field("assignee_id", "assignee_id", "bigint"),
        Field("acceptor_id", "acceptor_id", "bigint"),
        Field("start_location_id", "start_location_id", "bigint"),
        Field("end_location_id", "end_location_id", "bigint"),
        Field("type", "type", "string", max_len=50),
        Field("status", "status", "string", max_len=50),
        Field("title", "title", "string", default="", max_len=255),
        Field("for_corporation", "for_corporation", "boolean", default=False),
        Field("availability", "availability", "string", max_len=50),
        Field("date_issued", "date_issued", "date"),
        Field("date_expired", "date_expired", "date", optional_date=True),
        Field("date_accepted", "date_accepted", "date", optional_date=True),
        Field("date_completed", "date_completed", "date", optional_date=True),
        Field("days_to_complete", "days_to_complete", "int"),
        Field("price", "price", "double", default=0.0),
        Field("reward", "reward", "double", default=0.0),
        Field("collateral", "collateral", "double", default=0.0),
        Field("buyout", "buyout", "double", default=0.0),
        Field("volume", "volume", "double", default=0.0),
    ),
    required=("contract_id", "issuer_id", "issuer_corporation_id", "date_issued"),
    not_null=("contract_id", "date_issued"),
)

CONTRACT_ITEM = Layout(
    feed="contract_items",
    key="record_id",
    fields=(
        Field("record_id", "record_id", "bigint"),
        Field("type_id", "type_id", "int"),
        Field("quantity", "quantity", "int", default=1),
        Field("raw_quantity", "raw_quantity", "int"),
        Field("is_included", "is_included", "boolean", default=True),
        Field("is_singleton", "is_singleton", "boolean", default=False),
    ),
    required=("type_id", "record_id"),
    not_null=("record_id",),
)

LAYOUTS = {layout.feed: layout for layout in (TRANSACTION, CONTRACT, CONTRACT_ITEM)}

_SQL_TYPE = {"bigint": "bigint", "int": "int", "double": "double", "boolean": "boolean", "string": "string"}


def type_ok(value: Column, kind: str) -> Column:
    """True when a present, non-null JSON value fits the column kind."""
    if kind == "bigint":
        return J.is_integer(value)
    if kind == "int":
        return J.is_int32(value)
    if kind == "double":
        return J.is_number(value)
    if kind == "boolean":
        return J.is_boolean(value)
    return J.is_string(value)  # string and date


def _present(value: Column) -> Column:
    return value.isNotNull()


def reject_reason(record: Column, layout: Layout) -> Column:
    """The first failing check of a record as ``kind[:key]``, or NULL for a valid record."""
    members = {f.key: J.member(record, f.key) for f in layout.fields}
    checks: list[tuple[Column, str]] = [(~J.is_object(record), "not_object")]
    checks += [(~_present(members[k]), f"missing:{k}") for k in layout.required]
    checks += [(J.is_null(members[k]), f"null:{k}") for k in layout.not_null]
    checks += [
        (_present(members[f.key]) & ~J.is_null(members[f.key]) & ~type_ok(members[f.key], f.kind), f"type:{f.key}")
        for f in layout.fields
    ]
    checks += [
        (F.coalesce(F.char_length(J.string_or_null(members[f.key])) > f.max_len, F.lit(False)), f"length:{f.key}")
        for f in layout.fields
        if f.max_len is not None
    ]
    reason = None
    for cond, label in checks:
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    return reason


def typed_value(record: Column, f: Field) -> Column:
    """The stored value of a field of a valid record: default when absent, NULL for JSON null."""
    value = J.member(record, f.key)
    if f.kind == "date":
        text = J.string_or_null(value)
        typed = parse_timestamp(F.nullif(text, F.lit("")) if f.optional_date else text)
        dtype = "timestamp_ntz"
    else:
        typed = F.try_variant_get(value, "$", _SQL_TYPE[f.kind])
        dtype = _SQL_TYPE[f.kind]
    default = F.lit(f.default).cast(dtype)
    return F.when(value.isNull(), default).when(J.is_null(value), F.lit(None).cast(dtype)).otherwise(typed)


def record_key(record: Column, layout: Layout) -> Column:
    """The record id when it is a JSON integer within BIGINT, else NULL."""
    return F.when(J.is_object(record), J.integer_or_null(J.member(record, layout.key)))


# Texts that from_json also makes of numbers, booleans, lists and objects.
_MAYBE_NOT_TEXT = r"^(?:[-0-9\[{]|true\z|false\z)"


def read_values(text: Column, layout: Layout) -> Column:
    """The layout's values of a record's JSON text as one struct, read in one pass; dates are texts.

    ``_misfit`` is NULL unless a value has another type than its column.
    """
    kinds = ", ".join(f"{f.key} {'string' if f.kind == 'date' else f.kind}" for f in layout.fields)
    return F.from_json(text, f"{kinds}, _misfit string", {"columnNameOfCorruptRecord": "_misfit"})


def is_plain(record: Column, text: Column, values: Column, layout: Layout) -> Column:
    """True for a record that is certainly valid and holds no null, judged by its text and ``read_values``.

    False says nothing: a title that starts with a digit, for one, could have been a number.
    """
    checks = [text.startswith("{"), ~text.contains(":null"), values["_misfit"].isNull()]
    checks += [values[k].isNotNull() for k in layout.required]
    for f in layout.fields:
        value = values[f.key]
        if f.kind == "date":
            checks.append(value.isNull() | value.endswith("Z"))  # no other JSON value ends so
        elif f.kind == "string":
            checks.append(value.isNull() | ~value.rlike(_MAYBE_NOT_TEXT))
        elif f.kind == "double":
            checks.append(value.isNull() | (F.abs(value) < float("inf")))  # the texts "NaN" and "Infinity" are read as numbers
        if f.max_len is not None:
            checks.append(value.isNull() | (F.char_length(value) <= f.max_len))
    # The text of 2.0 is 2, so only the record itself tells it from an integer.
    checks += [values[f.key].isNull() | J.is_integer(J.member(record, f.key)) for f in layout.fields if f.kind in ("bigint", "int")]
    return F.coalesce(reduce(Column.__and__, checks), F.lit(False))


def plain_value(values: Column, f: Field) -> Column:
    """What ``typed_value`` gives for a plain record, from its ``read_values``."""
    value = values[f.key]
    if f.kind == "date":
        return parse_timestamp(value)
    return value if f.default is None else F.coalesce(value, F.lit(f.default).cast(f.kind))
