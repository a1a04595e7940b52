"""Validate and type scanned records; quarantine the ones that fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import json as J
from landfall.functions.dates import parse_timestamp
from landfall.functions.records import (
    Layout, is_plain, plain_value, read_values, record_key, reject_reason, typed_value,
)

ORDER_COLUMNS = ["response_id", "pos", "poll_id", "account_no", "request_no"]


def check_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Check and type each scanned record of a feed once.

    Adds ``reason`` (NULL when valid), ``record_key`` and ``typed``, a struct of the stored values that
    means something for valid records only.
    """
    # Nearly all records are plain.  Their values are read in one pass; the checks one by one, which look into a record
    # dozens of times, are left to the others.
    element, text, values, plain = (F.col(c) for c in ("element", "_text", "_values", "_plain"))
    read = records.withColumn("_text", F.to_json(element)).withColumn("_values", read_values(text, layout))
    judged = read.withColumn("_plain", is_plain(element, text, values, layout))
    typed = F.when(plain, F.struct(*(plain_value(values, f).alias(f.column) for f in layout.fields))).otherwise(
        F.struct(*(typed_value(element, f).alias(f.column) for f in layout.fields)))
    return judged.select(
        *records.columns, F.when(~plain, reject_reason(element, layout)).alias("reason"),
        F.when(plain, values[layout.key]).otherwise(record_key(element, layout)).alias("record_key"), typed.alias("typed"),
    )


def rejected(checked: DataFrame, feed: str) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select(
        F.lit(feed).alias("feed"), "response_id", "pos", "poll_id", "character_id", "record_key", "reason"
    )


DATE_FIELDS = {
    "transactions": (("date", False),),
    "contracts": (("date_issued", False), ("date_expired", True), ("date_accepted", True), ("date_completed", True)),
}


def record_dates(records: DataFrame, feed: str) -> DataFrame:
    """One row per present date key of each record: raw text, parsed instant and a bad-date flag."""
    rows = []
    for key, optional in DATE_FIELDS[feed]:
        value = J.member(F.col("element"), key)
        raw = J.as_text(value)
        parsed = F.when(J.is_string(value), parse_timestamp(F.try_variant_get(value, "$", "string")))
        bad = parsed.isNull() & raw.isNotNull()
        if optional:
            bad = bad & ~(J.is_string(value) & (raw == F.lit("")))
        rows.append(
            F.when(value.isNotNull(), F.struct(F.lit(key).alias("field"), raw.alias("raw"),
                                               parsed.cast("timestamp_ntz").alias("parsed"), bad.alias("bad")))
        )
    return records.select(
        "response_id", "pos", F.inline(F.filter(F.array(*rows), lambda r: r.isNotNull()))
    )
