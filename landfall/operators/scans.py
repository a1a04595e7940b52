"""Flatten accepted pages into one row per landed record, keeping repeats and order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import json as J
from landfall.operators.envelope import OK


def explode_pages(kept: DataFrame, endpoint: str, carry: list[str]) -> DataFrame:
    """One row per element of each ok page of ``endpoint``: ``pos`` is its 0-based place, ``element`` its variant."""
    pages = kept.filter((F.col("endpoint") == endpoint) & (F.col("label") == OK))
    return explode_elements(pages, carry)


def explode_elements(pages: DataFrame, carry: list[str]) -> DataFrame:
    """One row per element of each page's ``elements`` (and ``texts`` when present)."""
    if "texts" not in pages.columns:
        return pages.select(*carry, F.posexplode("elements").alias("pos", "element"))
    zipped = pages.select(*carry, F.posexplode(F.arrays_zip("elements", "texts")).alias("pos", "_z"))
    return zipped.select(*carry, "pos", F.col("_z.elements").alias("element"), F.col("_z.texts").alias("text"))


def with_record_text(records: DataFrame) -> DataFrame:
    """Add ``record``: the element as JSON text, explicit nulls kept and absent keys absent.

    Objects keep the text as sent when it is available (numbers keep their written
    form); other elements are written from the parsed value.
    """
    text = F.to_json("element")
    if "text" in records.columns:
        text = F.when(J.is_object(F.col("element")) & F.col("text").isNotNull(), F.col("text")).otherwise(text)
    return records.withColumn("record", text)


def type_name_entries(names_records: DataFrame) -> DataFrame:
    """Typed (id, name, category) of name-lookup elements; wrong JSON types read as NULL."""
    e = F.col("element")
    return names_records.select(
        "*",
        J.integer_or_null(J.member(e, "id")).alias("id"),
        J.string_or_null(J.member(e, "name")).alias("name"),
        J.string_or_null(J.member(e, "category")).alias("category"),
    )
