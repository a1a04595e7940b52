"""Item-type naming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def placeholder_name(type_id: Column) -> Column:
    """The name stored when a lookup did not resolve a type id: ``Unknown (<id>)``, ``Unknown (None)`` for NULL."""
    return F.concat(F.lit("Unknown ("), F.coalesce(type_id.cast("string"), F.lit("None")), F.lit(")"))


def is_placeholder(type_name: Column, type_id: Column) -> Column:
    return (type_name == placeholder_name(type_id)) | (type_name == F.lit("Unknown (None)"))
