"""JSON helpers built on Spark's VARIANT type.

A landed body is parsed once into ``array<variant>``.  Each element keeps the exact
JSON type of every value, so a record can tell an absent key from an explicit null,
an integer from a decimal number, and a number from a number sent as a string --
distinctions the validation rules depend on.  All of it runs JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# schema_of_variant names of JSON integers.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# schema_of_variant names of JSON numbers other than integers.
FLOAT_TYPES = ("DOUBLE", "FLOAT")

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def parse_array(body: Column) -> Column:
    """The body as ``array<variant>``, or NULL when it is not one JSON array.

    The body is read as the first of two members of a list, the second being empty: text after
    the array, or a second array, gives another number of members.  Only single records are
    variants, so the size limit of a variant does not apply to a whole body.
    """
    both = F.from_json(F.concat(F.lit("["), body, F.lit(",[]]")), "array<array<variant>>")
    return F.transform(F.array(both), lambda x: F.when((F.size(x) == 2) & (F.size(F.get(x, F.lit(1))) == 0), F.get(x, F.lit(0))))[0]


def member(value: Column, key: str) -> Column:
    """The value under ``key`` as a variant: SQL NULL when absent, a variant null for JSON null."""
    return F.variant_get(value, f"$.{key}", "variant")


def json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("OBJECT"), F.lit(False))


def is_null(value: Column) -> Column:
    """JSON null (present key holding null)."""
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def is_integer(value: Column) -> Column:
    return json_type(value).isin(*INTEGER_TYPES)


def is_int32(value: Column) -> Column:
    return is_integer(value) & F.try_variant_get(value, "$", "int").isNotNull()


def is_number(value: Column) -> Column:
    t = json_type(value)
    return t.isin(*INTEGER_TYPES) | t.isin(*FLOAT_TYPES) | t.startswith("DECIMAL")


def is_boolean(value: Column) -> Column:
    return json_type(value) == F.lit("BOOLEAN")


def is_string(value: Column) -> Column:
    return json_type(value) == F.lit("STRING")


def integer_or_null(value: Column) -> Column:
    """The value as BIGINT when it is a JSON integer within BIGINT, else NULL."""
    return F.when(is_integer(value), F.try_variant_get(value, "$", "bigint"))


def string_or_null(value: Column) -> Column:
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def as_text(value: Column) -> Column:
    """The value as text: strings unquoted, other values as JSON, JSON null as NULL."""
    return F.when(is_null(value), F.lit(None).cast("string")).when(
        is_string(value), F.try_variant_get(value, "$", "string")
    ).otherwise(F.to_json(value))
