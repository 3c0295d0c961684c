"""Typed access to JSON text through Spark's VARIANT type.

Payloads are parsed once with ``try_parse_json`` (malformed text gives null). Keys are
case-sensitive, so exchange keys that differ only by case (``e``/``E``, ``t``/``T``,
``m``/``M``, ``b``/``B``, ``a``/``A``) stay distinct, and the variant keeps each value's
JSON type: an integer literal reports ``BIGINT``, ``12.0`` a decimal and ``"12"`` a
string, so ids can be required to be true integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.casts import try_cast
from tidemark.functions.timeexpr import LAST_MS

DECIMAL = r"^[+-]?([0-9]{1,99}\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?$"


def parse(text) -> Column:
    """VARIANT of a JSON text column, null when it does not parse."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def with_parsed(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` with ``out``, the VARIANT of a JSON text column, parsed once for each row.

    Filters on a plain column would be moved below it and parse the text again for every value they
    look at; they can't be moved below an explode."""
    return df.select("*", F.explode(F.array(parse(text))).alias(out))


def json_type(v: Column, path: str) -> Column:
    """JSON type name of the value at ``path`` (``BIGINT``, ``STRING``, ``OBJECT<...>``,
    ...), null when absent or JSON null."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(json_type(v, path).startswith("OBJECT"), F.lit(False))


def present(v: Column, path: str) -> Column:
    """True when the key exists with a non-null value."""
    return json_type(v, path).isNotNull() & (json_type(v, path) != F.lit("VOID"))


def integer(v: Column, path: str) -> Column:
    """The value as bigint when it is a JSON integer literal, else null (strings,
    fractions and ``12.0`` are not integers)."""
    return F.when(json_type(v, path) == F.lit("BIGINT"), F.try_variant_get(v, path, "bigint"))


def integer_like(v: Column, path: str) -> Column:
    """A JSON integer literal, or a string holding only an integer, as bigint; else null."""
    t = json_type(v, path)
    s = F.trim(F.try_variant_get(v, path, "string"))
    return (F.when(t == F.lit("BIGINT"), F.try_variant_get(v, path, "bigint"))
            .when((t == F.lit("STRING")) & s.rlike(r"^-?[0-9]+$"), try_cast(s, "bigint")))


def number(v: Column, path: str) -> Column:
    """The value as double when it is a JSON number or a string holding one in decimal
    form, else null. Words such as ``NaN``, type suffixes and numbers with a three-digit
    exponent, which could exceed the range of a double, are not numbers."""
    t = json_type(v, path)
    numeric = t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    s = F.trim(F.try_variant_get(v, path, "string"))
    return (F.when(numeric, F.try_variant_get(v, path, "double"))
            .when((t == F.lit("STRING")) & s.rlike(DECIMAL), try_cast(s, "double")))


def is_time(v: Column, path: str) -> Column:
    """Whether the value is an epoch number of a time up to the year 9999, in ms or us."""
    middle, half = 999 * LAST_MS / 2, 1001 * LAST_MS / 2  # from -LAST_MS to 1000 * LAST_MS
    return F.coalesce(F.abs(number(v, path) - middle) <= half, F.lit(False))


def boolean(v: Column, path: str) -> Column:
    """The value when it is a JSON boolean, else null."""
    return F.when(json_type(v, path) == F.lit("BOOLEAN"), F.try_variant_get(v, path, "boolean"))


def text(v: Column, path: str) -> Column:
    """The value as a string (numbers in their JSON form), null when absent."""
    return F.try_variant_get(v, path, "string")


def to_json(v: Column, path: str) -> Column:
    return F.to_json(F.try_variant_get(v, path, "variant"))
