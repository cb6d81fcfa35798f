"""Typed access to fields of JSON objects held as text.

Bodies and envelopes are parsed with ``from_json`` into VARIANT fields, which
keeps each value's JSON type: a field can then be required to be a JSON
string, a JSON integer or an object, rather than any text that happens to
cast. Duplicate keys keep the last value.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_fields(doc: Column, fields: list[str], object_fields: list[str] | None = None) -> Column:
    """Parse a JSON object into a struct: VARIANT for scalars, STRING (raw JSON) for objects."""
    objs = set(object_fields or [])
    ddl = ", ".join(f"`{f}` {'STRING' if f in objs else 'VARIANT'}" for f in fields)
    return F.from_json(doc, ddl)


def json_type(value: Column) -> Column:
    """The JSON type name of a VARIANT value (NULL when the field is absent)."""
    return F.schema_of_variant(value)


def is_json_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == F.lit("STRING"), F.lit(False))


def is_json_integer(value: Column) -> Column:
    return F.coalesce(json_type(value).isin(*_INTEGER_TYPES), F.lit(False))


def is_json_null_or_absent(value: Column) -> Column:
    return value.isNull() | F.coalesce(json_type(value) == F.lit("VOID"), F.lit(False))


def string_value(value: Column) -> Column:
    """The content of a JSON string, NULL for any other JSON type."""
    return F.when(is_json_string(value), F.try_variant_get(value, "$", "string"))


def integer_value(value: Column) -> Column:
    """A JSON integer that fits 64 bits as BIGINT, NULL otherwise."""
    return F.when(is_json_integer(value), F.try_variant_get(value, "$", "bigint"))


def is_json_object_text(text: Column) -> Column:
    """True when the text is one JSON object with nothing after it."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))


def is_nonempty_object_text(text: Column) -> Column:
    return F.coalesce(F.size(F.json_object_keys(text)) > 0, F.lit(False))


MOST_DIGITS = 38  # longer numbers are compared as doubles


def _write(value: object) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{_write(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_write, value)) + "]"
    if isinstance(value, Decimal):
        short = abs(value.adjusted()) < MOST_DIGITS and abs(value.as_tuple().exponent) < MOST_DIGITS
        return format(value, "f") if short else str(value)
    return json.dumps(value)


def _not_json(text: str) -> None:
    raise ValueError(text)


def rewrite_json(text: str | None) -> str | None:
    """JSON text with each key once, the last value winning, and numbers without exponents; null if it isn't JSON."""
    try:
        return text and _write(json.loads(text, parse_int=Decimal, parse_float=Decimal, parse_constant=_not_json))
    except (ValueError, ArithmeticError, RecursionError):
        return None


@F.pandas_udf(StringType())
def _rewritten(texts: pd.Series) -> pd.Series:
    return texts.map(rewrite_json, na_action="ignore")


def with_single_keys(text: Column, also: Column | None = None) -> Column:
    """JSON text that a VARIANT can hold: documents with repeated keys, or those in ``also``, are rewritten.

    Only these pass through Python; all others stay as they are.
    """
    odd = F.try_parse_json(text).isNull()
    return F.coalesce(_rewritten(F.when(odd if also is None else odd | also, text)), text)


def canonical_json(text: Column) -> Column:
    """Canonical JSON text for equality tests: sorted keys, the last of repeated keys, one spelling for each number.

    Text that isn't JSON stands for itself.
    """
    exponent = text.rlike("[0-9][eE][-+]?[0-9]")
    return F.coalesce(F.try_parse_json(with_single_keys(text, exponent)).cast("string"), text)
