"""Strict typing of raw chat records held as VARIANT.

A record fits the chat schema when it is a JSON object whose known keys hold
the right JSON types: strings (or null) for the text fields, JSON integers
within the 32-bit range (or null) for ``duration`` and ``visits``, and an array
(or null) for ``messages``, of nulls and objects whose ``type``, ``nickname`` and
``body`` are strings and whose ``timestamp`` is a 64-bit JSON integer. A
quoted number, a fraction or an out-of-range integer does not fit. Missing
keys read as NULL and unknown keys are ignored.

The checks run on Spark's VARIANT values, which keep the JSON type of every
value (``7``, ``"7"`` and ``7.5`` stay distinct), so no Python code touches the
records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.schemas import RAW_CHAT, RAW_FIELD_TYPES

_INT32_MIN = -(2**31)
_INT32_MAX = 2**31 - 1


def _kind(value: Column) -> Column:
    """JSON type name of a VARIANT value; NULL when the key is absent."""
    return F.schema_of_variant(value)


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _nullish(kind: Column) -> Column:
    return kind.isNull() | (kind == F.lit("VOID"))


def _string_ok(value: Column) -> Column:
    kind = _kind(value)
    return _nullish(kind) | (kind == F.lit("STRING"))


def _integer_ok(value: Column, low: int | None = None, high: int | None = None) -> Column:
    kind = _kind(value)
    ok = kind == F.lit("BIGINT")
    if low is not None:
        number = F.try_variant_get(value, "$", "bigint")
        ok = ok & number.between(F.lit(low), F.lit(high))
    return _nullish(kind) | ok


def _is_object(value: Column) -> Column:
    """True for a JSON object: only objects cast to a (field-less) struct.

    Cheaper than asking for the value's schema, which walks every nested value.
    """
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def _message_ok(m: Column) -> Column:
    """A JSON null is a message that got lost; it keeps its place as NULL."""
    return F.is_variant_null(m) | (
        _is_object(m)
        & _string_ok(F.variant_get(m, "$.type", "variant"))
        & _string_ok(F.variant_get(m, "$.nickname", "variant"))
        & _integer_ok(F.variant_get(m, "$.timestamp", "variant"))
        & _string_ok(F.variant_get(m, "$.body", "variant"))
    )


def _messages_ok(value: Column) -> Column:
    absent = value.isNull() | F.is_variant_null(value)
    elements = F.try_variant_get(value, "$", "array<variant>")
    return absent | F.coalesce(F.forall(elements, _message_ok), F.lit(False))


def is_json_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object."""
    return F.coalesce(_is_object(v), F.lit(False))


def field_fits(v: Column, name: str, dtype: T.DataType) -> Column:
    """Whether one known field of an object record has an acceptable JSON type."""
    value = _field(v, name)
    if isinstance(dtype, T.StringType):
        return _string_ok(value)
    if isinstance(dtype, T.IntegerType):
        return _integer_ok(value, _INT32_MIN, _INT32_MAX)
    return _messages_ok(value)


def first_misfit(v: Column) -> Column:
    """Name of the first field, in schema order, whose value does not fit.

    NULL when every field fits or when the record is not an object; use
    :func:`is_json_object` to tell those apart.
    """
    out = None
    for name, dtype in RAW_FIELD_TYPES:
        bad = ~field_fits(v, name, dtype)
        out = (out.when if out is not None else F.when)(bad, F.lit(name))
    return out


def typed_record(v: Column) -> Column:
    """The record cast to the 17-field chat struct.

    Meant for records that passed the checks; the cast never fails a task,
    since a record that does not fit becomes NULL.
    """
    return F.try_variant_get(v, "$", RAW_CHAT.simpleString())


def object_keys(v: Column) -> Column:
    """Top-level key names of an object record."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
