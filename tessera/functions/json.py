"""Typed access to fields of JSON text with built-in ``VARIANT`` expressions.

JSON values are typed: a label must be a JSON string, an id a JSON integer.
Spark's casts would silently turn ``5`` into ``"5"`` or ``1.5`` into ``1``, so
these helpers check the variant type first and give null for a wrong type.
All of them are plain expressions that run inside whole-stage code
generation; nothing here recurses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """The JSON text as a variant; null when it does not parse."""
    return F.try_parse_json(_c(text))


# Ends the list that a text is checked in, so text after the first JSON value shows.
_END = "~end"


def _in_list(text: Column | str) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(f',"{_END}"]')))


def _is_one_value(listed: Column) -> Column:
    last = F.try_variant_get(listed, "$[1]", "variant")
    return (as_string(last) == _END) & F.try_variant_get(listed, "$[2]", "variant").isNull()


def parse_captured(text: Column | str) -> Column:
    """Text from outside as a variant; null unless the whole text is one JSON value.

    :func:`parse` stops after the first value and so accepts ``{"a": 1}<html>``.
    Use it for records this library wrote, which are known to be JSON.
    """
    listed = _in_list(text)
    return F.when(_is_one_value(listed), F.try_variant_get(listed, "$[0]", "variant"))


def is_object_text(text: Column | str) -> Column:
    """True when the whole text is one JSON object."""
    return F.coalesce(_c(text).rlike(r"^[ \t\r\n]*\{") & _is_one_value(_in_list(text)), F.lit(False))


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with the parsed ``value`` as column ``name``, parsed once per row.

    Spark copies a projected expression into every later filter that uses the column.
    It can't do so through a list, so the value goes through one of one element.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def path(*keys: str) -> str:
    """A variant path for nested object keys."""
    parts = []
    for key in keys:
        if "'" in key or "\\" in key:
            raise ValueError(f"key not supported in a path: {key!r}")
        parts.append(f"['{key}']")
    return "$" + "".join(parts)


def get(v: Column, *keys: str) -> Column:
    """The value at the nested ``keys`` as a variant (null when absent)."""
    return F.try_variant_get(v, path(*keys), "variant")


def type_name(v: Column) -> Column:
    """The variant's type name as Spark reports it (``BIGINT``, ``STRING``, ``OBJECT<...>``, ...)."""
    return F.schema_of_variant(v)


def as_string(v: Column) -> Column:
    """The variant as a string when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def as_bigint(v: Column) -> Column:
    """The variant as a 64-bit integer when it is a JSON integer, else null."""
    return F.when(F.schema_of_variant(v).isin(*INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def as_list(v: Column) -> Column:
    """The variant as ``array<variant>`` when it is a JSON list, else null."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object(v: Column) -> Column:
    """The variant as ``map<string, variant>`` when it is a JSON object, else null."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def string_at(v: Column, *keys: str) -> Column:
    """The JSON string at the nested ``keys``, else null."""
    return as_string(get(v, *keys))


def bigint_at(v: Column, *keys: str) -> Column:
    """The JSON integer at the nested ``keys`` as a 64-bit integer, else null."""
    return as_bigint(get(v, *keys))


def list_at(v: Column, *keys: str) -> Column:
    """The JSON list at the nested ``keys`` as ``array<variant>``, else null."""
    return as_list(get(v, *keys))


def has(v: Column, *keys: str) -> Column:
    """True when the nested key exists, even with a null value."""
    return F.coalesce(get(v, *keys).isNotNull(), F.lit(False))


def or_empty(labels: Column) -> Column:
    """A string array, or an empty one in place of null."""
    return F.coalesce(labels, F.array().cast("array<string>"))


def names_of(v: Column, list_key: str, name_key: str = "name") -> Column:
    """The string ``name_key`` of each element of the list ``list_key``, in order.

    Null and non-string names are skipped. Null when ``list_key`` is absent or
    is not a list.
    """
    return F.filter(
        F.transform(list_at(v, list_key), lambda e: string_at(e, name_key)),
        lambda x: x.isNotNull(),
    )


def integer_text(v: Column, raw: Column) -> Column:
    """A JSON integer as decimal text, else null.

    ``raw`` is the same value as JSON text (from ``get_json_object``); it tells
    an integer beyond 64 bits from a number written with a fraction, which a
    variant stores alike.
    """
    t = F.schema_of_variant(v)
    return (
        F.when(t.isin(*INTEGER_TYPES), F.try_variant_get(v, "$", "bigint").cast("string"))
        .when(t.startswith("DECIMAL") & raw.rlike(r"^-?[0-9]+$"), raw)
    )


def python_type_name(v: Column, raw: Column) -> Column:
    """The type name of a JSON value: int, float, bool, str, list, dict or None.

    ``raw`` is the value as JSON text, used to tell ``1`` (int) from ``1.0``
    (float), which a variant stores alike.
    """
    t = F.schema_of_variant(v)
    return (
        F.when(t.startswith("OBJECT"), F.lit("dict"))
        .when(t.startswith("ARRAY"), F.lit("list"))
        .when(t == "STRING", F.lit("str"))
        .when(t == "BOOLEAN", F.lit("bool"))
        .when(t.isin(*INTEGER_TYPES), F.lit("int"))
        .when(t.isin("DOUBLE", "FLOAT"), F.lit("float"))
        .when(t.startswith("DECIMAL"), F.when(raw.rlike(r"^-?[0-9]+$"), F.lit("int")).otherwise(F.lit("float")))
        .when(t == "VOID", F.lit("NoneType"))
    )
