"""Strictly typed JSON field access.

Spark's ``from_json`` coerces values (a number read into a string field
becomes its text), so the wire decoders parse each value once into a
VARIANT and check the JSON type of every field they take.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null when the text is not JSON."""
    return F.call_function("try_parse_json", text)


def is_complete(text: Column) -> Column:
    """True when the text is one JSON value and nothing else.

    ``try_parse_json`` accepts trailing characters after a complete value.
    Inside an array such characters are an error or further elements, so
    the mark appended here is the second element only after a single value.
    """
    marked = parse(F.concat(F.lit("["), text, F.lit(',"<end>"]')))
    mark = F.call_function("try_variant_get", marked, F.lit("$[1]"), F.lit("string"))
    return F.coalesce(mark == "<end>", F.lit(False))


def is_object(text: Column, parsed: Column) -> Column:
    """True when the text is exactly one JSON object."""
    return parsed.isNotNull() & text.rlike(r"^[ \t\n\r]*\{") & is_complete(text)


def is_array(text: Column, parsed: Column) -> Column:
    """True when the text is exactly one JSON array."""
    return parsed.isNotNull() & text.rlike(r"^[ \t\n\r]*\[") & is_complete(text)


def _path(key: str) -> str:
    return "$." + key if key.replace("_", "").isalnum() else "$['" + key.replace("'", "\\'") + "']"


def field(parsed: Column, key: str) -> Column:
    """The VARIANT value of a key of an object, null if missing."""
    return F.call_function("try_variant_get", parsed, F.lit(_path(key)), F.lit("variant"))


def object_fields(parsed: Column, keys: list[str]) -> Column:
    """The named keys of a JSON object as a struct of VARIANT values, in one lookup.

    Key names match exactly (case-sensitive); a missing key gives a null
    field.  The struct itself is null when the value is not an object.
    """
    struct_type = "struct<" + ", ".join(f"`{k}`: variant" for k in keys) + ">"
    return F.call_function("try_variant_get", parsed, F.lit("$"), F.lit(struct_type))


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT value as Spark names it (BIGINT, STRING, ...)."""
    return F.call_function("schema_of_variant", value)


def as_string(value: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(json_type(value) == "STRING", F.call_function("variant_get", value, F.lit("$"), F.lit("string")))


def as_long(value: Column) -> Column:
    """The value when it is a JSON integer within 64 bits, else null."""
    return F.when(json_type(value) == "BIGINT", F.call_function("variant_get", value, F.lit("$"), F.lit("bigint")))


def as_int(value: Column) -> Column:
    """The value when it is a JSON integer within 32 bits, else null."""
    n = as_long(value)
    return F.when(n.between(INT_MIN, INT_MAX), n.cast("int"))


def is_number(value: Column) -> Column:
    """True when the value is a JSON number of any kind."""
    t = json_type(value)
    return (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")


def as_double(value: Column) -> Column:
    """A JSON number as a double, else null."""
    return F.when(is_number(value), F.call_function("variant_get", value, F.lit("$"), F.lit("double")))


def leading_integer(value: Column) -> Column:
    """A count the way a browser's ``parseInt`` reads it.

    A JSON number is truncated toward zero; a string gives its leading
    integer after optional whitespace and sign (``"12abc"`` is 12); anything
    else is null.
    """
    text = as_string(value)
    digits = F.regexp_extract(text, r"^\s*([+-]?\d+)", 1)
    from_text = F.when(digits != "", digits.try_cast("bigint"))
    from_number = F.coalesce(as_long(value), as_double(value).try_cast("bigint"))
    return F.coalesce(from_number, from_text)
