"""Strict JSON parsing."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    struct,
    substr,
    substring,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import MapType, StructType

from presslake.schemas import TEXT, schema_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'

# Generated randomly at job startup so that it cannot collide with a key in the input.
_SENTINEL = f"seal_{secrets.token_hex(16)}"


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def parse_json_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse exactly one well-formed JSON object matching ``schema``; otherwise return null.

    On its own, ``from_json`` ignores trailing content and returns partial results after an error.
    Wrapping the input in an envelope detects both cases in a single pass. The envelope is valid
    only if the sentinel key directly follows a single input value, and input that closes the
    envelope early or opens another cannot forge the sentinel.
    """
    envelope = from_json(
        concat(
            lit(f'{{"{_SENTINEL}":{{"value":'), text, lit(f',"{_SENTINEL}":null}}}}')
        ),
        schema_of(**{_SENTINEL: MapType(TEXT, schema)}, broken=TEXT),
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(parsed: Column) -> Column:
        has_expected_keys = map_keys(parsed[_SENTINEL]) == lit(["value", _SENTINEL])
        return when(
            parsed["broken"].isNull() & has_expected_keys, parsed[_SENTINEL]["value"]
        )

    return transform(array(envelope), extract_payload)[0]


def json_field_types(text: Column) -> Column:
    """Return each top-level field's ``field_name`` and ``json_type``, in order, with duplicates.

    The result is null unless the text is one well-formed JSON object. Every string is first
    prefixed with ``s``, so that the first character of a value identifies its type.
    """
    prefixed = parse_json_object(
        regexp_replace(text, _JSON_STRING, '"s$1"'), MapType(TEXT, TEXT)
    )

    def describe_field(field: Column) -> Column:
        first_char = substring(field["value"], 1, 1)
        json_type = (
            when(first_char == "s", "string")
            .when(first_char.isNull(), "null")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = substr(field["key"], lit(2))
        return struct(name.alias("field_name"), json_type.alias("json_type"))

    return transform(map_entries(prefixed), describe_field)
