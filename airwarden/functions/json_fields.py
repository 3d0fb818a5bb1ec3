"""Strict JSON parsing in which an invalid field becomes null without affecting other fields.

Payload schemas declare leaf fields as VARIANT, which preserves each value's JSON type. The extractors below check that
type, so ``41``, ``41.0`` and ``"41"`` remain distinct. For duplicate keys, the last value is used.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwarden.functions import text
from airwarden.functions.computed import with_computed_columns

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized so that a producer cannot forge the sentinel.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'


def with_payload(
    messages: DataFrame, schema: str, only: Column | None = None
) -> DataFrame:
    """Parse ``msg_value`` into a ``payload`` column, which is null unless the value is exactly one UTF-8 JSON object.

    If the ``only`` predicate is given, rows that do not match it skip parsing and also get a null payload.
    """
    # Spark's parsers ignore trailing content. Wrapping the value in an array with a sentinel makes it a parse error.
    wrapped_json = F.concat(
        F.lit("["),
        text.decode_utf8("msg_value"),
        F.lit(f',{{"{_END_SENTINEL}":true}}]'),
    )
    array_schema = f"array<struct<{schema}, {_END_SENTINEL} boolean>>"
    # VARIANT rejects duplicate keys. ``from_json`` accepts them, but tolerates invalid syntax in the fields it reads.
    has_valid_syntax = F.from_json(
        wrapped_json, f"array<struct<{_END_SENTINEL} boolean>>", _STRICT_JSON_OPTIONS
    ).isNotNull()
    duplicate_key_fallback = F.when(
        has_valid_syntax, F.from_json(wrapped_json, array_schema, _STRICT_JSON_OPTIONS)
    )
    parsed = F.coalesce(
        F.try_parse_json(wrapped_json).try_cast(array_schema), duplicate_key_fallback
    )
    elements = F.col("_elements")
    is_single_value = (F.size(elements) == 2) & F.get(elements, 1)[_END_SENTINEL]
    return (
        with_computed_columns(
            messages, _elements=parsed if only is None else F.when(only, parsed)
        )
        .withColumn("payload", F.when(is_single_value, F.get(elements, 0)))
        .drop("_elements")
    )


def json_integer(field: Column, data_type: str = "int") -> Column:
    """Extract a JSON integer (no fraction or exponent) that fits ``data_type``, otherwise return null."""
    return F.when(
        F.schema_of_variant(field) == "BIGINT", _cast_json_number(field, data_type)
    )


def json_number(field: Column, data_type: str = "double") -> Column:
    """Extract any JSON number, or null for other types. A large exponent can overflow a double to infinity."""
    variant_type = F.substring_index(F.schema_of_variant(field), "(", 1)
    without_exponent = F.when(
        variant_type.isin("BIGINT", "DECIMAL"), _cast_json_number(field, data_type)
    )
    return without_exponent.when(variant_type == "DOUBLE", field.try_cast(data_type))


def json_number_or_numeric_text(field: Column) -> Column:
    """Extract a JSON number or numeric string as a double, otherwise return null."""
    return F.coalesce(
        json_number(field), text.parse_scientific_decimal(json_string(field))
    )


def _cast_json_number(field: Column, data_type: str) -> Column:
    """Cast a numeric variant via its JSON text, which is about twice as fast as a direct cast."""
    return F.to_json(field).try_cast(data_type)


def json_string(field: Column) -> Column:
    """Extract a JSON string, or null for other types."""
    return F.when(F.schema_of_variant(field) == "STRING", field.try_cast("string"))


def quote_json_string(value: Column) -> Column:
    """Serialize text as a JSON string literal."""
    return F.to_json(value.cast("variant"))


def unquote_json_string(value: Column) -> Column:
    """Decode a value that is exactly one JSON string literal. Return any other value unchanged."""
    unquoted = F.when(value.contains("\\"), F.get_json_object(value, "$")).otherwise(
        value.substr(F.lit(2), F.length(value) - 2)
    )
    return F.when(text.is_full_match(value, _JSON_STRING_PATTERN), unquoted).otherwise(
        value
    )
