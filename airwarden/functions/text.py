"""Strict string parsers. Spark's built-in casts are too permissive: they accept "1d", "NaN" and " 7"."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_PLAIN_DECIMAL_PATTERN = _INTEGER_PATTERN + r"(\.[0-9]+)?"
_SCIENTIFIC_PATTERN = _PLAIN_DECIMAL_PATTERN + r"([eE][+-]?[0-9]+)?"
_ISO_MINUTE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
_ISO_TIMESTAMP_PATTERN = (
    _ISO_MINUTE_PATTERN + r"(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
)


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def decode_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, or return null if invalid."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.try_validate_utf8(raw.cast("string"))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer, or return null if invalid or out of range."""
    return F.when(is_full_match(text, _INTEGER_PATTERN), text.try_cast("int"))


def parse_plain_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and fractional part as a double, or return null if invalid."""
    return F.when(is_full_match(text, _PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def parse_scientific_decimal(text: Column) -> Column:
    """Parse a plain decimal with an optional exponent as a double, or return null if invalid."""
    return F.when(is_full_match(text, _SCIENTIFIC_PATTERN), text.try_cast("double"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or a UTC offset, or return null for any other input."""
    with_seconds = F.regexp_replace(text, rf"\A({_ISO_MINUTE_PATTERN})(?!:)", "$1:00")
    return F.when(
        is_full_match(text, _ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )
