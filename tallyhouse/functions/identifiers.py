"""UUID parsing and generation. UUIDs are stored as lowercase 8-4-4-4-12 strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HYPHENATED_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_HEX_UUID_PATTERN = r"\A\p{XDigit}{32}\z"


def strict_uuid(text: Column) -> Column:
    """Parse a case-insensitive 8-4-4-4-12 UUID, returning null for invalid input."""
    return F.when(text.rlike(_HYPHENATED_UUID_PATTERN), F.lower(text))


def lenient_uuid(text: Column) -> Column:
    """Parse 32 hex digits as a UUID, ignoring case, hyphens and braces; return null if invalid."""
    digits = F.regexp_replace(text, "[-{}]", "")
    return F.coalesce(
        strict_uuid(text),
        F.when(digits.rlike(_HEX_UUID_PATTERN), F.lower(_hyphenate(digits))),
    )


def deterministic_uuid(entity_type: str, natural_key: Column) -> Column:
    """Derive a UUID from a natural key so that it is stable across retries and reruns."""
    return _hyphenate(F.sha2(F.concat(F.lit(f"{entity_type}:"), natural_key), 256))


def _hyphenate(digits: Column) -> Column:
    text = F.substring(digits, 1, 32)
    for position in (9, 14, 19, 24):
        text = F.overlay(text, F.lit("-"), position, 0)
    return text
