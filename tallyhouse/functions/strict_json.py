"""Strict parsing of JSON with a known schema.

By default ``from_json`` ignores trailing content, returns partial results for malformed input, and
parses both ``12`` and ``"12"`` as a string. Here parsing is all-or-nothing. Values are variants,
and the ``as_`` functions return null on a JSON type mismatch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.binding import once

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse(text: Column, data_type: str) -> Column:
    """Parse one JSON document as ``data_type``; null if invalid. Duplicate keys keep the last value."""
    wrapped = F.when(
        _is_single_value(text), F.concat(F.lit('{"document":'), text, F.lit("}"))
    )
    parsed = F.from_json(wrapped, f"document {data_type}, fault string", _OPTIONS)
    return once(
        parsed, lambda result: F.when(result["fault"].isNull(), result["document"])
    )


def is_present(value: Column) -> Column:
    """Check that a value is neither missing nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """Extract the value of a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_bigint(value: Column) -> Column:
    """Extract a JSON integer (no fraction or exponent) that fits in 64 bits."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_int(value: Column) -> Column:
    """Extract a JSON integer (no fraction or exponent) that fits in 32 bits."""
    return as_bigint(value).try_cast("int")


def as_money(value: Column) -> Column:
    """Cast a JSON number to ``decimal(14,2)``, rounding half away from zero; null on overflow."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("decimal(14,2)")
    )


def _is_single_value(text: Column) -> Column:
    """Check that there is no trailing content after the first JSON value."""
    is_flat_object = text.startswith("{") & (F.instr(text, "}") == F.length(text))
    # Input won't contain its own hash, so this sentinel is at index 1 only after a single value.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return is_flat_object | (F.get_json_object(wrapped, "$[1]") == sentinel)
