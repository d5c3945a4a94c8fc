"""Traverse JSON objects with unknown keys while preserving the original number formatting.

Spark's parsers normalise ``1000.50`` to ``1000.5``, so ``parse`` first encodes strings and numbers
as tagged strings: ``"abc"`` becomes ``"|abc"`` and ``1000.50`` becomes ``"1000.50|"``. The result
is a *node*, a string whose first character identifies its JSON type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import strict_json
from tallyhouse.functions.binding import once

# An unterminated string consumes the rest of the input, so the document remains invalid.
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"?'
_NUMBER_PATTERN = r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"


def parse(text: Column) -> Column:
    """Return the root node of a JSON object, or null if the input is not a valid JSON object."""
    tagged = F.regexp_replace(
        text, f"(?s){_STRING_PATTERN}|{_NUMBER_PATTERN}", '"$2|$1"'
    )
    return _object_or_null(
        once(tagged, lambda document: strict_json.parse(document, "string"))
    )


def object_members(node: Column) -> Column:
    """List an object's members as ``struct<key, node>``. Duplicate keys keep the last value."""
    entries = F.map_entries(F.from_json(_object_or_null(node), "map<string,string>"))

    def to_indexed_entry(entry: Column, index: Column) -> Column:
        key = scalar_text(entry["key"])
        value = entry["value"]
        return F.struct(key.alias("key"), index.alias("index"), value.alias("node"))

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry["key"].eqNullSafe(
                F.get(sorted_entries, i + 1)["key"]
            ),
        )

    deduplicated = once(
        F.sort_array(F.transform(entries, to_indexed_entry)), keep_last_per_key
    )
    return F.transform(deduplicated, lambda entry: entry.dropFields("index"))


def scalar_text(node: Column) -> Column:
    """Return a string's unescaped content or a number's original text; null for other types."""
    string_value = F.substr(node, F.lit(2))
    number_literal = F.substring_index(node, "|", 1)
    return F.when(node.startswith("|"), string_value).when(
        node.endswith("|"), number_literal
    )


def _object_or_null(node: Column) -> Column:
    return once(node, lambda text: F.when(text.startswith("{"), text))
