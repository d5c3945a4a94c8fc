"""Validation rules and free-text parsing for raw sale records."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import (
    RowRule,
    broken_rules,
    first_violated_rule,
    passes_all_rules,
    not_null,
    value_rule,
)

# Origin used when a record's brand_origin is null.
DEFAULT_ORIGIN = "Germany"
# Titles that may precede a buyer's first name, matched case-insensitively.
TITLES = ("mr.", "mrs.", "dr.", "miss")
MAX_PHONE_LENGTH = 25


def is_valid_sale() -> Column:
    """Return a predicate that is true for raw records that can be normalised."""
    return passes_all_rules(_blocking_rules())


def get_rejected_sales(raw: DataFrame) -> DataFrame:
    """Return the records that cannot be normalised, with the first violated rule as ``reason``."""
    return raw.filter(~is_valid_sale()).withColumn(
        "reason", first_violated_rule(_blocking_rules())
    )


def find_rule_violations(raw: DataFrame) -> DataFrame:
    """List every rule that each record violates. The phone length rule is non-blocking."""
    phone_length_rule = value_rule(
        "phone", "max_length", F.length("phone") <= MAX_PHONE_LENGTH
    )
    return broken_rules(raw, [*_blocking_rules(), phone_length_rule], keep=["sale_id"])


def parse_sales(raw: DataFrame) -> DataFrame:
    """Filter to valid records and parse their text columns."""
    return parse_text_columns(raw.filter(is_valid_sale()))


def has_title(name: Column) -> Column:
    """Return a predicate that is true when the first word of ``name`` is a title."""
    return name.rlike(rf"(?i)\A({'|'.join(map(re.escape, TITLES))})( |\z)")


def parse_text_columns(raw: DataFrame) -> DataFrame:
    """Add ``brand``, ``model``, ``colour``, ``first_name``, ``last_name`` and ``origin``.

    ``auto`` has the format "Brand Model words, colour". A buyer's name is the first two words
    after an optional title. Whitespace and case are preserved.
    """
    auto = F.col("auto")
    person = F.col("person")
    delimiter = F.lit(" ")
    space_pos = F.instr(auto, " ")
    comma_pos = F.instr(auto, ",")
    title_offset = has_title(person).cast("int")
    return raw.withColumns(
        {
            "brand": F.substring_index(auto, " ", 1),
            "model": F.substr(auto, space_pos + 1, comma_pos - space_pos - 1),
            "colour": F.substr(auto, comma_pos + 2),
            "first_name": F.split_part(person, delimiter, title_offset + 1),
            "last_name": F.split_part(person, delimiter, title_offset + 2),
            "origin": F.coalesce("brand_origin", F.lit(DEFAULT_ORIGIN)),
        }
    )


def _blocking_rules() -> list[RowRule]:
    return [
        *not_null(["auto", "price", "sale_date", "person", "phone", "discount"]),
        value_rule("gasoline_consumption", "range", F.col("gasoline_consumption") > 0),
        value_rule(
            "auto", "format", F.instr("auto", " ").between(1, F.instr("auto", ","))
        ),
    ]
