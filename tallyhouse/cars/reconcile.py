"""Reconciliation checks for raw records that cannot be rebuilt from the normalised tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cars import normalise, parsing
from tallyhouse.cars.tables import COUNTRIES
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.sources.namespace import Namespace


def find_missing_sales(raw_sales: DataFrame, shop: Namespace) -> DataFrame:
    """Return the distinct raw records that cannot be rebuilt from the stored tables."""
    sales = lookup(
        normalise.read_denormalised_sales(shop), shop.read(COUNTRIES), "origin_key"
    )
    rebuilt_columns = {
        "auto": _rebuilt_auto(),
        "person": _rebuilt_person(),
        "brand_origin": F.col("origin"),
    }
    records = raw_sales.drop("sale_id")
    return records.subtract(sales.withColumns(rebuilt_columns).select(*records.columns))


def find_normalisation_losses(raw_sales: DataFrame) -> DataFrame:
    """Return the ``find_missing_sales`` result for a full load without building the fact table.

    A valid record's sale and fuel consumption are always stored, so it can be rebuilt if and only
    if its car description, brand origin and the name of a customer with its phone all match.
    """
    parsed = parsing.parse_sales(raw_sales)
    origins = normalise.brands(parsed).select(
        "brand", F.col("origin").alias("kept_origin")
    )
    # A name that does not round-trip starts with a title, as does any customer name it could match.
    titled_sales = parsed.filter(parsing.has_title(F.col("first_name")))
    titled_customers = titled_sales.select(
        "phone", _rebuilt_person().alias("person")
    ).distinct()
    titled_customers = titled_customers.withColumn("known", F.lit(True))

    records = lookup(
        parsing.parse_text_columns(raw_sales),
        materialise_with_stats(origins),
        "brand",
        "left",
    )
    records = lookup(
        records, materialise_with_stats(titled_customers), ["phone", "person"], "left"
    )
    is_reproducible = (
        parsing.is_valid_sale()
        & (F.col("auto") == _rebuilt_auto())
        & (F.col("brand_origin") == F.col("kept_origin"))
        & ((F.col("person") == _rebuilt_person()) | F.col("known"))
    )
    lost_records = records.filter(~F.coalesce(is_reproducible, F.lit(False)))
    return lost_records.select(*raw_sales.drop("sale_id").columns).distinct()


def _rebuilt_auto() -> Column:
    return F.concat("brand", F.lit(" "), "model", F.lit(", "), "colour")


def _rebuilt_person() -> Column:
    return F.concat_ws(" ", "first_name", "last_name")
