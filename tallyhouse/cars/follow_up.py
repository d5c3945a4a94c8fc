"""Incremental loading of sale records, equivalent to including them in the initial load.

Existing surrogate keys never change. Most rows are appended, but new records can affect old data:

- A brand takes the minimum origin ever reported for it, so its country may change.
- A sale has one fact row per buyer with its phone number and per fuel consumption value of its
  model. A new buyer for a known number, or a new value for a known model, therefore adds fact rows
  for the matching existing sales.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cars import normalise
from tallyhouse.cars.normalise import CAR_COLUMNS, SALE_COLUMNS
from tallyhouse.cars.tables import BRANDS, COLOURS, COUNTRIES, CUSTOMERS, MODELS, SALES
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.session import run_concurrently
from tallyhouse.sources.namespace import Namespace, Table, Write


class _Dimension(NamedTuple):
    """Surrogate and natural keys of a dimension's existing and new rows."""

    stored: DataFrame
    added: DataFrame

    @property
    def key(self) -> str:
        return self.stored.columns[0]

    @property
    def whole(self) -> DataFrame:
        return self.stored.union(self.added)


def build_incremental_writes(namespace: Namespace, parsed: DataFrame) -> list[Write]:
    """Return the writes that merge parsed records into the five dimensions and the fact table.

    Records that are already loaded add no rows. The fact table is scanned, but for a small batch
    only the affected rows are shuffled.
    """
    parsed = materialise_with_stats(parsed)
    countries = namespace.read(COUNTRIES)
    brands = namespace.read(BRANDS)
    models_with_brand = materialise_with_stats(
        lookup(namespace.read(MODELS), brands, "brand_key")
    )
    dimension_specs = [
        (COUNTRIES, countries, normalise.countries(parsed), ["origin"]),
        (BRANDS, brands, parsed.select("brand"), ["brand"]),
        (MODELS, models_with_brand, normalise.models(parsed), CAR_COLUMNS),
        (COLOURS, namespace.read(COLOURS), normalise.colours(parsed), ["colour"]),
        (
            CUSTOMERS,
            namespace.read(CUSTOMERS),
            normalise.get_distinct_buyers(parsed),
            ["phone"],
        ),
    ]
    country_dim, brand_dim, model_dim, colour_dim, customer_dim = run_concurrently(
        namespace.spark,
        lambda spec: _extend_dimension(namespace, *spec),
        dimension_specs,
    )

    reported_origins = lookup(brands, countries, "origin_key").unionByName(
        parsed, allowMissingColumns=True
    )
    brand_origins = lookup(
        normalise.brands(reported_origins), country_dim.whole, "origin"
    )

    fact = namespace.read(SALES)
    affected_sales = _find_sales_matching_new_rows(
        fact, model_dim, CAR_COLUMNS
    ).unionByName(_find_sales_matching_new_rows(fact, customer_dim, ["phone"]))
    for dimension in (model_dim, colour_dim, customer_dim):
        affected_sales = lookup(affected_sales, dimension.stored, dimension.key)
    candidate_sales = materialise_with_stats(
        affected_sales.select(*SALE_COLUMNS)
    ).union(parsed.select(*SALE_COLUMNS))
    keyed_sales = materialise_with_stats(
        normalise.resolve_dimension_keys(
            candidate_sales, colour_dim.whole, model_dim.whole, customer_dim.whole
        )
    )
    new_sales = _build_new_dimension_rows(
        namespace, SALES, fact, keyed_sales, ["customer_key", "sale_date"]
    )

    last_delivery = (
        namespace.read(CUSTOMERS)
        .select(F.coalesce(F.max("delivery"), F.lit(1)))
        .scalar()
    )
    return [
        COUNTRIES.append(country_dim.added),
        BRANDS.replace(lookup(brand_origins, brand_dim.whole, "brand")),
        MODELS.append(lookup(model_dim.added, brand_dim.whole, "brand")),
        COLOURS.append(colour_dim.added),
        CUSTOMERS.append(customer_dim.added.withColumn("delivery", last_delivery + 1)),
        SALES.append(new_sales),
    ]


def _extend_dimension(
    namespace: Namespace,
    table: Table,
    existing: DataFrame,
    incoming: DataFrame,
    join_keys: list[str],
) -> _Dimension:
    new_rows = materialise_with_stats(
        _build_new_dimension_rows(namespace, table, existing, incoming, join_keys)
    )
    return _Dimension(existing.select(*new_rows.columns), new_rows)


def _build_new_dimension_rows(
    namespace: Namespace,
    table: Table,
    existing: DataFrame,
    incoming: DataFrame,
    join_keys: list[str],
) -> DataFrame:
    """Assign surrogate keys to distinct incoming rows not yet stored, using null-safe equality.

    ``join_keys`` are used to prefilter the existing rows, so those columns must not contain nulls.
    """
    candidates = lookup(
        existing,
        materialise_with_stats(incoming.select(*join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    new_rows = incoming.subtract(candidates.select(*incoming.columns))
    return add_row_numbers(new_rows, table.serial, start=namespace.next_key(table))


def _find_sales_matching_new_rows(
    fact: DataFrame, dimension: _Dimension, join_keys: list[str]
) -> DataFrame:
    """Return the existing sales that also match a new dimension row."""
    affected_keys = lookup(
        dimension.stored, dimension.added, join_keys, "left_semi"
    ).select(dimension.key)
    return lookup(
        fact, materialise_with_stats(affected_keys), dimension.key, "left_semi"
    )
