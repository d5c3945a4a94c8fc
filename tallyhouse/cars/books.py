"""Data sources for the dealer's reports: raw sale records or the six stored tables."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.cars import normalise, parsing, reports
from tallyhouse.cars.tables import BRANDS, COUNTRIES, CUSTOMERS, MODELS, SALES
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.tables import read_table


class RawSalesSource:
    """Source backed by raw records. Matches a full load's results without building the tables."""

    def __init__(self, raw: DataFrame) -> None:
        self.parsed = parsing.parse_sales(raw)

    def models(self) -> DataFrame:
        """Return one row per model and fuel consumption value."""
        return normalise.models(self.parsed)

    def customers(self) -> DataFrame:
        """Return the distinct combinations of name and phone number."""
        return normalise.get_distinct_buyers(self.parsed)

    def distinct_sales(self) -> DataFrame:
        """Deduplicate sales, keeping the lowest ``sale_id`` of each."""
        return normalise.distinct_sales(self.parsed)

    def counted_sales(self, condition: Column | None = None) -> DataFrame:
        """Return sales, optionally filtered, with their fact table row count in ``copies``."""
        filtered = (
            self._essentials
            if condition is None
            else self._essentials.filter(condition)
        )
        return normalise.counted_sales(filtered, self._essentials)

    def cars_by_customer(self) -> DataFrame:
        """List the cars that each customer bought."""
        sales = normalise.count_sale_copies_per_buyer(
            self._essentials, self._essentials
        )
        return reports.cars_by_customer(
            normalise.get_distinct_buyers(self._essentials), sales, on="phone"
        )

    def origin_price_range(self) -> DataFrame:
        """Return the minimum and maximum pre-discount price for each country."""
        price_ranges = materialise_with_stats(
            reports.aggregate_price_ranges(self.parsed, "origin")
        )
        countries = normalise.countries(price_ranges)
        brands = normalise.brands(price_ranges)
        return reports.origin_price_range(countries, brands, price_ranges)

    @cached_property
    def _essentials(self) -> DataFrame:
        return normalise.select_sale_columns(self.parsed)


class StoredSalesSource:
    """Source backed by a namespace snapshot. Includes incremental loads and needs no parsing."""

    def __init__(self, namespace: Namespace) -> None:
        self._shop = namespace

    def models(self) -> DataFrame:
        return self._shop.read(MODELS)

    def customers(self) -> DataFrame:
        return self._shop.read(CUSTOMERS)

    def distinct_sales(self) -> DataFrame:
        """Deduplicate fact rows across buyers and fuel consumption. ``sale_id`` is not stored."""
        return (
            normalise.read_denormalised_sales(self._shop)
            .select(*normalise.SALE_COLUMNS)
            .distinct()
        )

    def counted_sales(self, condition: Column | None = None) -> DataFrame:
        return self._sales if condition is None else self._sales.filter(condition)

    def cars_by_customer(self) -> DataFrame:
        return reports.cars_by_customer(
            self.customers(), self.counted_sales(), on="customer_key"
        )

    def origin_price_range(self) -> DataFrame:
        countries = self._shop.read(COUNTRIES)
        price_ranges = reports.aggregate_price_ranges(self.counted_sales())
        brands = lookup(self._shop.read(BRANDS), countries, "origin_key")
        return reports.origin_price_range(countries, brands, price_ranges)

    @cached_property
    def _sales(self) -> DataFrame:
        return normalise.read_sales_with_models(self._shop).selectExpr(
            "*", "1 AS copies"
        )


def open_source(
    spark: SparkSession, data_dir: str, store: str | None
) -> RawSalesSource | StoredSalesSource:
    """Open the sales tables in ``store``, falling back to the raw records in ``data_dir``."""
    if (namespace := find_shop_namespace(spark, store)) is not None:
        return StoredSalesSource(namespace)
    return RawSalesSource(read_table(spark, data_dir, "car_sales_raw"))


def find_shop_namespace(spark: SparkSession, store: str | None) -> Namespace | None:
    """Find the sales table's namespace, trying ``shop`` (used by full runs) and then the root."""
    candidates = (
        ()
        if store is None
        else (Namespace(spark, root) for root in (f"{store}/shop", store))
    )
    return next((namespace for namespace in candidates if SALES in namespace), None)
