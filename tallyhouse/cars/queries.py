"""Entry points for the car dealer pipeline. Each reads a directory of raw tables or CSV files.

Tables are written to the namespace at ``store``, which defaults to a new temporary directory.
Reports read the tables in ``store`` when they exist, so they include every incremental load.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cars import (
    normalise,
    parsing,
    price_model,
    reconcile,
    reports,
    staging,
    tables,
)
from tallyhouse.cars.books import RawSalesSource, open_source
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.plans import car_shop
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.tables import EXTRACT_DATE, read_table

_LATEST_YEAR_START = EXTRACT_DATE.replace(month=1, day=1)


def full_run(
    spark: SparkSession, delivery_dir: str, store: str, header: str | None = None
) -> DataFrame:
    """Build all car tables and reports from a directory of CSV files and return the row counts."""
    return car_shop.run(spark, delivery_dir, store, header)


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    delivery_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Merge incoming sales into the stored tables, preserving all keys, and refresh the reports.

    The input is the ``copy_car_sale`` calls in the ``write_calls`` table of ``delivery_dir``, which
    defaults to ``data_dir``. ``store`` may hold the output of a full run; an empty store is first
    loaded from the raw sales. Returns each brand's sales after the initial load and after this one.
    """
    write_calls = read_table(spark, delivery_dir or data_dir, "write_calls")
    namespace = Namespace(spark, store and f"{store}/shop")
    return car_shop.run_incremental_load(namespace, _raw(spark, data_dir), write_calls)


def csv_load(
    spark: SparkSession, delivery_dir: str, store: str, header: str | None = None
) -> DataFrame:
    """Atomically load a directory of CSV files into the staging table and return the table."""
    namespace = Namespace(spark, store)
    staging.load_delivery(namespace, delivery_dir, header)
    return namespace.read(tables.STAGED_SALES)


def csv_check(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stage the CSV sale records in ``write_calls``, quarantining those that would fail a load."""
    namespace = Namespace(spark, store)
    staging.load_calls(namespace, read_table(spark, data_dir, "write_calls"))
    return staging.read_call_outcomes(namespace)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the not-null, length, range and format rules that each raw sale violates."""
    return parsing.find_rule_violations(_raw(spark, data_dir))


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension."""
    return add_row_numbers(
        normalise.countries(_read_parsed_sales(spark, data_dir)), "origin_key"
    )


def brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the brand dimension with each brand's country and count of distinct origins."""
    car_variants = normalise.get_car_variants(_read_parsed_sales(spark, data_dir))
    brand_dim, country_dim = normalise.with_surrogate_keys(
        brand_key=normalise.brands(car_variants),
        origin_key=normalise.countries(car_variants),
    )
    columns = ["brand_key", "brand", "origin_key", "origin", "origins"]
    return lookup(brand_dim, country_dim, "origin").select(*columns)


def models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model dimension from the free-text car description."""
    return add_row_numbers(
        normalise.models(_read_parsed_sales(spark, data_dir)), "model_key"
    )


def colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the colour dimension from the free-text car description."""
    return add_row_numbers(
        normalise.colours(_read_parsed_sales(spark, data_dir)), "colour_key"
    )


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from buyers' names and phone numbers."""
    return add_row_numbers(
        normalise.get_distinct_buyers(_read_parsed_sales(spark, data_dir)),
        "customer_key",
    )


def customers_merge(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = _LATEST_YEAR_START,
    store: str | None = None,
) -> DataFrame:
    """Load the buyers from before ``cutoff``, then merge in later ones with new surrogate keys."""
    namespace = Namespace(spark, store)
    parsed = _read_parsed_sales(spark, data_dir)
    is_before_cutoff = F.col("sale_date") < cutoff
    normalise.merge_customers(namespace, parsed.filter(is_before_cutoff), delivery=1)
    normalise.merge_customers(namespace, parsed.filter(~is_before_cutoff), delivery=2)
    return namespace.read(tables.CUSTOMERS)


def sales_fact(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the sales fact table and its dimensions, and return the denormalised sales."""
    namespace = Namespace(spark, store)
    namespace.publish(
        *normalise.build_full_load_writes(_read_parsed_sales(spark, data_dir))
    )
    car_columns = [*normalise.CAR_COLUMNS, "gasoline_consumption", "colour"]
    columns = [
        "sale_key",
        *car_columns,
        "price",
        "discount",
        *normalise.BUYER_COLUMNS,
        "sale_date",
    ]
    return normalise.read_denormalised_sales(namespace).select(*columns)


def unreproduced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw sales that cannot be reconstructed from the normalised tables."""
    return reconcile.find_normalisation_losses(_raw(spark, data_dir))


def null_share(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the percentage of models with null fuel consumption."""
    return reports.null_share(open_source(spark, data_dir, store).models())


def brand_year_price(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the mean sale price per brand and year."""
    return reports.brand_year_price(open_source(spark, data_dir, store).counted_sales())


def monthly_price(
    spark: SparkSession,
    data_dir: str,
    year: int = reports.REPORT_YEAR,
    fill_gaps: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Return the mean sale price for each month of ``year``."""
    sales = open_source(spark, data_dir, store).counted_sales(reports.sold_in(year))
    return reports.monthly_price(sales, year, fill_gaps)


def by_customer(
    spark: SparkSession, data_dir: str, in_order: bool = False, store: str | None = None
) -> DataFrame:
    """List the cars that each customer bought, sorted by customer name if ``in_order`` is set."""
    customer_cars = open_source(spark, data_dir, store).cars_by_customer()
    return customer_cars.orderBy("person", "phone") if in_order else customer_cars


def origin_price_range(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the minimum and maximum pre-discount price for each country.

    Fully discounted sales have no recoverable pre-discount price and are written to a separate
    table. If ``store`` has sales tables, the loads have already written them there.
    """
    source = open_source(spark, data_dir, store)
    if isinstance(source, RawSalesSource):
        fully_discounted = reports.filter_fully_discounted(source.parsed)
        Namespace(spark, store).publish(
            tables.FULLY_DISCOUNTED.replace(fully_discounted)
        )
    return source.origin_price_range()


def phone_prefix_count(
    spark: SparkSession,
    data_dir: str,
    prefix: str = reports.PHONE_PREFIX,
    store: str | None = None,
) -> DataFrame:
    """Count the customers whose phone number starts with the given country prefix."""
    return reports.phone_prefix_count(
        open_source(spark, data_dir, store).customers(), prefix
    )


def price_estimates(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = _LATEST_YEAR_START,
    store: str | None = None,
) -> DataFrame:
    """Train the price model on sales before ``cutoff``, save it and predict prices for the rest."""
    namespace = Namespace(spark, store)
    sales = price_model.prepare_model_input(_raw(spark, data_dir))
    is_before_cutoff = F.col("sale_date") < cutoff
    namespace.publish(
        price_model.PRICE_MODEL.replace(price_model.fit(sales.filter(is_before_cutoff)))
    )
    predictions = price_model.predict(
        namespace.read(price_model.PRICE_MODEL), sales.filter(~is_before_cutoff)
    )
    return predictions.select("sale_id", "price", "predicted_price")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_sales_raw")


def _read_parsed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_sales(_raw(spark, data_dir))
