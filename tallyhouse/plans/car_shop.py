"""Car shop pipelines: build six tables and their reports from a full CSV or incremental load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cars import follow_up, normalise, parsing, reports, staging, tables
from tallyhouse.cars.books import StoredSalesSource
from tallyhouse.operators.constraints import enforce
from tallyhouse.plans.row_counts import count_stored_rows
from tallyhouse.sources import calls
from tallyhouse.sources.namespace import Namespace, Table, Write

# A full load rebuilds the tables, so it would lose the sales and keys added by incremental loads.
_WHOLE_LOADS = "whole loads"
_FOLLOW_UPS = "follow-up loads"
_FIRST_INCREMENTAL_SALE_PROPERTY = "first sale key of the follow-up loads"


def run(
    spark: SparkSession, delivery_dir: str, store: str, header: str | None = None
) -> DataFrame:
    """Load a CSV delivery, rebuild the shop's tables and reports, and return the stored row counts.

    Writes to the ``raw`` and ``shop`` namespaces under ``store``. Each stage is atomic and
    idempotent, so the job is safe to rerun after a failure.
    """
    raw = Namespace(spark, f"{store}/raw")
    shop = Namespace(spark, f"{store}/shop")
    staging.load_delivery(raw, delivery_dir, header)
    publish_tables(shop, raw.read(tables.STAGED_SALES))
    shop.publish(*build_report_writes(shop))
    return count_stored_rows(shop, [*tables.SHOP_TABLES, tables.QUARANTINE])


def run_incremental_load(
    shop: Namespace, raw_sales: DataFrame, write_calls: DataFrame
) -> DataFrame:
    """Append the sales from pending write calls, refresh the reports, and count sales per brand.

    A new shop is first initialised from ``raw_sales``. Calls are acknowledged in the same commit as
    the six tables and the quarantine, so reruns and duplicate deliveries are idempotent.
    """
    if _FIRST_INCREMENTAL_SALE_PROPERTY not in shop.marks and not shop.loads(
        tables.SALES
    ):
        publish_tables(shop, raw_sales)
    shop.create(*calls.CALL_TABLES)
    shop.claim(tables.SALES.name, _FOLLOW_UPS, may_follow=[_WHOLE_LOADS])
    first_added_key = shop.marks.get(
        _FIRST_INCREMENTAL_SALE_PROPERTY, shop.next_key(tables.SALES)
    )

    pending_calls = staging.read_pending_calls(shop, write_calls)
    staged_sales = tables.STAGED_SALES.conform(calls.accepted(pending_calls))
    parsed_sales = parsing.parse_sales(staged_sales)
    shop.publish(
        *follow_up.build_incremental_writes(shop, parsed_sales),
        tables.QUARANTINE.append(parsing.get_rejected_sales(staged_sales)),
        tables.FULLY_DISCOUNTED.append(reports.filter_fully_discounted(parsed_sales)),
        *calls.build_acknowledgement_writes(pending_calls),
        marks={_FIRST_INCREMENTAL_SALE_PROPERTY: first_added_key},
        check=partial(enforce, tables.SHOP_CONSTRAINTS),
    )
    shop.publish(*build_report_writes(shop))
    return (
        normalise.read_sales_with_models(shop)
        .groupBy("brand")
        .agg(
            F.count_if(F.col("sale_key") < first_added_key).alias("sales_before"),
            F.count("*").alias("sales_after"),
        )
    )


def publish_tables(shop: Namespace, raw_sales: DataFrame) -> None:
    """Normalise raw records, and publish the tables if they meet their constraints."""
    shop.create(*tables.SHOP_TABLES, tables.QUARANTINE, tables.FULLY_DISCOUNTED)
    shop.claim(tables.SALES.name, _WHOLE_LOADS)
    parsed_sales = parsing.parse_sales(raw_sales)
    shop.publish(
        *normalise.build_full_load_writes(parsed_sales),
        tables.QUARANTINE.replace(parsing.get_rejected_sales(raw_sales)),
        tables.FULLY_DISCOUNTED.replace(reports.filter_fully_discounted(parsed_sales)),
        check=partial(enforce, tables.SHOP_CONSTRAINTS),
    )


def build_report_writes(shop: Namespace) -> list[Write]:
    """Build the writes for the six reports from the stored tables."""
    source = StoredSalesSource(shop)
    sales = source.counted_sales()
    results = {
        "null_share": reports.null_share(source.models()),
        "brand_year_price": reports.brand_year_price(sales),
        "monthly_price": reports.monthly_price(sales),
        "cars_by_customer": source.cars_by_customer(),
        "origin_price_range": source.origin_price_range(),
        "phone_prefix_count": reports.phone_prefix_count(source.customers()),
    }
    return [Table(f"report_{name}").replace(df) for name, df in results.items()]
