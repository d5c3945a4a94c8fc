"""Additional café analytics queries that read from ``store`` or fall back to the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cafes import geography, headings, menus, normalise
from tallyhouse.cafes.books import open_source
from tallyhouse.functions.arithmetic import rounded_mean
from tallyhouse.sources.tables import read_table


def type_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count the cafés of each type, in the declared order of the types."""
    cafes = open_source(spark, data_dir, store).cafes()
    counts = cafes.groupBy("cafe_type").agg(F.count("*").alias("cafes"))
    return counts.orderBy(normalise.type_sort_order()).select(
        normalise.type_label(), "cafes"
    )


def directory(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """List the cafés with their type and location, using Russian column headings."""
    cafes = open_source(spark, data_dir, store).cafes()
    report = cafes.select("cafe_name", normalise.type_label(), "longitude", "latitude")
    return headings.with_russian_headings(report)


def district_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count cafés per district name, including districts with none."""
    cafes = open_source(spark, data_dir, store).cafes()
    return geography.count_cafes_per_district(
        cafes, read_table(spark, data_dir, "districts")
    )


def menu_categories(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count the cafés and dishes in each menu category."""
    counts = F.count_distinct("cafe_name").alias("cafes"), F.count("*").alias("dishes")
    return _dishes(spark, data_dir, store).groupBy("category").agg(*counts)


def category_prices(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the mean price and the count of null or non-numeric prices per menu category."""
    price = F.col("price_text").try_cast("decimal(14,2)")
    mean_price = rounded_mean(price, 2).cast("decimal(14,2)").alias("price_avg")
    unpriced_count = F.count_if(price.isNull()).alias("unpriced")
    return (
        _dishes(spark, data_dir, store)
        .groupBy("category")
        .agg(mean_price, unpriced_count)
    )


def _dishes(spark: SparkSession, data_dir: str, store: str | None) -> DataFrame:
    return menus.dishes(open_source(spark, data_dir, store).restaurants())
