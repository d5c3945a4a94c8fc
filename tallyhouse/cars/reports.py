"""Car dealer reports.

Reports take denormalised sales. The ``copies`` column holds the number of fact rows each row
represents, so the same code handles both the stored fact table and unnormalised raw records.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import rounded_ratio, rounded_percent
from tallyhouse.operators.joins import lookup

REPORT_YEAR = 2022
PHONE_PREFIX = "+1"


def null_share(models: DataFrame) -> DataFrame:
    """Return the model count and the integer percentage of models with null fuel consumption."""
    null_count = F.count_if(F.col("gasoline_consumption").isNull())
    null_percent = rounded_percent(null_count, F.count("*"))
    return models.agg(F.count("*").alias("models"), null_percent.alias("null_percent"))


def brand_year_price(sales: DataFrame) -> DataFrame:
    """Return the mean price per brand and calendar year, sorted by brand and then year."""
    mean_prices = sales.groupBy("brand", F.year("sale_date").alias("sale_year")).agg(
        _mean_price()
    )
    return mean_prices.orderBy("brand", "sale_year")


def sold_in(year: int) -> Column:
    """Match a year's sales by date range, which unlike ``year()`` allows predicate pushdown."""
    return F.col("sale_date").between(date(year, 1, 1), date(year, 12, 31))


def monthly_price(
    sales: DataFrame, year: int = REPORT_YEAR, fill_gaps: bool = False
) -> DataFrame:
    """Return the mean price for each month of a year.

    Months without sales collapse into one all-null row, or get one row each with ``fill_gaps``.
    """
    mean_prices = (
        sales.filter(sold_in(year))
        .groupBy(F.month("sale_date").alias("sale_month"))
        .agg(F.lit(year).alias("sale_year"), _mean_price())
    )
    months = sales.sparkSession.range(1, 13, 1, 1).select(
        F.col("id").cast("int").alias("month")
    )
    series = months.join(mean_prices, F.col("month") == F.col("sale_month"), "left")
    if fill_gaps:
        series = series.withColumns(
            {"sale_month": F.col("month"), "sale_year": F.lit(year)}
        )
    return series.drop("month").distinct().orderBy(F.col("sale_month").asc_nulls_last())


def cars_by_customer(customers: DataFrame, sales: DataFrame, on: str) -> DataFrame:
    """List each customer's cars in lexicographic order, using ``on`` as the join key to sales.

    Sales are pre-aggregated by model, so a fleet buyer's group has only one row per model.
    """
    car_counts = sales.groupBy(on, F.concat_ws(" ", "brand", "model").alias("car")).agg(
        F.sum("copies").cast("int").alias("copies")
    )
    repeated_car = F.concat(
        "car", F.repeat(F.concat(F.lit(", "), "car"), F.col("copies") - 1)
    )
    sorted_cars = F.sort_array(
        F.collect_list(F.struct("car", repeated_car.alias("run")))
    )
    car_lists = car_counts.groupBy(on).agg(
        F.array_join(sorted_cars["run"], ", ").alias("cars")
    )
    full_name = F.concat_ws(" ", "first_name", "last_name").alias("person")
    return lookup(customers, car_lists, on).select(full_name, "phone", "cars")


def full_price() -> Column:
    """Return the pre-discount price, or null for a 100% discount, where it cannot be derived."""
    return rounded_ratio(F.col("price") * 100, 100 - F.col("discount"), 2).cast(
        "decimal(12,2)"
    )


def aggregate_price_ranges(sales: DataFrame, *group_by: str) -> DataFrame:
    """Return the ``high`` and ``low`` of ``full_price`` per brand and ``group_by`` columns."""
    grouped = sales.withColumn("price", full_price()).groupBy("brand", *group_by)
    return grouped.agg(F.max("price").alias("high"), F.min("price").alias("low"))


def origin_price_range(
    countries: DataFrame, brands: DataFrame, price_ranges: DataFrame
) -> DataFrame:
    """Roll up ``aggregate_price_ranges`` output by country; countries without brands get nulls."""
    origin_ranges = (
        brands.join(price_ranges.select("brand", "high", "low"), "brand")
        .groupBy("origin")
        .agg(F.max("high").alias("price_max"), F.min("low").alias("price_min"))
    )
    all_origins = countries.select("origin").join(origin_ranges, "origin", "left")
    return all_origins.withColumnRenamed("origin", "brand_origin")


def filter_fully_discounted(sales: DataFrame) -> DataFrame:
    """Return the sales with a discount of 100 percent."""
    return sales.filter(F.col("discount") == 100)


def phone_prefix_count(customers: DataFrame, prefix: str = PHONE_PREFIX) -> DataFrame:
    """Count the customers whose raw phone number starts with ``prefix``."""
    return customers.filter(F.col("phone").startswith(prefix)).agg(
        F.count("*").alias("customers")
    )


def _mean_price() -> Column:
    weighted_mean = rounded_ratio(
        F.sum(F.col("price") * F.col("copies")), F.sum("copies"), 2
    )
    return weighted_mean.cast("decimal(9,2)").alias("price_avg")
