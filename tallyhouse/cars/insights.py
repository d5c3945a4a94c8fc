"""Additional analyses of the dealer's valid sale records. Each reads a directory of raw tables.

As in the standard reports, sales resent under a new ID are deduplicated, and the tables in
``store`` take precedence over the raw records. ``bargains`` always reads the raw records because
it needs ``sale_id``, which is not stored.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.cars import reports
from tallyhouse.cars.books import open_source
from tallyhouse.functions.arithmetic import rounded_mean
from tallyhouse.operators.joins import lookup, materialise_with_stats


def monthly_volume(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the sales count and revenue for each calendar month."""
    group_cols = F.year("sale_date").alias("sale_year"), F.month("sale_date").alias(
        "sale_month"
    )
    agg_exprs = F.count("*").alias("sales"), F.sum("price").alias("revenue")
    return _sales(spark, data_dir, store).groupBy(*group_cols).agg(*agg_exprs)


def brand_ranking(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Rank brands by sales count within each year. Ties share a rank."""
    sales_counts = (
        _sales(spark, data_dir, store)
        .groupBy(F.year("sale_date").alias("sale_year"), "brand")
        .agg(F.count("*").alias("sales"))
    )
    rank_window = Window.partitionBy("sale_year").orderBy(F.col("sales").desc())
    return sales_counts.withColumn("place", F.rank().over(rank_window))


def model_colours(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """List the colours in which each model was sold."""
    variants = (
        _sales(spark, data_dir, store).select("brand", "model", "colour").distinct()
    )
    colours = F.expr("listagg(colour, ', ') WITHIN GROUP (ORDER BY colour)")
    return variants.groupBy("brand", "model").agg(colours.alias("colours"))


def discount_bands(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count sales by brand and discount band (none, small, large or full)."""
    discount = F.col("discount")
    band = (
        F.when(discount <= 0, "none")
        .when(discount <= 10, "small")
        .when(discount < 100, "large")
        .otherwise("full")
    )
    sales = _sales(spark, data_dir, store)
    return sales.groupBy("brand", band.alias("band")).agg(F.count("*").alias("sales"))


def cost_of_discounts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each year's revenue and the revenue lost to discounts."""
    lost_revenue = F.sum(reports.full_price() - F.col("price")).alias("forgone")
    sales_by_year = _sales(spark, data_dir, store).groupBy(
        F.year("sale_date").alias("sale_year")
    )
    return sales_by_year.agg(F.sum("price").alias("revenue"), lost_revenue)


def bargains(spark: SparkSession, data_dir: str, below_percent: int = 80) -> DataFrame:
    """Find sales priced under ``below_percent`` percent of their model's mean price that year."""
    sales = materialise_with_stats(_sales(spark, data_dir)).withColumn(
        "sale_year", F.year("sale_date")
    )
    group_cols = ["brand", "model", "sale_year"]
    mean_price = (
        rounded_mean(F.col("price"), 2).cast("decimal(9,2)").alias("usual_price")
    )
    joined = lookup(
        sales,
        materialise_with_stats(sales.groupBy(*group_cols).agg(mean_price)),
        group_cols,
    )
    below_threshold = joined.filter(
        F.col("price") * 100 < F.col("usual_price") * below_percent
    )
    return below_threshold.select("sale_id", *group_cols, "price", "usual_price")


def _sales(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return open_source(spark, data_dir, store).distinct_sales()
