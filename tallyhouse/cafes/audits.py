"""Data quality checks for the raw café reports. Each takes a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cafes import normalise
from tallyhouse.cafes.books import open_source
from tallyhouse.functions import geodesy
from tallyhouse.operators.constraints import broken_rules
from tallyhouse.sources.tables import read_table


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports that violate each not-null, enum or range rule, per café name."""
    reports = read_table(spark, data_dir, "cafe_reports")
    violations = broken_rules(reports, normalise.report_rules(), keep=["cafe_name"])
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("reports"))


def unknown_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reported café types that are not among the declared types."""
    reports = read_table(spark, data_dir, "cafe_reports")
    unknown = reports.filter(
        F.col("cafe_type").isNotNull() & normalise.type_sort_order().isNull()
    )
    return unknown.groupBy("cafe_type").agg(
        F.count_distinct("cafe_name").alias("cafes"), F.count("*").alias("reports")
    )


def moved_cafes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance between each café's first and last reported location, if they differ."""
    point = geodesy.point(F.col("longitude"), F.col("latitude"))
    dated_point = F.struct("report_date", point.alias("point"))
    location_changes = (
        normalise.filter_valid_reports(read_table(spark, data_dir, "cafe_reports"))
        .groupBy("cafe_name")
        .agg(
            F.min(dated_point)["point"].alias("first"),
            F.max(dated_point)["point"].alias("last"),
        )
        .filter(F.col("first") != F.col("last"))
    )
    distance = geodesy.distance(F.col("first"), F.col("last"))
    return location_changes.select("cafe_name", distance.alias("distance_m"))


def shared_addresses(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find coordinates shared by more than one café."""
    cafes = open_source(spark, data_dir, store).cafes()
    return (
        cafes.groupBy(
            geodesy.point(F.col("longitude"), F.col("latitude")).alias("point")
        )
        .agg(F.count("*").alias("cafes"), F.min("cafe_name").alias("first_name"))
        .filter(F.col("cafes") > 1)
        .select("point.*", "cafes", "first_name")
    )
