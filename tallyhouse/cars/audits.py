"""Data quality checks on the dealer's raw records. Each reads a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cars import normalise, parsing, reconcile, tables
from tallyhouse.cars.books import find_shop_namespace
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.tables import read_table


def parsed_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct car description with its parsed fields and count of valid records."""
    parsed = parsing.parse_sales(read_table(spark, data_dir, "car_sales_raw"))
    return parsed.groupBy("auto", "brand", "model", "colour").agg(
        F.count("*").alias("records")
    )


def brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates in the brand dimension that differ only in case."""
    parsed = parsing.parse_sales(read_table(spark, data_dir, "car_sales_raw"))
    return (
        parsed.groupBy(F.lower("brand").alias("folded_brand"))
        .agg(
            F.count_distinct("brand").alias("spellings"), F.count("*").alias("records")
        )
        .filter(F.col("spellings") > 1)
    )


def assumed_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records with each brand's stored origin, and how many of them defaulted to it."""
    parsed = parsing.parse_sales(read_table(spark, data_dir, "car_sales_raw"))
    origin_counts = parsed.groupBy("brand", "origin").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("brand_origin").isNull()).alias("assumed"),
    )
    return origin_counts.join(
        normalise.brands(parsed), ["brand", "origin"], "left_semi"
    )


def phone_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split phone numbers that have an extension, the cause of phone length violations."""
    phones = read_table(spark, data_dir, "car_sales_raw").select("phone")
    x_pos = F.instr("phone", "x")
    parts = {
        "number": F.left("phone", x_pos - 1),
        "extension": F.substr("phone", x_pos + 1),
    }
    return phones.filter(x_pos > 0).distinct().withColumns(parts)


def resent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each duplicate sale resent under a new ID to the ID of the original record."""
    raw = read_table(spark, data_dir, "car_sales_raw")
    records = raw.select(
        "sale_id", F.struct(*raw.drop("sale_id").columns).alias("content")
    )
    originals = (
        records.groupBy("content")
        .agg(F.min("sale_id").alias("original_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    id_pairs = lookup(records, materialise_with_stats(originals), "content").select(
        "sale_id", "original_id"
    )
    return id_pairs.filter(F.col("sale_id") != F.col("original_id"))


def missing_from_shop(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find raw sales missing from the stored tables, building the tables first if needed."""
    namespace = find_shop_namespace(spark, store)
    raw = read_table(spark, data_dir, "car_sales_raw")
    if namespace is None:
        namespace = Namespace(spark, store)
        namespace.publish(*normalise.build_full_load_writes(parsing.parse_sales(raw)))
    return reconcile.find_missing_sales(raw, namespace)
