"""Data quality checks for the delivery service, run on raw tables or the tables in ``store``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.food import site_log, statuses, users
from tallyhouse.food.books import Books
from tallyhouse.functions.identifiers import lenient_uuid
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.tables import read_table


def migration_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users per city that the type migration would accept or reject, without writing."""
    parsed_users = users.parse_users(read_table(spark, data_dir, "app_users"))
    return parsed_users.groupBy("city_id", "outcome").agg(
        F.count("*").alias("users"),
        F.min("birth_date").alias("earliest_birth"),
        F.max("birth_date").alias("latest_birth"),
    )


def respelled_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw user ids to migrated ids where they differ, for systems that hold the old ids."""
    raw_ids = read_table(spark, data_dir, "app_users").select(
        F.col("user_id").alias("written")
    )
    id_mapping = raw_ids.withColumn("user_id", lenient_uuid(F.col("written")))
    return id_mapping.filter(F.col("written") != F.col("user_id")).distinct()


def recoverable_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the birth dates that the migration rejects only because of their dd.MM.yyyy format."""
    raw_date = F.col("birth_date")
    parsed_date = F.when(
        raw_date.rlike(r"\A\d\d\.\d\d\.\d{4}\z"), F.try_to_date(raw_date, "dd.MM.yyyy")
    )
    raw_users = read_table(spark, data_dir, "app_users")
    return raw_users.select("user_id", raw_date, parsed_date.alias("recovered")).dropna(
        subset="recovered"
    )


def orders_of_unknown_users(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """List the orders that would violate a foreign key to the migrated user table."""
    tables = Books.at(spark, data_dir, store)
    orders = tables.orders.select("user_id", "order_id").dropna()
    return lookup(
        orders, tables.users.select("user_id").distinct(), "user_id", "left_anti"
    )


def inconsistent_costs(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """List the orders whose total, discount and final cost are out of range or inconsistent."""
    total = F.col("total_cost")
    final = F.col("final_cost")
    discount = F.coalesce("discount", F.lit(0))
    is_valid = (
        (total > 0)
        & (discount >= 0)
        & (discount <= total)
        & (final == total - discount)
    )
    orders = Books.at(spark, data_dir, store).orders
    return orders.filter(~is_valid | (final < 0)).select(
        "order_id", total, "discount", final
    )


def clean_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated status log."""
    return read_table(spark, data_dir, "order_statuses").distinct()


def order_endings(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each closed order's delivery or cancellation time; having both is inconsistent."""
    status = F.col("status_id")
    status_time = F.col("status_dt")
    return (
        Books.at(spark, data_dir, store)
        .statuses.filter(status.isin(statuses.DELIVERED, statuses.CANCELLED))
        .groupBy("order_id")
        .agg(
            F.max(F.when(status == statuses.DELIVERED, status_time)).alias(
                "delivered_dt"
            ),
            F.max(F.when(status == statuses.CANCELLED, status_time)).alias(
                "cancelled_dt"
            ),
        )
        .dropna(subset="order_id")
    )


def daily_errors(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "error%",
    store: str | None = None,
) -> DataFrame:
    """Return daily counts of site events whose name matches a ``LIKE`` pattern."""
    errors = Books.at(spark, data_dir, store).events.filter(
        F.col("event_name").like(pattern)
    )
    return site_log.aggregate_daily_traffic(errors)
