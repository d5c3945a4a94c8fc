"""Order and customer analytics, computed from the raw tables or the tables in ``store``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.food import monthly_sales, routines, statuses
from tallyhouse.food.books import Books
from tallyhouse.food.orders import ORDERS_BY_USER, ensure_orders_by_user
from tallyhouse.functions.arithmetic import rounded_mean, rounded_ratio
from tallyhouse.functions.dates import whole_years
from tallyhouse.operators.changes import union_all
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.operators.numbering import add_group_row_numbers
from tallyhouse.operators.ranking import get_latest_per_key, get_top_n
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.tables import EXTRACT_DATE, read_table


def orders_by_hour(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count orders per hour of the day, including hours with no orders."""
    counts = (
        Books.at(spark, data_dir, store)
        .orders.groupBy(F.hour("order_dt").alias("hour"))
        .agg(F.count("*").alias("orders"))
    )
    return spark.range(0, 24, 1, 1).toDF("hour").join(counts, "hour", "left").fillna(0)


def status_funnel(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count the distinct orders that reached each named status."""
    values_sql = ", ".join(
        str(status) for status in enumerate(statuses.STATUS_NAMES, 1)
    )
    status_names = spark.sql(f"VALUES {values_sql} AS names(status_id, status_name)")
    order_counts = (
        Books.at(spark, data_dir, store)
        .statuses.groupBy("status_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return status_names.join(order_counts, "status_id", "left").fillna(0)


def event_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count log rows per event name, split into signed-in and anonymous visitors."""
    signed_in = F.col("user_id").isNotNull().alias("signed_in")
    grouped_events = Books.at(spark, data_dir, store).events.groupBy(
        "event_name", signed_in
    )
    return grouped_events.agg(F.count("*").alias("row_count"))


def largest_orders(
    spark: SparkSession, data_dir: str, places: int = 10, store: str | None = None
) -> DataFrame:
    """Return the top ``places`` orders by final cost."""
    orders = Books.at(spark, data_dir, store).orders.select(
        "order_id", "user_id", "final_cost"
    )
    return get_top_n(
        orders, [F.col("final_cost").desc_nulls_last(), "order_id"], places
    )


def mean_order_cost(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the mean final order cost per city and device type."""
    mean_cost = (
        rounded_mean(F.col("final_cost"), 2).cast("decimal(14,2)").alias("cost_avg")
    )
    return (
        Books.at(spark, data_dir, store)
        .orders.groupBy("city_id", "device_type")
        .agg(mean_cost)
    )


def discount_levels(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count orders by discount, rounded to a whole percentage of the total cost."""
    percent = rounded_ratio(100 * F.col("discount"), F.col("total_cost")).cast("bigint")
    grouped = Books.at(spark, data_dir, store).orders.groupBy(
        percent.alias("discount_percent")
    )
    return grouped.agg(F.count("*").alias("orders"))


def daily_takings(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count and sum payments by the date their order was first paid."""
    payments = Books.at(spark, data_dir, store).dated_payments()
    return payments.groupBy(F.col("sale_dt").cast("date").alias("sale_day")).agg(
        F.count("*").alias("payments"), F.sum("payment_sum").alias("takings")
    )


def monthly_city_sales(
    spark: SparkSession, data_dir: str, refresh: bool = False, store: str | None = None
) -> DataFrame:
    """Return stored monthly sales per city; ``refresh`` recomputes months with new orders."""
    namespace = Namespace(spark, store)
    if refresh or monthly_sales.MONTHLY_SALES not in namespace:
        monthly_sales.refresh(namespace, read_table(spark, data_dir, "food_orders"))
    return namespace.read(monthly_sales.MONTHLY_SALES)


def sales_growth(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compare each city's monthly sales with those of its previous month that had orders."""
    previous_sales = F.lag("sales_sum").over(
        Window.partitionBy("city_id").orderBy("order_month")
    )
    monthly_totals = monthly_sales.summarise(Books.at(spark, data_dir, store).orders)
    return monthly_totals.withColumn("growth", F.col("sales_sum") - previous_sales)


def monthly_customers(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count the distinct users who placed an order, per city and month."""
    grouped = monthly_sales.group_by_city_and_month(
        Books.at(spark, data_dir, store).orders
    )
    return grouped.agg(F.count_distinct("user_id").alias("customers"))


def age_pyramid(
    spark: SparkSession,
    data_dir: str,
    today: date = EXTRACT_DATE,
    store: str | None = None,
) -> DataFrame:
    """Count users by gender and age."""
    age = whole_years(F.col("birth_date"), F.lit(today)).alias("age")
    users = Books.at(spark, data_dir, store).users
    return users.groupBy("gender", age).agg(F.count("*").alias("users"))


def known_user_ids(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the distinct non-null user ids across users, orders and the event log."""
    books = Books.at(spark, data_dir, store)
    sources = books.users, books.orders, books.events
    return union_all(df.select("user_id") for df in sources).dropna().distinct()


def ordering_users(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the users who have placed at least one order."""
    books = Books.at(spark, data_dir, store)
    buyer_ids = materialise_with_stats(books.orders.select("user_id").distinct())
    return lookup(books.users, buyer_ids, "user_id", "left_semi")


def order_sequence(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Number each user's orders chronologically to distinguish first and repeat orders."""
    orders = Books.at(spark, data_dir, store).orders.select(
        "user_id", "order_id", "order_dt"
    )
    return add_group_row_numbers(
        orders.dropna(), "order_no", ["user_id"], ["order_dt", "order_id"]
    )


def latest_orders(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each user's latest order, including ties on the order timestamp."""
    orders = Books.at(spark, data_dir, store).orders
    order_costs = orders.select("user_id", "order_id", "order_dt", "final_cost")
    return get_latest_per_key(order_costs, "user_id", "order_dt")


def order_history(
    spark: SparkSession,
    data_dir: str,
    user_id: str | None = None,
    refresh: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Read the orders of one user, or of all users, from the ``ORDERS_BY_USER`` lookup copy.

    The copy is updated on every append to the stored orders. If the store has no orders table,
    the copy is built from the raw orders and ``refresh`` loads any new ones.
    """
    namespace = Namespace(spark, store)
    ensure_orders_by_user(
        namespace, read_table(spark, data_dir, "food_orders"), refresh
    )
    if user_id is None:
        return namespace.read(ORDERS_BY_USER)
    return ORDERS_BY_USER.fetch(namespace, [user_id])


def preferences_from_sql(
    spark: SparkSession,
    data_dir: str,
    from_age: int = 18,
    to_age: int = 100,
    today: date = EXTRACT_DATE,
    store: str | None = None,
) -> DataFrame:
    """Return one age band's daily preferences via the ``band_preferences`` SQL table function."""
    books = Books.at(spark, data_dir, store)
    routines.register(books.users, books.orders, read_table(spark, data_dir, "dishes"))
    return spark.sql(
        "SELECT * FROM band_preferences(?, ?, ?)", [from_age, to_age, today]
    )
