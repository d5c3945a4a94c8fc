"""Data quality audits that span multiple business domains."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.food import payments, users
from tallyhouse.food.books import Books
from tallyhouse.food.orders import explode_order_lines
from tallyhouse.operators import constraints
from tallyhouse.operators.changes import union_all
from tallyhouse.plans.row_counts import count_table_rows
from tallyhouse.sources.tables import SCHEMAS, read_table
from tallyhouse.staff.tables import EMPLOYEES, PROJECTS, WORK_LOGS, read_current


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every raw table as a basic completeness check on an extract."""
    return count_table_rows(
        {name: read_table(spark, data_dir, name) for name in SCHEMAS}
    )


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user, payment, call and log ids."""
    read = partial(read_table, spark, data_dir)
    tables_by_key = {
        "user_id": users.migrated(read("app_users")),
        "payment_id": payments.extract_payments(read("order_statuses")),
        "call_id": read("write_calls"),
        "log_id": read("user_logs"),
    }
    return union_all(
        constraints.find_duplicate_keys(df, [key]).select(
            F.lit(key).alias("key_name"),
            F.col(key).cast("string").alias("key_text"),
            "copies",
        )
        for key, df in tables_by_key.items()
    )


def orphan_keys(
    spark: SparkSession,
    data_dir: str,
    staff_store: str | None = None,
    food_store: str | None = None,
) -> DataFrame:
    """Find foreign key values with no parent row, and count the child rows for each.

    If a domain's store is given, its tables are checked with all writes applied.
    """
    read = partial(read_table, spark, data_dir)
    books = Books.at(spark, data_dir, food_store)
    staff_tables = WORK_LOGS, EMPLOYEES, PROJECTS
    logs, employees, projects = read_current(
        spark, data_dir, staff_store, *staff_tables
    )
    orders = books.orders

    def select_keys(
        child: DataFrame, parent: DataFrame, key: str
    ) -> tuple[DataFrame, DataFrame]:
        return child.select(key), parent.select(key)

    order_lines = explode_order_lines(orders).withColumnRenamed("item", "dish_id")
    return constraints.find_orphan_keys(
        {
            "log_employee": select_keys(logs, employees, "employee_id"),
            "log_project": select_keys(logs, projects, "project_id"),
            "status_order": select_keys(books.statuses, orders, "order_id"),
            "line_dish": select_keys(order_lines, read("dishes"), "dish_id"),
            "order_city": select_keys(orders, read("districts"), "city_id"),
        }
    )
