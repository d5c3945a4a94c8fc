"""The raw input tables and their declared schemas.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

# The raw tables were extracted at the end of this day; the default as-of date for named queries.
EXTRACT_DATE = date(2023, 12, 31)

SCHEMAS = {
    "car_sales_raw": """
        sale_id bigint, auto string, gasoline_consumption decimal(4,2), price decimal(9,2),
        sale_date date, person string, phone string, discount smallint, brand_origin string""",
    "cafe_reports": """
        report_date date, cafe_name string, cafe_type string, avg_check decimal(6,2),
        manager string, manager_phone string, longitude double, latitude double, menu string""",
    "districts": """
        district_id bigint, district_name string, city_id bigint, city_name string,
        district_geom array<array<array<struct<lon: double, lat: double>>>>""",
    "employees": "employee_id string, full_name string, email string, rate int",
    "projects": "project_id string, is_active boolean, estimated_time int",
    "work_logs": """
        work_log_id bigint, employee_id string, project_id string, work_date date, work_hours int,
        required_review boolean, is_paid boolean, created_at timestamp_ntz""",
    "write_calls": "call_id bigint, called_at timestamp_ntz, call_name string, args string",
    "app_users": """
        user_id string, first_name string, last_name string, city_id bigint, gender string,
        birth_date string""",
    "dishes": """
        dish_id string, dish_name string, rest_id string, spicy int, fish int, meat int,
        partner_id bigint, partner_chain string, partner_type string, city_id bigint,
        prices array<struct<
            price: decimal(14,2), date_begin: timestamp_ntz, date_end: timestamp_ntz>>""",
    "food_orders": """
        order_id bigint, order_dt timestamp_ntz, user_id string, device_type string,
        city_id bigint, total_cost decimal(14,2), discount decimal(14,2), final_cost decimal(14,2),
        order_items array<struct<item: string, quantity: bigint>>""",
    "order_statuses": """
        order_id bigint, status_id int, status_dt timestamp_ntz, payment_id bigint,
        payment_sum decimal(14,2)""",
    "user_logs": """
        log_id bigint, visitor_uuid string, user_id string, event_name string,
        event_dt timestamp_ntz, log_date date""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read one raw table as a stream of its existing and newly arriving files."""
    # By default, Spark skips late-arriving files more than a week older than the latest file.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
