"""Ad hoc SQL over the raw tables, the stored tables and the routines."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.food import routines as food_routines
from tallyhouse.food import users
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.tables import SCHEMAS, read_table
from tallyhouse.staff import routines as staff_routines


def sql(
    spark: SparkSession, data_dir: str, statement: str, store: str | None = None
) -> DataFrame:
    """Run a Spark SQL statement that may call the staff and food delivery routines.

    Raw tables are registered as temp views under their own names, and the tables in ``store`` as
    ``stored_<name>``. The routines read the stored version of a table if one exists.
    """
    raw_tables = {name: read_table(spark, data_dir, name) for name in SCHEMAS}
    stored_tables = {} if store is None else Namespace(spark, store).read_all()
    for name, df in raw_tables.items():
        df.createOrReplaceTempView(name)
    for name, df in stored_tables.items():
        df.createOrReplaceTempView(f"stored_{name}")
    users_df = users.migrated(raw_tables["app_users"])
    tables = {
        **raw_tables,
        "users": users_df,
        "orders": raw_tables["food_orders"],
        **stored_tables,
    }
    staff_routines.register(tables["work_logs"], tables["employees"])
    food_routines.register(tables["users"], tables["orders"], tables["dishes"])
    return spark.sql(statement)
