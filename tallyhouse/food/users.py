"""Migration of the user table from strings to typed columns, and queries on the migrated rows."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_iso_day
from tallyhouse.functions.identifiers import lenient_uuid
from tallyhouse.sources.namespace import Namespace, Table
from tallyhouse.sources.tables import SCHEMAS

USERS = Table(
    "users",
    """user_id string, first_name string, last_name string, city_id bigint, gender string,
    birth_date date""",
)
UNMIGRATED_USERS = Table("unmigrated_users", f"{SCHEMAS['app_users']}, outcome string")


def parse_users(raw_users: DataFrame) -> DataFrame:
    """Parse the user ID and birth date (null if invalid) and add the migration ``outcome``."""
    return raw_users.withColumn("outcome", _outcome()).withColumns(_conversions())


def migrated(raw_users: DataFrame) -> DataFrame:
    """Return typed rows for users with no ID or birth date parse errors."""
    return raw_users.filter(_outcome() == "migrated").withColumns(_conversions())


def migrate(namespace: Namespace, raw_users: DataFrame) -> None:
    """Publish the typed user table and a table of rejected rows with their raw values."""
    rejected = raw_users.withColumn("outcome", _outcome()).filter(
        F.col("outcome") != "migrated"
    )
    namespace.publish(
        USERS.replace(migrated(raw_users)), UNMIGRATED_USERS.replace(rejected)
    )


def read_migration_report(namespace: Namespace) -> DataFrame:
    """Return every row of the latest migration with its ``outcome``."""
    migrated_users = namespace.read(USERS).withColumn("outcome", F.lit("migrated"))
    return migrated_users.unionByName(parse_users(namespace.read(UNMIGRATED_USERS)))


def filter_by_surname(users: DataFrame, surnames: Sequence[str]) -> DataFrame:
    """Return users whose surname exactly matches one of ``surnames``, sorted by ID descending."""
    matches = users.filter(F.col("last_name").isin(*surnames)).select(
        "user_id", "first_name"
    )
    return matches.orderBy(F.col("user_id").desc_nulls_first(), "first_name")


def filter_by_birthday(users: DataFrame, target_date: date) -> DataFrame:
    """Return users born on the day and month of ``target_date``, in any year."""
    return users.filter(_has_birthday_on(target_date)).drop("birth_date")


def filter_by_birth_date_window(
    users: DataFrame, today: date, days: int, anniversary: bool = False
) -> DataFrame:
    """Return users born at most ``days`` days before or after ``today``.

    Full dates are compared by default. If ``anniversary`` is true, the birth year is ignored.
    """
    if anniversary:
        offsets = range(-days, days + 1)
        days_since = F.coalesce(
            *(F.when(_has_birthday_on(today - timedelta(n)), n) for n in offsets)
        )
    else:
        days_since = F.datediff(F.lit(today), "birth_date")
    matches = users.filter(F.abs(days_since) <= days)
    return matches.select("user_id", "city_id", days_since.alias("days_since_birth"))


def _has_birthday_on(target_date: date) -> Column:
    return (F.month("birth_date") == target_date.month) & (
        F.dayofmonth("birth_date") == target_date.day
    )


def _conversions() -> dict[str, Column]:
    return {
        "user_id": lenient_uuid(F.col("user_id")),
        "birth_date": parse_iso_day(F.col("birth_date")),
    }


def _outcome() -> Column:
    failures = (
        F.when(F.col(name).isNotNull() & converted.isNull(), f"bad_{name}")
        for name, converted in _conversions().items()
    )
    return F.coalesce(*failures, F.lit("migrated"))
