"""Query entry points for the delivery service, each reading from a directory of raw tables.

Queries that write tables use the namespace at ``store``, by default a new temporary directory.
Reports given a ``store`` read its users, orders, statuses, payments and site log, so they reflect
all writes. An optional id or name filters a query to a single user or city.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.food import (
    catalogue,
    orders,
    payments,
    preferences,
    prices,
    site_log,
    statuses,
    unpaid_risk,
    users,
    visitors,
    visits,
)
from tallyhouse.food.books import Books
from tallyhouse.functions.dates import date_or_today, start_of_day, parse_day_first
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.plans import delivery
from tallyhouse.sources import calls
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.tables import EXTRACT_DATE, read_table

# Default surnames for the user search.
WATCHED_SURNAMES = (
    "ЗОРОТАРГОВА",
    "КВАНЫТАРГОВА",
    "НЮРУЛУМБОВА",
    "ПЕЛТЕФИЗГОВА",
    "ЛОПЕФИЗГОВА",
    "ВАРУКРЮМОВА",
    "КВАНЫПАНДОВА",
    "ЖУРЫФИЗГОВА",
    "ГЁЛОЧАЛДОВА",
    "КВАНАЛУМБОВА",
    "ЖУРЕКРЮМОВА",
    "НЮРАКРЮМОВА",
)
BAKERY = "Пекарня"


def full_run(
    spark: SparkSession,
    data_dir: str,
    today: date = EXTRACT_DATE,
    store: str | None = None,
) -> DataFrame:
    """Load the tables, apply new orders and payments, write the reports, and summarise by city."""
    return delivery.run(Namespace(spark, store), data_dir, today)


def migrate_users(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Migrate the user table to UUIDs and dates, quarantining rows that fail conversion."""
    namespace = Namespace(spark, store)
    users.migrate(namespace, read_table(spark, data_dir, "app_users"))
    return users.read_migration_report(namespace)


def users_by_surname(
    spark: SparkSession,
    data_dir: str,
    surnames: Sequence[str] = WATCHED_SURNAMES,
    store: str | None = None,
) -> DataFrame:
    """Find the users whose surname is in ``surnames``."""
    return users.filter_by_surname(Books.at(spark, data_dir, store).users, surnames)


def birthdays(
    spark: SparkSession,
    data_dir: str,
    day: date = EXTRACT_DATE,
    city_id: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """List the users whose birthday falls on a given day."""
    users_df = _apply_optional_filter(
        Books.at(spark, data_dir, store).users, "city_id", city_id
    )
    return users.filter_by_birthday(users_df, day)


def born_near_date(
    spark: SparkSession,
    data_dir: str,
    today: date = EXTRACT_DATE,
    days: int = 3,
    anniversary: bool = False,
    city_id: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """List users whose birth date (or birthday, if ``anniversary``) is within ``days`` of today."""
    users_df = _apply_optional_filter(
        Books.at(spark, data_dir, store).users, "city_id", city_id
    )
    return users.filter_by_birth_date_window(users_df, today, days, anniversary)


def append_orders(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append new orders with consecutive ids after the maximum stored id, and return them."""
    namespace = Namespace(spark, store)
    orders.ensure_tables(namespace, read_table(spark, data_dir, "food_orders"))
    orders.add_orders(namespace, read_table(spark, data_dir, "write_calls"))
    return orders.read_added_orders(namespace)


def order_time(
    spark: SparkSession, data_dir: str, order_id: int = 153, store: str | None = None
) -> DataFrame:
    """Look up the timestamp of one order."""
    order_df = Books.at(spark, data_dir, store).orders_with_ids([order_id])
    return order_df.select("order_id", "order_dt")


def orders_today(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    store: str | None = None,
) -> DataFrame:
    """List the orders placed since midnight on ``today``, which defaults to the current date."""
    recent_orders = Books.at(spark, data_dir, store).orders_from(
        start_of_day(date_or_today(today))
    )
    return orders.get_orders_since_midnight(recent_orders, today)


def orders_of_extract_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders placed since midnight on the extract date."""
    return orders_today(spark, data_dir, EXTRACT_DATE)


def user_order_count(
    spark: SparkSession,
    data_dir: str,
    user_id: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Count orders per user."""
    books = Books.at(spark, data_dir, store)
    return orders.count_orders_per_user(
        books.orders if user_id is None else books.orders_of([user_id])
    )


def city_ranking(
    spark: SparkSession,
    data_dir: str,
    start: str = "01.01.2021 00-00-00",
    end: str = "02.01.2021",
    store: str | None = None,
) -> DataFrame:
    """Rank cities by sales in a period, with bounds as day.month.year [hour-minute-second]."""
    bounds = (parse_day_first(F.lit(bound)) for bound in (start, end))
    orders_df = Books.at(spark, data_dir, store).orders_from(*bounds)
    return orders.rank_cities_by_sales(
        orders_df, read_table(spark, data_dir, "districts")
    )


def status_latest(
    spark: SparkSession,
    data_dir: str,
    user_id: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """List the users' orders with their most recent status."""
    return statuses.latest_status(
        *_get_user_orders_and_statuses(Books.at(spark, data_dir, store), user_id)
    )


def status_highest(
    spark: SparkSession,
    data_dir: str,
    user_id: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """List the users' orders with the highest status they reached."""
    return statuses.highest_status(
        *_get_user_orders_and_statuses(Books.at(spark, data_dir, store), user_id)
    )


def unpaid_status_rows(
    spark: SparkSession,
    data_dir: str,
    city_id: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Count the status rows of orders that were never paid, per city."""
    books = Books.at(spark, data_dir, store)
    return statuses.unpaid_status_rows(*_filter_by_city(books, books.statuses, city_id))


def unpaid_orders(
    spark: SparkSession,
    data_dir: str,
    city_id: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Count the orders that never progressed past the created status, per city."""
    books = Books.at(spark, data_dir, store)
    return statuses.unpaid_orders(*_filter_by_city(books, books.statuses, city_id))


def shortcut_differences(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find orders whose maximum status id disagrees with their latest status or payment state."""
    return statuses.find_max_status_mismatches(
        Books.at(spark, data_dir, store).statuses
    )


def add_payments(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Record payments: each request adds a paid status and a payment row."""
    namespace = Namespace(spark, store)
    payments.open_tables(namespace, read_table(spark, data_dir, "order_statuses"))
    payments.add_payments(namespace, read_table(spark, data_dir, "write_calls"))
    return payments.read_added_payments(namespace)


def sales_ledger(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Derive the sales ledger from payments, orders and paid statuses."""
    return Books.at(spark, data_dir, store).sales_ledger


def payment_reconcile(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Reconcile payments, flagging overpaid, underpaid and unpaid orders and orphaned payments."""
    namespace = Namespace(spark, store)
    write_calls = read_table(spark, data_dir, "write_calls")
    books = Books(spark, data_dir, namespace)
    if calls.HANDLED_CALLS in namespace:
        write_calls = calls.get_pending(namespace, write_calls, payments.ADD_PAYMENT)
    buckets = (
        payments.PAYMENTS.buckets(namespace)
        if namespace.loads(payments.PAYMENTS)
        else None
    )
    return payments.reconcile(
        books.payments, write_calls.distinct(), books.orders, buckets
    )


def payment_range(
    spark: SparkSession,
    data_dir: str,
    city_id: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Return the maximum and minimum payment in each city."""
    books = Books.at(spark, data_dir, store)
    orders_df, payments_df = _filter_by_city(books, books.payments, city_id)
    return payments.get_range_per_city(payments_df, orders_df)


def payment_quantiles(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate the median and upper percentiles of the payments in each city."""
    books = Books.at(spark, data_dir, store)
    return payments.estimate_quantiles_per_city(books.payments, books.orders)


def unpaid_risks(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2023, 7, 1),
    store: str | None = None,
) -> DataFrame:
    """Train a non-payment risk model on orders before ``cutoff``, and score the later orders."""
    namespace = Namespace(spark, store)
    books = Books(spark, data_dir, namespace)
    labelled = unpaid_risk.with_unpaid_label(books.orders, books.statuses)
    is_training = F.col("order_dt").cast("date") < cutoff
    unpaid_risk.save_model(namespace, unpaid_risk.fit(labelled.filter(is_training)))
    scored = unpaid_risk.score(
        unpaid_risk.load_model(namespace), labelled.filter(~is_training)
    )
    return scored.select("order_id", "unpaid", "risk")


def dishes_by_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "salat"
) -> DataFrame:
    """Find the dishes whose name starts with ``prefix``."""
    return catalogue.filter_by_name_prefix(_dishes(spark, data_dir), prefix)


def partners(
    spark: SparkSession,
    data_dir: str,
    partner_type: str = BAKERY,
    city_name: str | None = None,
) -> DataFrame:
    """List the partners of one type in each city."""
    cities = _apply_optional_filter(
        orders.get_distinct_cities(read_table(spark, data_dir, "districts")),
        "city_name",
        city_name,
    )
    return catalogue.partners(_dishes(spark, data_dir), cities, partner_type)


def bestsellers_by_item(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the quantity sold of each dish that sells above the mean."""
    orders_df = Books.at(spark, data_dir, store).orders
    return catalogue.rank_bestsellers_by_item(orders_df, _dishes(spark, data_dir))


def bestsellers_by_name(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the quantities sold of dishes that sell above the mean, aggregated by name."""
    orders_df = Books.at(spark, data_dir, store).orders
    return catalogue.rank_bestsellers_by_name(orders_df, _dishes(spark, data_dir))


def frequent_dishes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find the most frequently ordered dishes, with approximate counts."""
    return catalogue.estimate_frequent_items(Books.at(spark, data_dir, store).orders)


def restaurant_avg_price(
    spark: SparkSession,
    data_dir: str,
    today: date = EXTRACT_DATE,
    rest_code: str | None = None,
) -> DataFrame:
    """Return each restaurant's mean dish price, using the prices valid on ``today``."""
    mean_prices = prices.get_restaurant_mean_prices(_dishes(spark, data_dir), today)
    return _apply_optional_filter(mean_prices, "rest_code", rest_code)


def expensive_share(
    spark: SparkSession,
    data_dir: str,
    above: Decimal = prices.EXPENSIVE_PRICE_THRESHOLD,
) -> DataFrame:
    """Return the share of current dish prices that exceed a threshold."""
    return prices.expensive_share(_dishes(spark, data_dir), above)


def category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean current price of fish, meat and spicy dishes."""
    return prices.get_category_mean_prices(_dishes(spark, data_dir))


def order_repricing(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Check each order's total against the dish prices valid on the order date."""
    orders_df = Books.at(spark, data_dir, store).orders
    return prices.reprice_orders(orders_df, _dishes(spark, data_dir))


def band_preferences(
    spark: SparkSession,
    data_dir: str,
    from_age: int = preferences.AGE_LIMITS[0],
    to_age: int = preferences.AGE_LIMITS[-1],
    today: date = EXTRACT_DATE,
    store: str | None = None,
) -> DataFrame:
    """Return the daily share of spicy, fish and meat order lines for one age band."""
    sources = _load_preference_sources(spark, data_dir, store)
    return preferences.summarise(sources, today, (from_age, to_age))


def preferences_by_age(
    spark: SparkSession,
    data_dir: str,
    today: date = EXTRACT_DATE,
    age_limits: Sequence[int] = preferences.AGE_LIMITS,
    in_order: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Store the daily share of spicy, fish and meat order lines for each age band."""
    namespace = Namespace(spark, store)
    preferences.refresh(
        namespace, _load_preference_sources(spark, data_dir, store), today, age_limits
    )
    summary = namespace.read(preferences.PREFERENCES)
    return summary.orderBy("order_day", "age_band") if in_order else summary


def preferences_refresh(
    spark: SparkSession,
    data_dir: str,
    today: date = EXTRACT_DATE,
    store: str | None = None,
) -> DataFrame:
    """Refresh the age-band summary and return the changes; if absent, seed it as of yesterday."""
    namespace = Namespace(spark, store)
    sources = _load_preference_sources(spark, data_dir, store)
    if preferences.PREFERENCES not in namespace:
        preferences.refresh(namespace, sources, today - timedelta(days=1))
    return preferences.refresh(namespace, sources, today)


def logs_by_quarter(
    spark: SparkSession,
    data_dir: str,
    reload: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """Store the site log partitioned by calendar quarter, and summarise each partition.

    Quarters in ``reload``, such as 2023Q4, are overwritten. The others only have new rows appended.
    """
    namespace = Namespace(spark, store)
    quarters = [
        (int(year), int(quarter))
        for year, quarter in (name.split("Q") for name in reload)
    ]
    site_log.load_quarters(namespace, _read_logs(spark, data_dir), quarters)
    return site_log.summarise_quarters(namespace.read(site_log.LOG))


def period_traffic(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = EXTRACT_DATE,
    refresh: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Count distinct events and visitors per day in a period, from the quarter-partitioned log.

    The log is loaded first if it does not exist; ``refresh`` loads new raw rows.
    """
    namespace = Namespace(spark, store)
    if refresh or site_log.LOG not in namespace:
        site_log.load_quarters(namespace, _read_logs(spark, data_dir))
    events = site_log.read_period(namespace, first_day, last_day)
    return site_log.aggregate_daily_traffic(
        events.select("log_id", "event_dt", "visitor_uuid").distinct()
    )


def visitor_events(
    spark: SparkSession,
    data_dir: str,
    visitor: str | None = None,
    refresh: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Fetch a visitor's events in time order, from a copy of the log optimised for visitor lookups.

    A missing copy is built from the stored log, falling back to the raw log. Every later load and
    micro-batch keeps it in sync; ``refresh`` loads new raw rows. Without a ``visitor``, events are
    fetched for the most active visitor and the one with the maximum id.
    """
    namespace = Namespace(spark, store)
    lookup_copy = site_log.LOG_BY_VISITOR
    if lookup_copy not in namespace:
        namespace.create(rows={lookup_copy: Books(spark, data_dir, namespace).events})
    if refresh:
        site_log.sync_log_by_visitor(namespace, _read_logs(spark, data_dir))
    visitor_ids = (
        visitors.get_most_active_and_max_id_visitors(namespace.read(lookup_copy))
        if visitor is None
        else [visitor]
    )
    return visitors.sequence_visitor_events(
        lookup_copy.fetch(namespace, visitor_ids)
    ).drop("log_id")


def visit_funnel(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Sessionise the site log into visits, and store each with the funnel step it reached."""
    namespace = Namespace(spark, store)
    visits.publish_visits(namespace, Books(spark, data_dir, namespace).events)
    return namespace.read(visits.VISITS)


def log_slimming(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store the site log without its id and date columns, and report the information lost."""
    namespace = Namespace(spark, store)
    logs = Books(spark, data_dir, namespace).events
    site_log.write_slim_log(namespace, logs)
    return site_log.count_redundant_column_mismatches(logs)


def logs_since_midnight(
    spark: SparkSession,
    data_dir: str,
    today: date | None = EXTRACT_DATE,
    store: str | None = None,
) -> DataFrame:
    """Fetch the site events since midnight today, pruning earlier partitions of a stored log."""
    recent_events = Books.at(spark, data_dir, store).recent_events(date_or_today(today))
    return site_log.filter_since_midnight(recent_events, today)


def logs_after_today(
    spark: SparkSession,
    data_dir: str,
    today: date | None = EXTRACT_DATE,
    store: str | None = None,
) -> DataFrame:
    """Fetch the site events dated after today, pruning earlier partitions of a stored log."""
    recent_events = Books.at(spark, data_dir, store).recent_events(date_or_today(today))
    return site_log.filter_future_events(recent_events, today)


def visitor_identities(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Resolve identities by grouping the browsers and accounts linked in the log."""
    return visitors.resolve_identities(Books.at(spark, data_dir, store).events)


def quarter_visitors(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate visitors and users per quarter, per year and overall, from stored sketches."""
    namespace = Namespace(spark, store)
    sketches = visitors.quarter_sketches(Books(spark, data_dir, namespace).events)
    namespace.publish(visitors.QUARTER_SKETCHES.replace(sketches))
    return visitors.estimate_audience(namespace.read(visitors.QUARTER_SKETCHES))


def _apply_optional_filter(rows: DataFrame, column: str, value: object) -> DataFrame:
    return rows if value is None else rows.filter(F.col(column) == value)


def _dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dishes")


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_logs")


def _get_user_orders_and_statuses(
    books: Books, user_id: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return orders and statuses, optionally for a single user."""
    if user_id is None:
        return books.orders, books.statuses
    user_orders = books.orders_of([user_id])
    return user_orders, books.statuses_of(user_orders)


def _filter_by_city(
    books: Books, rows: DataFrame, city_id: int | None
) -> tuple[DataFrame, DataFrame]:
    """Filter orders and their status or payment rows by city, if given, before aggregation."""
    orders_df = _apply_optional_filter(books.orders, "city_id", city_id)
    if city_id is not None:
        rows = lookup(
            rows,
            materialise_with_stats(orders_df.select("order_id")),
            "order_id",
            "left_semi",
        )
    return orders_df, rows


def _load_preference_sources(
    spark: SparkSession, data_dir: str, store: str | None
) -> preferences.Sources:
    books = Books.at(spark, data_dir, store)
    return preferences.Sources(books.users, books.orders, _dishes(spark, data_dir))
