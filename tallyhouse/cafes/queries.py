"""Entry points for the café chain jobs. Each takes a directory of raw tables.

Jobs that persist tables write to the namespace at ``store``, by default a new temporary directory.
Reports read from ``store`` if it has all four chain tables, so they reflect every incremental load.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cafes import geography, headings, menus, normalise, reports, tables
from tallyhouse.cafes.books import has_chain_tables, open_source
from tallyhouse.operators.constraints import enforce
from tallyhouse.plans import cafe_chain
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.tables import read_table


def full_run(
    spark: SparkSession, data_dir: str, reset: bool = False, store: str | None = None
) -> DataFrame:
    """Build all café tables and reports; with ``reset``, drop the existing ones first."""
    namespace = Namespace(spark, store)
    if reset:
        cafe_chain.reset(namespace)
    return cafe_chain.run(
        namespace, _raw(spark, data_dir), read_table(spark, data_dir, "districts")
    )


def daily_load(
    spark: SparkSession,
    data_dir: str,
    delivery: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Incrementally load a batch of daily reports, refresh derived reports and return row counts.

    ``delivery`` is the batch ID and defaults to the directory path. Each ID is ingested only once.
    """
    namespace = Namespace(spark, store)
    districts_df = read_table(spark, data_dir, "districts")
    batch_id = delivery or data_dir.rstrip("/")
    return cafe_chain.run_incremental_load(
        namespace, batch_id, _raw(spark, data_dir), districts_df
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw café names, phone numbers and report dates that would violate a unique key."""
    return normalise.find_key_conflicts(_raw(spark, data_dir))


def restaurants(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the restaurant dimension and a table of cafés with a missing or invalid menu.

    If all four chain tables exist, the dimension is left unchanged, as the others depend on it.
    """
    namespace = Namespace(spark, store)
    if not has_chain_tables(namespace):
        namespace.publish(
            tables.RESTAURANTS.replace(normalise.restaurants(_raw(spark, data_dir)))
        )
    stored = namespace.read(tables.RESTAURANTS)
    namespace.publish(tables.MENU_PROBLEMS.replace(menus.menu_problems(stored)))
    return stored.drop("menu_date")


def sales_fact(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the sales fact table (one check per café and day) and return it joined to the cafés.

    If all four chain tables exist, the stored checks are left unchanged.
    """
    namespace = Namespace(spark, store)
    if not has_chain_tables(namespace):
        raw = _raw(spark, data_dir)
        writes = normalise.build_sales_writes(
            raw, normalise.find_conflicting_names(raw)
        )
        namespace.publish(*writes, check=partial(enforce, tables.SALES_CONSTRAINTS))
    cafes = namespace.read(tables.RESTAURANTS).select(
        "restaurant_uuid", "cafe_name", "cafe_type"
    )
    return cafes.join(namespace.read(tables.DAILY_CHECKS), "restaurant_uuid")


def managers(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Build the manager dimension, with one row per phone number."""
    return open_source(spark, data_dir, store).managers()


def manager_tenure(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the first and last report date per café and manager."""
    tenures = open_source(spark, data_dir, store).tenures()
    return tenures.select(
        "cafe_name", "manager_phone", "manager", "start_date", "end_date"
    )


def top_by_type(
    spark: SparkSession,
    data_dir: str,
    places: int = reports.TOP_N,
    store: str | None = None,
) -> DataFrame:
    """List the top cafés of each type by mean check."""
    return reports.get_top_cafes_by_type(
        open_source(spark, data_dir, store).mean_checks(), places
    )


def yearly_change(
    spark: SparkSession,
    data_dir: str,
    skipped_year: int = reports.EXCLUDED_YEAR,
    refresh: bool = False,
    russian_headings: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Return each café's yearly mean check and its change, materialised until a ``refresh``."""
    namespace = Namespace(spark, store)
    if refresh or tables.YEARLY_CHANGE not in namespace:
        source = open_source(spark, data_dir, store)
        cafes = source.cafes()
        totals = source.check_totals()
        changes = reports.yearly_change(cafes, totals, source.key, skipped_year)
        namespace.publish(tables.YEARLY_CHANGE.replace(changes))
    stored = namespace.read(tables.YEARLY_CHANGE)
    return headings.with_russian_headings(stored) if russian_headings else stored


def manager_turnover(
    spark: SparkSession,
    data_dir: str,
    places: int = reports.TOP_N,
    store: str | None = None,
) -> DataFrame:
    """List the cafés that had the most managers."""
    source = open_source(spark, data_dir, store)
    return reports.manager_turnover(source.cafes(), source.stints(), source.key, places)


def menu_dishes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Flatten the current menus into one row per dish."""
    return menus.dishes(open_source(spark, data_dir, store).restaurants())


def largest_menu(
    spark: SparkSession,
    data_dir: str,
    cafe_type: str = menus.PIZZERIA,
    category: str = menus.PIZZA,
    store: str | None = None,
) -> DataFrame:
    """List the pizzerias with the most pizzas, including ties."""
    return menus.largest_menu(
        open_source(spark, data_dir, store).restaurants(), cafe_type, category
    )


def priciest_dish(
    spark: SparkSession,
    data_dir: str,
    cafe_type: str = menus.PIZZERIA,
    category: str = menus.PIZZA,
    numeric: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Return each pizzeria's highest-priced pizza, comparing prices as text unless ``numeric``."""
    cafes = open_source(spark, data_dir, store).restaurants()
    return menus.priciest_dish(cafes, cafe_type, category, numeric)


def closest_pair(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find the closest pair of cafés of the same type."""
    return geography.closest_pair(open_source(spark, data_dir, store).cafes())


def nearest_rival(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find each café's nearest neighbour of the same type."""
    return geography.find_nearest_competitors(
        open_source(spark, data_dir, store).cafes()
    )


def clusters(
    spark: SparkSession,
    data_dir: str,
    hop_metres: float = geography.MAX_NEIGHBOUR_DISTANCE_METRES,
    store: str | None = None,
) -> DataFrame:
    """Cluster cafés into connected components, linking neighbours within ``hop_metres``."""
    return geography.cluster_cafes(
        open_source(spark, data_dir, store).cafes(), hop_metres
    )


def districts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Assign each café to the districts whose geometry contains it."""
    districts_df = read_table(spark, data_dir, "districts")
    return geography.assign_districts(
        open_source(spark, data_dir, store).cafes(), districts_df
    )


def district_extremes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find the districts with the most and the fewest cafés, including districts with none."""
    districts_df = read_table(spark, data_dir, "districts")
    return geography.district_extremes(
        open_source(spark, data_dir, store).cafes(), districts_df
    )


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cafe_reports")
