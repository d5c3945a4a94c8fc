"""Data sources for the café reports, backed by either stored tables or raw daily reports.

Both sources share an interface. ``key`` names the café join key in ``check_totals`` and ``stints``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cafes import normalise, reports, tables
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.tables import read_table


class RawCafeSource:
    """Source backed by the raw daily reports. Each method normalises only the data it needs."""

    key = "cafe_name"

    def __init__(self, daily_reports: DataFrame) -> None:
        self._raw = daily_reports

    def cafes(self) -> DataFrame:
        """Return each café's name, type and location."""
        return normalise.cafes(self._raw)

    def restaurants(self) -> DataFrame:
        """Return the cafés with their UUID and current menu."""
        return normalise.restaurants(self._raw)

    def check_totals(self) -> DataFrame:
        """Return the sum and count of daily checks per café and year."""
        return normalise.check_totals(normalise.daily_checks(self._raw), self.key)

    def mean_checks(self) -> DataFrame:
        """Return each café with its mean check, which is null if it has no checks."""
        return normalise.cafes_with_checks(self._raw, reports.mean_check())

    def stints(self) -> DataFrame:
        """Return one tenure row per café and manager."""
        return normalise.stints(self._raw)

    def managers(self) -> DataFrame:
        """Return one manager per phone number."""
        return normalise.managers(self._stints_in_cafes())

    def tenures(self) -> DataFrame:
        """Return tenures enriched with the café name and the manager's name and phone number."""
        tenures = materialise_with_stats(self._stints_in_cafes())
        return lookup(
            tenures.drop("manager"), normalise.managers(tenures), "manager_phone"
        )

    def _stints_in_cafes(self) -> DataFrame:
        return normalise.stints(
            normalise.drop_menus_and_conflicts(
                self._raw, normalise.find_conflicting_names(self._raw)
            )
        )


class StoredCafeSource:
    """Source backed by one snapshot of the stored tables, covering all batches ingested by then."""

    key = "restaurant_uuid"

    def __init__(self, namespace: Namespace) -> None:
        self._read = namespace.read

    def cafes(self) -> DataFrame:
        return self.restaurants().drop("menu", "menu_date")

    def restaurants(self) -> DataFrame:
        return self._read(tables.RESTAURANTS)

    def check_totals(self) -> DataFrame:
        return self._read(tables.CHECK_TOTALS)

    def mean_checks(self) -> DataFrame:
        return reports.with_mean_checks(self.cafes(), self.check_totals(), self.key)

    def stints(self) -> DataFrame:
        return self._read(tables.WORK_DATES)

    def managers(self) -> DataFrame:
        return self._read(tables.MANAGERS)

    def tenures(self) -> DataFrame:
        with_cafe_name = lookup(
            self.stints(), self.cafes().select(self.key, "cafe_name"), self.key
        )
        return lookup(with_cafe_name, self.managers(), "manager_uuid")


Books = RawCafeSource | StoredCafeSource


def has_chain_tables(namespace: Namespace) -> bool:
    """Return whether the namespace contains all four café chain tables."""
    return all(table in namespace for table in tables.CHAIN_TABLES)


def open_source(spark: SparkSession, data_dir: str, store: str | None = None) -> Books:
    """Open the chain tables in ``store``, falling back to the raw reports in ``data_dir``."""
    if store is not None and has_chain_tables(namespace := Namespace(spark, store)):
        return StoredCafeSource(namespace)
    return RawCafeSource(read_table(spark, data_dir, "cafe_reports"))
