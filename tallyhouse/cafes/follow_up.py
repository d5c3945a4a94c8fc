"""Incremental load of a batch (a "delivery") of daily reports into the stored café tables.

Stored values are min or max aggregates over reports: the maximum daily check, the latest menu, a
manager's minimum name, and tenure start and end dates. Each batch can therefore be normalised
independently and merged into the stored tables, which tolerates late-arriving and duplicate
reports. Earlier raw reports are never reprocessed, and only the affected monthly partitions of the
daily checks are read and overwritten. The yearly totals used for reporting are updated with the
delta from those partitions.

The result matches a full rebuild, with one exception. A rebuild drops any name whose reports
conflict on type or location, whereas an incremental load keeps an existing café and quarantines
only the reports that conflict with it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cafes import normalise
from tallyhouse.cafes.normalise import CAFE_ATTRIBUTES, ATTRIBUTE_CONFLICT_REASON
from tallyhouse.cafes.tables import (
    CHAIN_CONSTRAINTS,
    CHAIN_TABLES,
    CHECK_TOTALS,
    DAILY_CHECKS,
    DELIVERIES,
    MANAGERS,
    QUARANTINE,
    RESTAURANTS,
    WORK_DATES,
)
from tallyhouse.operators.constraints import enforce, first_violated_rule
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.session import materialise
from tallyhouse.sources.namespace import Namespace, Reader, Write

STORED_CONFLICT_REASON = "cafe_name: type or position differs from the stored café"


def ensure_tables(namespace: Namespace) -> None:
    """Create empty tables in a new store. Raise ``ValueError`` if only some of them exist."""
    required = *CHAIN_TABLES, CHECK_TOTALS, QUARANTINE
    if 0 < sum(table in namespace for table in required) < len(required):
        raise ValueError(
            f"{namespace.root} has only some of the café tables; start with a full run"
        )
    namespace.create(*required, DELIVERIES)


def ingest_delivery(namespace: Namespace, batch_id: str, batch: DataFrame) -> None:
    """Ingest a batch of reports in a single commit, unless ``batch_id`` was already ingested.

    The call is idempotent, so it is safe to retry after an interruption.
    """
    ensure_tables(namespace)
    if not namespace.read(DELIVERIES).filter(F.col("delivery") == batch_id).isEmpty():
        return
    validated = materialise(_with_rejection_reason(namespace, batch))
    accepted = validated.filter(F.col("reason").isNull())

    months = DAILY_CHECKS.periods_of(accepted.dropna(subset="avg_check"))
    keys = ["restaurant_uuid", "report_date"]
    max_check = F.max("avg_check").alias("avg_check")
    old_checks = namespace.read(DAILY_CHECKS, months)
    checks = materialise_with_stats(
        _merge_aggregates(
            old_checks, normalise.build_keyed_checks(accepted), keys, max_check
        )
    )

    def check_constraints(read: Reader) -> None:
        # Cafés are never deleted, so the other monthly partitions need no revalidation.
        enforce(
            CHAIN_CONSTRAINTS,
            lambda table: checks if table is DAILY_CHECKS else read(table),
        )

    counts = F.count("*").alias("reports"), F.count("reason").alias("quarantined")
    namespace.publish(
        _build_restaurant_write(namespace, accepted),
        *_build_manager_writes(namespace, accepted),
        DAILY_CHECKS.replace_partitions(checks, months),
        _build_totals_write(namespace, old_checks, checks),
        QUARANTINE.append(validated.dropna(subset="reason")),
        DELIVERIES.append(
            validated.agg(*counts).withColumn("delivery", F.lit(batch_id))
        ),
        check=check_constraints,
    )


def _with_rejection_reason(namespace: Namespace, batch: DataFrame) -> DataFrame:
    """Add each report's first rejection ``reason``, which is null for accepted reports."""
    attributes = F.struct(*CAFE_ATTRIBUTES)
    stored = namespace.read(RESTAURANTS)
    prior_conflicts = namespace.read(QUARANTINE).filter(
        F.col("reason") == ATTRIBUTE_CONFLICT_REASON
    )
    new_conflicts = normalise.find_conflicting_names(batch).join(
        stored, "cafe_name", "left_anti"
    )
    conflicting_names = (
        prior_conflicts.select("cafe_name").union(new_conflicts).distinct()
    )
    name_lookup = stored.select(
        "cafe_name", attributes.alias("stored_traits")
    ).unionByName(
        conflicting_names.withColumn("is_dropped", F.lit(True)),
        allowMissingColumns=True,
    )
    reason = F.coalesce(
        first_violated_rule(normalise.report_rules()),
        F.when(F.col("is_dropped"), ATTRIBUTE_CONFLICT_REASON),
        F.when(F.col("stored_traits") != attributes, STORED_CONFLICT_REASON),
    )
    joined = lookup(batch, materialise_with_stats(name_lookup), "cafe_name", "left")
    return joined.select(*batch.columns, reason.alias("reason"))


def _build_restaurant_write(namespace: Namespace, accepted: DataFrame) -> Write:
    keys = ["restaurant_uuid", "cafe_name", *CAFE_ATTRIBUTES]
    latest_menu = F.max(F.struct("menu_date", "menu")).alias("latest")
    cafes = _merge_aggregates(
        namespace.read(RESTAURANTS), normalise.restaurants(accepted), keys, latest_menu
    )
    return RESTAURANTS.replace(cafes.select(*keys, "latest.*"))


def _build_manager_writes(namespace: Namespace, accepted: DataFrame) -> list[Write]:
    tenures = materialise_with_stats(normalise.stints(accepted))
    manager_keys = ["manager_uuid", "manager_phone"]
    min_name = F.min("manager").alias("manager")
    tenure_keys = ["restaurant_uuid", "manager_uuid"]
    date_bounds = F.min("start_date").alias("start_date"), F.max("end_date").alias(
        "end_date"
    )
    managers = _merge_aggregates(
        namespace.read(MANAGERS), normalise.managers(tenures), manager_keys, min_name
    )
    work_dates = _merge_aggregates(
        namespace.read(WORK_DATES),
        normalise.work_dates(tenures),
        tenure_keys,
        *date_bounds,
    )
    return [MANAGERS.replace(managers), WORK_DATES.replace(work_dates)]


def _build_totals_write(
    namespace: Namespace, old_checks: DataFrame, new_checks: DataFrame
) -> Write:
    keys = ["restaurant_uuid", "check_year"]
    measures = ["total", "days"]
    negated_totals = normalise.check_totals(old_checks).withColumns(
        {c: -F.col(c) for c in measures}
    )
    deltas = normalise.check_totals(new_checks).union(negated_totals)
    sums = (F.sum(measure).alias(measure) for measure in measures)
    return CHECK_TOTALS.replace(
        _merge_aggregates(namespace.read(CHECK_TOTALS), deltas, keys, *sums)
    )


def _merge_aggregates(
    stored: DataFrame, updates: DataFrame, keys: list[str], *agg_exprs: Column
) -> DataFrame:
    return stored.union(updates.select(*stored.columns)).groupBy(*keys).agg(*agg_exprs)
