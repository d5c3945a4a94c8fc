"""Payment ingestion, and reporting on the payments embedded in the status log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.food.statuses import PAID
from tallyhouse.functions import strict_json
from tallyhouse.operators.changes import union_all
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.session import materialise
from tallyhouse.sources import calls
from tallyhouse.sources.bucketed import BucketedTable
from tallyhouse.sources.namespace import Namespace

ADD_PAYMENT = "add_payment"

STATUSES = BucketedTable(
    "statuses",
    "order_id bigint, status_id int, status_dt timestamp_ntz, call_id bigint",
    defaults={"call_id": None},
    order_by=("order_id",),
)
PAYMENTS = BucketedTable(
    "payments",
    "payment_id bigint, call_id bigint, order_id bigint, payment_sum decimal(14,2)",
    serial="payment_id",
    defaults={"call_id": None},
    order_by=("order_id",),
)

_PAYMENT_ARGUMENTS = {
    "order_id": strict_json.as_bigint,
    "payment_sum": strict_json.as_money,
}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def open_tables(namespace: Namespace, status_log: DataFrame) -> None:
    """Create the status and payment tables from the status log if they do not exist."""
    seed_data = {
        STATUSES: status_log,
        PAYMENTS: extract_payments(status_log).distinct(),
    }
    namespace.create(*calls.CALL_TABLES, rows=seed_data)


def add_payments(namespace: Namespace, write_calls: DataFrame) -> None:
    """Atomically append a paid status and a payment for each pending ``add_payment`` call.

    Payment ids continue from the highest stored id, in ``call_id`` order. ``order_id`` is not
    validated against the orders table.
    """
    pending_calls = calls.get_pending(namespace, write_calls, ADD_PAYMENT)
    parsed_calls = materialise(calls.parse_arguments(pending_calls, _PAYMENT_ARGUMENTS))
    requests = calls.accepted(parsed_calls).drop("args")
    payments = add_row_numbers(
        requests, "payment_id", ["call_id"], namespace.next_key(PAYMENTS)
    )
    statuses = requests.withColumns(
        {"status_id": F.lit(PAID), "status_dt": F.col("called_at")}
    )
    namespace.publish(
        STATUSES.append(statuses),
        PAYMENTS.append(payments),
        *calls.build_acknowledgement_writes(parsed_calls)
    )


def read_added_payments(namespace: Namespace) -> DataFrame:
    """Return the stored payments created by ``add_payment`` calls, joined to their status rows."""
    statuses = namespace.read(STATUSES).drop("order_id")
    payments_with_status = namespace.read(PAYMENTS).join(statuses, "call_id")
    return payments_with_status.select(*PAYMENTS.columns, "status_id", "status_dt")


def get_dated_raw_payments(status_log: DataFrame, *detail_dfs: DataFrame) -> DataFrame:
    """Return payments with ``sale_dt``, the time their order was first paid, in one log scan.

    Each of ``detail_dfs`` is left-joined on ``order_id`` and must have at most one row per order.
    """
    is_paid = F.col("status_id") == PAID
    has_payment = F.col("payment_id").isNotNull()
    payment_events = materialise_with_stats(
        status_log.filter(is_paid | has_payment)
        .groupBy("order_id", "payment_id", "payment_sum")
        .agg(F.min(F.when(is_paid, F.col("status_dt"))).alias("sale_dt"))
    )
    sales = first_paid = payment_events.groupBy("order_id").agg(
        F.min("sale_dt").alias("sale_dt")
    )
    for detail_df in detail_dfs:
        sales = sales.join(detail_df, "order_id", "left")
    payments = payment_events.filter(has_payment).drop("sale_dt")
    return lookup(payments, sales, "order_id", "left", [first_paid, *detail_dfs])


def get_dated_stored_payments(
    namespace: Namespace, *detail_dfs: DataFrame
) -> DataFrame:
    """Like ``get_dated_raw_payments``, but with a bucketed join of stored payments and statuses."""
    paid_statuses = STATUSES.read(namespace).filter(F.col("status_id") == PAID)
    first_paid = paid_statuses.groupBy("order_id").agg(
        F.min("status_dt").alias("sale_dt")
    )
    return PAYMENTS.extended(namespace, first_paid, *detail_dfs)


def reconcile(
    payments: DataFrame,
    pending_calls: DataFrame,
    orders: DataFrame,
    num_buckets: int | None = None,
) -> DataFrame:
    """Reconcile each order's final cost with its recorded and requested payments.

    Payments with no matching order are included, and those with a null order id share one row.

    Args:
        num_buckets: The bucket count of the payment and order tables, if they are bucketed. When
            set, only the requested payments are shuffled.
    """
    parsed_calls = calls.parse_arguments(
        calls.filter_by_name(pending_calls, ADD_PAYMENT), _PAYMENT_ARGUMENTS
    )
    recorded = extract_payments(payments).distinct()
    requested = calls.accepted(parsed_calls)
    entry_dfs = [
        _to_payment_entries(recorded),
        _to_payment_entries(requested),
        _to_cost_entries(orders),
    ]
    if num_buckets is not None:
        # Spark preserves partitioning across a union if all inputs are partitioned identically,
        # including the same unqualified key name.
        entry_dfs = [
            _aggregate_entries(df).repartition(num_buckets, "account")
            for df in entry_dfs
        ]
    balance = F.col("balance")
    outcome = (
        F.when(~F.col("is_known"), "unknown_order")
        .when(F.col("payments") == 0, "unpaid")
        .when(balance.isNull() | F.col("lacks_sum"), "unclear")
        .when(balance < 0, "underpaid")
        .when(balance > 0, "overpaid")
        .otherwise("settled")
    )
    return (
        _aggregate_entries(union_all(entry_dfs))
        .withColumnRenamed("account", "order_id")
        .withColumn("balance", F.col("paid_sum") - F.col("final_cost"))
        .withColumn("outcome", outcome)
        .drop("lacks_sum", "is_known")
    )


def get_range_per_order(payments: DataFrame) -> DataFrame:
    """Return the maximum (``high``) and minimum (``low``) payment amount per order."""
    aggregates = F.max("payment_sum").alias("high"), F.min("payment_sum").alias("low")
    return payments.groupBy("order_id").agg(*aggregates)


def get_range_per_city(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the maximum and minimum payment amount for each city that has orders."""
    return (
        orders.join(get_range_per_order(payments), "order_id", "left")
        .groupBy("city_id")
        .agg(F.max("high").alias("max_payment"), F.min("low").alias("min_payment"))
    )


def estimate_quantiles_per_city(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each city's payment count and approximate p50, p90 and p99 payment amounts."""
    order_cities = orders.select("order_id", "city_id")
    city_payments = lookup(
        extract_payments(payments).dropna(), order_cities, "order_id"
    )
    quantiles = F.percentile_approx(
        "payment_sum", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return (
        city_payments.distinct()
        .groupBy("city_id")
        .agg(F.count("*").alias("payments"), *quantile_cols)
    )


def extract_payments(status_log: DataFrame) -> DataFrame:
    """Extract payments from the status log without deduplicating them."""
    payment_rows = status_log.filter(F.col("payment_id").isNotNull())
    return payment_rows.select("payment_id", "order_id", "payment_sum")


def _to_payment_entries(payments: DataFrame) -> DataFrame:
    return payments.select(
        F.col("order_id").alias("account"),
        F.lit(1).alias("payments"),
        F.col("payment_sum").alias("paid_sum"),
        F.lit(None).cast("decimal(14,2)").alias("final_cost"),
        F.isnull("payment_sum").alias("lacks_sum"),
        F.lit(False).alias("is_known"),
    )


def _to_cost_entries(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("order_id").alias("account"),
        F.lit(0).alias("payments"),
        F.lit(None).cast("decimal(14,2)").alias("paid_sum"),
        "final_cost",
        F.lit(False).alias("lacks_sum"),
        F.lit(True).alias("is_known"),
    )


def _aggregate_entries(entries: DataFrame) -> DataFrame:
    """Aggregate entries to one row per ``account`` (an order id), keeping the same columns."""
    return entries.groupBy("account").agg(
        F.sum("payments").alias("payments"),
        F.coalesce(F.sum("paid_sum"), F.lit(0)).cast("decimal(24,2)").alias("paid_sum"),
        F.max("final_cost").alias("final_cost"),
        F.bool_or("lacks_sum").alias("lacks_sum"),
        F.bool_or("is_known").alias("is_known"),
    )
