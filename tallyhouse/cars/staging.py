"""Ingestion of CSV sale records into the typed staging table."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cars.tables import STAGED_CALLS, STAGED_SALES
from tallyhouse.operators.constraints import Constraints, enforce
from tallyhouse.session import materialise
from tallyhouse.sources import calls, strict_csv
from tallyhouse.sources.namespace import Namespace

SALE_CSV_LAYOUT = strict_csv.RecordLayout(STAGED_SALES.schema, required=("sale_id",))
# Text fields are limited to 30 characters in records submitted through a call.
CALL_CSV_LAYOUT = replace(SALE_CSV_LAYOUT, max_text_length=30)

_CALL_NAME = "copy_car_sale"


def load_delivery(
    staging: Namespace, input_dir: str, header: str | None = None
) -> None:
    """Atomically load a directory of CSV files into the staging table.

    Sales already staged with identical values are skipped, so reruns are idempotent.
    Any other duplicate ``sale_id`` or a malformed record raises an error and leaves the staging
    table unchanged.
    """
    staging.create(STAGED_SALES)
    incoming = strict_csv.read_csv(
        staging.spark, input_dir, replace(SALE_CSV_LAYOUT, header=header)
    )
    staged = staging.read(STAGED_SALES)
    join_conditions = [
        incoming[name].eqNullSafe(staged[name]) for name in staged.columns
    ]
    new_sales = incoming.join(staged, join_conditions, "left_anti")
    primary_key = Constraints.primary_key(STAGED_SALES, "sale_id")
    staging.publish(
        STAGED_SALES.append(new_sales), check=partial(enforce, [primary_key])
    )


def load_calls(staging: Namespace, write_calls: DataFrame) -> None:
    """Stage the CSV record of each new ``copy_car_sale`` call, quarantining invalid records."""
    staging.create(STAGED_CALLS, *calls.CALL_TABLES)
    parsed_calls = read_pending_calls(staging, write_calls)
    staging.publish(
        STAGED_CALLS.append(calls.accepted(parsed_calls)),
        *calls.build_acknowledgement_writes(parsed_calls)
    )


def read_pending_calls(namespace: Namespace, write_calls: DataFrame) -> DataFrame:
    """Parse pending ``copy_car_sale`` calls, setting a rejection ``reason`` on invalid records."""
    pending_calls = calls.get_pending(namespace, write_calls, _CALL_NAME)
    return materialise(strict_csv.parse_records(pending_calls, "args", CALL_CSV_LAYOUT))


def read_call_outcomes(staging: Namespace) -> DataFrame:
    """Return every processed ``copy_car_sale`` call with its ``accepted`` flag and values."""
    staged = staging.read(STAGED_CALLS).withColumn("accepted", F.lit(True))
    rejected_calls = calls.filter_by_name(
        staging.read(calls.REJECTED_CALLS), _CALL_NAME
    )
    rejected_outcomes = rejected_calls.select("call_id", F.lit(False).alias("accepted"))
    return rejected_outcomes.unionByName(staged, allowMissingColumns=True)
