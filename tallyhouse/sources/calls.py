"""Write calls: requests to change a table, which may be delivered late or more than once.

A job processes pending calls and commits their IDs in the same release as the resulting changes.
This makes reruns and replayed micro-batches idempotent.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import strict_json
from tallyhouse.operators.changes import union_all, select_new_rows
from tallyhouse.sources.dated import DatePartitionedTable
from tallyhouse.sources.namespace import Namespace, Table, Write
from tallyhouse.sources.tables import SCHEMAS

HANDLED_CALLS = DatePartitionedTable(
    "handled_calls",
    "call_id bigint, called_at timestamp_ntz",
    order_by=("called_at",),
    by_day=True,
)
REJECTED_CALLS = Table("rejected_calls", f"{SCHEMAS['write_calls']}, reason string")
CALL_TABLES = (HANDLED_CALLS, REJECTED_CALLS)

ArgumentParsers = Mapping[str, Callable[[Column], Column]]


def filter_by_name(calls: DataFrame, call_name: str) -> DataFrame:
    """Return the calls with the given ``call_name``."""
    return calls.filter(F.col("call_name") == call_name)


def get_pending(namespace: Namespace, calls: DataFrame, call_name: str) -> DataFrame:
    """Return the deduplicated ``call_name`` calls that the namespace has not yet processed.

    Duplicates of a call share its timestamp, so only the matching day partitions are scanned.
    """
    incoming = filter_by_name(calls, call_name)
    return select_new_rows(
        incoming, HANDLED_CALLS.around(namespace, incoming), "call_id"
    )


def parse_json_document(calls: DataFrame, data_type: str) -> DataFrame:
    """Parse the JSON in ``args`` into ``document``; null if malformed or not a ``data_type``."""
    document = strict_json.parse(F.col("args"), data_type)
    # The explode blocks predicate pushdown, which would repeat the parsing in downstream filters.
    return calls.withColumn("document", F.explode(F.array(document)))


def parse_arguments(calls: DataFrame, parsers: ArgumentParsers) -> DataFrame:
    """Parse the JSON object in ``args`` into typed columns and add a rejection ``reason``.

    ``parsers`` maps each field name to its parser. Missing or null fields yield null. If ``args``
    is not an object or a field fails to parse, ``reason`` describes the error and every field is
    null; otherwise ``reason`` is null.
    """
    fields = ", ".join(f"{name}: variant" for name in parsers)
    parsed = parse_json_document(calls, f"struct<{fields}>")
    document = F.col("document")
    typed_cols = {name: parser(document[name]) for name, parser in parsers.items()}

    reason = F.when(document.isNull(), "not a JSON object")
    for name in parsers:
        is_invalid = strict_json.is_present(document[name]) & F.col(name).isNull()
        reason = reason.when(is_invalid, f"bad {name}")

    validated = parsed.withColumns(typed_cols).withColumn("reason", reason)
    output_cols = (
        F.when(F.col("reason").isNull(), F.col(name)).alias(name) for name in parsers
    )
    return validated.select(*calls.columns, *output_cols, "reason")


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``."""
    return validated.filter(F.col("reason").isNull())


def reject_calls(validated: DataFrame, call_ids: DataFrame, reason: str) -> DataFrame:
    """Set ``reason`` on calls found to be invalid when applied, preserving any existing reason."""
    rejections = call_ids.withColumn("objection", F.lit(reason))
    joined = validated.join(rejections, "call_id", "left")
    return joined.withColumn("reason", F.coalesce("reason", "objection")).drop(
        "objection"
    )


def build_acknowledgement_writes(*validated_dfs: DataFrame) -> list[Write]:
    """Return the writes that mark calls as handled and quarantine those with a ``reason``."""
    handled = union_all(map(REJECTED_CALLS.conform, validated_dfs))
    rejected = handled.filter(F.col("reason").isNotNull())
    return [HANDLED_CALLS.append(handled), REJECTED_CALLS.append(rejected)]
