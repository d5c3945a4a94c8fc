"""Visitor analytics on the site log: event sequencing, identity resolution and audience size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.food.site_log import QUARTER_COLUMNS, with_quarter
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.sources.namespace import Table

QUARTER_SKETCHES = Table(
    "quarter_sketches",
    "log_year int, log_quarter int, row_count bigint, visitors binary, users binary",
)

# 2**14 registers give a standard error of 0.8% in 16 kB.
_HLL_LG_CONFIG_K = 14
_SKETCH_ID_COLUMNS = {"visitors": "visitor_uuid", "users": "user_id"}

# Slices of events with no timestamp sort after all hourly slices. Slice size is the maximum row
# number rather than a count, so it needs the same shuffle as the result and Spark reuses it.
_EVENT_SEQUENCE_SQL = """
WITH events AS (
    SELECT visitor_uuid, struct(event_dt, log_id, event_name) AS event, coalesce(
        24L * unix_date(date(event_dt)) + hour(event_dt),
        shiftleft(1L, 62) + shiftright(coalesce(log_id, 0), 20)
    ) AS slice
    FROM {logs}
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY visitor_uuid, slice ORDER BY event) AS place
    FROM events
), slices AS (
    SELECT visitor_uuid, slice,
        sum(max(place)) OVER (PARTITION BY visitor_uuid ORDER BY slice) - max(place) AS earlier
    FROM numbered GROUP BY visitor_uuid, slice
)
SELECT visitor_uuid, earlier + place AS event_no, event.log_id, event.event_name, event.event_dt
FROM numbered JOIN slices USING (visitor_uuid, slice)
"""


def sequence_visitor_events(logs: DataFrame) -> DataFrame:
    """Number each visitor's events by timestamp, nulls last, in a single scan of ``logs``.

    Events are numbered within hourly slices (ID ranges for null timestamps), then offset by the
    row count of earlier slices. This spreads hot keys, such as monitoring probes, across tasks.
    """
    return logs.sparkSession.sql(_EVENT_SEQUENCE_SQL, logs=logs)


def get_most_active_and_max_id_visitors(logs: DataFrame) -> list[str]:
    """Return the visitor with the most events and the visitor with the highest ID."""
    counts = (
        logs.filter(F.col("visitor_uuid").isNotNull()).groupBy("visitor_uuid").count()
    )
    most_active = F.min(F.struct(-F.col("count"), "visitor_uuid"))["visitor_uuid"]
    return sorted(set(counts.agg(most_active, F.max("visitor_uuid")).first()) - {None})


def resolve_identities(logs: DataFrame) -> DataFrame:
    """Return each visitor with its identity ID and that identity's visitor and user counts.

    An event with both IDs is an edge between a visitor and a user. An identity is a connected
    component of this graph, identified by its minimum visitor UUID.
    """
    visitor = F.concat(F.lit("v"), "visitor_uuid")
    user = F.concat(F.lit("u"), "user_id")
    pairs = (
        logs.select("visitor_uuid", "user_id").dropna(subset="visitor_uuid").distinct()
    )
    edges = pairs.select(
        visitor.alias("visitor"), F.coalesce(user, visitor).alias("linked")
    )
    visitor_uuid = F.when(F.col("node").startswith("v"), F.substr("node", F.lit(2)))
    nodes = connected_components(edges)
    members = materialise_with_stats(
        nodes.select("component", visitor_uuid.alias("visitor_uuid"))
    )
    component_stats = members.groupBy("component").agg(
        F.min("visitor_uuid").alias("identity_id"),
        F.count("visitor_uuid").alias("visitors"),
        F.count_if(F.col("visitor_uuid").isNull()).alias("users"),
    )
    return lookup(members.dropna(), component_stats, "component").drop("component")


def quarter_sketches(logs: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of visitors and users for each quarter."""
    sketches = (
        _sketch(F.col(column)).alias(name)
        for name, column in _SKETCH_ID_COLUMNS.items()
    )
    dated_logs = with_quarter(logs.filter(F.col("event_dt").isNotNull()))
    return dated_logs.groupBy(*QUARTER_COLUMNS).agg(
        F.count("*").alias("row_count"), *sketches
    )


def estimate_audience(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors and users per quarter, per year and overall from the sketches."""
    aggregates = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _SKETCH_ID_COLUMNS
        ),
    ]
    by_period = sketches.groupingSets(
        [QUARTER_COLUMNS, QUARTER_COLUMNS[:1]], *QUARTER_COLUMNS
    ).agg(*aggregates)
    return by_period.unionByName(sketches.agg(*aggregates), allowMissingColumns=True)


def _sketch(identifier: Column) -> Column:
    # Hash the identifier first, because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(
        F.when(identifier.isNotNull(), F.xxhash64(identifier)), _HLL_LG_CONFIG_K
    )
