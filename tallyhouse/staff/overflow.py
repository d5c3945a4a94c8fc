"""Detect calls that would make an hourly rate overflow ``bigint``.

Such a call is rejected atomically, which affects the rate of every employee it references and can
change whether later calls overflow. This is solved by fixed-point iteration: replay each employee's
calls, skipping those that overflow for other employees and recording those that overflow for this
one, until the rejections converge. Each iteration resolves at least the earliest undecided call.

Replays run block by block, starting with the employees whose own rate overflows. Later iterations
only replay employees affected by a changed rejection, from the first affected block.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialise

REJECTION_REASON = "rate beyond bigint"

_BLOCK_KEY = ["employee_id", "block"]


def find_overflowing_calls(
    initial_rates: DataFrame,
    calls: DataFrame,
    candidates: DataFrame,
    replay_blocks: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``call_id`` of each call rejected for overflow when calls are applied in order.

    Args:
        calls: One row per employee and call, with its ``block``.
        candidates: The employees whose rate overflows if no call is rejected.
        replay_blocks: Takes each employee's ``start`` block and ``rate``, and the calls from that
            block onwards. Returns each block's starting ``rate`` and its ``objections`` (the IDs
            of the calls that overflow).
    """
    initial_starts = initial_rates.select(
        "employee_id", F.lit(0).cast("bigint").alias("start"), "rate"
    )
    starts = materialise(initial_starts.join(candidates, "employee_id", "left_semi"))
    skipped = calls.select(*_BLOCK_KEY, "call_id").limit(0)
    replayed = None
    overflows_for_other = (F.col("first") != F.col("employee_id")) | (
        F.col("last") != F.col("employee_id")
    )
    while True:
        calls_to_replay = lookup(calls, starts.drop("rate"), "employee_id").filter(
            "block >= start"
        )
        flagged = calls_to_replay.join(
            skipped.withColumn("is_vetoed", F.lit(True)), skipped.columns, "left"
        )
        blocks = replay_blocks(starts, flagged)
        if replayed is not None:
            previous_blocks = replayed.join(starts.drop("rate"), "employee_id", "left")
            unchanged = previous_blocks.filter(
                F.col("start").isNull() | (F.col("block") < F.col("start"))
            )
            blocks = blocks.unionByName(unchanged.drop("start"))
        replayed = materialise(blocks)
        rejections = materialise(
            replayed.select("employee_id", F.explode("objections").alias("call_id"))
            .groupBy("call_id")
            .agg(
                F.min("employee_id").alias("first"), F.max("employee_id").alias("last")
            )
        )
        rejected_calls = lookup(calls.select(skipped.columns), rejections, "call_id")
        previous_skipped = skipped
        skipped = materialise(
            rejected_calls.filter(overflows_for_other).select(skipped.columns)
        )
        changed = (
            skipped.union(previous_skipped)
            .groupBy(skipped.columns)
            .count()
            .filter("count = 1")
        )
        starts = materialise(_get_restart_points(changed, replayed, initial_starts))
        if starts.isEmpty():
            return rejections.select("call_id")


def _get_restart_points(
    changed: DataFrame, replayed: DataFrame, initial_starts: DataFrame
) -> DataFrame:
    """Return the block and rate from which to replay each affected employee.

    This is the first ``changed`` block, or the initial state if the employee has not been replayed.
    """
    first_changed = changed.groupBy("employee_id").agg(F.min("block").alias("block"))
    resume_points = first_changed.join(replayed, _BLOCK_KEY).select(*_BLOCK_KEY, "rate")
    not_replayed = first_changed.join(replayed, _BLOCK_KEY, "left_anti")
    return initial_starts.join(not_replayed, "employee_id", "left_semi").union(
        resume_points
    )
