"""Apply each employee's rate changes in order.

Rounding and applying the rate floor at every step make the changes non-associative, so they must be
folded sequentially. Steps are grouped into blocks of bounded size, and most employees have only one
block. The blocks of a longer chain are folded in parallel from estimated opening rates, and a block
has converged once its opening rate matches the previous block's closing rate. This takes two or
three passes if the chain often hits the floor, which eliminates the estimation error. Any blocks
that have not converged by then are folded sequentially, so the total work is always linear.

A *step* has ``employee_id``, ``call_id``, ``position``, ``from_date``, ``is_set`` and ``amount``.
``amount`` is the new rate if ``is_set``, and a percentage change otherwise.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import scale_by_percent_decimal
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.numbering import add_group_row_numbers
from tallyhouse.session import ScratchTable, materialise
from tallyhouse.staff.overflow import find_overflowing_calls

# Minimum hourly rate after a percentage change.
RATE_FLOOR = 500
# Sentinel for a rate that overflows its type. It propagates through the rest of the fold.
OVERFLOW = -(2**63)

_ORDER = ["call_id", "position"]
_BLOCK = ["employee_id", "block"]
_STRIDE = 256
_GUESSING_PASSES = 3


@dataclass(frozen=True)
class RateChains:
    """The result of ``apply_steps``.

    Attributes:
        blocks: Each block's ``steps``, the ``rate`` and ``step`` number before them, the
            ``closing`` rate after them, and an ``is_last`` flag for the employee's final block.
        figures: The ``rate_stats`` of the final rates.
        refused: The IDs of calls rejected because of an overflow, if any.
    """

    blocks: DataFrame
    figures: Mapping[str, object]
    refused: DataFrame | None = None

    def closing(self) -> DataFrame:
        """Return each employee's final ``rate`` and ``step``."""
        step = (F.col("step") + F.size("steps")).alias("step")
        last_blocks = self.blocks.filter("is_last")
        return last_blocks.select("employee_id", F.col("closing").alias("rate"), step)

    def history(self) -> DataFrame:
        """Return each step with its number, its resulting ``rate`` and the ``old_rate``."""
        # Accumulating every intermediate result of a fold is quadratic, so process it in chunks.
        # An inner explode would make Spark add a filter on the array and evaluate it twice.
        starts = F.sequence(F.lit(1), F.size("steps"), F.lit(_STRIDE))
        step = F.col("step")
        pos = F.col("at")
        rates = F.col("rates")
        return (
            self.blocks.filter(F.size("steps") > 0)
            .withColumn(
                "strides",
                F.transform(starts, lambda start: F.slice("steps", start, _STRIDE)),
            )
            .withColumn("rates", _running_rates(F.col("rate"), F.col("strides"), fold))
            .select(
                "employee_id",
                step,
                rates,
                F.posexplode_outer("strides").alias("at", "steps"),
            )
            .withColumn("step", step + pos * _STRIDE)
            .withColumn(
                "rates", _running_rates(rates[pos], F.col("steps"), _apply_step)
            )
            .select(
                "employee_id",
                step,
                rates,
                F.posexplode_outer("steps").alias("at", "made"),
            )
            .withColumns(
                {"step": step + pos + 1, "rate": rates[pos + 1], "old_rate": rates[pos]}
            )
            .select("employee_id", "step", "rate", "old_rate", "made.*")
        )


def apply_steps(
    opening_rates: DataFrame, steps: DataFrame, block_size: int = _STRIDE**2
) -> RateChains:
    """Apply steps to the employees in ``opening_rates``, ignoring steps for other employees.

    A call that would make any rate overflow ``bigint`` is rejected entirely.

    Args:
        opening_rates: One row per employee with ``rate`` and ``step``, the latest step number.
        block_size: The maximum number of steps collected into one row.
    """
    opening_rates = opening_rates.select(
        "employee_id", F.col("rate").cast("bigint"), "step"
    )
    chains = _fold_chains(opening_rates, steps, block_size)
    if chains.figures["lowest"] != OVERFLOW:
        return chains
    overflowed_rates = chains.closing().filter(F.col("rate") == OVERFLOW)
    rejected_calls = find_overflowing_calls(
        opening_rates,
        _group_steps_by_call(steps, block_size),
        overflowed_rates,
        _fold_call_blocks,
    )
    accepted_steps = lookup(steps, rejected_calls, "call_id", "left_anti")
    return replace(
        _fold_chains(opening_rates, accepted_steps, block_size), refused=rejected_calls
    )


def rate_stats(rate: Column) -> list[Column]:
    """Return rate aggregates: the exact ``total``, ``count``, ``lowest`` and ``highest``."""
    total = F.sum(rate.cast("decimal(20,0)"))
    aggregates = {
        "total": total,
        "count": F.count(rate),
        "lowest": F.min(rate),
        "highest": F.max(rate),
    }
    return [expr.alias(name) for name, expr in aggregates.items()]


def collect_steps() -> Column:
    """Return an aggregate that collects a group's rows into a sorted ``steps`` array."""
    step = F.struct(*_ORDER, "from_date", "is_set", "amount")
    return F.sort_array(F.collect_list(step)).alias("steps")


def fold(rate: Column, steps: Column) -> Column:
    """Return the rate after applying an array of steps, or ``OVERFLOW``."""
    return F.aggregate(steps, rate, _apply_step)


def _fold_chains(
    opening_rates: DataFrame, steps: DataFrame, block_size: int
) -> RateChains:
    skewed_keys = (
        steps.groupBy("employee_id").count().filter(F.col("count") > block_size)
    )
    if skewed_keys.isEmpty():
        blocks = _build_single_blocks(opening_rates, steps)
    else:
        skewed_keys = materialise(skewed_keys)
        regular_inputs = (
            lookup(df, skewed_keys, "employee_id", "left_anti")
            for df in (opening_rates, steps)
        )
        skewed_inputs = (
            lookup(df, skewed_keys, "employee_id", "left_semi")
            for df in (opening_rates, steps)
        )
        blocks = _build_single_blocks(*regular_inputs).unionByName(
            _build_linked_blocks(*skewed_inputs, block_size)
        )
    final_rate = F.when(F.col("is_last"), F.col("closing"))
    observation = Observation()
    folded = blocks.withColumn("closing", _closing_rate()).observe(
        observation, *rate_stats(final_rate)
    )
    return RateChains(materialise(folded), observation.get)


def _build_single_blocks(opening_rates: DataFrame, steps: DataFrame) -> DataFrame:
    blocks = opening_rates.join(
        steps.groupBy("employee_id").agg(collect_steps()), "employee_id", "left"
    )
    return blocks.withColumns(
        {"steps": F.coalesce("steps", F.array()), "is_last": F.lit(True)}
    )


def _build_linked_blocks(
    opening_rates: DataFrame, steps: DataFrame, block_size: int
) -> DataFrame:
    """Split long chains into blocks and resolve each block's opening ``rate``."""
    block, rate = F.col("block"), F.col("rate")
    blocks = materialise(
        add_group_row_numbers(steps, "number", ["employee_id"], _ORDER)
        .groupBy(
            "employee_id", F.floor((F.col("number") - 1) / block_size).alias("block")
        )
        .agg(collect_steps())
        .orderBy("block")
    )
    initial_state = {
        "rate": F.when(block == 0, rate).otherwise(RATE_FLOOR),
        "step": F.col("step") + block * block_size,
        "is_last": F.lead(block).over(_chain_window()).isNull(),
    }
    heads = (
        blocks.select(*_BLOCK)
        .join(opening_rates, "employee_id")
        .withColumns(initial_state)
    )
    return _settle(blocks, heads, _fold_blocks).drop("block")


def _settle(
    blocks: DataFrame, heads: DataFrame, fold_blocks: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Refine the opening rates in ``heads`` until they converge, then join them to ``blocks``."""
    block = F.col("block")
    pass_results = ScratchTable()
    # The first unconverged block of a chain always has the correct opening rate.
    for iteration in count():
        flagged_heads = heads.withColumn(
            "is_first", F.lag(block).over(_chain_window()).isNull()
        )
        active_heads = (
            flagged_heads
            if iteration < _GUESSING_PASSES
            else flagged_heads.filter("is_first")
        )
        min_block, max_block = active_heads.agg(F.min(block), F.max(block)).first()
        if min_block is None:
            break
        folded = fold_blocks(
            blocks.filter(block.between(min_block, max_block)).join(
                active_heads, _BLOCK
            )
        )
        refined_heads = pass_results.add(
            _refine_opening_rates(flagged_heads.join(folded, _BLOCK, "left"))
        )
        heads = refined_heads.filter(~F.col("is_settled")).select(heads.columns)
    converged_heads = (
        pass_results.read().filter("is_settled").select(heads.columns)
        if iteration
        else heads
    )
    return blocks.join(converged_heads, _BLOCK)


def _group_steps_by_call(steps: DataFrame, block_size: int) -> DataFrame:
    """Group steps by employee and call, assigning each group to the block of its first step."""
    block = F.floor((F.min("number") - 1) / block_size).alias("block")
    return materialise(
        add_group_row_numbers(steps, "number", ["employee_id"], _ORDER)
        .groupBy("employee_id", "call_id")
        .agg(block, F.max("is_set").alias("is_set"), collect_steps())
    )


def _fold_call_blocks(starts: DataFrame, calls: DataFrame) -> DataFrame:
    """Fold blocks of calls, skipping rejected or overflowing ones, and list those that overflow."""
    block, rate = F.col("block"), F.col("rate")
    call = F.struct("call_id", "is_set", "is_vetoed", "steps")
    sorted_calls = F.sort_array(F.collect_list(call)).alias("calls")
    blocks = materialise(calls.groupBy(*_BLOCK).agg(sorted_calls).orderBy("block"))
    initial_estimate = (
        F.when(block == F.col("start"), rate).otherwise(RATE_FLOOR).alias("rate")
    )
    heads = (
        blocks.select(*_BLOCK)
        .join(starts, "employee_id")
        .select(*_BLOCK, initial_estimate)
    )
    overflowing_ids = _overflowing_call_ids(rate, F.col("calls")).alias("objections")
    return _settle(blocks, heads, _evaluate_blocks).select(
        *_BLOCK, rate, overflowing_ids
    )


def _evaluate_blocks(blocks: DataFrame) -> DataFrame:
    closing_rate = _try_apply_calls(F.col("rate"), F.col("calls"))
    has_set = F.array_max("calls.is_set")
    return blocks.select(
        *_BLOCK, closing_rate.alias("closing"), has_set.alias("has_set")
    )


def _try_apply_calls(rate: Column, calls: Column) -> Column:
    return F.aggregate(calls, rate, _try_apply_call)


def _try_apply_call(rate: Column, call: Column) -> Column:
    def revert_if_rejected(new_rate: Column) -> Column:
        return F.when(call["is_vetoed"] | (new_rate == OVERFLOW), rate).otherwise(
            new_rate
        )

    return F.aggregate(call["steps"], rate, _apply_step, revert_if_rejected)


def _overflowing_call_ids(rate: Column, calls: Column) -> Column:
    """Return the IDs of calls that overflow, processing them in chunks to keep the cost linear."""

    def find_chunk_overflows(chunk: Column, opening_rate: Column) -> Column:
        rates = _running_rates(opening_rate, chunk, _try_apply_call)
        return F.array_compact(F.zip_with(chunk, rates, get_id_if_overflowing))

    def get_id_if_overflowing(call: Column, old_rate: Column) -> Column:
        return F.when(fold(old_rate, call["steps"]) == OVERFLOW, call["call_id"])

    starts = F.sequence(F.lit(1), F.size(calls), F.lit(_STRIDE))
    chunks = F.transform(starts, lambda start: F.slice(calls, start, _STRIDE))
    opening_rates = F.slice(
        _running_rates(rate, chunks, _try_apply_calls), 1, F.size(starts)
    )
    return F.flatten(F.zip_with(chunks, opening_rates, find_chunk_overflows))


def _fold_blocks(blocks: DataFrame) -> DataFrame:
    has_set = F.array_max("steps.is_set")
    return blocks.select(
        *_BLOCK, _closing_rate().alias("closing"), has_set.alias("has_set")
    )


def _refine_opening_rates(blocks: DataFrame) -> DataFrame:
    """Re-estimate opening rates from preceding blocks and flag convergence in ``is_settled``."""
    is_first = F.col("is_first")
    rate = F.col("rate")
    closing_rate = F.col("closing")
    preceding_window = _chain_window().rowsBetween(Window.unboundedPreceding, -1)
    # Nulls propagate until a rate is set. A block that left one rate unchanged is probably a no-op.
    is_null = F.last(
        F.when(F.col("has_set") | closing_rate.isNull(), closing_rate.isNull()), True
    )
    last_changed_rate = F.last(
        F.when(is_first | ~closing_rate.eqNullSafe(rate), closing_rate), True
    )
    estimate = (
        F.when(is_first, rate)
        .when(is_null.over(preceding_window), None)
        .otherwise(last_changed_rate.over(preceding_window))
    )
    matches_estimate = F.col("has_set").isNotNull() & rate.eqNullSafe(F.col("guess"))
    updated_columns = {
        "is_settled": F.min(matches_estimate).over(_chain_window()),
        "rate": F.col("guess"),
    }
    return blocks.withColumn("guess", estimate).withColumns(updated_columns)


def _chain_window() -> WindowSpec:
    return Window.partitionBy("employee_id").orderBy("block")


def _closing_rate() -> Column:
    return fold(F.col("rate"), F.col("steps"))


def _apply_step(rate: Column, step: Column) -> Column:
    new_rate = F.greatest(
        scale_by_percent_decimal(rate, step["amount"]), F.lit(RATE_FLOOR)
    ).try_cast("bigint")
    return (
        F.when(rate == OVERFLOW, rate)
        .when(step["is_set"], step["amount"])
        .when(
            rate.isNotNull() & step["amount"].isNotNull(),
            F.coalesce(new_rate, F.lit(OVERFLOW)),
        )
    )


def _running_rates(
    rate: Column, items: Column, apply_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of the initial rate followed by the rate after each item."""
    return F.aggregate(
        items,
        F.array(rate),
        lambda acc, item: F.concat(acc, F.array(apply_fn(F.element_at(acc, -1), item))),
    )
