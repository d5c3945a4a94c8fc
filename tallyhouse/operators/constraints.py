"""Row rules, unique keys and foreign keys, validated by queries since Parquet enforces none."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.changes import union_all
from tallyhouse.sources.namespace import Reader, Table


class ConstraintError(ValueError):
    """Raised when tables about to be published violate their constraints."""


@dataclass(frozen=True)
class RowRule:
    """A condition on one column that evaluates to true or false for every row, never null."""

    column: str
    rule: str
    holds: Column


@dataclass(frozen=True)
class Constraints:
    """Integrity constraints for one table.

    Attributes:
        unique: Unique keys, each a list of columns. Keys containing a null are exempt.
        nullable: Columns that may be null; at least one column must be non-nullable.
        parents: Maps each foreign key column to the table and column it references.
    """

    table: Table
    unique: Sequence[Sequence[str]] = ()
    nullable: Sequence[str] = ()
    parents: Mapping[str, tuple[Table, str]] = field(default_factory=dict)

    @classmethod
    def primary_key(cls, table: Table, column: str) -> "Constraints":
        """Build constraints that only require ``column`` to be unique and non-null."""
        non_key_columns = [name for name in table.columns if name != column]
        return cls(table, unique=[[column]], nullable=non_key_columns)


def not_null(columns: Iterable[str]) -> list[RowRule]:
    """Return a ``not_null`` rule for each column."""
    return [
        RowRule(column, "not_null", F.col(column).isNotNull()) for column in columns
    ]


def value_rule(column: str, rule_name: str, condition: Column) -> RowRule:
    """Return a rule on a column's values. As with a SQL CHECK constraint, nulls pass."""
    return RowRule(column, rule_name, F.col(column).isNull() | condition)


def passes_all_rules(rules: Iterable[RowRule]) -> Column:
    """Return whether a row satisfies every rule."""
    return reduce(and_, (rule.holds for rule in rules))


def first_violated_rule(rules: Iterable[RowRule]) -> Column:
    """Return the first rule a row violates as ``column: rule``, or null if there is none."""
    return F.coalesce(
        *(F.when(~rule.holds, f"{rule.column}: {rule.rule}") for rule in rules)
    )


def broken_rules(
    df: DataFrame, rules: Iterable[RowRule], keep: Sequence[str]
) -> DataFrame:
    """Return one row per rule violation with the ``keep`` columns, ``column_name`` and ``rule``."""
    checks = [
        F.when(
            ~rule.holds,
            F.struct(
                F.lit(rule.column).alias("column_name"), F.lit(rule.rule).alias("rule")
            ),
        )
        for rule in rules
    ]
    check_results = df.select(*keep, F.explode(F.array(*checks)).alias("broken"))
    return check_results.filter(F.col("broken").isNotNull()).select(*keep, "broken.*")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count as ``copies``, ignoring keys with a null."""
    counts = df.dropna(subset=list(key)).groupBy(*key).agg(F.count("*").alias("copies"))
    return counts.filter(F.col("copies") > 1)


def find_orphan_keys(
    foreign_keys: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Return ``link``, ``missing_key`` and ``child_rows`` for each child value without a parent.

    Each foreign key is a pair of single-column DataFrames: child values and parent keys. All checks
    share one aggregation and need no join, so a hot key is pre-aggregated to one row per task.
    """
    all_keys = union_all(
        df.toDF("key").select(
            F.lit(name).alias("link"),
            F.col("key").cast("string").alias("missing_key"),
            F.lit(is_parent).alias("is_parent"),
        )
        for name, (children, parents) in foreign_keys.items()
        for df, is_parent in ((children, False), (parents, True))
    )
    return (
        all_keys.filter(F.col("missing_key").isNotNull())
        .groupBy("link", "missing_key")
        .agg(
            F.count("*").alias("child_rows"), F.bool_or("is_parent").alias("has_parent")
        )
        .filter(~F.col("has_parent"))
        .drop("has_parent")
    )


def count_violations(schema: Sequence[Constraints], read: Reader) -> DataFrame:
    """Return each violated ``constraint`` with the ``count`` of rows or keys that violate it."""
    null_violations = []
    unique_keys = []
    foreign_keys = {}
    for constraints in schema:
        name, df = constraints.table.name, read(constraints.table)
        required = [
            column for column in df.columns if column not in constraints.nullable
        ]
        rules = not_null(required)
        constraint = F.concat(F.lit(f"{name}."), first_violated_rule(rules)).alias(
            "constraint"
        )
        null_violations.append(df.filter(~passes_all_rules(rules)).select(constraint))
        for key in constraints.unique:
            unique_keys.append(
                _serialize_keys(df, key, f"{name}.{'+'.join(key)}: unique")
            )
        for column, (parent, parent_key) in constraints.parents.items():
            child_and_parent = df.select(column), read(parent).select(parent_key)
            foreign_keys[f"{name}.{column}: foreign_key"] = child_and_parent

    violations = null_violations
    if unique_keys:
        violations.append(
            find_duplicate_keys(union_all(unique_keys), ["constraint", "key"]).select(
                "constraint"
            )
        )
    if foreign_keys:
        violations.append(
            find_orphan_keys(foreign_keys).select(F.col("link").alias("constraint"))
        )
    return union_all(violations).groupBy("constraint").count()


def enforce(schema: Sequence[Constraints], read: Reader) -> None:
    """Raise ``ConstraintError`` if any table violates its constraints."""
    if violations := sorted(
        count_violations(schema, read).collect()
    ):  # at most one row per constraint
        raise ConstraintError(
            "; ".join(f"{constraint} ({count})" for constraint, count in violations)
        )


def _serialize_keys(df: DataFrame, key: Sequence[str], constraint: str) -> DataFrame:
    """Cast keys of any type to strings so that all uniqueness checks can share one aggregation."""
    key_strings = F.array(*(F.col(column).cast("string") for column in key))
    non_null_rows = df.dropna(subset=list(key))
    return non_null_rows.select(
        F.lit(constraint).alias("constraint"), key_strings.alias("key")
    )
