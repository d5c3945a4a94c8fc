"""Tables partitioned by month or day, so that date-bounded reads can prune partitions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import evaluate_constants
from tallyhouse.sources.namespace import Properties, Namespace, Partition, Table


@dataclass(frozen=True, eq=False)
class DatePartitionedTable(Table):
    """A table partitioned by the month (or day, if ``by_day``) of its first ``order_by`` column.

    Periods are integers such as 202312 or 20231231. Rows with a null date go to the null partition.
    """

    partition_by: tuple[str, ...] = ("period",)
    by_day: bool = False

    def period_of(self, date_col: Column) -> Column:
        """Return the partition value for a date or ``timestamp_ntz`` column."""
        year_month = F.year(date_col).cast("bigint") * 100 + F.month(date_col)
        return year_month * 100 + F.dayofmonth(date_col) if self.by_day else year_month

    def periods_between(
        self, namespace: Namespace, start: Column, end: Column | None = None
    ) -> list[Partition]:
        """List existing partitions within inclusive constant bounds; ``end`` is optional."""
        bounds = [start] if end is None else [start, end]
        lower, *upper = evaluate_constants(
            namespace.spark, *map(self.period_of, bounds)
        )
        non_null = namespace.partitions(self) - {(None,)}
        return [
            (period,)
            for (period,) in non_null
            if lower <= period <= min(upper, default=period)
        ]

    def between(
        self, namespace: Namespace, start: Column, end: Column | None = None
    ) -> DataFrame:
        """Read all rows in the partitions returned by ``periods_between``."""
        return namespace.read(self, self.periods_between(namespace, start, end))

    def periods_of(self, rows: DataFrame) -> list[Partition]:
        """List the partitions that ``rows`` would be written to."""
        return rows.select(self.period_of(F.col(self.order_by[0]))).distinct().collect()

    def around(self, namespace: Namespace, rows: DataFrame) -> DataFrame:
        """Read all existing rows in the partitions that ``rows`` would be written to."""
        return namespace.read(
            self, self.periods_of(rows) if namespace.loads(self) else []
        )

    def even_out(self, rows: DataFrame) -> DataFrame:
        return rows

    def arrange(self, rows: DataFrame, marks: Properties) -> DataFrame:
        """Add the ``period`` column and rebalance on it. AQE splits oversized partitions."""
        with_period = rows.withColumn("period", self.period_of(F.col(self.order_by[0])))
        return with_period.hint("rebalance", "period")
