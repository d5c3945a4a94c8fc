"""Top-N, maximum-value and latest-per-key row selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.operators.numbering import Ordering


def get_top_n(df: DataFrame, order_by: Ordering, n: int) -> DataFrame:
    """Return the top ``n`` rows, with their row number in ``place``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("place", row_number)


def get_top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Ordering, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``place``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so each task emits at
    most ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def filter_max_rows(df: DataFrame, column: str) -> DataFrame:
    """Return all rows that have the maximum value of ``column``."""
    df = materialise_with_stats(df)
    return df.filter(F.col(column) == df.select(F.max(column)).scalar())


def get_latest_per_key(df: DataFrame, key: str, time_column: str) -> DataFrame:
    """Return the latest rows per key, including ties. Rows with a null key or time are dropped."""
    latest = df.groupBy(key).agg(F.max(time_column).alias(time_column))
    return lookup(df, latest, [key, time_column], "left_semi").select(*df.columns)
