"""Row count summaries returned by the pipelines."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.changes import union_all
from tallyhouse.sources.namespace import Namespace, Table


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def count_stored_rows(namespace: Namespace, tables: Iterable[Table]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of the given tables in ``namespace``."""
    return count_table_rows({table.name: namespace.read(table) for table in tables})
