"""Enumerations: string labels that sort in declaration order."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_to_ordinal(label: Column, labels: Iterable[str]) -> Column:
    """Return the 1-based ordinal of ``label`` in ``labels``, or null if it is not found."""
    return F.coalesce(
        *(F.when(label == value, index) for index, value in enumerate(labels, 1))
    )


def ordinal_to_label(ordinal: Column, labels: Iterable[str]) -> Column:
    """Return the label at the 1-based ``ordinal``, or null if it is out of range."""
    return F.coalesce(
        *(F.when(ordinal == index, value) for index, value in enumerate(labels, 1))
    )
