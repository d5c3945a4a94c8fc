"""Let-bindings for reusing an intermediate value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it once however often it is referenced.

    Spark's common subexpression elimination does not apply inside conditionals or lambdas.
    """
    return F.transform(F.array(value), func)[0]
