"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a generator to block predicate pushdown.

    Otherwise the optimizer inlines the expression into every filter on the column, which would
    parse a record once per predicate. Use only as a top-level column in `select` or `withColumn`.
    """
    return F.explode(F.array(value))
