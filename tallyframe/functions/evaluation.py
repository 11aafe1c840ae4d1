"""Prevent the optimizer from moving or duplicating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(value: Column) -> Column:
    """Wrap `value` so that it is evaluated once per row of the DataFrame that selects it.

    Predicate pushdown copies a plain column's expression into a downstream filter, where it then runs on every
    row before any aggregation. The filter cannot be pushed through a generator.
    """
    return explode(array(value))
