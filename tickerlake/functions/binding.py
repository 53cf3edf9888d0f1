"""Helpers for evaluating an expensive expression only once.

Spark inlines an expression wherever it is referenced, including in filters pushed down towards
the scan. That repeats work when the expression parses a whole document.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, explode


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return aggregate(
        array(), value, lambda acc, _: acc, finish=lambda bound: body(bound)
    )


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown through the ``select`` that projects it."""
    return explode(array(value))
