"""Keep an expensive column expression from being evaluated twice.

Catalyst pushes a filter below the projection that computes the column it
tests, copying the expression into the filter.  For a pattern match over
whole lines that doubles the work, and when the projection sits above a
repartition the copy even runs before the rows are spread.  A generator's
output is not a projection: filters on it stay above it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """expr, produced by a generator that yields exactly one row per input row.

    Use in a select; filters on the result test the computed value instead
    of computing it again.
    """
    return F.explode(F.array(expr))
