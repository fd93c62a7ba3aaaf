"""Aggregate expressions for ``groupBy(...).agg(...)``.

All are built-in aggregates with a partial (map-side) phase, so a hot group
is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.scalar import ColumnLike, col, safe_divide


def sum_or_zero(c: ColumnLike) -> Column:
    """Sum that treats NULL as 0, so an all-NULL group gives 0."""
    return F.sum(F.coalesce(col(c), F.lit(0)))


def count_where(predicate: Column) -> Column:
    """Rows where the predicate is true; NULL counts as false."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def count_distinct(c: ColumnLike) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(col(c))


def indicator_rate(c: ColumnLike) -> Column:
    """Sum of a 0/1 indicator over all rows of the group, NULL rows included in
    the denominator."""
    return safe_divide(sum_or_zero(c), F.count(F.lit(1)), default=None)


def any_value(c: ColumnLike) -> Column:
    """One value per group; the smallest, so the choice is deterministic."""
    return F.min(col(c))
