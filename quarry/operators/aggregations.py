"""Grouped aggregates: counts, sums, measures, HAVING, DISTINCT and pivots.

Every aggregate here has a partial phase, so Spark combines rows inside each
task before the shuffle; a group that holds a third of all rows costs one
partial row per task, not a third of the data in one task.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.scalar import ColumnLike, col


def count_by(df: DataFrame, column: str, order_by: str = "count") -> DataFrame:
    """Rows per value as ``count``, sorted descending; NULL is a group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.desc_nulls_last(order_by))


def sum_by(df: DataFrame, group_column: str, sum_column: str) -> DataFrame:
    """Sum per value as ``total``, largest first, NULL totals last."""
    return df.groupBy(group_column).agg(F.sum(sum_column).alias("total")).orderBy(
        F.desc_nulls_last("total"))


def row_count(df: DataFrame) -> DataFrame:
    """Ungrouped ``count(*)`` as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def group_measures(df: DataFrame, keys: Sequence[ColumnLike], measures: Sequence[Column]) -> DataFrame:
    """``groupBy(keys).agg(measures)``; keys may be expressions with aliases."""
    return df.groupBy(*[col(k) for k in keys]).agg(*measures)


def having_count(df: DataFrame, keys: Sequence[str], minimum: int,
                 measures: Sequence[Column] = (), count_name: str = "row_count") -> DataFrame:
    """Groups with at least ``minimum`` rows, with their row count."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), *measures)
    return out.where(F.col(count_name) >= minimum)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``SELECT DISTINCT columns``."""
    return df.select(*columns).distinct()


def pivot_column_name(value: str) -> str:
    """Pivot value to a column name: spaces and hyphens become ``_``."""
    return re.sub(r"[ -]", "_", str(value))


def pivot_sum(df: DataFrame, row_column: str, pivot_column: str, value_column: str,
              pivot_values: Sequence[str]) -> DataFrame:
    """One sum column per listed pivot value.

    A row whose pivot value differs adds 0 to that column, so a cell is NULL
    only when every row of the group matches it with a NULL value.  (Spark's
    ``pivot().sum()`` would give NULL whenever no row matches.)
    """
    p, v = F.col(pivot_column), F.col(value_column)
    aggs = [F.sum(F.when(p == F.lit(val), v).otherwise(F.lit(0))).alias(pivot_column_name(val))
            for val in pivot_values]
    return df.groupBy(row_column).agg(*aggs)


def any_value_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One value per group for each column: the smallest non-NULL one, so the
    choice is deterministic (an aggregate with a partial phase, skew-safe)."""
    return df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in columns])
