"""Data-quality checks.

Each ``check_*`` function returns the violating rows (or keys) as a
DataFrame; an empty result is a pass.  :func:`check_report` evaluates many
checks of one table together: all row-level checks share a single aggregate
pass over the table, and each key-level check (unique, relationship, composite
key) is one more aggregate.  The report is a small frame of
``(check_name, violations, status)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR = "error"
WARN = "warn"


# -- single checks returning violations ------------------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1))


def check_unique_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repeated composite keys with their ``row_count``; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose value is outside the list; NULL passes."""
    return df.where(~F.col(column).isin(list(values)))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field_name).alias("__parent_key")).distinct()
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def check_expression(df: DataFrame, expression: str | Column) -> DataFrame:
    """Rows where the invariant is false; NULL passes."""
    cond = F.expr(expression) if isinstance(expression, str) else expression
    return df.where(~cond)


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows with a value below 0; NULL passes."""
    return df.where(F.col(column) < 0)


def check_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows with a value at or below 0; NULL passes."""
    return df.where(F.col(column) <= 0)


def check_scalar(df: DataFrame, aggregate: Column, expected) -> DataFrame:
    """One row when the aggregate differs from ``expected`` (NULL-safe), else none."""
    value = df.agg(aggregate.alias("value"))
    return value.where(~F.col("value").eqNullSafe(F.lit(expected)))


# -- declared checks and reports ---------------------------------------------------

@dataclass(eq=False)
class Check:
    """A declared check of one table.

    ``kind`` is one of ``not_null, unique, accepted_values, relationship,
    expression, non_negative, positive, unique_key, row_count_greater_than_zero``.
    """

    name: str
    kind: str
    column: str | None = None
    columns: Sequence[str] = ()
    values: Sequence = ()
    expression: str | None = None
    parent: DataFrame | None = field(default=None, repr=False)
    parent_field: str | None = None
    level: str = ERROR


# Constructors of declared checks.  The default check name is
# "<kind>:<column>"; ``level`` is ERROR (fails) or WARN (reports only).

def not_null(column: str, name: str | None = None, level: str = ERROR) -> Check:
    return Check(name or f"not_null:{column}", "not_null", column=column, level=level)


def unique(column: str, name: str | None = None, level: str = ERROR) -> Check:
    return Check(name or f"unique:{column}", "unique", column=column, level=level)


def unique_key(columns: Sequence[str], name: str | None = None, level: str = ERROR) -> Check:
    return Check(name or f"unique_key:{','.join(columns)}", "unique_key", columns=columns, level=level)


def accepted_values(column: str, values: Sequence, name: str | None = None,
                    level: str = ERROR) -> Check:
    return Check(name or f"accepted_values:{column}", "accepted_values", column=column,
                 values=values, level=level)


def relationship(column: str, parent: DataFrame, parent_field: str, name: str | None = None,
                 level: str = ERROR) -> Check:
    return Check(name or f"relationship:{column}", "relationship", column=column,
                 parent=parent, parent_field=parent_field, level=level)


def expression(expr: str, name: str | None = None, level: str = ERROR) -> Check:
    return Check(name or expr, "expression", expression=expr, level=level)


def non_negative(column: str, name: str | None = None, level: str = ERROR) -> Check:
    return Check(name or f"non_negative:{column}", "non_negative", column=column, level=level)


def positive(column: str, name: str | None = None, level: str = ERROR) -> Check:
    return Check(name or f"positive:{column}", "positive", column=column, level=level)


def not_empty(name: str = "row_count_greater_than_zero", level: str = ERROR) -> Check:
    return Check(name, "row_count_greater_than_zero", level=level)


def _row_violation(check: Check) -> Column | None:
    """Count expression for checks decided row by row, else None."""
    c = F.col(check.column) if check.column else None
    if check.kind == "not_null":
        return F.count_if(c.isNull())
    if check.kind == "accepted_values":
        return F.count_if(~c.isin(list(check.values)))
    if check.kind == "expression":
        return F.count_if(~F.expr(check.expression))
    if check.kind == "non_negative":
        return F.count_if(c < 0)
    if check.kind == "positive":
        return F.count_if(c <= 0)
    if check.kind == "row_count_greater_than_zero":
        return F.when(F.count(F.lit(1)) > 0, F.lit(0)).otherwise(F.lit(1))
    return None


def _key_violations(df: DataFrame, check: Check) -> DataFrame:
    """One-row frame ``violations`` for checks that need their own aggregate."""
    if check.kind == "unique":
        bad = check_unique(df, check.column)
    elif check.kind == "unique_key":
        bad = check_unique_key(df, list(check.columns))
    elif check.kind == "relationship":
        bad = check_relationship(df, check.column, check.parent, check.parent_field)
    else:
        raise ValueError(f"unknown check kind {check.kind!r}")
    return bad.agg(F.count(F.lit(1)).alias("violations"))


def check_report(df: DataFrame, checks: Sequence[Check], **tags: str) -> DataFrame:
    """Evaluate checks of one table: ``(tags..., check_name, violations, status)``.

    A ``warn`` check that fails gets status ``warn``; others ``fail``.
    """
    tag_cols = [F.lit(v).alias(k) for k, v in tags.items()]
    parts: list[DataFrame] = []
    row_checks = [(ch, _row_violation(ch)) for ch in checks]
    row_checks = [(ch, e) for ch, e in row_checks if e is not None]
    if row_checks:
        wide = df.agg(*[e.cast("long").alias(f"v{i}") for i, (_, e) in enumerate(row_checks)])
        entries = [F.struct(F.lit(ch.name).alias("check_name"), F.col(f"v{i}").alias("violations"),
                            F.lit(ch.level).alias("level"))
                   for i, (ch, _) in enumerate(row_checks)]
        parts.append(wide.select(F.inline(F.array(*entries))))
    for ch in checks:
        if _row_violation(ch) is None:
            parts.append(_key_violations(df, ch).select(
                F.lit(ch.name).alias("check_name"), F.col("violations").cast("long"),
                F.lit(ch.level).alias("level")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = F.when(F.col("violations") == 0, F.lit("pass")).when(
        F.col("level") == WARN, F.lit("warn")).otherwise(F.lit("fail"))
    return out.select(*tag_cols, "check_name", "violations", status.alias("status"))


class CheckFailed(RuntimeError):
    """An error-level check found violations."""


def enforce(report_rows) -> None:
    """Raise :class:`CheckFailed` when a collected report has a failing check."""
    failed = [r["check_name"] for r in report_rows if r["status"] == "fail"]
    if failed:
        raise CheckFailed("failed checks: " + ", ".join(failed))
